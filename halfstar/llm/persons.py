"""Finding the names of persons without knowing them beforehand. Built-in functions only.

Every run of capitalised words is a candidate, and in scripts without capitals what stands by a
title or a verb of speech. The whole corpus then decides on each phrase, by a sum of evidence:

* how its words are used elsewhere, since a name is rarely written in lower case;
* what stands beside its mentions, such as a title, a verb of speech or an article;
* its shape, such as an initial, a listed given name, or a last word like "River".
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from halfstar.llm import name_lexicon as lexicon
from halfstar.llm.columns import split_around_matches
from halfstar.llm.name_lexicon import FEMALE, MALE, any_of, normalised_stem
from halfstar.llm.sieve import bloom_filter_condition
from halfstar.operators.frames import alias_columns, store, sum_by, union_all
from halfstar.operators.lookup import Dimension, join_dimensions

LETTER = r"[\p{L}\p{M}]"
UNSPACED = r"[\p{IsHan}\p{IsHangul}]"
HONORIFIC = f" ?{any_of(*lexicon.HONORIFICS.values())}"

_TITLE = f"(?iu:{any_of(*lexicon.TITLES.values())})"
_SIMPLE_NAME = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}[\p{Ll}\p{M}]{1,40}+"
_CAPITALISED = f"{_SIMPLE_NAME}(?:-{_SIMPLE_NAME})?"
_PARTICLE = (
    r"(?:(?:van|von|de|del|della|di|da|dos|du|bin|ibn) (?:der |den |la |los )?|[ae]l-)"
)
_CAPITALISED_SEQUENCE = "|".join(
    rf"(?:{word} {_PARTICLE}?|\p{{Lu}}\. ?|(?=\p{{L}}{{2,4}}+\.){_TITLE}\. ?){{1,7}}{word}"
    for word in (_CAPITALISED, r"\p{Lu}{2,40}+")
)
_AFTER_TITLE = (
    rf"(?<=[a-zа-яα-ω] )(?<={any_of(lexicon.LOWER_CASE_TITLES)} ){_CAPITALISED}"
)
_CASELESS_WORD = rf"\p{{Lo}}{LETTER}{{2,40}}+"
_CASELESS = (
    rf"(?:{_TITLE}\.? \p{{Lo}}{LETTER}{{1,40}}+(?: {_CASELESS_WORD})?"
    rf"|(?<={any_of(lexicon.CASELESS_VERBS)} ){_CASELESS_WORD} {_CASELESS_WORD}"
    rf"|{_CASELESS_WORD} {_CASELESS_WORD}"
    rf"(?= {any_of(lexicon.CASELESS_VERBS, lexicon.AGENT_MARKERS)}(?!{LETTER})))"
)
_HAN_NAME = rf"[{lexicon.HAN_SURNAMES}]\p{{IsHan}}"
_EAST_ASIAN = (
    rf"(?:{_HAN_NAME}{{0,2}}?(?={HONORIFIC})"
    rf"|(?<!\p{{IsHan}}){_HAN_NAME}{{1,2}}?(?={any_of(lexicon.HAN_VERBS)})"
    rf"|(?<={any_of(lexicon.HAN_INTRODUCTIONS)}){_HAN_NAME}{{1,2}}"
    r"|(?<!\p{IsHan})\p{IsHan}{2,4}(?=さん|様|氏)"
    rf"|(?<!\p{{L}})[{lexicon.HANGUL_SURNAMES}]\p{{IsHangul}}{{2}}(?={HONORIFIC}))"
)
CANDIDATE_PATTERN = (
    rf"(?=[\p{{Lu}}\p{{Lo}}])(?:(?<![\p{{L}}\p{{M}}\p{{N}}])"
    rf"(?:{_CAPITALISED_SEQUENCE}|{_AFTER_TITLE}|(?=\p{{Lo}}){_CASELESS})(?![\p{{L}}\p{{N}}])"
    rf"|(?=\p{{Lo}}){_EAST_ASIAN})"
)

_CUES = (
    lexicon.GREETINGS,
    lexicon.DETERMINERS,
    lexicon.PLACE_PREPOSITIONS,
    lexicon.SENTENCE_OPENERS,
)
# What a run has before its name: all up to an inner title, and then titles and function words.
_NAME_PREFIX = rf"^(?:.* {_TITLE}(?:\. ?| ))?(?:{_TITLE}(?:\. ?| |$)|(?iu:{any_of(*_CUES)})(?: |$))*"
_NAME_PART = r"(?:Ma?c)?\p{Lu}[\p{Ll}\p{M}]+|\p{Lu}{2,}|\p{Lo}[\p{L}\p{M}]*"
_UNCAPITALISED_WORD = rf"(?<!{LETTER})[\p{{Ll}}\p{{Lo}}]{LETTER}*+"
_CONTEXT_CHARACTERS = 32
_MAX_NAME_PARTS = 4


@dataclass(frozen=True)
class EvidenceWeights:
    """What each sign adds to a phrase's score, which makes it a person's name from ``threshold``.

    A word is ordinary if it is written in lower case more often than it is met in a candidate. In a
    script without capitals, it must be ``caseless_ratio`` times as frequent as that.
    """

    threshold: float = 1.0
    unusual_word: float = 0.75
    ordinary_word: float = -1.5
    title: float = 6.0
    listed_given_name: float = 2.0
    initial: float = 1.0
    thing: float = -5.0
    odd_shape: float = -2.0
    person_cue: float = 1.5
    determiner: float = -3.0
    place_cue: float = -1.5
    standing_alone: float = -1.0
    caseless_ratio: float = 50.0


def find_person_names(
    suspects: DataFrame,
    corpus: DataFrame,
    listed: Dimension,
    evidence: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """A row for each ``word`` of a person's name in the ``text`` of each ``row_id``.

    It tells whether the word ``is_given`` there rather than a surname, the person's ``gender`` if
    anything shows it, and whether the word ``is_ordinary`` in the ``corpus``. ``listed`` has the
    ``stem`` of each known given name.
    """
    mentions = store(_extract_candidates(suspects, evidence))
    phrases = mentions.dropDuplicates(["phrase", "context"]).groupBy("phrase")
    phrases = store(
        phrases.agg(
            count("*").alias("n_named"),
            bool_or("is_titled").alias("is_titled"),
            F.sum("femininity").alias("femininity"),
            avg("cue").alias("cue"),
        )
    )
    words = phrases.select(
        "*", posexplode(regexp_extract_all("phrase", lit(_NAME_PART), 0))
    )
    words = words.withColumns(
        {"plain": lower("col"), "stem": normalised_stem(col("col"))}
    )
    known = listed.select(lit(True).alias("is_listed"))
    flags = {name: col(name).isNotNull() for name in ("is_listed", "is_ordinary")}
    parts = collect_list(struct("pos", col("col").alias("word"), *alias_columns(flags)))
    words = join_dimensions(words, _find_common_words(words, corpus, evidence), known)
    phrases = words.groupBy(phrases.columns)
    phrases = phrases.agg(sort_array(parts).alias("parts")).withColumn(
        "parts", _trim_common_words()
    )
    persons = phrases.filter(_name_score(evidence) >= evidence.threshold)
    persons = store(persons.select("phrase", *_name_part_roles()))
    wanted = mentions.select("row_id", "phrase").distinct()
    return join_dimensions(
        wanted, Dimension.measure(persons, "phrase"), how="inner", skewed_like=mentions
    )


def _extract_candidates(suspects: DataFrame, evidence: EvidenceWeights) -> DataFrame:
    """``row_id`` and ``phrase`` of each candidate, and what its ``context`` says about it."""

    def in_context(run: Column, at: Column) -> Column:
        before, after = (col("gaps")[at + step] for step in (0, 1))
        reach = lit(_CONTEXT_CHARACTERS)
        sides = {
            "before": right(before, reach),
            "run": run,
            "after": left(after, reach),
        }
        return struct(*alias_columns(sides))

    def preceded_by(*lists: str) -> Column:
        return col("before").rlike(rf"(?iu)(?<!{LETTER}){any_of(*lists)}[:,]?\s+\z")

    def is_titled(gender: str | None) -> Column:
        title = rf"(?iu)(?<!{LETTER}){any_of(lexicon.TITLES[gender])}(?:\.? ?{_TITLE})*\.? ?\z"
        honorific = f"^ ?{any_of(lexicon.HONORIFICS[gender])}"
        return col("before").rlike(title) | col("after").rlike(honorific)

    text = col("text")
    lead = regexp_extract("run", _NAME_PREFIX, 0)
    candidates = regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0)
    cut = {"gaps": split_around_matches(text, CANDIDATE_PATTERN), "runs": candidates}
    runs = suspects.select("row_id", inline(array(struct(*alias_columns(cut)))))
    runs = runs.select("row_id", inline(transform("runs", in_context))).withColumns(
        {"before": concat("before", lead), "phrase": substr("run", length(lead) + 1)}
    )
    verbs = lexicon.PERSON_VERBS, lexicon.CASELESS_VERBS
    deed = rf"^,? {any_of(*verbs, lexicon.AGENT_MARKERS)}(?!{LETTER})|^{any_of(lexicon.HAN_VERBS)}"
    is_introduced = col("before").rlike(rf"{any_of(lexicon.HAN_INTRODUCTIONS)}\z")
    acts = (
        col("after").rlike(deed)
        | preceded_by(*verbs, lexicon.GREETINGS)
        | is_introduced
    )
    in_sentence = col("before").rlike(rf"[\p{{L}},] \z") | col("after").rlike(
        r"^[,'’]? ?\p{L}"
    )
    cues = [
        (acts, evidence.person_cue),
        (preceded_by(lexicon.DETERMINERS), evidence.determiner),
        (preceded_by(lexicon.PLACE_PREPOSITIONS), evidence.place_cue),
        (~in_sentence, evidence.standing_alone),
    ]
    return runs.filter("phrase != ''").select(
        "row_id",
        "phrase",
        xxhash64("before", "after").alias("context"),
        (is_titled(FEMALE) | is_titled(MALE) | is_titled(None)).alias("is_titled"),
        _sum_signal_weights([(is_titled(FEMALE), 1), (is_titled(MALE), -1)]).alias(
            "femininity"
        ),
        _sum_signal_weights(cues).alias("cue"),
    )


def _find_common_words(
    words: DataFrame, corpus: DataFrame, evidence: EvidenceWeights
) -> Dimension:
    """Those ``plain`` forms of the words that the corpus mostly uses outside of names."""
    wanted = Dimension.store(sum_by(words, ["plain"], "n_named"), "plain", n=count("*"))
    uses = corpus.filter(lit(wanted.size > 0))
    plain_words = regexp_extract_all("text", lit(_UNCAPITALISED_WORD), 0)
    uses = uses.select(explode(plain_words).alias("plain"))
    if wanted.is_small:
        uses = join_dimensions(uses, wanted, how="left_semi")
    uses = uses.filter(bloom_filter_condition(wanted, wanted.observed["n"])).withColumn(
        "n_plain", lit(1)
    )
    counts = sum_by(union_all([wanted.frame, uses]), ["plain"], "n_named", "n_plain")
    ratio = when(col("plain").rlike(r"^\p{Lo}"), evidence.caseless_ratio).otherwise(1)
    ordinary = counts.filter(col("n_plain") > ratio * col("n_named"))
    return Dimension.store(
        ordinary.select("plain", lit(True).alias("is_ordinary")), "plain"
    )


def _trim_common_words() -> Column:
    """The ``parts`` without the ordinary words before an untitled name or after a caseless one."""

    def is_spare(part: Column) -> Column:
        return part["is_ordinary"] & ~part["is_listed"]

    def belongs(part: Column, at: Column) -> Column:
        trailing = (at > 0) & is_spare(part) & part["word"].rlike(r"^\p{Lo}")
        return (col("is_titled") | (at + 1 >= first)) & ~trailing

    first = array_position(transform("parts", is_spare), False)
    return F.filter("parts", belongs)


def _name_score(evidence: EvidenceWeights) -> Column:
    words = col("parts.word")
    first = get("parts", 0)
    n_ordinary = size(
        F.filter("parts", lambda part: part["is_ordinary"] & ~part["is_listed"])
    )
    ends = [(1, lexicon.NON_PERSON_PREFIXES), (-1, lexicon.NON_PERSON_SUFFIXES)]
    starts_thing, ends_thing = (
        lower(try_element_at(words, lit(at))).isin(things.split())
        for at, things in ends
    )
    is_odd = (size(words) > _MAX_NAME_PARTS) | (array_distinct(words) != words)
    signs = [
        (col("is_titled"), evidence.title),
        (first["is_listed"], evidence.listed_given_name),
        (col("phrase").rlike(r"\p{L}\.? ?\b\p{Lu}\."), evidence.initial),
        (starts_thing | ends_thing, evidence.thing),
        (is_odd, evidence.odd_shape),
        (first["word"].rlike(r"^\p{Lu}+$"), evidence.odd_shape),
    ]
    unusual = least(size(words) - n_ordinary, lit(2)) * evidence.unusual_word
    return (
        unusual
        + n_ordinary * evidence.ordinary_word
        + col("cue")
        + _sum_signal_weights(signs)
    )


def _name_part_roles() -> list[Column]:
    """A name starts with its given name, but one word after a title or initial is a surname."""
    words = col("parts.word")
    has_given = (size(words) > 1) | col("phrase").rlike(f"^{UNSPACED}.")
    has_given |= ~col("is_titled") & ~col("phrase").contains(".")
    surname = try_element_at(words, lit(-1))
    feminine = surname.rlike(f"(?iu)(?:{lexicon.SURNAME_SUFFIX_PATTERN})(?:[aáа]|ая)$")
    femininity = col("femininity") + feminine.cast("int")
    gender = when(femininity > 0, FEMALE).when(femininity < 0, MALE)

    def role(part: Column, at: Column) -> Column:
        own = {name: part[name] for name in ("word", "is_ordinary")}
        return struct(*alias_columns(own), ((at == 0) & has_given).alias("is_given"))

    return [gender.alias("gender"), inline(transform("parts", role))]


def _sum_signal_weights(signs: list[tuple[Column, float]]) -> Column:
    return sum(when(holds, weight).otherwise(0) for holds, weight in signs)
