"""Pseudonymise PII in text with consistent surrogates, using only built-in Spark functions.

Addresses, numbers and secrets are detected by the regexes in ``pii_kinds``, and names by
``persons``. Each part of a detected name is then replaced throughout its document, regardless of
case or inflection, so that "Anna Berg" and a later "BERG" stay consistent.

Documents with no PII candidates pass through unchanged. Only the rest are stored and shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    nvl2,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from halfstar.llm import name_lexicon, persons, surrogates
from halfstar.llm.columns import (
    pack_rows,
    split_around_matches,
    interleave,
    let,
    unpack_rows_with_text,
)
from halfstar.llm.name_lexicon import (
    FEMALE,
    MALE,
    extract_inflection,
    normalised_stem,
    strip_inflection,
)
from halfstar.llm.persons import EvidenceWeights, find_person_names
from halfstar.llm.pii_kinds import (
    DOMAIN,
    GIVEN_NAME,
    PII_KINDS,
    PLAIN_WORD,
    SURNAME,
    PiiKind,
)
from halfstar.operators.frames import alias_columns, store, temporary_tables, union_all
from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.sources.tables import literal_table

_OPENING = r"(?<![\p{L}\p{N}])"
_CLOSING = r"(?![\p{L}\p{M}\p{N}])"
_STRUCTURED_PII_PATTERN = f"{_OPENING}(?!{PLAIN_WORD})(?:{'|'.join(kind.pattern for kind in PII_KINDS)}){_CLOSING}"


def replace_pii(
    documents: DataFrame,
    key: str,
    given_names: DataFrame | None = None,
    evidence_weights: EvidenceWeights = EvidenceWeights(),
    report: bool = True,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates; ``report`` adds ``n_replaced`` and ``pii_kinds``.

    Each entity maps to one surrogate across the corpus, regardless of spacing, case or inflection,
    and distinct entities get distinct surrogates. The local part and domain of an email address,
    and each part of a name, are separate entities. Surrogates preserve type, script and format:
    card numbers and IBANs have valid check digits, and names keep their gender and inflection.

    ``given_names`` has the columns ``name`` and ``gender`` ('female' or 'male') and defaults to a
    short list of common names. These are swapped with each other. All other surrogates are
    synthetic and never collide with an entity in the corpus. A name part that is also a common word
    is not replaced where it appears in lower case.

    Anyone with ``key`` can test guesses of the original values. The key appears in query plans, and
    the original values in ``spark.checkpoint.dir``, so protect both like the corpus itself.

    Null and empty texts are unchanged, long texts are scanned in full, and empty input returns no
    rows. Ids are not used, so they may be null or duplicated. ``n_chars`` is updated when a text
    changes, the two report columns overwrite any of the same name, and other columns pass through.
    """
    spark = documents.sparkSession
    text = col("text")
    if given_names is None:
        name_lists = name_lexicon.GIVEN_NAMES.items()
        defaults = [
            (name, gender) for (_, gender), names in name_lists for name in names
        ]
        given_names = literal_table(spark, defaults, "name STRING, gender STRING")
    is_candidate = coalesce(
        text.rlike(_STRUCTURED_PII_PATTERN) | text.rlike(persons.CANDIDATE_PATTERN),
        lit(False),
    )
    with temporary_tables(spark) as retain:
        row_id = monotonically_increasing_id().alias("row_id")
        candidates = retain(store(pack_rows(documents.filter(is_candidate), row_id)))
        texts = candidates.select("row_id", "row.text")
        name_lookup = Dimension.store(
            surrogates.build_given_name_mapping(given_names, key), "stem"
        )
        names = find_person_names(
            texts, documents.select("text"), name_lookup, evidence_weights
        )
        names = store(names.withColumn("stem", normalised_stem(col("word"))))
        rewrite_plan = Dimension.store(
            _build_rewrite_plan(
                store(_extract_mentions(texts)), names, name_lookup, key
            ),
            "row_id",
        )
        retain(rewrite_plan.frame)
    rewritten = _apply_replacements(join_dimensions(candidates, rewrite_plan))
    rows = union_all([pack_rows(documents.filter(~is_candidate), "text"), rewritten])
    report_columns = {
        "n_replaced": zeroifnull("n_replaced"),
        "pii_kinds": coalesce("kinds", array()),
    }
    return unpack_rows_with_text(rows, **(report_columns if report else {}))


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per regex match, with its ``kind``, ``entity`` and components.

    The components are a preserved prefix (``lead``) and suffix (``tail``), with the ``body`` and an
    optional ``domain`` between them. ``kind`` is null if the match fails a required Luhn check.
    """
    mention = col("mention")

    def parse_mention(kind: PiiKind) -> Column:
        is_pii = surrogates.passes_luhn(mention) if kind.needs_luhn else lit(True)
        fields = {
            "kind": when(is_pii, kind.name),
            "identity": lit(kind.identity),
            "lead": regexp_extract(mention, f"^(?:{kind.lead})", 0),
            "tail": regexp_extract(mention, rf"(?:{kind.tail})\z", 0),
        }
        return when(
            mention.rlike(rf"^(?:{kind.pattern})\z"), struct(*alias_columns(fields))
        )

    matches = posexplode(regexp_extract_all("text", lit(_STRUCTURED_PII_PATTERN), 0))
    body_length = length(mention) - length("lead") - length("tail")
    body = substr(mention, length("lead") + 1, body_length)
    is_email = col("kind") == "email"
    components = {
        "body": body,
        "entity": _select_by_identity(
            compact=surrogates.strip_separators(body), lower=F.lower(body), exact=body
        ),
        "domain": when(is_email, col("tail")),
        "tail": when(is_email, "").otherwise(col("tail")),
    }
    return (
        texts.select("row_id", matches.alias("place", "mention"))
        .select("*", inline(array(coalesce(*map(parse_mention, PII_KINDS)))))
        .withColumns(components)
    )


def _build_rewrite_plan(
    mentions: DataFrame, names: DataFrame, name_lookup: Dimension, key: str
) -> DataFrame:
    """Return the replacements, name aliases and detected PII ``kinds`` for each ``row_id``."""
    stems = store(join_dimensions(_resolve_name_entities(names), name_lookup))
    given_name_kind = coalesce("gender", lit(GIVEN_NAME))
    inferred_kind = when(col("is_given"), given_name_kind).otherwise(SURNAME)
    stems = stems.withColumns(
        {"kind": coalesce("listed_as", inferred_kind), "entity": col("stem")}
    )
    entities = [
        mentions.select("kind", "entity"),
        mentions.select(lit(DOMAIN).alias("kind"), F.lower("domain").alias("entity")),
        stems.filter("swap IS NULL").select("kind", "entity"),
    ]
    entities = store(union_all(entities).dropna().distinct())
    reserved = name_lookup.frame.selectExpr("listed_as AS kind", "stem AS entity")
    surrogate_lookup = surrogates.assign_surrogates(entities, key, reserved)
    surrogate_lookup = Dimension.measure(surrogate_lookup, "kind", "entity")
    aliases = join_dimensions(stems, surrogate_lookup).select(
        "stem",
        coalesce("swap", "surrogate").alias("alias"),
        when(col("kind") == SURNAME, SURNAME).otherwise(GIVEN_NAME).alias("kind"),
    )
    row_aliases = _collect_name_aliases(
        join_dimensions(names, Dimension.store(aliases, "stem"))
    )
    kinds = concat(*(coalesce(name, array()) for name in ("kinds", "name_kinds")))
    plan = _collect_replacements(mentions, surrogate_lookup).join(
        row_aliases, "row_id", "full"
    )
    return plan.withColumn("kinds", sort_array(kinds)).drop("name_kinds")


def _resolve_name_entities(names: DataFrame) -> DataFrame:
    """Resolve the role (given name or surname) and gender of each ``stem`` by majority vote."""
    female_vote_margin = count_if(col("gender") == FEMALE) - count_if(
        col("gender") == MALE
    )
    return names.groupBy("stem").agg(
        (2 * count_if("is_given") >= count("*")).alias("is_given"),
        when(female_vote_margin > 0, FEMALE)
        .when(female_vote_margin < 0, MALE)
        .alias("gender"),
    )


def _collect_replacements(
    mentions: DataFrame, surrogate_lookup: Dimension
) -> DataFrame:
    """Collect ``replacements`` in match order per ``row_id``, and count the matches replaced."""
    body = col("body")
    surrogate = col("surrogate")
    formatted = _select_by_identity(
        compact=surrogates.match_format(body, surrogate),
        lower=surrogates.match_case(body, surrogate),
        exact=surrogate,
    )
    domain = surrogates.match_case(col("domain"), col("new_domain"))
    text = when(surrogate.isNull(), col("mention"))
    text = text.otherwise(concat("lead", formatted, domain, "tail"))
    mentions = mentions.withColumns({"half": lit(DOMAIN), "host": F.lower("domain")})
    domain_lookup = surrogate_lookup.renamed(
        kind="half", entity="host", surrogate="new_domain"
    )
    return (
        join_dimensions(mentions, surrogate_lookup, domain_lookup)
        .select(
            "row_id", "kind", struct("place", text.alias("text")).alias("replacement")
        )
        .groupBy("row_id")
        .agg(
            sort_array(collect_list("replacement"))["text"].alias("replacements"),
            collect_set("kind").alias("kinds"),
            count("kind").alias("n_replaced"),
        )
    )


def _collect_name_aliases(names: DataFrame) -> DataFrame:
    """Collect name ``stems``, their ``aliases`` and a regex ``pattern`` for them per ``row_id``."""
    word = col("word")
    is_unspaced = word.rlike(f"^{persons.UNSPACED}")
    uppercase_lookahead = when(
        col("is_ordinary") & word.rlike(r"^\p{Lu}"), r"(?-i:(?=\p{Lu}))"
    )
    honorific_lookahead = when(length(word) == 1, f"(?={persons.HONORIFIC})")

    def build_alternation(forms: Column) -> Column:
        return concat_ws("|", sort_array(collect_set(forms), asc=False), lit("(?!)"))

    pattern = concat(
        lit(f"(?iu:{_OPENING}(?:"),
        build_alternation(
            when(
                ~is_unspaced, concat_ws("", uppercase_lookahead, strip_inflection(word))
            )
        ),
        lit(f")(?:{name_lexicon.INFLECTION_PATTERN})?{_CLOSING})|"),
        build_alternation(when(is_unspaced, concat_ws("", word, honorific_lookahead))),
    )
    pairs = sort_array(collect_set(struct("stem", "alias")))
    columns = {"pattern": pattern, "stems": pairs["stem"], "aliases": pairs["alias"]}
    return names.groupBy("row_id").agg(
        *alias_columns(columns), collect_set("kind").alias("name_kinds")
    )


def _apply_replacements(rows: DataFrame) -> DataFrame:
    """Replace names in the gaps between structured PII matches, then replace the matches."""
    text = col("row.text")
    pattern = col("pattern")

    def lookup_alias(name: Column) -> Column:
        alias = get(
            "aliases", array_position("stems", normalised_stem(name)).cast("int") - 1
        )
        inflected = concat(alias, F.lower(extract_inflection(name)))
        return let(
            inflected,
            lambda new_name: nvl2(
                new_name, surrogates.match_case(name, new_name), name
            ),
        )

    def replace_names(gap: Column, names: Column) -> Column:
        rewritten = interleave(
            split_around_matches(gap, pattern), transform(names, lookup_alias)
        )
        return nvl2(names, rewritten, gap)

    rows = rows.withColumn(
        "gaps", explode(array(split_around_matches(text, _STRUCTURED_PII_PATTERN)))
    )
    name_matches = transform("gaps", lambda gap: regexp_extract_all(gap, pattern, 0))
    rows = rows.withColumn("names", name_matches)
    n_replaced = zeroifnull("n_replaced") + zeroifnull(array_size(flatten("names")))
    text = interleave(
        zip_with("gaps", "names", replace_names), coalesce("replacements", array())
    )
    return rows.select(
        "row", "kinds", text.alias("text"), n_replaced.alias("n_replaced")
    )


def _select_by_identity(compact: Column, lower: Column, exact: Column) -> Column:
    identity = col("identity")
    return (
        when(identity == "compact", compact)
        .when(identity == "lower", lower)
        .otherwise(exact)
    )
