"""Keyed stand-ins for personal data that keep its type, script and format. Built-ins only.

A surrogate is drawn from a SHA-256 of the key and the entity, so it needs no shared state. Draws
are then checked over the whole corpus, and an entity draws again if it hit a real value or the
surrogate of another.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count_if,
    element_at,
    greatest,
    lead,
    left,
    lit,
    lpad,
    nvl2,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from halfstar.llm.columns import interleave, let
from halfstar.llm.name_lexicon import (
    SURNAME_SUFFIX_PATTERN,
    FEMALE,
    MALE,
    extract_inflection,
    detect_script,
    normalised_stem,
)
from halfstar.llm.pii_kinds import ALPHABETS, DOMAIN, GIVEN_NAME, SURNAME
from halfstar.operators.frames import alias_columns, store_with_metrics, union_all
from halfstar.operators.lookup import Dimension, join_dimensions

# After so many draws a format counts as used up, and each further draw is one character longer.
FORMAT_PRESERVING_ATTEMPTS = 6

_SURROGATE_KEY = ("family", "surrogate")
# A given name has its gender as its kind, if that is known.
_NAME_KINDS = [SURNAME, GIVEN_NAME, FEMALE, MALE]
_HEX_PATTERN = r"^(?:\p{XDigit}{12,}|\p{XDigit}*(?::\p{XDigit}*){2,})$"


def assign_surrogates(
    entities: DataFrame, key: str, reserved: DataFrame | None = None
) -> DataFrame:
    """Add a ``surrogate`` to each distinct ``kind`` and ``entity`` of a stored table.

    Within a kind, and among all names, no two entities get the same one, and none is itself an
    entity, here or in ``reserved``. Of those that draw the same, the least keeps it.
    """
    kind = col("kind")
    family = when(kind.isin(_NAME_KINDS), "name").otherwise(kind).alias("family")
    real = entities if reserved is None else union_all([entities, reserved])
    taken = [real.select(family, col("entity").alias("surrogate"))]
    settled, pending = [], entities
    first = row_number().over(
        Window.partitionBy(*_SURROGATE_KEY).orderBy(asc_nulls_first("entity"))
    )
    draw = _generate_surrogate(key, col("attempt")).alias("surrogate")
    for attempt in count():
        offers = pending.withColumn("attempt", lit(attempt)).select(
            kind, "entity", family, draw
        )
        offers = Dimension.store(offers, *_SURROGATE_KEY)
        rivals = union_all(taken)
        if attempt:
            rivals = join_dimensions(rivals, offers, how="left_semi")
        claims = union_all([offers.frame, rivals]).withColumn("won", first == 1)
        claims = claims.dropna(subset="entity")
        claims, found = store_with_metrics(claims, lost=count_if(~col("won")))
        settled.append(claims.filter("won"))
        if not found["lost"]:
            return union_all(settled).select("kind", "entity", "surrogate")
        taken.append(settled[-1].select(*_SURROGATE_KEY))
        pending = claims.filter("NOT won")


def build_given_name_mapping(given_names: DataFrame, key: str) -> DataFrame:
    """The ``stem`` of each ``name``, the gender that it is ``listed_as``, and the stem to ``swap``.

    That is the next in a keyed order of the names with its script, gender and ending, so swaps are
    one to one. It is null for a name that is alone there.
    """
    name, gender = col("name"), col("gender")
    traits = {
        "listed_as": gender,
        "script": detect_script(name)["name"],
        "ending": extract_inflection(name),
    }
    usable = given_names.filter(
        name.rlike(r"^[\p{L}\p{M}]+$") & gender.isin(FEMALE, MALE)
    )
    stems = usable.groupBy(normalised_stem(name).alias("stem"))
    stems = stems.agg(F.min(struct(*alias_columns(traits))).alias("traits")).select(
        "stem", "traits.*"
    )
    pool = Window.partitionBy(*traits).orderBy(_keyed_hash(key, col("stem")))
    swap = coalesce(lead("stem").over(pool), F.first("stem").over(pool))
    return stems.select(
        "stem", "listed_as", when(swap != col("stem"), swap).alias("swap")
    )


def passes_luhn(mention: Column) -> Column:
    """Whether the last of its digits is the check digit of the others."""
    digits = regexp_replace(mention, r"\D", "")
    return _append_luhn_digit(left(digits, F.length(digits) - 1)) == digits


def strip_separators(mention: Column) -> Column:
    """The digits and capitals of a number, without its separators."""
    return regexp_replace(mention, r"[^A-Z\d]", "")


def match_format(mention: Column, compact: Column) -> Column:
    """Put the characters of ``compact`` between the separators of the mention."""
    return interleave(split(mention, r"[A-Z\d]"), _split_characters(compact))


def match_case(mention: Column, lower: Column) -> Column:
    """Capitalise ``lower`` where the mention has capitals, and all of it if that has no others."""
    cased = concat_ws(
        "",
        zip_with(
            _split_characters(mention), _split_characters(lower), _match_character_case
        ),
    )
    return when(mention.rlike(r"^\p{Lu}{2,}$"), upper(lower)).otherwise(cased)


def _keyed_hash(key: str, *parts: Column) -> Column:
    inner = sha2(concat_ws("\x00", lit(key), *parts), 256)
    return sha2(concat(lit(key), inner), 256)


def _generate_surrogate(key: str, attempt: Column) -> Column:
    """Most kinds scramble a model of the entity, between a start and an end that are settled."""
    kind, entity = col("kind"), col("entity")
    extra = greatest(attempt - FORMAT_PRESERVING_ATTEMPTS + 1, lit(0))
    filler = repeat(lit("0"), extra)
    top = regexp_extract(entity, r"\.[^.]*$", 0)

    def finished(drawn: Column) -> Column:
        return when(kind == "iban", _build_iban(left(entity, lit(2)), drawn)).otherwise(
            drawn
        )

    def by_kind(seed: Column) -> Column:
        initial_seed = _keyed_hash(key, left(entity, lit(1)), attempt.cast("string"))
        template = (
            when(kind.isin(_NAME_KINDS), _name_template(seed, initial_seed, extra))
            .when(
                kind == DOMAIN,
                _template("", concat(_strip_suffix(entity, top), filler), top),
            )
            .when(
                kind == "iban",
                _template("", concat(substr(entity, lit(5)), filler), ""),
            )
            .otherwise(_template("", concat(entity, filler), ""))
        )
        scrambled = let(template, lambda t: concat(t[0], _scramble(t[1], seed), t[2]))
        digits = _random_digits(F.length(entity) - 1 + extra, seed)
        card = concat(left(entity, lit(1)), substr(digits, lit(2)))
        return (
            when(kind == "ip_address", _random_ip_address(entity, seed, extra))
            .when(kind == "card", let(card, _append_luhn_digit))
            .when(
                kind.isin("phone", "national_id"),
                concat(_pick_character("234578", seed), digits),
            )
            .otherwise(let(scrambled, finished))
        )

    return let(_keyed_hash(key, kind, entity, attempt.cast("string")), by_kind)


def _name_template(seed: Column, initial_seed: Column, extra: Column) -> Column:
    """A pronounceable name of about the stem's length, whose end shows its gender or its family."""
    kind, stem = col("kind"), col("entity")

    def in_script(script: Column) -> Column:
        endings = split(
            when(kind == FEMALE, script[FEMALE]).otherwise(script[MALE]), " "
        )
        end = (
            when(
                kind == SURNAME,
                regexp_extract(stem, f"(?<=..)(?:{SURNAME_SUFFIX_PATTERN})$", 0),
            )
            .when(kind == GIVEN_NAME, regexp_extract(stem, r"[aeiouyةה\p{M}]$", 0))
            .otherwise(endings[pmod(F.hash(seed), size(endings))])
        )
        start = when(
            script["initials"] != "", _pick_character(script["initials"], initial_seed)
        )
        free = F.length(stem) - F.length(concat_ws("", start, end))
        length = greatest(free, nvl2(start, lit(0), lit(3))) + extra
        model = right(repeat(script["letters"], length), length)
        return _template(coalesce(start, lit("")), model, end)

    return let(detect_script(stem), in_script)


def _template(start: Column | str, model: Column, end: Column | str) -> Column:
    return array(lit(start), model, lit(end))


def _strip_suffix(text: Column, end: Column) -> Column:
    return left(text, F.length(text) - F.length(end))


def _scramble(model: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant by another of its script and case; hex stays hex."""

    def replace(is_hex: Column, character: Column, at: Column) -> Column:
        alphabet = when(is_hex & character.rlike("[a-fA-F]"), "abcdef")
        for members, letters in ALPHABETS:
            alphabet = alphabet.when(F.lower(character).rlike(members), letters)
        drawn = let(alphabet, lambda letters: _pick_character(letters, seed, at))
        return coalesce(_match_character_case(character, drawn), character)

    def scrambled(is_hex: Column) -> Column:
        return transform(
            _split_characters(model),
            lambda character, at: replace(is_hex, character, at),
        )

    return concat_ws("", let(model.rlike(_HEX_PATTERN), scrambled))


def _random_digits(length: Column, seed: Column) -> Column:
    places = sequence(lit(1), length)
    return concat_ws(
        "", transform(places, lambda at: _pick_character("0123456789", seed, at))
    )


def _random_ip_address(model: Column, seed: Column, extra: Column) -> Column:
    """Octets of the model's widths; once those are used up, of any, and at last beyond 255."""

    def octet(old: Column, at: Column) -> Column:
        low, high = (
            element_at(lit(ends), F.length(old))
            for ends in ([1, 10, 100], [10, 100, 255])
        )
        low = when(extra == 0, low).otherwise(1)
        widest = 255 * greatest(extra - FORMAT_PRESERVING_ATTEMPTS, lit(1))
        high = when(extra == 0, high).otherwise(widest)
        return (low + pmod(xxhash64(seed, at), high - low)).cast("string")

    return concat_ws(".", transform(split(model, r"\."), octet))


def _append_luhn_digit(payload: Column) -> Column:
    """Append the Luhn check digit."""

    def weighted(digit: Column, at: Column) -> Column:
        return when(
            at % 2 == 0, translate(digit, "0123456789", "0246813579")
        ).otherwise(digit)

    terms = transform(_split_characters(reverse(payload)), weighted)
    total = aggregate(terms, lit(0), lambda so_far, term: so_far + term.cast("int"))
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Put the two check digits of ISO 13616 between the country and the account."""

    def append(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    remainder = aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), append
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _pick_character(letters: Column | str, *seeds: Column) -> Column:
    place = pmod(xxhash64(*seeds), F.length(lit(letters))).cast("int")
    return substr(lit(letters), place + 1, lit(1))


def _match_character_case(model: Column, character: Column) -> Column:
    return when(model.rlike(r"\p{Lu}"), upper(character)).otherwise(character)


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)
