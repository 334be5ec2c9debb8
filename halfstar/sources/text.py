"""Readers and parsers for the raw export: ``::``-delimited UTF-8 with no header or quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    coalesce,
    col,
    get,
    inline,
    lit,
    size,
    split,
    struct,
    substring_index,
    trim,
    when,
    xxhash64,
)

from halfstar.functions.numbers import parse_decimal, parse_integer
from halfstar.sources.tables import LINE_SCHEMA, RATING_COLUMNS

DELIMITER = "::"
RATINGS_FILE = "ratings.dat"
MOVIES_FILE = "movies.dat"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder recursively, into a single ``line`` column."""
    return spark.read.schema(LINE_SCHEMA).text(path, recursiveFileLookup=True)


def read_export(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw rating lines and movie lines from an export folder."""
    return (
        read_lines(spark, f"{folder}/{RATINGS_FILE}"),
        read_lines(spark, f"{folder}/{MOVIES_FILE}"),
    )


def fingerprint_export(spark: SparkSession, folder: str) -> int:
    """Hash the paths, sizes and modification times of an export's files without reading them."""
    paths = [f"{folder}/{name}" for name in (RATINGS_FILE, MOVIES_FILE)]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).collect()[
        0
    ][0]


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields of ``user::movie::rating::ts`` and a ``fault`` to every line.

    An unreadable field is null and does not affect the others. ``fault`` is 'field_count',
    'bad_number' or, for a well-formed line, null. Ranges are not checked.
    """
    user, movie, rating, ts = (get("fields", index) for index in range(4))
    typed_fields = struct(
        parse_integer(user).alias("user_id"),
        parse_integer(movie).alias("movie_id"),
        parse_decimal(rating).alias("rating"),
        parse_integer(ts).alias("ts"),
        substring_index(rating, ".", 1).try_cast("bigint").alias("whole_stars"),
        size("fields").alias("n_fields"),
    )
    null_flags = array(
        *(col(name).isNull() for name in (*RATING_COLUMNS, "whole_stars"))
    )
    error_code = when(col("n_fields") != len(RATING_COLUMNS), "field_count").when(
        array_contains(null_flags, True), "bad_number"
    )
    # The generator blocks predicate pushdown, so downstream filters don't re-parse the fields.
    return (
        lines.withColumn("fields", split("line", DELIMITER))
        .select(*lines.columns, inline(array(typed_fields)))
        .select(*lines.columns, *RATING_COLUMNS, error_code.alias("fault"))
    )


def well_formed_ratings(parsed: DataFrame) -> DataFrame:
    """Return typed rows for the parsed rating lines that have exactly four numeric fields."""
    return parsed.filter(col("fault").isNull()).select(*RATING_COLUMNS)


def malformed_ratings(parsed: DataFrame) -> DataFrame:
    """Return each ``line`` rejected by :func:`well_formed_ratings`, with its ``reason``."""
    return parsed.filter(col("fault").isNotNull()).select(
        "line", col("fault").alias("reason")
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read rating files permissively: one row per non-blank line, with unparsable fields null."""
    lines = read_lines(spark, path).filter(trim("line") != "")
    return parse_rating_lines(lines).select(*RATING_COLUMNS)


def split_movie_lines(lines: DataFrame) -> DataFrame:
    """Split ``movie::title::genres`` lines into string columns.

    Missing fields become empty strings, and any extra fields remain in ``genres``.
    """
    fields = split("line", DELIMITER, 3)
    names = ("movie_id", "title", "genres")
    return lines.withColumns(
        {
            name: coalesce(get(fields, index), lit(""))
            for index, name in enumerate(names)
        }
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Apply :func:`split_movie_lines` and parse ``movie_id`` as an integer (null if invalid)."""
    return split_movie_lines(lines).withColumn(
        "movie_id", parse_integer(col("movie_id"))
    )


def well_formed_movies(lines: DataFrame) -> DataFrame:
    """Return typed rows for the movie lines with a parsable ID. Duplicate IDs are kept."""
    return parse_movie_lines(lines).filter(col("movie_id").isNotNull()).drop("line")


def malformed_movie_lines(lines: DataFrame) -> DataFrame:
    """Return each ``line`` rejected by :func:`well_formed_movies`, with its ``reason``."""
    malformed = parse_movie_lines(lines).filter(col("movie_id").isNull())
    return malformed.select("line", lit("bad_number").alias("reason"))


def read_movie_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read movie files into three string columns, with one row per line."""
    return split_movie_lines(read_lines(spark, path)).drop("line")
