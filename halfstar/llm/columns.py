"""Column expressions and row helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from halfstar.operators.lookup import Dimension, join_dimensions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ("id_key", "text_key")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Catalyst would otherwise inline it into each lambda that uses it and re-evaluate it per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def interleave(left: Column, right: Column) -> Column:
    """Concatenate two string arrays into one string, alternating between their elements."""
    pairs = zip_with(left, right, lambda x, y: concat_ws("", x, y))
    return concat_ws("", pairs)


def split_around_matches(text: Column, pattern: Column | str) -> Column:
    """Return the substrings before, between and after matches, possibly plus an extra empty one.

    Unlike ``split``, this only recompiles the pattern when it differs from the previous row's.
    """
    return regexp_extract_all(
        text, concat(*map(lit, ("(?s:(.*?))(?:", pattern, r"|\z)"))), 1
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(doc_id as string) % n_folds`` equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key_columns() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, which distinguish texts that share an id.

    A null id is replaced by a hash of the text that sorts after all ids below 2**62.
    """
    surrogate_id = shiftrightunsigned(xxhash64("text"), 2) + 2**62
    id_key = coalesce(col("doc_id").cast("long"), surrogate_id)
    return [id_key.alias("id_key"), F.hash("text").alias("text_key")]


def pack_rows(frame: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with working columns."""
    return frame.select(struct("*").alias("row"), *columns)


def unpack_rows(frame: DataFrame, **overrides: Column) -> DataFrame:
    """Reverse :func:`pack_rows`; ``overrides`` replace same-named columns or are appended."""
    names = frame.schema["row"].dataType.names
    row_columns = [
        overrides.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return frame.select(
        *row_columns, *(column.alias(name) for name, column in overrides.items())
    )


def unpack_rows_with_text(frame: DataFrame, **overrides: Column) -> DataFrame:
    """Apply :func:`unpack_rows` with the rewritten ``text``, updating ``n_chars`` if present."""
    if "n_chars" in frame.schema["row"].dataType.names:
        unchanged = col("text").eqNullSafe(col("row.text"))
        overrides["n_chars"] = when(unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return unpack_rows(frame, text=col("text"), **overrides)


def filter_by_row_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join documents to ``keys`` on ``ROW_KEY``, returning packed rows with that key."""
    key_lookup = Dimension.store(keys.select(*ROW_KEY).distinct(), *ROW_KEY)
    return join_dimensions(
        pack_rows(documents, *row_key_columns()),
        key_lookup,
        how="left_semi",
        skewed_like=keys,
    )
