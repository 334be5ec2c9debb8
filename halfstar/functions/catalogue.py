"""Column expressions for parsing movie titles and genre strings."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    floor,
    split,
    substring,
    when,
)

from halfstar.functions.numbers import parse_integer

# Fits four ASCII characters plus one of any width. Slicing bytes avoids decoding the whole title.
_SUFFIX_BYTES = 8


def release_year(title: Column | str = "title") -> Column:
    """Parse the four characters before the title's last character as an integer, or return null.

    Parsing is purely positional: neither the parentheses nor the year's range are validated.
    """
    title_col = col(title) if isinstance(title, str) else title
    suffix = substring(title_col.cast("binary"), -_SUFFIX_BYTES, _SUFFIX_BYTES).cast(
        "string"
    )
    return parse_integer(substring(suffix, -5, 4)).cast("int")


def decade(year: Column) -> Column:
    """Return the first year of the decade, e.g. 1990 for 1994."""
    return floor(year / 10) * 10


def genre_tags(genres: Column | str = "genres") -> Column:
    """Split a pipe-delimited genre string into distinct, non-empty tags, without normalising."""
    return array_distinct(array_remove(split(genres, r"\|"), ""))


def matching_patterns(text: Column, patterns: Sequence[str]) -> Column:
    """Return the regex patterns that match anywhere in the text, or an empty array for null."""
    labels = [
        when(_contains_pattern(pattern, text), pattern).otherwise("")
        for pattern in patterns
    ]
    return array_remove(array(*labels), "")


def _contains_pattern(pattern: str, text: Column) -> Column:
    is_literal = re.escape(pattern) == pattern
    return text.contains(pattern) if is_literal else text.rlike(pattern)
