"""Strict numeric parsing and stable floating-point comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_substr

# A plain cast would also accept tabs, exponents, "NaN" and type suffixes such as "4d".
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"

COMPARISON_DECIMALS = 9


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint; return null if invalid or too large."""
    return regexp_substr(text, lit(_INTEGER)).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse an optional sign, ASCII digits and an optional fraction; return null if invalid."""
    return regexp_substr(text, lit(_DECIMAL)).try_cast("double")


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def round_for_comparison(score: Column | str) -> Column:
    """Round off floating-point error so that equal scores tie regardless of summation order."""
    return F.round(score, COMPARISON_DECIMALS)
