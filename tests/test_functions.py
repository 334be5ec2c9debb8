"""Edge case tests for column expressions."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from halfstar.functions.catalogue import (
    decade,
    genre_tags,
    matching_patterns,
    release_year,
)
from halfstar.functions.metrics import rmse
from halfstar.functions.numbers import is_finite, parse_decimal, parse_integer
from halfstar.functions.ratings import is_on_scale, nearest_half_star, utc_date
from halfstar.functions.sql_text import sql_literal
from halfstar.sources.tables import literal_table
from tests import brute_force

NAN, INFINITY = float("nan"), float("inf")


def assert_maps_to_expected(spark, func, input_type, cases):
    rows = (
        literal_table(spark, zip(cases), f"x {input_type}")
        .select(func(F.col("x")))
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in rows), strict=True)) == cases


def test_parse_integer_requires_ascii_digits_within_64_bits(spark):
    valid = {" 007 ": 7, "+5": 5, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = [None, "", " ", "1.0", "1e3", "\t1", "1\n", "１", "1 2", "-", str(2**63)]
    assert_maps_to_expected(
        spark, parse_integer, "STRING", valid | dict.fromkeys(invalid)
    )


def test_parse_decimal_requires_digits_on_both_sides_of_point(spark):
    valid = {"4": 4.0, " -03.50 ": -3.5, "+0.5": 0.5}
    invalid = [None, "", ".5", "5.", "3,5", "NaN", "Infinity", "4d", "1e0", "0x1p3"]
    assert_maps_to_expected(
        spark, parse_decimal, "STRING", valid | dict.fromkeys(invalid)
    )


def test_release_year_is_extracted_by_position(spark):
    years = {
        "Made Up (1995)": 1995,
        "Runner 2049": 204,
        "Wide end 1987\U0001f3ac": 1987,
        "\U0001f3ac\U0001f3ac1987)": 1987,
        "12)": 12,
        "(-123)": -123,
    }
    unparseable = [None, "", "7", "No Year", "Space (1995) "]
    unparseable += ["（１９９５）", "\U0001f3ac987)", "x\t995)"]
    assert_maps_to_expected(
        spark, release_year, "STRING", years | dict.fromkeys(unparseable)
    )


def test_release_year_handles_multibyte_characters(spark):
    rng = random.Random(4)
    alphabet = "0123456789 -)é中\U0001f3ac"
    titles = (
        "".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(20_000)
    )
    assert_maps_to_expected(
        spark, release_year, "STRING", {t: brute_force.year_of(t) for t in titles}
    )


def test_decade_rounds_down(spark):
    assert_maps_to_expected(
        spark, decade, "INT", {1999: 1990, 2000: 2000, -1: -10, None: None}
    )


def test_genre_tags_drops_duplicates_and_empty_tags_without_normalising(spark):
    cases = {"A|B|A": ["A", "B"], "| A||a|": [" A", "a"], "": [], None: None}
    assert_maps_to_expected(spark, genre_tags, "STRING", cases)


def test_pattern_matching_is_unanchored_and_case_sensitive(spark):
    cases = {
        "Dark Comedy|Docudrama": ["Comedy"],
        "Drama|Drama": ["Drama"],
        "": [],
        None: [],
    }
    assert_maps_to_expected(
        spark, lambda col: matching_patterns(col, ["Drama", "Comedy"]), "STRING", cases
    )


def test_pattern_matching_supports_regex(spark):
    cases = {"Comedy|Drama": ["^Com"], "Dark Comedy": []}
    assert_maps_to_expected(
        spark, lambda col: matching_patterns(col, ["^Com"]), "STRING", cases
    )


def test_is_on_scale_accepts_only_half_steps_from_half_to_five(spark):
    cases = {0.5: True, 5.0: True} | dict.fromkeys([0.0, 3.7, 5.5, -1.0, NAN], False)
    assert_maps_to_expected(spark, is_on_scale, "DOUBLE", cases)


def test_nearest_half_star_rounds_ties_down(spark):
    assert_maps_to_expected(
        spark, nearest_half_star, "DOUBLE", {4.25: 4.0, 4.26: 4.5, 3.7: 3.5, 5.0: 5.0}
    )


def test_is_finite_rejects_null_nan_and_infinity(spark):
    cases = {1.0: True} | dict.fromkeys([None, NAN, INFINITY, -INFINITY], False)
    assert_maps_to_expected(spark, is_finite, "DOUBLE", cases)


def test_utc_date_converts_epoch_seconds_and_returns_null_when_out_of_range(spark):
    cases = {
        -1: date(1969, 12, 31),
        86_399: date(1970, 1, 1),
        2**63 - 1: None,
        None: None,
    }
    assert_maps_to_expected(spark, utc_date, "BIGINT", cases)


@pytest.mark.parametrize(
    ("errors", "expected"), [([1, -7], 5.0), ([1, None], None), ([], None)]
)
def test_rmse_propagates_nulls(spark, errors, expected):
    df = literal_table(spark, zip(errors), "error DOUBLE")
    assert df.agg(rmse(df.error)).first()[0] == expected


@pytest.mark.parametrize("value", [3, 0.1 + 0.2, -1e-300, "it's a \\ sign"])
def test_sql_literal_round_trips(spark, value):
    assert spark.sql(f"SELECT {sql_literal(value)}").first()[0] == value
