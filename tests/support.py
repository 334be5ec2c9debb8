"""Helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.tables import ENRICHED_SCHEMA, SCHEMAS, literal_table, table_path


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def make_ratings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows in the six-column enriched ratings schema."""
    return literal_table(spark, rows, ENRICHED_SCHEMA)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def write_tables(
    spark: SparkSession, data_dir: Path, **tables: Iterable[Sequence]
) -> str:
    """Write rows as standard Parquet tables under ``data_dir`` and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = literal_table(spark, rows, SCHEMAS[name]).toArrow()
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the standard tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables have the same rows in any order, with floats within tolerance."""
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot misalign the rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        f"{value + 1e-8:z.6f}" for value in row if isinstance(value, float)
    ]
    return exact_values, rounded_floats
