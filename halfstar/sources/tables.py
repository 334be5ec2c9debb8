"""Schemas and readers for the standard tables, stored in a data folder as ``<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
ENRICHED_COLUMNS = (*RATING_COLUMNS, "title", "genres")
USER_MOVIE_KEY = ("user_id", "movie_id")

LINE_SCHEMA = "line STRING"
MOVIE_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
ENRICHED_SCHEMA = f"{RATING_SCHEMA}, title STRING, genres STRING"
FEED_SCHEMA = f"{RATING_SCHEMA}, received_at TIMESTAMP"

SCHEMAS = {
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "ratings": RATING_SCHEMA,
    "train_ratings": ENRICHED_SCHEMA,
    "validation_ratings": ENRICHED_SCHEMA,
    "new_ratings": FEED_SCHEMA,
}
SPLIT_TABLES = ("train_ratings", "validation_ratings")


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of the named table in a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_train(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training table."""
    return read_table(spark, folder, "train_ratings")


def read_split(
    spark: SparkSession, folder: str, as_stored: bool = False
) -> list[DataFrame]:
    """Read the training and validation tables, inferring their schemas if ``as_stored``."""
    if as_stored:
        return [spark.read.parquet(table_path(folder, name)) for name in SPLIT_TABLES]
    return [read_table(spark, folder, name) for name in SPLIT_TABLES]


def read_validated_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table, raising ValueError if a column is missing or has the wrong type."""
    df = spark.read.parquet(table_path(folder, name))
    actual = dict(df.dtypes)
    expected = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {dtype} but is {actual.get(column, 'missing')}"
        for column, dtype in expected.items()
        if actual.get(column) != dtype
    ]
    if mismatches:
        raise ValueError(f"{table_path(folder, name)}: {'; '.join(mismatches)}")
    return df.select(*expected)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, without a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        1
    )
