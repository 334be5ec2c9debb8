"""Load and save the dataset snapshot for experiments: training, validation and movie tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.tables import SPLIT_TABLES, read_validated_table
from halfstar.sources.versions import Version, VersionedFolder


class Snapshot(NamedTuple):
    """The three snapshot tables. Field names match the stored table names."""

    train_ratings: DataFrame
    validation_ratings: DataFrame
    movies: DataFrame


def resolve_tables_folder(spark: SparkSession, folder: str) -> str:
    """Return the path of the folder's current version, or the folder itself if it has none."""
    current = VersionedFolder(spark, folder).current()
    return current.path if current else folder


def load_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Load standard tables from one snapshot or plain data folder and validate their schemas."""
    location = resolve_tables_folder(spark, folder)
    return [read_validated_table(spark, location, name) for name in names]


def load_split(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Load the training and validation tables."""
    return load_tables(spark, folder, *SPLIT_TABLES)


def load_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Load the training, validation and movie tables."""
    return Snapshot(*load_tables(spark, folder, *Snapshot._fields))


def save_snapshot(snapshot: Snapshot, folder: str) -> Version:
    """Publish the three tables atomically as a new version, superseding any earlier snapshot."""
    return VersionedFolder(snapshot.movies.sparkSession, folder).publish(
        snapshot._asdict()
    )
