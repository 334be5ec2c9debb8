"""Read file streams and apply each micro-batch to a table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import is_valid_rating
from halfstar.sources.replay import Inbox
from halfstar.sources.running import UpsertTable
from halfstar.sources.tables import FEED_SCHEMA
from halfstar.sources.versions import VersionedFolder


def read_file_stream(
    spark: SparkSession, source: Inbox, file_format: str, schema: str
) -> DataFrame:
    """Stream the files under the source folder recursively, oldest first."""
    return spark.readStream.load(
        source.folder,
        file_format,
        schema,
        maxFilesPerTrigger=source.files_per_batch,
        recursiveFileLookup=True,
    )


def read_feed(spark: SparkSession, source: Inbox) -> DataFrame:
    """Stream the valid rows of a Parquet ratings feed."""
    return read_file_stream(spark, source, "parquet", FEED_SCHEMA).filter(
        is_valid_rating()
    )


def run_batches(
    stream: DataFrame,
    folder: str,
    commit: Callable[[DataFrame, dict], object],
    interval: str | None = None,
    basis: str = "",
) -> None:
    """Publish each batch to ``folder`` via ``commit``, every ``interval`` or until caught up.

    ``commit`` must store the metadata it receives as its version's ``progress``. Spark may replay
    the last batch after a restart, and the stored batch ID prevents a duplicate commit. The
    metadata also records ``basis``, which identifies what the results depend on, such as a frozen
    model. Resuming a folder with a different ``basis`` raises ValueError.
    """
    versions = VersionedFolder(stream.sparkSession, folder)
    progress = versions.note("progress")
    if progress and progress["basis"] != basis:
        raise ValueError(f"{folder} rests on {progress['basis']}; use a new folder")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_commit = versions.note("progress")
        if last_commit is None or batch_id > last_commit["batch"]:
            commit(batch, {"batch": batch_id, "basis": basis})
        elif batch_id == last_commit["batch"]:
            # Evaluate the replayed batch anyway, or a stateful query won't commit its state.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(f"{folder} is ahead of its checkpoint; use a new folder")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", f"{folder}/_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    table: UpsertTable,
    stream: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
    basis: str = "",
) -> DataFrame:
    """Upsert ``aggregate_batch(batch)`` exactly once per batch and return the table's rows."""

    def commit(batch: DataFrame, progress: dict) -> None:
        table.upsert(aggregate_batch(batch), progress)

    run_batches(stream, table.folder, commit, interval, basis)
    return table.read()
