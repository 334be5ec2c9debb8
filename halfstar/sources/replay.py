"""Replay archived tables as input files for the file-based jobs, without modifying any rows."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from halfstar.session import new_temp_path, run_concurrently
from halfstar.sources.files import FileSystem
from halfstar.sources.tables import read_table
from halfstar.sources.text import MOVIES_FILE, RATINGS_FILE

REPLAY_BATCHES = 3


class Inbox(NamedTuple):
    """The input folder of a file stream and the maximum number of files per micro-batch."""

    folder: str
    files_per_batch: int = 1000


def restore_lines(lines: DataFrame) -> str:
    """Write archived lines to a new folder of text files and return its path."""
    folder = new_temp_path(lines.sparkSession, "lines")
    lines.write.text(folder)
    return folder


def restore_export(spark: SparkSession, data_dir: str) -> str:
    """Rebuild a raw export from the archived lines in ``data_dir`` and return its path."""
    folder = new_temp_path(spark, "export")
    files = {"rating_lines": RATINGS_FILE, "movie_lines": MOVIES_FILE}
    writes = [
        partial(read_table(spark, data_dir, table).write.text, f"{folder}/{file}")
        for table, file in files.items()
    ]
    run_concurrently(spark, writes)
    return folder


def replay_as_stream_source(
    archive: DataFrame, file_format: str, n_batches: int = REPLAY_BATCHES
) -> Inbox:
    """Hash-partition an archived table into files that a stream reads in several micro-batches."""
    spark = archive.sparkSession
    folder = new_temp_path(spark, "inbox")
    bucketed = archive.withColumn(
        "delivery", pmod(xxhash64(*archive.columns), lit(n_batches))
    )
    bucketed.write.partitionBy("delivery").format(file_format).save(folder)
    n_files, _ = FileSystem(spark, folder).contents(folder)
    return Inbox(folder, max(1, round(n_files / n_batches)))
