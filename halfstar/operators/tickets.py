"""Deterministic pseudorandom sample keys that are independent of row order and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    xxhash64,
)

from halfstar.operators.frames import store_with_metrics
from halfstar.session import get_shuffle_partitions

COPIES_PER_TASK = 10_000


def with_sample_keys(
    df: DataFrame, seed: int, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Add ``ticket``, a uniform 64-bit sample key that is independent even across duplicate rows.

    The key is a hash of the row's values and its index among its duplicates. Duplicates are counted
    and then exploded rather than numbered with a window function. Large groups are exploded in
    chunks, so no task has to hold an entire group.
    """
    columns = df.columns
    # xxhash64 skips nulls, so include null indicators in the hash.
    row_hash = xxhash64(lit(seed), *map(isnull, columns), *columns)
    counts_df = df.groupBy(*columns).agg(
        count("*").alias("_copies"), row_hash.alias("_content")
    )
    counts_df, metrics = store_with_metrics(counts_df, most=F.max("_copies"))
    chunks_df = counts_df.withColumn("_first", lit(1).cast("bigint"))
    if (metrics["most"] or 0) > copies_per_task:
        chunk_starts = sequence(
            lit(copies_per_task + 1), col("_copies"), lit(copies_per_task)
        )
        extra_chunks_df = (
            counts_df.filter(col("_copies") > copies_per_task)
            .withColumn("_first", explode(chunk_starts))
            .repartition(get_shuffle_partitions(df.sparkSession), "_content", "_first")
        )
        chunks_df = chunks_df.unionByName(extra_chunks_df)

    chunk_end = least(col("_first") + (copies_per_task - 1), col("_copies"))
    numbered_df = chunks_df.withColumn("_copy", explode(sequence("_first", chunk_end)))
    return numbered_df.select(*columns, xxhash64("_content", "_copy").alias("ticket"))
