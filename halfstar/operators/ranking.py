"""Top-k selection and global row numbering without a single-partition sort of the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, row_number, spark_partition_id

from halfstar.operators.frames import pin

SortOrder = Sequence[Column | str]


def top_k(frame: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Each task emits only its local top k."""
    top_rows = frame.orderBy(*order).limit(k)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    frame: DataFrame, group_keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a large group shuffles ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return frame.withColumn("rank", rank).filter(col("rank") <= k)


def with_position(
    frame: DataFrame, order: SortOrder, weight: str | None = None
) -> DataFrame:
    """Add ``position``: the count, or cumulative ``weight``, of all preceding rows.

    ``order`` must not have ties. Rows are range-partitioned and numbered within each partition,
    then offset by the totals of earlier partitions (one row per shuffle partition).
    """
    row_weight = col(weight) if weight else lit(1)
    partitioned = pin(
        frame.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum(row_weight).alias("total"))
        .withColumn(
            "_offset", F.sum("total").over(Window.orderBy("_range")) - col("total")
        )
        .drop("total")
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn(
            "position",
            col("_offset") + F.sum(row_weight).over(running_window) - row_weight,
        )
        .drop("_range", "_offset")
    )
