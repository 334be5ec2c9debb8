"""Second level of a vector index, used when one bounded sample cannot support enough partitions.

The first-level router's partitions then act as regions. Each region is subpartitioned by its own
router, fitted in one task on a bounded sample of that region. These routers stay in a DataFrame and
are cogrouped with their regions' vectors, so neither the driver nor any task holds all of them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from halfstar.llm.distances import Vectors
from halfstar.llm.partitioning import SAMPLES_PER_PART, Router, learn_partition
from halfstar.operators.frames import store

# More samples per partition would only slow down fitting for regions with few partitions.
_MAX_SAMPLES_PER_PART = 16 * SAMPLES_PER_PART


@dataclass(frozen=True)
class Regions:
    """Second-level ``routers``, keyed by ``region``. A region without one is a single partition.

    Partition IDs for region ``r`` start at ``r * fan_out``.
    """

    routers: DataFrame
    fan_out: int
    vectors_per_task: int

    def refine(
        self,
        routed_df: DataFrame,
        region_counts: np.ndarray,
        probes: int,
        part_sizes: np.ndarray | None = None,
        min_rows: int = 0,
    ) -> DataFrame:
        """Return one row per vector and ranked region, with the most likely ``parts`` in it.

        ``routed_df`` lists the regions in ``parts``, and ``region_counts`` holds the row count per
        region. The n-th region contributes ``probes // n`` partitions, plus more as needed to cover
        ``min_rows`` rows.
        """
        fan_out = self.fan_out

        def route(rows: pa.Table, routers: pa.Table) -> pa.Table:
            vectors = rows.select(["vec_id", "embedding"])
            part_offset = rows["region"][0].as_py() * fan_out if len(rows) else 0
            if not (len(rows) and len(routers)):
                parts = pa.array([[part_offset]] * len(rows), pa.list_(pa.int32()))
                return vectors.append_column("parts", parts)
            router = Router.from_bytes(routers["router"][0].as_py())
            n_probes = np.maximum(1, probes // (rows["turn"].to_numpy() + 1))
            sizes = None if part_sizes is None else part_sizes[part_offset:]
            parts = router.likeliest(rows, n_probes, sizes, min_rows, part_offset)
            return vectors.append_column("parts", parts)

        def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
            shard_counts_df = build_broadcast_lookup(
                df.sparkSession,
                "region",
                n_shards=region_counts / self.vectors_per_task,
            )
            sharded_df = df.join(shard_counts_df, "region").select(
                *df.columns, shard.alias("shard")
            )
            return sharded_df.groupBy("region", "shard")

        exploded_df = routed_df.select(
            "vec_id", "embedding", posexplode("parts").alias("turn", "region")
        )
        vector_shard = pmod(F.hash("vec_id"), "n_shards")
        all_shards = expr("sequence(0, n_shards - 1)")
        cogrouped = group_by_shard(exploded_df, vector_shard).cogroup(
            group_by_shard(self.routers, explode(all_shards))
        )
        return cogrouped.applyInArrow(route, routed_df.schema)


def partition_regions(
    routed_df: DataFrame,
    region_sizes: np.ndarray,
    n_parts: np.ndarray,
    *,
    width: int,
    k: int,
    sample_size: int,
    vectors_per_task: int,
) -> Regions:
    """Split each region into ``n_parts`` partitions, fitted on at most ``sample_size`` vectors.

    ``routed_df`` has each vector's region as the only element of ``parts``, and ``region_sizes``
    holds the row count per region. A region with too few distinct vectors gets fewer partitions.
    """

    def fit_router(rows: pa.Table) -> pa.Table:
        region = rows["region"][:1]
        sample = np.unique(
            Vectors.of(rows.sort_by("lot")[:sample_size], width).matrix, axis=0
        )
        part_count = max(
            1, min(n_parts[region[0].as_py()], len(sample) // SAMPLES_PER_PART)
        )
        router = learn_partition(sample, part_count, k)
        return pa.table({"region": region, "router": [router.to_bytes()]})

    regions_df = build_broadcast_lookup(
        routed_df.sparkSession, "region", size=region_sizes, n_parts=n_parts
    )
    sample_key = xxhash64(lit(2), "vec_id", "embedding") / 2.0**64 + 0.5
    keyed_df = routed_df.withColumns(
        {"region": col("parts")[0], "lot": sample_key}
    ).join(regions_df, "region")
    target_size = least(col("n_parts") * _MAX_SAMPLES_PER_PART, lit(sample_size))
    sampled_df = keyed_df.filter(
        (col("n_parts") > 1) & (col("lot") * col("size") <= target_size)
    )
    distinct_df = sampled_df.select("region", "vec_id", "embedding", "lot").distinct()
    grouped = distinct_df.repartition(len(region_sizes), "region").groupBy("region")
    routers_df = store(grouped.applyInArrow(fit_router, "region INT, router BINARY"))
    return Regions(routers_df, int(n_parts.max()), vectors_per_task)


def build_broadcast_lookup(
    spark: SparkSession, key: str, **columns: np.ndarray
) -> DataFrame:
    """Build a broadcast lookup by region or partition, with values rounded up to positive integers.

    Each level has at most ``sample_size // SAMPLES_PER_PART`` branches, bounding the table size.
    """
    int_columns = {
        name: np.ceil(values).clip(1).astype(np.int64)
        for name, values in columns.items()
    }
    table = pa.table(int_columns)
    keys = pa.array(np.arange(len(table), dtype=np.int32))
    return broadcast(spark.createDataFrame(table.add_column(0, key, keys)))
