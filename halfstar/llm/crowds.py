"""Skew handling for neighbourhoods too large for one task, such as thousands of templated pages.

Each member is stored once, delta-encoded against its neighbourhood's consensus set: the shingles it
is missing and those it adds. Its text is not needed after that. The overlap of two members can be
derived from their difference counts and their shared differences, which gives three cases.

* Members close enough to the consensus link regardless of which differences they share. These
  links are counted from a histogram, without pairwise comparison.
* A difference unique to one member cannot be shared by any pair, so it is dropped. For pages that
  only fill in a template's placeholders, no differences remain.
* The remaining members are partitioned into tiles. A member is replicated to another tile only if
  that tile's bounds on set size, overlap threshold (``need``) and difference count allow a match.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    least,
    log,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.llm.arrays import mix64, lengths_to_offsets, coalesce_arrays, runs
from halfstar.llm.buckets import (
    PACKET_SCHEMA,
    RECORDS_PER_BLOCK,
    StructSerializer,
    bucket_count,
    make_bucket_spec,
    build_records,
)
from halfstar.llm.shingles import Similarity, shingle_sets
from halfstar.llm.words import iter_text_slices
from halfstar.operators.frames import (
    alias_columns,
    store,
    store_with_metrics,
    sum_by,
    union_all,
)
from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.session import get_shuffle_partitions

# Fixed per-member overhead, added to its difference count when computing a tile's load.
MEMBER_LOAD = 2**6

# Approximate number of sets sampled to build a consensus. Any consensus gives the same links.
_VOTERS = 25
_FINEST_TILING = 256
_DIFFERENCE = np.dtype([("set_id", "<i8"), ("shingle", "<i8"), ("shared", "?")])
_MEMBER = ("neighbourhood", "set_id", "copies", "n_shingles")


def encode_as_differences(oversized_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace each member's text with its ``differences`` and overlap threshold (``need``)."""

    def build_consensus(sample: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            shingle_sets(sample["text"], similarity.width).hashes, return_counts=True
        )
        consensus = pa.array(
            [shingles[2 * counts > len(sample)].tobytes()], pa.binary()
        )
        return pa.table(
            {"neighbourhood": sample["neighbourhood"][:1], "consensus": consensus}
        )

    def encode_set(
        shingles: np.ndarray, consensus_bytes: bytes | None
    ) -> tuple[int, np.ndarray]:
        consensus = np.frombuffer(consensus_bytes or b"", np.uint64)
        differences = np.setxor1d(shingles, consensus, assume_unique=True)
        n_missing = (len(differences) + len(consensus) - len(shingles)) // 2
        return similarity.needs(
            len(shingles), n_missing, len(consensus)
        ), differences.view(np.int64)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            hashes, sizes = shingle_sets(batch["text"], similarity.width)
            sets = np.split(hashes, lengths_to_offsets(sizes)[1:-1])
            encoded = map(encode_set, sets, batch["consensus"].to_pylist())
            thresholds, differences = zip(*encoded, strict=True)
            batch = batch.select(_MEMBER).append_column("need", pa.array(thresholds))
            yield batch.append_column(
                "differences", pa.array(differences, pa.list_(pa.int64()))
            )

    sample_df = oversized_df.where(pmod(xxhash64("set_id"), "n_sets") < _VOTERS)
    consensus_df = sample_df.groupBy("neighbourhood").applyInArrow(
        build_consensus, "neighbourhood BIGINT, consensus BINARY"
    )
    joined_df = join_dimensions(
        oversized_df, Dimension.store(consensus_df, "neighbourhood")
    )
    schema = f"{oversized_df.select(*_MEMBER).schema.toDDL()}, need BIGINT, differences ARRAY<BIGINT>"
    return store(joined_df.mapInArrow(encode_batches, schema))


def find_guaranteed_links(members: DataFrame) -> DataFrame:
    """Count the links that require no shared difference.

    Returns ``set_id``, its ``n_links`` and a ``root`` set that those links connect it to.
    """
    group_key = "neighbourhood"
    threshold = col("need")
    histogram_inputs = [
        members.select(group_key, "need", "copies"),
        members.select(group_key, (-threshold).alias("need")),
    ]
    running_total = F.sum("copies").over(Window.partitionBy(group_key).orderBy("need"))
    counts_df = sum_by(union_all(histogram_inputs), [group_key, "need"], "copies")
    counts_df = (
        counts_df.withColumn("n", running_total)
        .select(group_key, (-threshold).alias("need"), "n")
        .dropna()
    )
    roots_df = members.groupBy(group_key).agg(
        F.min(struct("need", "set_id"))["set_id"].alias("root")
    )
    dimensions = Dimension.store(counts_df, group_key, "need"), Dimension.store(
        roots_df, group_key
    )
    n_links = col("n") - when(threshold <= 0, col("copies")).otherwise(0)
    return join_dimensions(members, *dimensions, how="inner").select(
        "set_id", "root", n_links.alias("n_links")
    )


def filter_shared_differences(members: DataFrame) -> DataFrame:
    """Keep only the ``differences`` shared with another member, dropping members left with none."""
    spark = members.sparkSession
    [n_differences] = members.agg(F.sum(size("differences"))).first()
    buckets = make_bucket_spec(
        spark, bucket_count(spark, n_differences), StructSerializer(_DIFFERENCE)
    )

    def explode_differences(batch: pa.RecordBatch) -> np.ndarray:
        set_ids = batch["set_id"].take(batch["differences"].value_parent_indices())
        return build_records(
            _DIFFERENCE, set_id=set_ids, shingle=batch["differences"].flatten()
        )

    def is_duplicate(block: np.ndarray, keep: str | bool) -> np.ndarray:
        return pd.Index(block["shingle"].copy()).duplicated(keep)

    def hash_set_ids(block: np.ndarray) -> np.ndarray:
        return mix64(block["set_id"].view(np.uint64)).view(np.int64)

    def partition_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Route each shingle to its bucket once per block, and repeats by set id, to avoid skew."""
        for block in coalesce_arrays(
            map(explode_differences, batches), RECORDS_PER_BLOCK
        ):
            block["shared"] = is_duplicate(block, keep=False)
            keys = np.where(
                is_duplicate(block, keep="first"), hash_set_ids(block), block["shingle"]
            )
            yield buckets.scatter(keys, block)

    def partition_shared_by_set(
        bucket_contents: Iterator[list[np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        shared_records = (
            records[records["shared"] | is_duplicate(records, keep=False)]
            for [records] in bucket_contents
        )
        return (
            buckets.scatter(hash_set_ids(block), block)
            for block in coalesce_arrays(shared_records, RECORDS_PER_BLOCK)
        )

    def collect_differences(
        bucket_contents: Iterator[list[np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for [records] in bucket_contents:
            records = records[np.argsort(records["set_id"])]
            starts, sizes = runs(records["set_id"])
            offsets = lengths_to_offsets(sizes).astype(np.int32)
            differences = pa.ListArray.from_arrays(offsets, records["shingle"].copy())
            yield pa.record_batch(
                {"set_id": records["set_id"][starts], "differences": differences}
            )

    packets_df = members.select("set_id", "differences").mapInArrow(
        partition_by_shingle, PACKET_SCHEMA
    )
    packets_df = buckets.reduce(packets_df, partition_shared_by_set, PACKET_SCHEMA)
    shared_df = buckets.reduce(
        packets_df, collect_differences, "set_id BIGINT, differences ARRAY<BIGINT>"
    )
    return members.drop("differences").join(shared_df, "set_id")


def deal_into_tiles(
    members: DataFrame, similarity: Similarity, tile_load: int
) -> DataFrame:
    """Assign each member a ``tile`` and replicate it for each ``partner`` tile it may link to."""
    threshold = col("need")
    n_differences = size("differences")
    members, metrics = store_with_metrics(
        members, load=zeroifnull(F.sum(n_differences + MEMBER_LOAD))
    )
    # With few oversized neighbourhoods, smaller tiles give every partition a tile pair to compare.
    balanced_load = metrics["load"] // math.isqrt(
        2 * get_shuffle_partitions(members.sparkSession)
    )
    tile_load = min(
        tile_load, max(math.ceil(tile_load / _FINEST_TILING), balanced_load)
    )

    # Sets that are two or more size bands (``slab``) apart differ too much in size to link.
    size_band = floor(log("n_shingles") / math.log(0.1 + 100 / similarity.percent))
    members = members.withColumns({"core": threshold <= 0, "slab": size_band})
    band_keys = ("neighbourhood", "core", "slab")
    window = Window.partitionBy("neighbourhood")
    band_stats = {
        "n_tiles": ceil(F.sum(n_differences + MEMBER_LOAD) / tile_load),
        "least_need": F.min(threshold),
        "most_need": F.max(threshold),
        "most_differences": F.max(n_differences).cast("long"),
    }
    first_tile = F.sum("n_tiles").over(window.orderBy("core", "slab")) - col("n_tiles")
    bands_df = (
        members.groupBy(*band_keys)
        .agg(*alias_columns(band_stats))
        .withColumn("first", first_tile)
    )
    all_bands = collect_list(struct("slab", "first", *band_stats)).over(window)
    nearby_bands = F.filter(
        all_bands, lambda band: F.abs(band["slab"] - col("slab")) <= 1
    )

    def may_link(band: Column) -> Column:
        upper_bound = similarity.worth * least(n_differences, band["most_differences"])
        return (threshold + band["most_need"] > 0) & (
            threshold + band["least_need"] <= upper_bound
        )

    def get_tile_ids(band: Column) -> Column:
        return sequence(band["first"], band["first"] + band["n_tiles"] - 1)

    return (
        join_dimensions(
            members,
            Dimension.store(bands_df.withColumn("nearby", nearby_bands), *band_keys),
        )
        .withColumn("tile", col("first") + pmod(F.hash("set_id"), "n_tiles"))
        .withColumn("nearby", F.filter("nearby", may_link))
        .withColumn("partner", explode(flatten(transform("nearby", get_tile_ids))))
    )
