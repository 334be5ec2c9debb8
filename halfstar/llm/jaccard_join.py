"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated.
2. The corpus is partitioned into neighbourhoods such that no link (similar pair) crosses between
   them (``neighbourhoods``). Most documents belong to none. An oversized neighbourhood is split
   again using full sets. If it is still oversized, its members are delta-encoded against a
   consensus set and partitioned into tiles (``crowds``).
3. Each task indexes a neighbourhood or tile in an R-tree of count vectors, searches it, and
   verifies the candidate pairs (``count_tree``).
4. Tasks emit only a spanning forest and a link count per set. Connected components are computed
   from the forests.

No link is dropped or sampled, and no per-pair rows are written. Shingles are compared as 64-bit
hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    signum,
    struct,
    when,
    zeroifnull,
)

from halfstar.llm import crowds
from halfstar.llm.arrays import mix64, lengths_to_offsets, segment_sums
from halfstar.llm.columns import ROW_KEY, pack_rows, row_key_columns, unpack_rows
from halfstar.llm.components import component_roots, connected_components
from halfstar.llm.count_tree import find_similar_pairs
from halfstar.llm.neighbourhoods import PrefixFilter, find_neighbourhoods
from halfstar.llm.shingles import ShingleSets, Similarity, shingle_sets
from halfstar.llm.sieve import bloom_filter_condition
from halfstar.llm.words import iter_text_slices
from halfstar.operators.frames import (
    store,
    store_with_metrics,
    temporary_tables,
    union_all,
)
from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.session import get_shuffle_partitions, small_arrow_batches

# Tile capacity. A set's load is max(shingle count, text bytes // 8) plus a fixed overhead.
TILE_LOAD = 2**20
SET_LOAD = 2**10

_FIRST_PREFIX_EXTRA = 0.125
_DIGEST_COLUMNS = ("digest_high", "digest_low")
_SUMMARY_SCHEMA = (
    "n_shingles BIGINT, load BIGINT, digest_high BIGINT, digest_low BIGINT"
)
_MEMBER_COLUMNS = ("set_id", "copies", "n_shingles", "load", "text")


def jaccard_join(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_load: int = TILE_LOAD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    ``component_id`` is the minimum id in the row's connected component, including its own, and
    ``n_links`` is the number of other rows it links to directly. The threshold is inclusive.

    Null texts and texts without words have no links. Rows are matched on text only: a duplicate
    row links to its copy, a shared id does not link different texts, and a null id takes part in
    the join but is never used to label a component. Long texts are not truncated, empty input
    returns no rows, and other columns are not read.
    """
    decisions_df = _materialise_dedup_decisions(documents, similarity, tile_load)
    return decisions_df.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all its columns, per connected component of :func:`jaccard_join`.

    The row with the minimum id is kept; ties are broken by text hash, and null ids sort last. Among
    rows with the same id and text, an arbitrary one is kept. All rows with null or empty text are
    kept, and empty input returns no rows.
    """
    decisions_df = _materialise_dedup_decisions(documents, similarity, TILE_LOAD)
    key_decisions_df = decisions_df.groupBy(*ROW_KEY).agg(
        bool_or("stays").alias("stays"), count("*").alias("n")
    )
    duplicate_keys = key_decisions_df.filter("NOT stays OR n > 1").drop("n")
    duplicate_keys = Dimension.store(
        duplicate_keys, *ROW_KEY, n=count("*"), repeated=count_if("stays")
    )
    packed_df = pack_rows(documents, *row_key_columns())
    may_be_duplicate = bloom_filter_condition(
        duplicate_keys, duplicate_keys.observed["n"]
    )
    retained_df = join_dimensions(
        packed_df.filter(may_be_duplicate), duplicate_keys
    ).filter(coalesce("stays", lit(True)))
    retained_df = (
        retained_df.dropDuplicates(ROW_KEY)
        if duplicate_keys.observed["repeated"]
        else retained_df
    )
    return unpack_rows(union_all([packed_df.filter(~may_be_duplicate), retained_df]))


def _materialise_dedup_decisions(
    documents: DataFrame, similarity: Similarity, tile_load: int
) -> DataFrame:
    spark = documents.sparkSession
    with small_arrow_batches(spark), temporary_tables(spark) as retain:
        return retain(store(_compute_dedup_decisions(documents, similarity, tile_load)))


def _compute_dedup_decisions(
    documents: DataFrame, similarity: Similarity, tile_load: int
) -> DataFrame:
    keyed_df = documents.select("doc_id", *row_key_columns(), "text")
    summary_df, metrics = store_with_metrics(
        _summarise_shingle_sets(keyed_df, similarity.width), n=F.sum("n_shingles")
    )
    sets_df = store(_distinct_sets(summary_df))
    neighbourhoods_df = find_neighbourhoods(
        keyed_df.select(col("id_key").alias("owner"), "text"),
        metrics["n"] or 0,
        PrefixFilter(similarity, _FIRST_PREFIX_EXTRA),
    )
    members = sets_df.join(
        neighbourhoods_df.withColumnRenamed("owner", "id_key"), "id_key"
    )
    members = _drop_singleton_neighbourhoods(
        store(members.drop(*_DIGEST_COLUMNS, "least_id"))
    )
    members = Dimension.store(members, *ROW_KEY, n=count("*"))
    texts_df = keyed_df.drop("doc_id").filter(
        bloom_filter_condition(members, members.observed["n"])
    )
    texts_df = join_dimensions(texts_df, members, how="inner", skewed_like=summary_df)
    links_df = store(
        _find_links(texts_df.dropDuplicates(["set_id"]), similarity, tile_load)
    )

    decisions_df = join_dimensions(
        summary_df,
        Dimension.store(_resolve_components(sets_df, links_df), *_DIGEST_COLUMNS),
    )
    is_canonical = expr("id_key = keeper_id AND text_key = keeper_text")
    return decisions_df.withColumns(
        {
            "component_id": coalesce("component_id", "doc_id"),
            "n_links": zeroifnull("n_links"),
            "stays": coalesce(is_canonical, lit(True)),
        }
    )


def _summarise_shingle_sets(keyed_df: DataFrame, shingle_width: int) -> DataFrame:
    """Replace each text with its shingle set's size, load and 128-bit digest."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            hashes, sizes = shingle_sets(batch["text"], shingle_width)
            n_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            summary = {
                "n_shingles": sizes,
                "load": SET_LOAD + np.maximum(sizes, n_bytes // 8),
                "digest_high": segment_sums(hashes, lengths_to_offsets(sizes)).view(
                    np.int64
                ),
                "digest_low": segment_sums(
                    mix64(hashes), lengths_to_offsets(sizes)
                ).view(np.int64),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *ROW_KEY)} | summary
            )

    return keyed_df.mapInArrow(
        summarise_batches, f"{keyed_df.drop('text').schema.toDDL()}, {_SUMMARY_SCHEMA}"
    )


def _distinct_sets(summary_df: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its number of ``copies`` and minimum row key."""
    grouped = summary_df.filter("n_shingles > 0").groupBy(
        *_DIGEST_COLUMNS, "n_shingles"
    )
    return (
        grouped.agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("least_id"),
            F.min(struct(*ROW_KEY, "load")).alias("first"),
        )
        .select("*", "first.*", monotonically_increasing_id().alias("set_id"))
        .drop("first")
    )


def _drop_singleton_neighbourhoods(members: DataFrame) -> DataFrame:
    """Drop single-set neighbourhoods and add ``n_sets`` and ``total_load`` to the rest."""
    sizes_df = members.groupBy("neighbourhood").agg(
        count("*").alias("n_sets"), F.sum("load").alias("total_load")
    )
    return join_dimensions(
        members,
        Dimension.store(sizes_df.filter("n_sets > 1"), "neighbourhood"),
        how="inner",
    )


def _find_links(
    members: DataFrame, similarity: Similarity, tile_load: int
) -> DataFrame:
    """Return rows of ``set_id``, a ``root`` it is connected to, and a partial ``n_links`` count."""
    is_oversized = col("total_load") > tile_load
    metric_exprs = {
        name: F.sum(when(is_oversized, col(name))) for name in ("n_shingles", "load")
    }
    members, oversized_metrics = store_with_metrics(members, **metric_exprs)
    untiled_dfs = [members.filter(~is_oversized)]
    tiled_dfs = []
    guaranteed_link_dfs = []
    if oversized_metrics["load"]:
        oversized_df = members.filter(is_oversized).select(*_MEMBER_COLUMNS)
        texts_df = oversized_df.select(col("set_id").alias("owner"), "text")
        refined_df = find_neighbourhoods(
            texts_df,
            oversized_metrics["n_shingles"],
            PrefixFilter(similarity, extra=1.0),
        )
        members = store(
            oversized_df.join(refined_df.withColumnRenamed("owner", "set_id"), "set_id")
        )
        members, oversized_metrics = store_with_metrics(
            _drop_singleton_neighbourhoods(members), **metric_exprs
        )
        untiled_dfs.append(members.filter(~is_oversized))
    if oversized_metrics["load"]:
        encoded_df = crowds.encode_as_differences(
            members.filter(is_oversized), similarity
        )
        guaranteed_link_dfs.append(crowds.find_guaranteed_links(encoded_df))
        shared_df = crowds.filter_shared_differences(encoded_df)
        tiled_dfs.append(crowds.deal_into_tiles(shared_df, similarity, tile_load))
    single_tile_df = union_all(untiled_dfs).withColumns(
        {"tile": lit(0), "partner": lit(0)}
    )
    return union_all(
        [
            _compare_tile_pairs(union_all([single_tile_df, *tiled_dfs]), similarity),
            *guaranteed_link_dfs,
        ]
    )


def _compare_tile_pairs(tiled_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Distribute each neighbourhood's tile pairs round-robin over partitions and find their links."""

    def compare_pair(members: pa.Table) -> pa.Table:
        return _find_tile_links(members, similarity)

    n_partitions = get_shuffle_partitions(tiled_df.sparkSession)
    max_tile = greatest("tile", "partner").cast("long")
    pair_id = shiftright(max_tile * (max_tile + 1), 1) + least("tile", "partner")
    tasks_df = tiled_df.select(
        pmod(F.hash("neighbourhood") + pair_id, lit(n_partitions))
        .cast("int")
        .alias("slot"),
        "neighbourhood",
        pair_id.alias("pair"),
        signum(col("tile") - col("partner")).alias("side"),
        "set_id",
        "copies",
        *(name for name in ("text", "need", "differences") if name in tiled_df.columns),
    )
    grouped = tasks_df.repartitionById(n_partitions, "slot").groupBy(
        "slot", "neighbourhood", "pair"
    )
    return grouped.applyInArrow(
        compare_pair, "set_id BIGINT, root BIGINT, n_links BIGINT"
    )


def _find_tile_links(members: pa.Table, similarity: Similarity) -> pa.Table:
    """Join the sets on ``side`` -1 to those on side 1, or self-join those on side 0."""
    set_ids, copies, side = (
        members[name].to_numpy() for name in ("set_id", "copies", "side")
    )
    build_rows = np.flatnonzero(side > 0) if side.any() else None
    if members["text"].null_count:
        differences = members["differences"].combine_chunks()
        thresholds = members["need"].to_numpy()
        hashes = differences.flatten().to_numpy().view(np.uint64)
        sets = ShingleSets(hashes, differences.value_lengths().to_numpy())
    else:
        sets = shingle_sets(members["text"], similarity.width)
        thresholds = similarity.needs(sets.sizes)
    n_links = np.zeros(len(set_ids), np.int64)
    roots = np.arange(len(set_ids))
    for left, right in find_similar_pairs(
        sets, thresholds, np.flatnonzero(side <= 0), build_rows, similarity
    ):
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = component_roots(len(set_ids), roots[left], roots[right])[roots]
    return pa.table(
        {"set_id": set_ids, "root": set_ids[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _resolve_components(sets_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the component, link count and canonical row key of each duplicated or linked set."""
    components_df = connected_components(
        links_df.select("set_id", "root").toDF("a", "b").distinct()
    )
    link_stats_df = (
        union_all([links_df, components_df.withColumnRenamed("node", "set_id")])
        .groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"), F.min("component").alias("component"))
    )
    matched_df = sets_df.join(link_stats_df, "set_id", "left").withColumns(
        {
            "n_links": zeroifnull("n_links") + col("copies") - 1,
            "component": coalesce("component", "set_id"),
        }
    )
    matched_df = store(matched_df.filter("n_links > 0"))
    canonical_key = F.min(struct(*ROW_KEY))
    canonical_df = matched_df.groupBy("component").agg(
        F.min("least_id").alias("component_id"),
        canonical_key["id_key"].alias("keeper_id"),
        canonical_key["text_key"].alias("keeper_text"),
    )
    resolved_df = join_dimensions(
        matched_df, Dimension.store(canonical_df, "component")
    )
    return resolved_df.select(*_DIGEST_COLUMNS, "n_links", *canonical_df.columns[1:])
