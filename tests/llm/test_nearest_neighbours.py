"""Tests comparing the learned nearest-neighbour index with brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from halfstar.llm import queries
from halfstar.llm.distances import Vectors, nearest
from halfstar.llm.nearest_neighbours import IndexSettings, build_index, search
from halfstar.llm.partitioning import (
    MAX_IMBALANCE,
    SAMPLES_PER_PART,
    Router,
    partition_graph,
    learn_partition,
)
from tests.llm.corpus import read_stored_rows, table, add_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def make_clustered_vectors(n, seed=0):
    rng = np.random.default_rng(seed)
    centres = 4 * rng.standard_normal((40, 12))
    return (centres[rng.integers(40, size=n)] + rng.standard_normal((n, 12))).astype(
        np.float32
    )


def embeddings(spark, matrix):
    return table(
        spark, "embeddings", [(n, row.tolist()) for n, row in enumerate(matrix)]
    )


def brute_force_knn(matrix, query_stride, k=10):
    results = []
    for query_id in range(0, len(matrix), query_stride):
        distances = np.sqrt(
            ((matrix.astype(float) - matrix[query_id]) ** 2).sum(axis=1)
        )
        neighbour_ids = [
            n for n in np.argsort(distances, kind="stable").tolist() if n != query_id
        ][:k]
        results += [
            (query_id, rank, n, float(distances[n]))
            for rank, n in enumerate(neighbour_ids, 1)
        ]
    return results


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.mark.parametrize("tables", ["small_data", "large_data"])
def test_query_has_high_recall_and_exact_scores_on_supplied_data(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = sorted(
        read_stored_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in rows])
    result_df = queries.nearest_neighbours(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = collect_rows(result_df)
    expected = brute_force_knn(matrix, queries.QUERY_ID_STRIDE)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            math.dist(matrix[query_id], matrix[neighbour_id]), rel=1e-12
        )


def test_clustered_vectors_need_few_probes(spark):
    matrix = make_clustered_vectors(6000)
    vectors_df = embeddings(spark, matrix)
    index = build_index(vectors_df, IndexSettings(sample_size=2000))
    assert index.part_sizes.sum() == len(matrix)
    assert index.probes <= len(index.part_sizes) / 4
    actual = collect_rows(search(index, vectors_df.filter("vec_id % 50 = 0")))
    assert recall(actual, brute_force_knn(matrix, 50)) >= 0.93


def test_exhaustive_search_is_exact_with_small_shards_and_skew(spark):
    matrix = make_clustered_vectors(900)
    matrix[::3] = matrix[0]
    vectors_df = embeddings(spark, matrix)
    index = build_index(
        vectors_df, IndexSettings(target_recall=2.0, shard_values=12 * 70)
    )
    assert_same_rows(
        search(index, vectors_df.filter("vec_id % 5 = 0")), brute_force_knn(matrix, 5)
    )


def test_two_level_index_exceeds_single_sample_partition_limit(spark):
    matrix = make_clustered_vectors(20_000)
    vectors_df = embeddings(spark, matrix)
    index = build_index(vectors_df, IndexSettings(sample_size=8 * SAMPLES_PER_PART))
    assert (
        index.part_sizes.sum()
        == index.vectors.select("vec_id").distinct().count()
        == 20_000
    )
    assert (
        np.count_nonzero(index.part_sizes) >= 32 and index.regions.routers.count() == 8
    )
    assert index.probes <= 8
    actual = collect_rows(search(index, vectors_df.filter("vec_id % 50 = 0")))
    expected = brute_force_knn(matrix, 50)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.93


def test_exhaustive_two_level_search_is_exact_with_skew(spark):
    matrix = make_clustered_vectors(1500)
    matrix[::3] = matrix[0]
    vectors_df = embeddings(spark, matrix)
    settings = IndexSettings(target_recall=2.0, sample_size=160, shard_values=12 * 200)
    index = build_index(vectors_df, settings)
    assert np.count_nonzero(index.part_sizes) > 160 // SAMPLES_PER_PART
    assert_same_rows(
        search(index, vectors_df.filter("vec_id % 5 = 0")), brute_force_knn(matrix, 5)
    )


@pytest.mark.parametrize(
    "n_ids", [1, 200], ids=["one repeated row", "one repeated vector"]
)
def test_region_of_duplicate_vectors_is_not_split(spark, n_ids):
    vectors_df = table(
        spark, "embeddings", [(n % n_ids, [1.0, 2.0]) for n in range(200)]
    )
    index = build_index(vectors_df)
    assert index.regions is not None and index.part_sizes.max() == 200
    expected = brute_force_knn(np.ones((n_ids, 2)), 100)
    assert_same_rows(search(index, vectors_df.filter("vec_id % 100 = 0")), expected)


def test_router_serialization_round_trip_preserves_ranking():
    matrix = make_clustered_vectors(300).astype(float)
    router = learn_partition(matrix, 5, 10)
    assert (
        Router.from_bytes(router.to_bytes()).ranking(matrix) == router.ranking(matrix)
    ).all()


def test_graph_partitions_are_balanced_with_low_edge_cut():
    matrix = make_clustered_vectors(2000).astype(float)
    vectors = Vectors(np.arange(len(matrix)), matrix)
    neighbours = nearest(vectors, vectors, 10)[1].reshape(-1, 10)
    partition_ids = partition_graph(matrix, neighbours, 7)
    assert np.bincount(partition_ids).max() <= MAX_IMBALANCE * len(matrix) / 7
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.1


def test_distances_are_exact_far_from_origin():
    matrix = 1e9 + np.random.default_rng(0).integers(0, 6, (200, 4)).astype(float)
    vectors = Vectors(np.arange(len(matrix)), matrix)
    assert nearest(vectors, vectors, 10)[1].tolist() == [
        row[2] for row in brute_force_knn(matrix, 1)
    ]


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    rows += [(1, [3.0]), (2, [3.0, 4.0]), (2, [3.0, 4.0]), (3, [-1.0, 0.0])]
    vectors_df = add_conflicting_columns(table(spark, "embeddings", rows))
    expected = [
        (1, 1, 2, 4.0),
        (1, 2, 2, 4.0),
        (1, 3, 3, 4.0),
        (2, 1, 1, 4.0),
        (2, 2, 3, 32**0.5),
    ]
    assert_same_rows(
        search(build_index(vectors_df), vectors_df.filter(col("vec_id") != 3)), expected
    )


def test_oversized_vector_keeps_exact_distances_without_increasing_index_dimension(
    spark,
):
    rows = [(1, [3.0, 4.0]), (2, [3.0, 9.0]), (3, [3.0, 4.0, *[2.0**-7] * 2**16])]
    vectors_df = table(spark, "embeddings", rows)
    index = build_index(vectors_df)
    assert len(index.router.centre) < 10
    expected = [(1, 1, 3, 2.0), (1, 2, 2, 5.0), (2, 1, 1, 5.0), (2, 2, 3, 29**0.5)]
    assert_same_rows(search(index, vectors_df), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = table(spark, "embeddings", rows)
    assert search(build_index(vectors_df), vectors_df).count() == 0
