"""Test the Jaccard join and its building blocks against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import crowds, neighbourhoods
from halfstar.llm.components import connected_components
from halfstar.llm.count_tree import CountRTree, count_vectors, find_similar_pairs
from halfstar.llm.jaccard_join import SET_LOAD, drop_near_duplicates, jaccard_join
from halfstar.llm.neighbourhoods import PrefixFilter, find_neighbourhoods
from halfstar.llm.shingles import Similarity, shingle_sets
from halfstar.llm.sieve import bloom_filter_condition
from halfstar.operators.lookup import Dimension
from halfstar.sources.tables import literal_table
from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def extract_shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def all_links(texts, similarity):
    sets = [extract_shingles(text, similarity.width) for text in texts]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * (len(a) + len(b) - len(a & b))
    ]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def brute_force_jaccard_components(rows, similarity):
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    edges = all_links(texts, similarity)
    components = reference_connected_components(range(len(rows)), edges)
    degrees = np.bincount(np.ravel(edges), None, len(rows))
    return [
        (
            ids[n],
            len(extract_shingles(texts[n], similarity.width)),
            min((ids[m] for m in components[n] if ids[m] is not None), default=None),
            int(degrees[n]),
        )
        for n in range(len(rows))
    ]


def make_near_duplicate_texts():
    """Build a shuffled corpus covering several kinds of overlap.

    Includes a dense cluster of near-duplicates, a chain of overlapping windows, texts that share
    a passage, exact duplicates and unrelated texts.
    """
    original = generate_text(1, 160)
    passage = generate_text(2, 110)
    long_text_words = generate_text(3, 400).split()
    texts = [edited(original, seed, seed % 7) for seed in range(140)]
    texts += [
        " ".join(long_text_words[start : start + 100]) for start in range(0, 300, 7)
    ]
    texts += [f"{generate_text(100 + n, 3 + n)} {passage}" for n in range(70)]
    texts += [generate_text(200 + n % 25, 30) for n in range(40)] + [
        original.upper(),
        "a b",
        "A\nB",
        "a b c",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [Similarity(4, 85), Similarity(1, 50), Similarity(5, 100)]
)
def test_find_similar_pairs_matches_brute_force(similarity):
    texts = make_near_duplicate_texts()
    sets = shingle_sets(pa.array(texts), similarity.width)
    overlap_thresholds = similarity.needs(sets.sizes)
    pair_batches = find_similar_pairs(
        sets, overlap_thresholds, np.arange(len(texts)), None, similarity
    )
    left, right = np.hstack(list(pair_batches))
    assert sorted(zip(left, right, strict=True)) == all_links(texts, similarity)


def test_rtree_bound_prunes_unrelated_sets_of_equal_size():
    vectors = count_vectors(
        shingle_sets(pa.array([generate_text(n, 200) for n in range(300)]), 5)
    )
    overlap_thresholds = Similarity().needs(vectors.sum(axis=1, dtype=int))
    query_ids, candidate_ids = (
        CountRTree(vectors, overlap_thresholds)
        .search(vectors, overlap_thresholds, Similarity())
        .T
    )
    assert sorted(zip(query_ids, candidate_ids, strict=True)) == [
        (n, n) for n in range(300)
    ]


def test_join_matches_brute_force(spark):
    rows = list(enumerate(make_near_duplicate_texts()))
    assert_same_rows(
        jaccard_join(documents(spark, rows)),
        brute_force_jaccard_components(rows, Similarity()),
    )


def test_tiled_clusters_and_hot_shingles_do_not_change_result(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "SKEW_PROBE_FRACTION", 1.0)
    monkeypatch.setattr(neighbourhoods, "bucket_count", lambda *_: 400)
    rows = list(enumerate(make_near_duplicate_texts()))
    similarity = Similarity(4, 85)
    joined_df = jaccard_join(
        documents(spark, rows), similarity, tile_load=20 * SET_LOAD
    )
    assert_same_rows(joined_df, brute_force_jaccard_components(rows, similarity))


@pytest.fixture
def dealt_bytes(monkeypatch):
    """Record the number of bytes that each join distributes to tile pairs."""
    sizes = []
    original_deal_into_tiles = crowds.deal_into_tiles

    def deal_into_tiles_spy(*args):
        tiled_df = original_deal_into_tiles(*args)
        assert "text" not in tiled_df.columns
        sizes.append(
            tiled_df.select("set_id", "copies", "need", "differences").toArrow().nbytes
        )
        return tiled_df

    monkeypatch.setattr(crowds, "deal_into_tiles", deal_into_tiles_spy)
    return sizes


def test_shuffle_size_scales_linearly_for_templated_pages(spark, dealt_bytes):
    template = generate_text(0, 300)
    pages = [edited(template, seed, 5) for seed in range(16_000)]
    for n_pages in (4000, 16_000):
        assert (
            jaccard_join(documents(spark, pages[:n_pages]), Similarity(4, 85)).count()
            == n_pages
        )
    assert (
        dealt_bytes[1] < 4.5 * dealt_bytes[0]
        and dealt_bytes[1] < sum(map(len, pages)) / 2
    )


def test_pages_differing_in_one_template_slot_match_without_pairwise_comparison(
    spark, dealt_bytes
):
    slot_values = (" ".join(f"w{n}x{i}" for i in range(1 + n % 30)) for n in range(150))
    rows = list(
        enumerate(f"{generate_text(0, 150)} {slot_value}" for slot_value in slot_values)
    )
    joined_df = jaccard_join(documents(spark, rows), tile_load=20 * SET_LOAD)
    assert_same_rows(
        joined_df, expected := brute_force_jaccard_components(rows, Similarity())
    )
    assert len({degree for *_, degree in expected}) > 5 and dealt_bytes == [0]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(100)]
    texts = [" ".join(words), " ".join(words[:85]), " ".join(words[16:])]
    joined_df = jaccard_join(documents(spark, texts), Similarity(1, 85))
    assert_same_rows(joined_df, [(0, 100, 0, 1), (1, 85, 0, 1), (2, 84, 2, 0)])


def test_shared_boilerplate_produces_no_candidates(spark):
    rows = [
        (n, f"{generate_text(0, 100)} {generate_text(n, 100)}") for n in range(1, 200)
    ]
    input_df = literal_table(spark, rows, "owner BIGINT, text STRING")
    assert find_neighbourhoods(
        input_df, 40_000, PrefixFilter(Similarity(), extra=1.0)
    ).isEmpty()


def test_connected_components_match_reference_with_small_blocks(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, n) for n in range(200, 260)]
        + [(999, 999)]
    )
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(100)]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        literal_table(spark, edges, "a BIGINT, b BIGINT"), 60
    )
    assert_same_rows(
        result_df, [(node, min(component)) for node, component in components.items()]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, no_broadcasts
):
    keys = Dimension.store(spark.range(0, 50_000, 25), "id")
    matched_ids = {
        row.id
        for row in spark.range(50_000)
        .filter(bloom_filter_condition(keys, 2000))
        .collect()
    }
    assert matched_ids >= set(range(0, 50_000, 25)) and len(matched_ids) < 4000


def test_edge_case_rows_are_joined_on_text_only(spark):
    rows = make_edge_case_documents()
    joined_df = jaccard_join(add_conflicting_columns(table(spark, "documents", rows)))
    assert_same_rows(joined_df, brute_force_jaccard_components(rows, Similarity()))


def test_deduplication_keeps_one_row_per_component_with_all_columns(
    spark, no_broadcasts
):
    rows = make_edge_case_documents() + [
        (14, edited(generate_text(9, 80), 0, 1), "en", "web", 0)
    ]
    input_df = add_conflicting_columns(table(spark, "documents", rows))
    deduplicated_df = drop_near_duplicates(input_df)
    expected_dropped = [(5, "oNE"), (None, generate_text(10, 70)), rows[-1][:2]]
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df,
        {row for row in collect_rows(input_df) if row[:2] not in expected_dropped},
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0
