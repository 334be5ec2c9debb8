"""Tests for user-movie graph operators: connected components, correlations and unrated movies."""

import random
from itertools import permutations

import numpy as np
import pytest
from halfstar.operators.components import find_connected_components
from halfstar.operators.unrated import top_k_unrated
from halfstar.queries.effects import rating_graph_components
from halfstar.sources.tables import literal_table
from tests import brute_force
from tests.support import assert_same_rows

EDGE_SCHEMA = "user_id BIGINT, movie_id BIGINT"
WEIGHTED_EDGE_SCHEMA = f"{EDGE_SCHEMA}, value DOUBLE"


def reference_connected_components(edges):
    component_by_node = {}
    for user, movie in edges:
        a, b = (
            component_by_node.setdefault(node, {node})
            for node in (("user", user), ("movie", movie))
        )
        if a is not b:
            smaller, larger = sorted((a, b), key=len)
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    rows = []
    for component in {
        id(component): component for component in component_by_node.values()
    }.values():
        movies = {node_id for node_type, node_id in component if node_type == "movie"}
        n_ratings = sum(movie in movies for _, movie in edges)
        rows.append((min(movies), len(component) - len(movies), len(movies), n_ratings))
    return rows


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_training_graph_components_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges = brute_force.load(data_dir)[["user_id", "movie_id"]].to_numpy().tolist()
    assert_same_rows(
        rating_graph_components(spark, data_dir), reference_connected_components(edges)
    )


def test_components_handle_long_chain_duplicate_edges_and_overlapping_ids(spark):
    chain = [(i, i + offset) for i in range(150) for offset in (0, 1)]
    edges = [*chain, (500, 600), (500, 600), (600, 500), (-1, 2**62)]
    edges_df = literal_table(spark, [*edges, (None, 600), (600, None)], EDGE_SCHEMA)
    assert_same_rows(
        find_connected_components(edges_df), reference_connected_components(edges)
    )


def brute_force_neighbours(rows, selection):
    by_movie, neighbours = {}, {}
    for user, movie, value in rows:
        by_movie.setdefault(movie, {})[user] = value
    strength = abs if selection.either_sign else float
    for a, b in permutations(by_movie, 2):
        common_users = by_movie[a].keys() & by_movie[b].keys()
        x, y = ([by_movie[movie][user] for user in common_users] for movie in (a, b))
        if (
            len(common_users) >= selection.min_common
            and len(set(x)) > 1
            and len(set(y)) > 1
        ):
            n, r = len(common_users), np.corrcoef(x, y)[0, 1]
            if strength(r) > 1e-9:
                neighbours.setdefault(a, []).append(
                    (b, n, r, r * n / (n + selection.shrinkage))
                )
    for movie, pairs in neighbours.items():
        pairs.sort(key=lambda pair: (-round(strength(pair[3]), 9), pair[0]))
        yield from (
            (movie, rank, *pair) for rank, pair in enumerate(pairs[: selection.k], 1)
        )


def make_user_communities(spark, n_communities):
    """Build disjoint communities of six users, each giving one constant rating to twelve movies."""
    return spark.range(n_communities * 72).selectExpr(
        "id DIV 12 AS user_id",
        "id DIV 72 * 12 + id % 12 AS movie_id",
        "DOUBLE(id DIV 12 % 6) AS value",
    )


@pytest.mark.parametrize(("n_movies", "k"), [(300, 10), (300, 70), (5, 10)])
def test_top_k_unrated_handles_any_rating_history_size(spark, n_movies, k):
    movies = list(range(n_movies))
    rated_by_user = {
        1: [],
        2: movies[:54],
        3: movies[:55],
        4: movies[:128] * 2,
        5: movies[:-3],
        6: movies,
        7: [movie for movie in movies if movie % 40],
        8: [*movies[:60], *movies[128:192], 9999],
    }
    rows = [
        (user, movie)
        for user, rated in rated_by_user.items()
        for movie in rated or [None]
    ]
    expected = [
        (user, rank, movie)
        for user, rated in rated_by_user.items()
        for rank, movie in enumerate([m for m in movies if m not in rated][:k], start=1)
    ]
    catalogue_df = literal_table(spark, zip(movies), "movie_id BIGINT")
    actual = top_k_unrated(
        literal_table(spark, rows, EDGE_SCHEMA), catalogue_df, ["movie_id"], k
    )
    assert_same_rows(actual, expected)
