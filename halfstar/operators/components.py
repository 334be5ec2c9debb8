"""Connected components of the user-movie graph, computed by randomised contraction.

In each step every node takes the label of the highest-priority node among itself and its
neighbours, and nodes with the same label merge. Redrawing the priorities removes a constant fraction
of nodes per step, regardless of path length (Bögeholz, Brand and Todor, 2020). Frequently rated
movies have higher priority, so a typical graph contracts onto its hubs in two or three steps.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log,
    max_by,
    struct,
    xxhash64,
)

from halfstar.operators.frames import pin, pin_with_metrics, union_all
from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.sources.tables import USER_MOVIE_KEY

# Log base for bucketing movies into tiers by rating count. Priority within a tier is random.
_TIER_FACTOR = 4.0


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return each ``component`` (its smallest movie id) with ``n_users``, ``n_movies`` and ``n_ratings``.

    Rows with a null user or movie id form no edge and are ignored.
    """
    nodes, edges = _merge_users_into_movies(ratings.select(*USER_MOVIE_KEY).dropna())
    for step in count(1):
        edges, metrics = pin_with_metrics(_clean_edges(edges), n=F.count("*"))
        if not metrics["n"]:
            return nodes.drop("node")
        nodes, edges = _contract_graph(pin(nodes), edges, step)


def _merge_users_into_movies(rating_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge each user into one of the movies they rated, producing a movie-only graph."""
    tier = floor(log(_TIER_FACTOR, F.count("*")))
    movies = Dimension.pin(
        rating_edges.groupBy("movie_id").agg(
            F.count("*").alias("n_ratings"), tier.alias("b_tier")
        ),
        "movie_id",
    )
    tiers = movies.select("b_tier")
    label_aggs = _select_representative(col("movie_id"), col("b_tier"), "a", step=0)
    user_labels = Dimension.pin(
        join_dimensions(rating_edges, tiers).groupBy("user_id").agg(*label_aggs),
        "user_id",
    )
    members = [
        user_labels.frame.select(col("a").alias("node"), lit(1).alias("n_users")),
        movies.frame.select(
            col("movie_id").alias("node"),
            col("movie_id").alias("component"),
            lit(1).alias("n_movies"),
            "n_ratings",
        ),
    ]
    edges = join_dimensions(rating_edges, tiers, user_labels).withColumnRenamed(
        "movie_id", "b"
    )
    return _aggregate_nodes(union_all(members)), edges


def _contract_graph(
    nodes: DataFrame, edges: DataFrame, step: int
) -> tuple[DataFrame, DataFrame]:
    candidate_labels = [
        struct(
            col(dst).alias("node"),
            col(src).alias("id"),
            col(f"{src}_tier").alias("tier"),
        )
        for dst in "ab"
        for src in "ab"
    ]
    labels = Dimension.pin(
        edges.select(inline(array(*candidate_labels)))
        .groupBy("node")
        .agg(*_select_representative(col("id"), col("tier"), "label", step)),
        "node",
    )
    endpoint_labels = [
        labels.renamed(node=f"old_{end}", label=end, label_tier=f"{end}_tier")
        for end in "ab"
    ]
    edges = join_dimensions(
        edges.select(col("a").alias("old_a"), col("b").alias("old_b")), *endpoint_labels
    )
    nodes = join_dimensions(nodes, labels).withColumn("node", coalesce("label", "node"))
    return _aggregate_nodes(nodes), edges


def _select_representative(
    node: Column, tier: Column, name: str, step: int
) -> list[Column]:
    """Return aggregate expressions for a random node from the highest tier, and for that tier."""
    priority = tier + xxhash64(lit(step), node) / 2.0**65
    return [max_by(node, priority).alias(name), F.max(tier).alias(f"{name}_tier")]


def _clean_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("a") != col("b"))
        .select("a", "a_tier", "b", "b_tier")
        .distinct()
    )


def _aggregate_nodes(members: DataFrame) -> DataFrame:
    size_aggs = [
        F.sum(name).alias(name) for name in ("n_users", "n_movies", "n_ratings")
    ]
    return members.groupBy("node").agg(
        F.min("component").alias("component"), *size_aggs
    )
