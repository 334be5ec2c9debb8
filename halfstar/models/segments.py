"""User segmentation by genre preference."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from halfstar.models.content import genre_profiles
from halfstar.models.effects import fit_baseline
from halfstar.models.grid import USER
from halfstar.operators.clustering import k_means
from halfstar.operators.frames import store, union_all
from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.operators.ranking import top_k

N_SEGMENTS = 10
# For clustering, the most frequent tags get a dimension each; the rest use feature hashing.
MAX_DEDICATED_DIMS = 192
HASHED_DIMS = 64


class Segments(NamedTuple):
    """Segment assignments (``members``) and centroids (``centres``).

    ``members`` has ``user_id``, ``segment`` and the Euclidean ``distance`` to the centroid.
    ``centres`` has the segment's ``n_users`` and mean ``affinity``, with one row for each ``genre``
    of its members, or a single row with a null genre if they have none.
    """

    members: DataFrame
    centres: DataFrame


def segment_users(train: DataFrame, n_segments: int = N_SEGMENTS) -> Segments:
    """Cluster all users by their :func:`genre_profiles`, treating unrated tags as 0.

    Segments are numbered from 1, ordered by their smallest user id. There are fewer than
    ``n_segments`` only if there are fewer distinct profiles. Centroids and distances are exact for
    any number of tags.
    """
    baseline = fit_baseline(train)
    profiles = store(
        genre_profiles(baseline, train).select("user_id", "genre", "affinity")
    )
    points, n_dims = _points(profiles, baseline.table(USER).select("user_id"))
    assignments = store(
        k_means(points, n_dims, n_segments).withColumnRenamed("id", "user_id")
    )
    cluster_sizes = assignments.groupBy("cluster").agg(
        F.min("user_id").alias("first"), count("*").alias("n_users")
    )
    segment_ids = Dimension.pin(
        top_k(cluster_sizes, ["first"], n_segments), "cluster"
    ).renamed(rank="segment")
    member_profiles = store(
        join_dimensions(assignments, segment_ids).join(profiles, "user_id", "left")
    )

    mean_affinity = (F.sum("affinity") / col("n_users")).alias("centre")
    centroids = member_profiles.groupBy("segment", "n_users", "genre").agg(
        mean_affinity
    )
    centroids = Dimension.store(centroids, "segment", "genre")
    centroid_stats = centroids.frame.groupBy("segment").agg(
        F.sum(F.pow("centre", 2)).alias("norm"), count("genre").alias("n_genres")
    )
    centroid_stats = Dimension.pin(centroid_stats, "segment")
    # Tags that a user lacks add the rest of the centroid's squared norm, or exactly 0 if there are none.
    rated_sq_norm = zeroifnull(F.sum(F.pow("centre", 2)))
    unrated_sq_dist = when(
        count("genre") < col("n_genres"), col("norm") - rated_sq_norm
    )
    rated_sq_dist = zeroifnull(F.sum(F.pow(col("affinity") - col("centre"), 2)))
    joined_df = join_dimensions(
        member_profiles, centroids.select("centre"), centroid_stats
    )
    members = joined_df.groupBy("user_id", "segment", "norm", "n_genres")
    members = members.agg(
        sqrt(rated_sq_dist + greatest(unrated_sq_dist, lit(0))).alias("distance")
    )
    centroids_df = join_dimensions(centroids.frame, centroid_stats).filter(
        "genre IS NOT NULL OR n_genres = 0"
    )
    return Segments(
        members.select("user_id", "segment", "distance"),
        centroids_df.selectExpr("segment", "n_users", "genre", "centre AS affinity"),
    )


def _points(profiles: DataFrame, users: DataFrame) -> tuple[DataFrame, int]:
    top_genres = top_k(
        profiles.groupBy("genre").count(), [desc("count"), "genre"], MAX_DEDICATED_DIMS
    )
    ranks = Dimension.pin(top_genres.drop("count"), "genre", n=count("*"))
    n_dims = ranks.observed["n"] + (
        HASHED_DIMS if ranks.observed["n"] == MAX_DEDICATED_DIMS else 0
    )
    dim = coalesce(
        col("rank") - 1, MAX_DEDICATED_DIMS + pmod(F.hash("genre"), lit(HASHED_DIMS))
    )
    feature = struct(dim.alias("axis"), "affinity").alias("term")
    features_df = join_dimensions(profiles, ranks).select("user_id", feature)
    features = collect_list("term")
    by_user = union_all([features_df, users]).groupBy(col("user_id").alias("id"))
    return (
        store(
            by_user.agg(
                features["axis"].alias("axes"), features["affinity"].alias("values")
            )
        ),
        n_dims,
    )
