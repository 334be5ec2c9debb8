"""Top-k unrated movies per user from a global ranking, without a user-movie cross join.

Each user's rated movies are encoded as a bitmap over the ranking, stored in 64-bit words. The first
unset bits identify the top unrated movies. The first word is enough for nearly all users; the full
ranking is numbered and searched only for the rest.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from halfstar.operators.frames import pin, pin_with_metrics, union_all
from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.operators.ranking import SortOrder, top_k, top_k_per_group, with_position
from halfstar.sources.tables import USER_MOVIE_KEY

BITS_PER_WORD = 64


def top_k_unrated(
    rated_df: DataFrame,
    movies_df: DataFrame,
    order: SortOrder,
    k: int,
    users: Dimension | None = None,
) -> DataFrame:
    """Return up to ``k`` unrated movies per user as ``user_id``, ``rank`` and ``movie_id``.

    ``order`` must rank ``movies_df`` without ties. The result covers the given ``users``, including
    those with no ratings, and defaults to all users in ``rated_df``.
    """
    rated_df = rated_df.select(*USER_MOVIE_KEY)
    top_movies_df = pin(
        top_k(movies_df, order, BITS_PER_WORD).select(
            "movie_id", (col("rank") - 1).alias("position")
        )
    )
    masks_df = (
        rated_df.join(broadcast(top_movies_df), "movie_id", "left")
        .groupBy("user_id")
        .agg(_rated_bitmask())
    )
    if users is not None:
        masks_df = users.frame.join(masks_df, "user_id", "left").fillna(0, "mask")
    needs_full_search = bit_count("mask") > BITS_PER_WORD - k
    masks_df, metrics = pin_with_metrics(
        masks_df, n_crowded=count_if(needs_full_search)
    )
    positions_df = _first_unset_bits(
        masks_df.filter(~needs_full_search), k
    ).withColumnRenamed("bit", "position")
    top_unrated_df = positions_df.join(broadcast(top_movies_df), "position").select(
        "user_id", "rank", "movie_id"
    )
    if not metrics["n_crowded"]:
        return top_unrated_df
    remaining_users = Dimension.pin(
        masks_df.filter(needs_full_search).select("user_id"), "user_id"
    )
    return top_unrated_df.unionByName(
        _search_all_bitmap_words(remaining_users, rated_df, movies_df, order, k)
    )


def _search_all_bitmap_words(
    users: Dimension,
    rated_df: DataFrame,
    movies_df: DataFrame,
    order: SortOrder,
    k: int,
) -> DataFrame:
    """Search each user's nonzero bitmap words, plus enough zero words before and after them."""
    ranking = Dimension.pin(
        with_position(movies_df, order).select("movie_id", "position"), "movie_id"
    )
    rated_words_df = (
        join_dimensions(rated_df, users, ranking, how="inner")
        .groupBy("user_id", expr(f"position DIV {BITS_PER_WORD}").alias("word"))
        .agg(_rated_bitmask())
    )
    next_words = explode(
        sequence(col("word") + 1, col("word") + math.ceil(k / BITS_PER_WORD))
    )
    zero_words_df = union_all(
        [rated_words_df, users.frame.withColumn("word", lit(-1))]
    ).select("user_id", next_words.alias("word"), lit(0).alias("mask"))
    unrated_positions_df = (
        rated_words_df.unionByName(zero_words_df)
        .groupBy("user_id", "word")
        .agg(bit_or("mask").alias("mask"))
        .transform(_first_unset_bits, k)
        .select("user_id", (col("word") * BITS_PER_WORD + col("bit")).alias("position"))
    )
    top_positions_df = top_k_per_group(
        unrated_positions_df, ["user_id"], ["position"], k
    )
    top_unrated_df = join_dimensions(
        top_positions_df, ranking.keyed_by("position"), how="inner"
    )
    return top_unrated_df.select("user_id", "rank", "movie_id")


def _rated_bitmask() -> Column:
    return expr(
        f"coalesce(bit_or(shiftleft(1L, INT(position % {BITS_PER_WORD}))), 0)"
    ).alias("mask")


def _first_unset_bits(masks: DataFrame, k: int) -> DataFrame:
    """Return a row with ``bit`` and ``rank`` for each of the first ``k`` unset bits of ``mask``."""
    candidate_bits = sequence(
        lit(0), least(bit_count("mask") + k, lit(BITS_PER_WORD)) - 1
    )
    n_set_bits_below = bit_count(expr("mask & ~shiftleft(-1L, bit)"))
    return (
        masks.withColumn("bit", explode(candidate_bits))
        .withColumn("rank", col("bit") + 1 - n_set_bits_below)
        .filter((bit_get("mask", "bit") == 0) & (col("rank") <= k))
    )
