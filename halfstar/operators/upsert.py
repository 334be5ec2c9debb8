"""Deduplication and upserts that keep the latest rating per user and movie.

Rows are selected by aggregation rather than a window function, so heavily duplicated keys are
reduced before the shuffle. Nulls sort first in a struct, so a null timestamp counts as the oldest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from halfstar.operators.frames import union_all
from halfstar.sources.tables import USER_MOVIE_KEY, RATING_COLUMNS


def latest_per_pair(
    ratings: DataFrame, precedence: Sequence[str] = ("ts", "rating")
) -> DataFrame:
    """Deduplicate by user and movie, keeping the row that sorts highest by ``precedence``.

    Only the key and ``precedence`` columns are returned.
    """
    latest_df = ratings.groupBy(*USER_MOVIE_KEY).agg(
        F.max(struct(*precedence)).alias("winner")
    )
    return latest_df.select(
        *USER_MOVIE_KEY, *(f"winner.{c}" for c in ratings.columns if c in precedence)
    )


def merge_ratings(stored_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the merged ``rating``, ``ts`` and upsert ``action`` for each user-movie pair.

    The latest row is kept. Ties prefer the feed over the stored row, then the higher rating.
    The action is 'inserted', 'updated' or 'unchanged'.
    """
    combined_df = union_all(
        df.select(*RATING_COLUMNS, lit(from_feed).alias("from_feed"))
        for df, from_feed in ((stored_df, False), (feed_df, True))
    )
    candidate = struct("ts", "from_feed", "rating")
    new, old = col("new"), col("old")
    action = (
        when(old.isNull(), "inserted")
        .when(
            new.ts.eqNullSafe(old.ts) & new.rating.eqNullSafe(old.rating), "unchanged"
        )
        .otherwise("updated")
    )
    return (
        combined_df.groupBy(*USER_MOVIE_KEY)
        .agg(
            F.max(candidate).alias("new"),
            F.max(when(~col("from_feed"), candidate)).alias("old"),
        )
        .select(*USER_MOVIE_KEY, "new.rating", "new.ts", action.alias("action"))
    )
