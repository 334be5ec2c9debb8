"""Column expressions for rating validation, rounding and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, date_from_unix_date, floor, when

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5
SECONDS_PER_DAY = 86_400


def is_on_scale(rating: Column) -> Column:
    """Check whether the rating is one of 0.5, 1, ..., 5."""
    return rating.between(MIN_RATING, MAX_RATING) & (rating % RATING_STEP == 0)


def nearest_half_star(rating: Column, tolerance: float = 0.0) -> Column:
    """Round to the nearest 0.5. Values within ``tolerance`` steps of a midpoint round down."""
    return ceil(rating / RATING_STEP - 0.5 - tolerance) * RATING_STEP


def is_valid_rating() -> Column:
    """Check that a row has a user id, a movie id and an in-range rating; never returns null."""
    rating = col("rating")
    has_ids = col("user_id").isNotNull() & col("movie_id").isNotNull()
    return has_ids & rating.isNotNull() & rating.between(MIN_RATING, MAX_RATING)


def invalid_rating_reason() -> Column:
    """Return the reason code of the first failed validation check, or null for a valid row."""
    return (
        when(col("user_id").isNull(), "no_user")
        .when(col("movie_id").isNull(), "no_movie")
        .when(col("rating").isNull(), "no_rating")
        .when(~is_valid_rating(), "out_of_range")
    )


def utc_date(epoch_seconds: Column) -> Column:
    """Convert Unix time to a UTC date, ignoring the session time zone; null on overflow."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int"))
