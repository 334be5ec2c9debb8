"""Queries that compute plot data: histograms and smoothed trends."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.diagnostics import effect_distributions
from halfstar.models.effects import fit_effects
from halfstar.models.grid import GENRES, MOVIE, MOVIE_AND_USER, USER, YEAR
from halfstar.operators import histograms, smoothing
from halfstar.plans.experiments import explore
from halfstar.queries import sql_parts as sql
from halfstar.session import new_temp_path
from halfstar.sources.tables import read_train


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training ratings in half-star bins."""
    return histograms.overall_rating_histogram(read_train(spark, data_dir))


RATING_HISTOGRAM_SQL = sql.union_all(
    sql.histogram("all", "SELECT rating AS x FROM train_ratings")
)


def genre_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating histograms for Drama, Comedy, Thriller and Romance."""
    return histograms.genre_histograms(read_train(spark, data_dir))


GENRE_RATING_HISTOGRAMS_SQL = sql.union_all(
    *(
        sql.histogram(
            genre,
            f"SELECT rating AS x FROM train_ratings WHERE genres LIKE '%{genre}%'",
        )
        for genre in ("Drama", "Comedy", "Thriller", "Romance")
    )
)


def activity_log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scale histograms of the rating count per user and per movie."""
    return histograms.activity_histograms(
        read_train(spark, data_dir), histograms.COUNT_SERIES
    )


_LOG_COUNTS_SQL = "SELECT log10(count(*)) AS x FROM train_ratings GROUP BY"
ACTIVITY_LOG_HISTOGRAMS_SQL = sql.union_all(
    sql.histogram("user_count", f"{_LOG_COUNTS_SQL} user_id", bins=30),
    sql.histogram("movie_count", f"{_LOG_COUNTS_SQL} movie_id", bins=30),
)


def mean_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the mean rating per user and per movie."""
    return histograms.activity_histograms(
        read_train(spark, data_dir), histograms.MEAN_SERIES
    )


_MEANS_SQL = "SELECT sum(rating) / count(*) AS x FROM train_ratings GROUP BY"
MEAN_RATING_HISTOGRAMS_SQL = sql.union_all(
    sql.histogram("user_mean", f"{_MEANS_SQL} user_id", bins=30),
    sql.histogram("movie_mean", f"{_MEANS_SQL} movie_id", bins=30),
)


def explore_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return its nine rating and activity histograms."""
    return explore(spark, data_dir, new_temp_path(spark, "exploration")).read(
        "histograms"
    )


EXPLORE_TRAINING_DATA_SQL = sql.union_all(
    RATING_HISTOGRAM_SQL,
    GENRE_RATING_HISTOGRAMS_SQL,
    ACTIVITY_LOG_HISTOGRAMS_SQL,
    MEAN_RATING_HISTOGRAMS_SQL,
)


def effect_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the unregularised movie, year and genre effects, one value per level."""
    model = fit_effects(read_train(spark, data_dir), lam=0)
    return effect_distributions(model, MOVIE, YEAR, GENRES)


EFFECT_HISTOGRAMS_SQL = f"WITH {sql.fitted([0])}\n" + sql.union_all(
    sql.histogram("b_i", "SELECT b AS x FROM b_i", bins=10),
    sql.histogram("b_y", "SELECT b AS x FROM b_y", bins=30),
    sql.histogram("b_g", "SELECT b AS x FROM b_g", bins=30),
)


def user_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the unregularised user effect, one value per rating."""
    model = fit_effects(read_train(spark, data_dir), MOVIE_AND_USER, lam=0)
    return effect_distributions(model, USER)


USER_EFFECT_HISTOGRAM_SQL = (
    f"WITH {sql.fitted([0], sql.TWO_EFFECTS)}\n"
    + sql.union_all(
        sql.histogram(
            "b_u",
            "SELECT b AS x FROM train_ratings JOIN b_u ON level = user_id",
            bins=30,
        )
    )
)


def year_trend_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the mean rating over release years, with standard errors for a confidence band."""
    return smoothing.year_trend(read_train(spark, data_dir))


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the mean rating over release years separately for each genre."""
    return smoothing.genre_trends(read_train(spark, data_dir)).drop("se")
