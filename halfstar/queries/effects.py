"""Queries that fit the additive effects model and predict ratings with it."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.diagnostics import add_stepwise_predictions
from halfstar.models.effects import fit_effects
from halfstar.models.grid import ALL_EFFECTS, GENRES, MOVIE, USER, YEAR, Effect
from halfstar.models.joint import fit_joint_effects
from halfstar.operators.components import find_connected_components
from halfstar.operators.frames import union_with_label
from halfstar.queries import sql_parts as sql
from halfstar.sources.tables import RATING_COLUMNS, read_split, read_train


def movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each movie's effect as the mean deviation of its ratings from the global mean."""
    return _fit_unregularised_effect(read_train(spark, data_dir), MOVIE)


MOVIE_EFFECT_SQL = f"WITH {sql.fitted([0])} SELECT level AS movie_id, b AS b_i FROM b_i"


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each user's effect on the residuals of the global mean and the movie effect."""
    return _fit_unregularised_effect(read_train(spark, data_dir), USER)


USER_EFFECT_SQL = f"WITH {sql.fitted([0])} SELECT level AS user_id, b AS b_u FROM b_u"


def year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each release year's effect on the residuals of the movie and user effects."""
    return _fit_unregularised_effect(read_train(spark, data_dir), YEAR)


YEAR_EFFECT_SQL = (
    f"WITH {sql.fitted([0])} SELECT level AS release_year, b AS b_y FROM b_y"
)


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each genre combination's effect on the residuals of the movie, user and year effects."""
    return _fit_unregularised_effect(read_train(spark, data_dir), GENRES)


GENRE_EFFECT_SQL = f"WITH {sql.fitted([0])} SELECT level AS genres, b AS b_g FROM b_g"


def regularized_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all four effects with a penalty of 5, which shrinks levels with few ratings towards 0."""
    return fit_effects(read_train(spark, data_dir)).levels()


REGULARIZED_EFFECTS_SQL = f"""
WITH {sql.fitted([5])}
SELECT 'movie' AS effect, level::VARCHAR AS level, n, b FROM b_i
UNION ALL SELECT 'user', level::VARCHAR, n, b FROM b_u
UNION ALL SELECT 'year', level::VARCHAR, n, b FROM b_y
UNION ALL SELECT 'genres', level, n, b FROM b_g
"""


def joint_effects_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four effects jointly by ridge regression, which the sequential fit approximates."""
    return fit_joint_effects(read_train(spark, data_dir)).levels()


def attach_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four unregularised effects to every training and validation rating."""
    train, validation = read_split(spark, data_dir)
    ratings = union_with_label("split", {"train": train, "validation": validation})
    effect_columns = (effect.symbol for effect in ALL_EFFECTS)
    return (
        fit_effects(train, lam=0)
        .attach(ratings)
        .select("split", *RATING_COLUMNS, *effect_columns)
    )


ATTACH_EFFECTS_SQL = f"""
WITH {sql.fitted([0])}
SELECT split, user_id, movie_id, rating, ts, b_i, b_u, b_y, b_g
FROM {sql.predicted(sql.COMBINED_SPLITS)}
"""


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict validation ratings with the first one, two, three and four unregularised effects."""
    train, validation = read_split(spark, data_dir)
    return add_stepwise_predictions(fit_effects(train, lam=0), validation)


PREDICT_RATINGS_SQL = f"""
WITH {sql.fitted([0])}
SELECT user_id, movie_id, rating, ts, mu + b_i AS prediction_1, mu + b_i + b_u AS prediction_2,
       mu + b_i + b_u + b_y AS prediction_3, prediction AS prediction_4
FROM {sql.predicted("validation_ratings")}
"""


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph.

    Effects are only comparable within the same component.
    """
    return find_connected_components(read_train(spark, data_dir))


def _fit_unregularised_effect(train: DataFrame, effect: Effect) -> DataFrame:
    required_effects = ALL_EFFECTS[: ALL_EFFECTS.index(effect) + 1]
    return fit_effects(train, required_effects, lam=0).table(effect).drop("n")
