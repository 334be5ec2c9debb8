"""Queries for error analysis and uncertainty estimates of the effect models."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import diagnostics
from halfstar.models.bootstrap import bootstrap_rmse_interval
from halfstar.models.effects import fit_effects
from halfstar.queries import sql_parts as sql
from halfstar.sources.tables import read_split

_VALIDATION_PREDICTIONS_SQL = sql.predicted("validation_ratings")


def rmse_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE per split for the mean baseline and the unregularised four-effect model.

    The gap between training and validation RMSE indicates overfitting.
    """
    train, validation = read_split(spark, data_dir)
    model = fit_effects(train, lam=0)
    return diagnostics.error_by_split(model, {"train": train, "validation": validation})


RMSE_BY_SPLIT_SQL = f"""
WITH {sql.fitted([0])}, scored AS {sql.predicted(sql.COMBINED_SPLITS)}
SELECT split, 'mean' AS predictor, count(*) AS n, {sql.rmse("rating - mu")} AS rmse
FROM scored GROUP BY split
UNION ALL SELECT split, 'effects', count(*), {sql.rmse()} FROM scored GROUP BY split
"""


def rmse_by_movie_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation RMSE with and without regularisation, bucketed by movie rating count."""
    return diagnostics.error_by_support(*read_split(spark, data_dir))


RMSE_BY_MOVIE_SUPPORT_SQL = f"""
WITH {sql.fitted([0, 5])},
supports AS (
    SELECT movie_id, pow(10, floor(log10(count(*) + 0.5)))::BIGINT AS support
    FROM train_ratings GROUP BY movie_id),
scores AS (
    SELECT coalesce(support, 0) AS support, lam, count(*) AS n, {sql.rmse()} AS rmse
    FROM {_VALIDATION_PREDICTIONS_SQL} LEFT JOIN supports USING (movie_id) GROUP BY 1, 2)
SELECT support, n, max(rmse) FILTER (lam = 0) AS rmse_plain,
       max(rmse) FILTER (lam = 5) AS rmse_shrunk
FROM scores GROUP BY support, n
"""


def rmse_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularised four-effect model's validation error per genre."""
    train, validation = read_split(spark, data_dir)
    return diagnostics.error_by_genre(fit_effects(train), validation)


RMSE_BY_GENRE_SQL = f"""
WITH {sql.fitted([5])}
SELECT genre, count(*) AS n, CASE WHEN count(error) = count(*) THEN avg(error) END AS mean_error,
       {sql.rmse()} AS rmse
FROM (SELECT error, {sql.UNNEST_GENRES} AS genre FROM {_VALIDATION_PREDICTIONS_SQL}) GROUP BY genre
"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and actual ratings per half-star bin, including out-of-range bins."""
    train, validation = read_split(spark, data_dir)
    return diagnostics.calibration(fit_effects(train), validation)


PREDICTION_CALIBRATION_SQL = f"""
WITH {sql.fitted([5])}
SELECT ceil(2 * prediction - 0.5 - 1e-8)::BIGINT / 2 AS stars, count(*) AS n,
       avg(prediction) AS mean_prediction, avg(rating) AS mean_rating
FROM {_VALIDATION_PREDICTIONS_SQL} GROUP BY stars
"""


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularised four-effect model's top 100 validation rows by absolute error."""
    train, validation = read_split(spark, data_dir)
    return diagnostics.get_largest_errors(fit_effects(train), validation)


LARGEST_ERRORS_SQL = f"""
WITH {sql.fitted([5])}
SELECT row_number() OVER (
           ORDER BY round(abs(error), 9) DESC, user_id, movie_id, ts, rating, title NULLS FIRST
       )::INT AS rank,
       user_id, movie_id, rating, ts, title, prediction, error
FROM {_VALIDATION_PREDICTIONS_SQL} WHERE error IS NOT NULL QUALIFY rank <= 100
"""


def effect_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each regularised effect significantly reduces the validation MSE."""
    train, validation = read_split(spark, data_dir)
    return diagnostics.gain_by_effect(fit_effects(train), validation)


EFFECT_SIGNIFICANCE_SQL = f"""
WITH {sql.fitted([5])},
steps AS (
    SELECT user_id, unnest(['movie', 'user', 'year', 'genres']) AS effect,
           unnest([b_i, b_u, b_y, b_g]) AS b,
           error + unnest([b_u + b_y + b_g, b_y + b_g, b_g, 0]) AS remaining
    FROM {_VALIDATION_PREDICTIONS_SQL} WHERE error IS NOT NULL),
users AS (
    SELECT effect, count(*) AS n, sum(pow(remaining + b, 2) - pow(remaining, 2)) AS total
    FROM steps GROUP BY effect, user_id),
gains AS (SELECT effect, sum(total) / sum(n) AS gain FROM users GROUP BY effect)
SELECT *, gain > 1.96 * se AS is_significant
FROM (SELECT effect, sum(n)::BIGINT AS n, gain, sqrt(sum(pow(total - n * gain, 2))) / sum(n) AS se
      FROM users JOIN gains USING (effect) GROUP BY effect, gain)
"""


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for validation RMSE, with and without regularisation."""
    return bootstrap_rmse_interval(*read_split(spark, data_dir))
