"""Batch and streaming queries over the ratings feed; streams are replayed from stored tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import EffectModel, fit_baseline
from halfstar.operators.drift import compute_rating_drift
from halfstar.plans import retraining, updates
from halfstar.queries import sql_parts as sql
from halfstar.session import new_temp_path
from halfstar.sources.replay import Inbox, replay_as_stream_source
from halfstar.sources.tables import read_table, read_train
from halfstar.sources.text import well_formed_movies
from halfstar.streaming import effects, ingest, monitors

_VALID_FEED_SQL = f"(SELECT * FROM new_ratings WHERE {sql.VALID_RATING_PREDICATE})"


def score_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the regularised four-effect model and score the feed, including cold-start rows."""
    model = updates.fit_model(spark, data_dir, new_temp_path(spark, "model"))
    output_path = new_temp_path(spark, "scored")
    return updates.score_feed(spark, data_dir, output_path, model.root).read("scored")


_ENRICHED_FEED_SQL = "(FROM new_ratings LEFT JOIN movies USING (movie_id))"
SCORE_NEW_RATINGS_SQL = f"""
WITH {sql.fitted([5])}
SELECT user_id, movie_id, rating, ts, prediction, b_i IS NULL OR b_u IS NULL AS is_cold
FROM {sql.predicted(_ENRICHED_FEED_SQL, unseen="0")}
"""


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rating drift (mean shift and PSI) per genre between the training set and the feed."""
    feed, movies = (
        read_table(spark, data_dir, name) for name in ("new_ratings", "movies")
    )
    return compute_rating_drift(read_train(spark, data_dir), feed, movies)


FEED_DRIFT_SQL = f"""
WITH tagged AS (
    SELECT false AS is_new, rating, {sql.UNNEST_GENRES} AS genre FROM train_ratings
    UNION ALL SELECT true, rating, {sql.UNNEST_GENRES} FROM {_VALID_FEED_SQL} JOIN movies USING (movie_id)),
totals AS (
    SELECT genre, count(*) FILTER (NOT is_new) AS n_train, count(*) FILTER (is_new) AS n_feed,
           avg(rating) FILTER (is_new) - avg(rating) FILTER (NOT is_new) AS mean_shift
    FROM tagged GROUP BY genre),
shares AS (
    SELECT genre, (count(*) FILTER (NOT is_new) + 0.5) / (n_train + 5) AS p,
           (count(*) FILTER (is_new) + 0.5) / (n_feed + 5) AS q
    FROM (SELECT *, unnest(range(1, 11)) AS step FROM totals)
    LEFT JOIN (SELECT *, ceil(2 * rating - 0.5) AS step FROM tagged) USING (genre, step)
    WHERE n_train > 0 AND n_feed > 0 GROUP BY genre, step, n_train, n_feed)
FROM totals
LEFT JOIN (SELECT genre, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY genre) USING (genre)
"""


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored ratings, keeping the latest rating per user and movie."""
    merged = updates.merge_feed(spark, data_dir, new_temp_path(spark, "merged"))
    return updates.read_merged_ratings(spark, merged.root)


UPSERT_RATINGS_SQL = f"""
WITH stored AS (
    SELECT *, false AS from_feed FROM ratings WHERE {sql.VALID_RATING_PREDICATE}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1),
winners AS (
    FROM (FROM stored UNION ALL SELECT user_id, movie_id, rating, ts, true FROM {_VALID_FEED_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY ts DESC NULLS LAST, from_feed DESC, rating DESC) = 1)
SELECT user_id, movie_id, w.rating, w.ts,
       CASE WHEN s.rating IS NULL THEN 'inserted'
            WHEN s.rating = w.rating AND s.ts IS NOT DISTINCT FROM w.ts THEN 'unchanged'
            ELSE 'updated' END AS action
FROM winners w LEFT JOIN stored s USING (user_id, movie_id)
"""


def incremental_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a saved movie and user model from monthly batches.

    The result matches a full refit.
    """
    refreshed = updates.refresh_model(spark, data_dir, new_temp_path(spark, "refresh"))
    return updates.model_parameters(EffectModel.load(spark, refreshed.root))


INCREMENTAL_MODEL_REFRESH_SQL = f"""
WITH everything AS (
    SELECT user_id, movie_id, rating FROM train_ratings
    UNION ALL SELECT user_id, movie_id, rating FROM {_VALID_FEED_SQL}),
{sql.fitted([5], sql.TWO_EFFECTS, train="everything")}
SELECT 'movie' AS effect, level AS id, n, b FROM b_i
UNION ALL SELECT 'user', level, n, b FROM b_u
UNION ALL SELECT 'mean', NULL, count(*), avg(rating) FROM everything
"""


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model with the feed and promote it if it lowers RMSE on the last seven days."""
    return retraining.retrain_model(
        spark, data_dir, new_temp_path(spark, "served")
    ).read("scores")


_DATED_FEED_SQL = f"""(
    SELECT user_id, movie_id, rating, ts, title, genres,
           epoch_us(received_at) // 86400000000
               > max(epoch_us(received_at) // 86400000000) OVER () - 7 AS is_test
    FROM {_VALID_FEED_SQL} LEFT JOIN movies USING (movie_id))"""
_TRAINING_SOURCES = {
    "current": "train_ratings",
    "candidate": f"(FROM train_ratings UNION ALL BY NAME FROM {_DATED_FEED_SQL} WHERE NOT is_test)",
}
_MODEL_SCORES_SQL = [
    f"""
    WITH {sql.fitted(range(11), train=source)},
    best AS (
        SELECT lam, mu, {sql.rmse()} AS validation_rmse
        FROM {sql.predicted("validation_ratings", unseen="0")} GROUP BY lam, mu
        ORDER BY round(validation_rmse, 12), lam LIMIT 1)
    SELECT '{name}' AS model, (SELECT count(*) FROM {source}) AS n_fit, best.mu, lam, validation_rmse,
           count(error) AS n_test, sqrt(avg(pow(error, 2))) AS test_rmse
    FROM best
    LEFT JOIN {sql.predicted(f"(FROM {_DATED_FEED_SQL} WHERE is_test)", unseen="0")} USING (lam)
    GROUP BY best.mu, lam, validation_rmse"""
    for name, source in _TRAINING_SOURCES.items()
]
RETRAIN_AND_PROMOTE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY round(test_rmse, 12), model DESC) = 1 AS serving
FROM ({sql.union_all(*_MODEL_SCORES_SQL)})
"""


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latent factors for users found only in the feed, keeping movie factors fixed."""
    return retraining.fold_in_users(
        spark, data_dir, new_temp_path(spark, "folded")
    ).read("vectors")


def stream_ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rating files into an enriched table, quarantining malformed lines."""
    source = replay_as_stream_source(
        read_table(spark, data_dir, "rating_lines"), "text"
    )
    movies = well_formed_movies(read_table(spark, data_dir, "movie_lines"))
    return ingest.ingest_rating_files(
        spark, source, new_temp_path(spark, "stream"), movies
    )


STREAM_INGEST_RATING_FILES_SQL = f"""
WITH {sql.PARSED_RATINGS_CTE}, {sql.PARSED_MOVIES_CTE}
SELECT user_id, movie_id, rating, ts, title, genres
FROM parsed_ratings LEFT JOIN parsed_movies USING (movie_id) WHERE well_formed
"""


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest rating per user and movie, handling late, duplicate and corrected rows."""
    return ingest.track_latest_ratings(spark, *_prepare_stream_io(spark, data_dir))


STREAM_LATEST_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, ts, received_at FROM {_VALID_FEED_SQL}
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, received_at DESC, rating DESC) = 1
"""


def stream_genre_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a rating histogram per genre over the rating stream."""
    movies = read_table(spark, data_dir, "movies")
    return monitors.track_genre_counts(
        spark, *_prepare_stream_io(spark, data_dir), movies
    )


STREAM_GENRE_HISTOGRAMS_SQL = f"""
SELECT genre, ceil(2 * rating - 0.5) / 2 AS stars, count(*) AS n
FROM {_VALID_FEED_SQL} JOIN (SELECT movie_id, {sql.UNNEST_GENRES} AS genre FROM movies) USING (movie_id)
GROUP BY genre, stars
"""


def stream_daily_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a frozen model's daily RMSE on the rating stream against the target RMSE."""
    model = fit_baseline(read_train(spark, data_dir))
    daily_errors = monitors.track_daily_error(
        spark, *_prepare_stream_io(spark, data_dir), model
    )
    return daily_errors.select("rating_day", "n", "mean_error", "rmse", "meets_target")


STREAM_DAILY_RMSE_SQL = f"""
WITH {sql.fitted([5], sql.TWO_EFFECTS)}
SELECT make_timestamp(ts * 1000000)::DATE AS rating_day, count(*) AS n, avg(error) AS mean_error,
       {sql.rmse()} AS rmse, {sql.rmse()} < 0.86490 AS meets_target
FROM {sql.predicted(_VALID_FEED_SQL, sql.TWO_EFFECTS, unseen="0")} WHERE ts IS NOT NULL GROUP BY rating_day
"""


def stream_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each movie's count, mean and regularised effect over the deduplicated stream."""
    return effects.track_movie_effects(spark, *_prepare_stream_io(spark, data_dir))


STREAM_MOVIE_EFFECTS_SQL = f"""
WITH counted AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM {_VALID_FEED_SQL})
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
       sum(rating - (SELECT avg(rating) FROM counted)) / (count(*) + 5) AS b_i
FROM counted GROUP BY movie_id
"""


def stream_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update user effects as ratings arrive, while the mean and the movie effects stay frozen."""
    model = fit_baseline(read_train(spark, data_dir))
    user_effects = effects.track_user_effects(
        spark, *_prepare_stream_io(spark, data_dir), model
    )
    return user_effects.select("user_id", "n_new", "n", "b_u")


STREAM_USER_EFFECTS_SQL = f"""
WITH {sql.fitted([5], ["b_i"])},
everything AS (
    SELECT user_id, movie_id, rating, false AS is_new FROM train_ratings
    UNION ALL SELECT user_id, movie_id, rating, true FROM {_VALID_FEED_SQL})
SELECT user_id, count(*) FILTER (is_new) AS n_new, count(*) AS n, sum(error) / (count(*) + 5) AS b_u
FROM {sql.predicted("everything", ["b_i"], unseen="0")} GROUP BY user_id HAVING bool_or(is_new)
"""


def _prepare_stream_io(spark: SparkSession, data_dir: str) -> tuple[Inbox, str]:
    source = replay_as_stream_source(
        read_table(spark, data_dir, "new_ratings"), "parquet"
    )
    return source, new_temp_path(spark, "stream")
