"""Queries for penalty tuning, effect selection, the model leaderboard and the report."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import tuning
from halfstar.plans import analysis, experiments
from halfstar.queries import sql_parts as sql
from halfstar.session import new_temp_path
from halfstar.sources.replay import restore_export
from halfstar.sources.tables import read_split, read_train

_VALIDATION_CURVE_SUBQUERY = sql.validation_scores(range(11))


def raw_files_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the raw files: load, split, fit, tune and compare six models."""
    export = restore_export(spark, data_dir)
    output_path = new_temp_path(spark, "analysis")
    return analysis.analyse_export(spark, export, output_path).read("leaderboard")


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all report tables from the raw files and return their metrics."""
    export = restore_export(spark, data_dir)
    output_path = new_temp_path(spark, "report")
    return analysis.collect_report_metrics(
        analysis.write_report(spark, export, output_path)
    )


def saved_tables_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six models on the saved split: the mean, four stepwise fits and the tuned model."""
    output_path = new_temp_path(spark, "comparison")
    return experiments.compare_models(spark, data_dir, output_path).read("leaderboard")


SAVED_TABLES_TO_LEADERBOARD_SQL = f"""
WITH {sql.fitted([0])}, plain AS {sql.predicted("validation_ratings")}
SELECT 1 AS step, 'Mean' AS model, {sql.rmse("rating - mu")} AS rmse FROM plain
UNION ALL SELECT 2, 'movies', {sql.rmse("rating - mu - b_i")} FROM plain
UNION ALL SELECT 3, 'movies users', {sql.rmse("rating - mu - b_i - b_u")} FROM plain
UNION ALL SELECT 4, 'movies users years', {sql.rmse("rating - mu - b_i - b_u - b_y")} FROM plain
UNION ALL SELECT 5, 'movies users years genres', {sql.rmse()} FROM plain
UNION ALL SELECT 6, 'movies users years genres regular', min(rmse) FROM {_VALIDATION_CURVE_SUBQUERY}
"""


def shrinkage_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three-effect model at penalty 1 and the four-effect model at penalties 0-10."""
    output_path = new_temp_path(spark, "shrinkage")
    return experiments.try_shrinkage(spark, data_dir, output_path).read("scores")


SHRINKAGE_EXPERIMENT_SQL = f"""
SELECT 3 AS n_effects, lam, rmse FROM {sql.validation_scores([1], sql.FOUR_EFFECTS[:3])}
UNION ALL SELECT 4, lam, rmse FROM {_VALIDATION_CURVE_SUBQUERY}
"""


def lambda_sweep_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the movie and user model at penalties from 0 to 10 in steps of 0.25."""
    return experiments.tune_finely(spark, data_dir, new_temp_path(spark, "sweep")).read(
        "scores"
    )


LAMBDA_SWEEP_FINE_SQL = f"""
SELECT lam, rmse FROM {sql.validation_scores([n / 4 for n in range(41)], sql.TWO_EFFECTS)}
"""


def final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the four-effect model at the best penalty and check it against the target RMSE."""
    output_path = new_temp_path(spark, "release")
    return experiments.release_model(spark, data_dir, output_path).read("verdict")


FINAL_MODEL_SQL = f"""
SELECT CASE WHEN rmse IS NOT NULL THEN lam END AS lam, mu, rmse, rmse < 0.86490 AS meets_target
FROM {_VALIDATION_CURVE_SUBQUERY} curve ORDER BY round(rmse, 12) NULLS LAST, curve.lam LIMIT 1
"""


def cross_validated_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the penalty by five-fold cross-validation, without using the validation set."""
    return tuning.cross_validate_penalty(read_train(spark, data_dir))


_OUT_OF_FOLD_ERRORS = sql.union_all(
    *(
        f"""WITH held AS (FROM train_ratings WHERE (ts % 5 + 5) % 5 = {fold}),
                 rest AS (FROM train_ratings WHERE (ts % 5 + 5) % 5 <> {fold}),
                 {sql.fitted(range(11), train="rest")}
            SELECT lam, error FROM {sql.predicted("held", unseen="0")}"""
        for fold in range(5)
    )
)
CROSS_VALIDATED_LAMBDA_SQL = f"""
SELECT lam, rmse, row_number() OVER (ORDER BY round(rmse, 12), lam) = 1 AS is_best
FROM (SELECT lam, {sql.rmse()} AS rmse FROM ({_OUT_OF_FOLD_ERRORS}) GROUP BY lam)
WHERE rmse IS NOT NULL
"""


def separate_lambda_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the movie and user model over a grid of separate movie and user penalties."""
    return tuning.sweep_separate_penalties(*read_split(spark, data_dir))


SEPARATE_LAMBDA_GRID_SQL = f"""
WITH {sql.fitted(range(11), ["b_i"])},
users AS (SELECT lam, user_id, count(*) AS n, sum(rest) AS total FROM left_1 GROUP BY ALL),
errors AS (
    SELECT lam, error, n, total, unnest(range(11))::DOUBLE AS lam_user
    FROM {sql.predicted("validation_ratings", ["b_i"])} LEFT JOIN users USING (lam, user_id))
SELECT lam AS lam_movie, lam_user, {sql.rmse("error - total / (n + lam_user)")} AS rmse
FROM errors GROUP BY lam, lam_user
"""


def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation RMSE when each effect is dropped or users are fitted before movies."""
    return tuning.ablate_effects(*read_split(spark, data_dir))


EFFECT_ABLATION_SQL = sql.scores_by_effect_order(
    {
        "movie,user,year,genres": ["b_i", "b_u", "b_y", "b_g"],
        "user,movie,year,genres": ["b_u", "b_i", "b_y", "b_g"],
        "user,year,genres": ["b_u", "b_y", "b_g"],
        "movie,year,genres": ["b_i", "b_y", "b_g"],
        "movie,user,genres": ["b_i", "b_u", "b_g"],
        "movie,user,year": ["b_i", "b_u", "b_y"],
    }
)


def time_effect_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation RMSE after adding effects for rating year and movie age when rated."""
    return tuning.evaluate_time_effects(*read_split(spark, data_dir))


TIME_EFFECT_TRIAL_SQL = sql.scores_by_effect_order(
    {
        "movie,user": ["b_i", "b_u"],
        "movie,user,rating_year": ["b_i", "b_u", "b_t"],
        "movie,user,movie_age": ["b_i", "b_u", "b_a"],
        "movie,user,rating_year,movie_age": ["b_i", "b_u", "b_t", "b_a"],
    }
)


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the movie and user model on each year, training on all earlier years."""
    return tuning.backtest_by_year(read_train(spark, data_dir))


TEMPORAL_BACKTEST_SQL = f"""
WITH dated AS (SELECT *, {sql.RATING_YEAR} AS y FROM train_ratings),
past AS (
    SELECT *, avg(rating) OVER (PARTITION BY test_year) AS mu
    FROM (SELECT DISTINCT y AS test_year FROM dated) JOIN dated ON y < test_year),
means AS (SELECT test_year, mu, count(*) AS n_train FROM past GROUP BY ALL),
movie AS (
    SELECT test_year, movie_id, sum(rating - mu) / (count(*) + 5) AS b_i FROM past GROUP BY ALL),
person AS (
    SELECT test_year, user_id, sum(rating - mu - b_i) / (count(*) + 5) AS b_u
    FROM past JOIN movie USING (test_year, movie_id) GROUP BY ALL)
SELECT test_year, n_train, count(*) AS n_test,
       count(*) FILTER (b_i IS NULL OR b_u IS NULL) AS n_cold,
       sqrt(avg(pow(rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0), 2))) AS rmse
FROM (SELECT *, y AS test_year FROM dated)
JOIN means USING (test_year)
LEFT JOIN movie USING (test_year, movie_id)
LEFT JOIN person USING (test_year, user_id)
GROUP BY test_year, n_train
"""
