"""Tests for batch job outputs, recovery after interruption and idempotent reruns."""

from datetime import UTC, datetime
from pathlib import Path

import pandas as pd
import pytest

from halfstar import cli
from halfstar.models.effects import EffectModel
from halfstar.plans import analysis, intake, retraining, updates
from halfstar.queries import distributions, feeds, sql_parts, tuning
from halfstar.sources.files import FileSystem
from halfstar.sources.running import UpsertTable
from halfstar.sources.tables import USER_MOVIE_KEY, RATING_COLUMNS, read_table
from halfstar.sources.versions import VersionedFolder, read_published
from tests import brute_force
from tests.samples import make_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_tables


def stop(*_args, **_kwargs):
    raise InterruptedError


@pytest.fixture
def export(tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for table, filename in (
        ("rating_lines", "ratings.dat"),
        ("movie_lines", "movies.dat"),
    ):
        (export_dir / filename).write_text(
            "".join(f"{line}\n" for (line,) in make_edge_case_tables()[table]), "utf-8"
        )
    return export_dir


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_valid_and_quarantined_counts_reconcile_with_input(spark, export, output):
    result = intake.validate_export(spark, str(export), output)
    quarantine = result.read("quarantine").toPandas()
    assert len(set(quarantine.reason)) == 5
    n_valid = result.read("ratings").dropna().count()
    assert n_valid + quarantine.n_lines.sum() == len(
        make_edge_case_tables()["rating_lines"]
    )


def test_snapshot_is_not_published_if_split_drops_a_row(
    spark, export, output, monkeypatch
):
    split_ratings = intake.split_ratings
    monkeypatch.setattr(
        intake, "split_ratings", lambda *args: split_ratings(*args).where("ts != -7")
    )
    with pytest.raises(intake.ReconciliationError):
        intake.build_snapshot(spark, str(export), output)
    assert VersionedFolder(spark, output).current() is None


def test_split_input_has_no_string_columns(spark, export, output, monkeypatch):
    def check_schema_and_interrupt(ratings, *_):
        assert "string" not in dict(ratings.dtypes).values()
        stop()

    monkeypatch.setattr(intake, "split_ratings", check_schema_and_interrupt)
    with pytest.raises(InterruptedError):
        intake.build_snapshot(spark, str(export), output)


def test_analysis_resumes_from_snapshot_unless_input_files_change(
    spark, export, output, monkeypatch
):
    snapshots = VersionedFolder(spark, f"{output}/{analysis.SNAPSHOT_FOLDER}")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(analysis, "compare_models", stop)
        analysis.analyse_export(spark, str(export), output)
    snapshot = snapshots.current()
    assert {row.file for row in snapshot.read("quarantine").collect()} == {
        "ratings.dat",
        "movies.dat",
    }

    monkeypatch.setattr(intake, "build_snapshot", stop)
    result = analysis.analyse_export(spark, str(export), output)
    expected = run_sql(tuning.SAVED_TABLES_TO_LEADERBOARD_SQL, snapshot.path)
    assert_same_rows(result.read("leaderboard"), expected)
    assert (
        result.read("tuning_curve").count(),
        result.read("missing_values").count(),
    ) == (11, 12)

    (export / "ratings.dat").write_text("1::1::1::1\n")
    with pytest.raises(InterruptedError):
        analysis.analyse_export(spark, str(export), output)


def test_report_matches_reference_sql_on_snapshot(spark, export, output):
    report = analysis.write_report(spark, str(export), output)
    snapshot_path = (
        VersionedFolder(spark, f"{output}/{analysis.SNAPSHOT_FOLDER}").current().path
    )
    statements = {
        "leaderboard": tuning.SAVED_TABLES_TO_LEADERBOARD_SQL,
        "verdict": tuning.FINAL_MODEL_SQL,
        "distributions": distributions.EXPLORE_TRAINING_DATA_SQL,
        "effect_distributions": f"({distributions.EFFECT_HISTOGRAMS_SQL}) UNION ALL "
        f"({distributions.USER_EFFECT_HISTOGRAM_SQL})",
    }
    assert report.schemas.keys() == analysis.REPORT_TABLES.keys()
    for table, statement in statements.items():
        assert_same_rows(report.read(table), run_sql(statement, snapshot_path))


def test_leaderboard_is_reproducible_from_raw_files(spark, tiny_data):
    leaderboard = (
        tuning.raw_files_to_leaderboard(spark, tiny_data).orderBy("step").toPandas()
    )
    report = tuning.analysis_report(spark, tiny_data).orderBy("item").toPandas()
    assert set(report.section) == analysis.REPORT_TABLES.keys()
    reported_rmse = report[report.section == "leaderboard"].value
    assert reported_rmse.tolist() == pytest.approx(leaderboard.rmse.tolist())
    assert leaderboard.rmse[5] <= leaderboard.rmse[4] < leaderboard.rmse[0]


@pytest.mark.parametrize("job", [retraining.retrain_model])
def test_interruption_before_manifest_write_keeps_previous_model_serving(
    spark, odd_data, output, monkeypatch, job
):
    updates.fit_model(spark, odd_data, output, lam=77.0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "create_text", stop)
        job(spark, odd_data, output)
    assert EffectModel.load(spark, output).lam == 77


@pytest.mark.parametrize(
    ("last_rating", "winner"), [(1.0, "candidate"), (5.0, "current")]
)
def test_retraining_serves_best_model_on_last_week_holdout(
    spark, tmp_path, output, last_rating, winner
):
    rows = [(1, 1, 4.0, 0, "A (1990)", "Drama")]
    feed = [
        (2, 1, 1.0, 0, datetime(2025, 1, 13, 23, 59, 59, tzinfo=UTC)),
        (3, 1, last_rating, 0, datetime(2025, 1, 14, tzinfo=UTC)),
        (3, 9, last_rating, 0, datetime(2025, 1, 20, 23, tzinfo=UTC)),
        (None, 1, 3.0, 0, datetime(2025, 3, 1, tzinfo=UTC)),
    ]
    tables = {
        "train_ratings": rows,
        "validation_ratings": rows,
        "new_ratings": feed,
        "movies": [],
    }
    version = retraining.retrain_model(
        spark, write_tables(spark, tmp_path / "data", **tables), output
    )
    [serving_row] = version.read("scores").where("serving").collect()
    assert (serving_row.model, serving_row.n_test) == (winner, 2)
    means = {
        name: EffectModel.read_from(version, name).mu
        for name in ("current", "candidate")
    }
    assert means == {"current": 4.0, "candidate": 2.5}
    assert EffectModel.load(spark, output).mu == means[winner]


def test_replayed_feed_does_not_duplicate_quarantined_rows(spark, odd_data, output):
    quarantine_counts = []
    for _ in range(2):
        updates.merge_feed(spark, odd_data, output)
        quarantine_counts.append(updates.read_quarantine(spark, output).count())
    assert quarantine_counts[0] == quarantine_counts[1] > 0


def test_merge_is_atomic_and_idempotent(spark, odd_data, output, monkeypatch):
    create_text = FileSystem.create_text

    def interrupt_feed_commit(fs, path, text):
        return stop() if "v00000002" in path else create_text(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "create_text", interrupt_feed_commit)
        updates.merge_feed(spark, odd_data, output)
    expected = run_sql(feeds.UPSERT_RATINGS_SQL, odd_data)
    n_existing = sum(action != "inserted" for action in expected["action"].to_pylist())
    assert updates.read_merged_ratings(spark, output).count() == n_existing

    updates.merge_feed(spark, odd_data, output)
    assert_same_rows(updates.read_merged_ratings(spark, output), expected)
    quarantine_df = updates.read_quarantine(spark, output)
    union_sql = "FROM ratings UNION ALL BY NAME FROM new_ratings"
    invalid_rows = run_sql(
        f"FROM ({union_sql}) WHERE ({sql_parts.VALID_RATING_PREDICATE}) IS NOT TRUE",
        odd_data,
    )
    assert_same_rows(
        quarantine_df.select(*RATING_COLUMNS), invalid_rows.select(RATING_COLUMNS)
    )
    reasons = {row.reason for row in quarantine_df.collect()}
    assert reasons == {"no_user", "no_movie", "no_rating", "out_of_range"}

    for _ in range(3):
        updates.merge_feed(spark, odd_data, output)
    unchanged_df = updates.read_merged_ratings(spark, output).where(
        "action = 'unchanged'"
    )
    assert_same_rows(unchanged_df.select(*RATING_COLUMNS), expected.drop("action"))


def test_small_feed_does_not_rewrite_base_files(spark, small_data, output, tmp_path):
    base_rows = (
        read_table(spark, small_data, "ratings").dropna().where("rating = 3").collect()
    )
    user, movie = base_rows[0][:2]
    arrival_time = datetime(2025, 1, 1, tzinfo=UTC)
    feed = [
        (user, movie, 1.0, 2**40, arrival_time),
        (-1, movie, 2.0, None, arrival_time),
    ]
    data_dir = write_tables(spark, tmp_path / "data", ratings=base_rows, new_ratings=[])
    updates.merge_feed(spark, data_dir, output)
    base_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(output).rglob("part-*")
    }

    version = updates.merge_feed(
        spark, write_tables(spark, tmp_path / "data", new_ratings=feed), output
    )
    assert base_mtimes == {file: file.stat().st_mtime_ns for file in base_mtimes}
    assert sum(version.read(table).count() for table in version.schemas) == len(feed)
    expected = run_sql(feeds.UPSERT_RATINGS_SQL, data_dir)
    assert_same_rows(updates.read_merged_ratings(spark, output), expected)


def assert_refresh_matches_refit(spark, data_dir, output):
    updates.refresh_model(spark, data_dir, output)
    actual = updates.model_parameters(EffectModel.load(spark, output))
    feed = brute_force.load(data_dir, "new_ratings").dropna(subset=list(USER_MOVIE_KEY))
    ratings = pd.concat(
        [brute_force.load(data_dir), feed[feed.rating.between(0.5, 5)]],
        ignore_index=True,
    )
    expected = [("mean", None, len(ratings), ratings.rating.mean())]
    residuals = ratings.rating - ratings.rating.mean()
    for name in ("movie", "user"):
        groups = residuals.groupby(ratings[f"{name}_id"])
        effects = groups.sum() / (groups.count() + 5)
        expected += [
            (name, int(key), int(n), effects[key]) for key, n in groups.count().items()
        ]
        residuals = residuals - ratings[f"{name}_id"].map(effects)
    assert_same_rows(actual, expected)


def test_refresh_handles_overlapping_batches(spark, output, tmp_path):
    tables = make_edge_case_tables()
    feed = tables.pop("new_ratings")
    tied_row = (1, 3, 5.0, 0, max(row[-1] for row in feed))
    for batch in (
        feed[::2],
        feed,
        feed,
        [*feed, tied_row],
        [tied_row, *feed, tied_row],
    ):
        data_dir = write_tables(spark, tmp_path / "data", **tables, new_ratings=batch)
        assert_refresh_matches_refit(spark, data_dir, output)
    n_rows = EffectModel.load(spark, output).n_train
    updates.refresh_model(
        spark, write_tables(spark, tmp_path / "data", new_ratings=feed[1::2]), output
    )
    assert EffectModel.load(spark, output).n_train == n_rows


def test_refresh_resumes_and_applies_each_row_exactly_once(
    spark, odd_data, output, tmp_path, monkeypatch
):
    upsert = UpsertTable.upsert

    def interrupt_second_month(table, changes, progress):
        return stop() if len(progress) == 2 else upsert(table, changes, progress)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", interrupt_second_month)
        updates.refresh_model(spark, odd_data, output)
    assert_refresh_matches_refit(spark, odd_data, output)

    extended_tables = make_edge_case_tables()
    extended_tables["new_ratings"].append(
        (1, 3, 5.0, 0, datetime(2025, 2, 20, tzinfo=UTC))
    )
    assert_refresh_matches_refit(
        spark, write_tables(spark, tmp_path / "grown", **extended_tables), output
    )


def test_cli_runs_jobs_and_queries(spark, tiny_data, output, capsys):
    cli.main(["fit-model", tiny_data, output, "--lam", "2.5"])
    assert capsys.readouterr().out.strip() == f"{output}/v00000001"
    assert EffectModel.load(spark, output).lam == 2.5

    cli.main(["run-query", "rating_summary", tiny_data, f"{output}/summary"])
    assert read_published(spark, f"{output}/summary", "rating_summary").count() == 1
