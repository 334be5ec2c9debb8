"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from halfstar import cli
from halfstar.models.effects import fit_baseline
from halfstar.plans.updates import read_quarantine
from halfstar.queries import feeds
from halfstar.sources.replay import Inbox
from halfstar.sources.running import UpsertTable
from halfstar.sources.tables import FEED_SCHEMA, literal_table, read_table, read_train
from halfstar.sources.text import well_formed_movies
from halfstar.sources.versions import VersionedFolder
from halfstar.streaming import effects, ingest, monitors
from tests.samples import make_edge_case_tables
from tests.support import assert_same_rows, run_sql, session_settings

STREAM_CASES = {
    "latest ratings": (
        ingest.track_latest_ratings,
        None,
        feeds.STREAM_LATEST_RATINGS_SQL,
    ),
    "movie effects": (
        effects.track_movie_effects,
        None,
        feeds.STREAM_MOVIE_EFFECTS_SQL,
    ),
    "user effects": (
        effects.track_user_effects,
        "model",
        feeds.STREAM_USER_EFFECTS_SQL,
    ),
    "daily error": (monitors.track_daily_error, "model", feeds.STREAM_DAILY_RMSE_SQL),
    "genre counts": (
        monitors.track_genre_counts,
        "movies",
        feeds.STREAM_GENRE_HISTOGRAMS_SQL,
    ),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return Inbox(str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def static_inputs(spark, odd_data):
    return {
        "model": fit_baseline(read_train(spark, odd_data)),
        "movies": read_table(spark, odd_data, "movies"),
    }


def write_feed_file(spark, source, filename, rows):
    pq.write_table(
        literal_table(spark, rows, FEED_SCHEMA).toArrow(), f"{source.folder}/{filename}"
    )


def at(day):
    return datetime(2025, 1, day, tzinfo=UTC)


@pytest.mark.parametrize("name", STREAM_CASES)
def test_failure_between_write_and_commit_does_not_double_count(
    spark, odd_data, static_inputs, inbox, output, monkeypatch, name
):
    run_stream, static_input_key, reference_sql = STREAM_CASES[name]
    stream_args = (
        spark,
        inbox,
        output,
        *([static_inputs[static_input_key]] if static_input_key else []),
    )
    feed_rows = make_edge_case_tables()["new_ratings"]
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError

    write_feed_file(spark, inbox, "first", feed_rows[100:])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        run_stream(*stream_args)
    write_feed_file(spark, inbox, "second", feed_rows[:100])
    expected = run_sql(reference_sql, odd_data)
    assert_same_rows(run_stream(*stream_args).select(*expected.column_names), expected)


def test_latest_ratings_applies_corrections_and_ignores_stale_rows(
    spark, inbox, output
):
    write_feed_file(
        spark, inbox, "first", [(1, 1, 5.0, 100, at(1)), (1, 2, 2.0, 100, at(1))]
    )
    write_feed_file(
        spark, inbox, "second", [(1, 1, 3.0, 100, at(2)), (1, 2, 4.0, None, at(2))]
    )
    expected = [(1, 1, 3.0, 100, at(2)), (1, 2, 2.0, 100, at(1))]
    assert_same_rows(ingest.track_latest_ratings(spark, inbox, output), expected)


def test_movie_effects_are_readable_between_runs(spark, inbox, output):
    write_feed_file(
        spark, inbox, "first", [(1, 1, 5.0, None, at(1)), (1, 1, 5.0, None, at(1))]
    )
    assert_same_rows(
        effects.track_movie_effects(spark, inbox, output), [(1, 1, 5.0, 0.0)]
    )
    write_feed_file(
        spark, inbox, "second", [(1, 1, 5.0, None, at(30)), (1, 2, 2.0, 7, at(30))]
    )
    effects.track_movie_effects(spark, inbox, output)
    expected = [(1, 1, 5.0, 0.25), (2, 1, 2.0, -0.25)]
    assert_same_rows(effects.read_movie_effects(spark, output), expected)


def test_rejects_table_ahead_of_checkpoint(spark, inbox, output):
    table = ingest.latest_ratings_table(spark, output)
    table.upsert(
        literal_table(spark, [], FEED_SCHEMA), progress={"batch": 7, "basis": ""}
    )
    write_feed_file(spark, inbox, "first", [(1, 1, 5.0, 100, at(1))])
    with pytest.raises(StreamingQueryException, match="ahead of its checkpoint"):
        ingest.track_latest_ratings(spark, inbox, output)


def test_rejects_resuming_with_different_model(
    spark, odd_data, static_inputs, inbox, output
):
    write_feed_file(spark, inbox, "first", [(1, 1, 5.0, 100, at(1))])
    monitors.track_daily_error(spark, inbox, output, static_inputs["model"])
    refitted_model = fit_baseline(read_train(spark, odd_data), lam=1)
    with pytest.raises(ValueError, match="rests on effects movie,user at penalty 5"):
        monitors.track_daily_error(spark, inbox, output, refitted_model)


def test_hot_key_arriving_after_startup_is_spread_across_tasks(
    spark, static_inputs, inbox, output, tmp_path, no_broadcasts, monkeypatch
):
    assert (
        ingest.ingest_rating_files(
            spark, inbox, output, static_inputs["movies"]
        ).count()
        == 0
    )
    original_run_batches = ingest.run_batches

    def write_skewed_file_then_run(*args):
        (tmp_path / "inbox" / "flood").write_text(
            "".join(f"{n}::3::4::5\n" for n in range(20_000))
        )
        original_run_batches(*args)

    monkeypatch.setattr(ingest, "run_batches", write_skewed_file_then_run)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ratings_df = ingest.ingest_rating_files(
            spark, inbox, output, static_inputs["movies"]
        )
    rows_per_task = [
        row["count"]
        for row in ratings_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 12_000


def test_ingestion_resumes_after_failure_without_losing_or_duplicating_lines(
    spark, odd_data, inbox, output, tmp_path, monkeypatch
):
    movies_df = well_formed_movies(read_table(spark, odd_data, "movie_lines"))
    lines = [f"{line}\n" for (line,) in make_edge_case_tables()["rating_lines"]]
    original_publish = VersionedFolder.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise InterruptedError

    (tmp_path / "inbox" / "first").write_text("".join(lines[::2]), "utf-8")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedFolder, "publish", publish_then_fail)
        ingest.ingest_rating_files(spark, inbox, output, movies_df)
    (tmp_path / "inbox" / "second [2]").write_text("".join(lines[1::2]), "utf-8")
    ratings_df = ingest.ingest_rating_files(spark, inbox, output, movies_df)
    assert_same_rows(
        ratings_df, run_sql(feeds.STREAM_INGEST_RATING_FILES_SQL, odd_data)
    )
    reason_counts_df = read_quarantine(spark, output).groupBy("reason").count()
    assert_same_rows(reason_counts_df, [("field_count", 5), ("bad_number", 9)])


def test_cli_runs_streaming_job(spark, odd_data, inbox, output):
    write_feed_file(spark, inbox, "all", make_edge_case_tables()["new_ratings"])
    cli.main(["track-genre-counts", inbox.folder, output, odd_data])
    expected = run_sql(feeds.STREAM_GENRE_HISTOGRAMS_SQL, odd_data)
    assert_same_rows(monitors.genre_counts_table(spark, output).read(), expected)
