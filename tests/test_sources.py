"""Tests for text file parsing, schema validation, versioned folders and upsert tables."""

import random
import re

import pytest
from pyspark.sql.functions import input_file_name

from halfstar.operators.frames import sum_by
from halfstar.sources.replay import replay_as_stream_source
from halfstar.sources.running import UpsertTable
from halfstar.sources.snapshot import load_snapshot, save_snapshot
from halfstar.sources.tables import literal_table, read_validated_table, read_table
from halfstar.sources.text import read_movie_fields, read_ratings
from halfstar.sources.versions import VersionedFolder, read_published
from tests.support import assert_same_rows, get_physical_plan

COUNTS_SCHEMA = "key STRING, n BIGINT"


def write_text_file(tmp_path, lines):
    path = tmp_path / "lines.dat"
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    # Synthetic lines, intentionally malformed.
    lines = ["1::10::4.5::99::extra", "2::x::3::1", "", "  ", "junk", '"3"::4']
    expected = [(1, 10, 4.5, 99), (2, None, 3.0, 1), (None,) * 4, (None, 4, None, None)]
    assert_same_rows(read_ratings(spark, write_text_file(tmp_path, lines)), expected)


def reference_parse_field(text, pattern, convert):
    value = convert(text) if re.fullmatch(pattern, text.strip(" ")) else None
    return None if isinstance(value, int) and not -(2**63) <= value < 2**63 else value


def test_parsing_fuzzed_lines_matches_reference_parser(spark, tmp_path):
    # Synthetic lines, randomly generated from edge-case tokens.
    rng = random.Random(2)
    tokens = ["::"] * 6 + list('0123456789 .+-:\te"٣') + ["922337203685477580"]
    lines = ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(20_000)]
    int_rule = (r"[+-]?[0-9]+", int)
    float_rule = (r"[+-]?[0-9]+(\.[0-9]+)?", float)
    rules = [int_rule, int_rule, float_rule, int_rule]
    padded_rows = [
        (line.split("::") + [""] * 4)[:4] for line in lines if line.strip(" ")
    ]
    expected = [
        [reference_parse_field(f, *r) for f, r in zip(row, rules, strict=True)]
        for row in padded_rows
    ]
    assert_same_rows(read_ratings(spark, write_text_file(tmp_path, lines)), expected)


def test_movie_lines_are_split_on_first_two_delimiters(spark, tmp_path):
    # Synthetic lines, intentionally malformed.
    cases = {
        '1::"Quoted" Ünï (1999)::Drama': ("1", '"Quoted" Ünï (1999)', "Drama"),
        "2::A::B (2001)::Comedy": ("2", "A", "B (2001)::Comedy"),
        "3::Short": ("3", "Short", ""),
        "4:::A::B": ("4", ":A", "B"),
        "": ("", "", ""),
    }
    assert_same_rows(
        read_movie_fields(spark, write_text_file(tmp_path, cases)), cases.values()
    )


def test_schema_mismatch_is_reported_per_column(spark, tmp_path):
    df = literal_table(spark, [("1", "A")], "movie_id STRING, title STRING")
    df.write.parquet(str(tmp_path / "movies.parquet"))
    with pytest.raises(
        ValueError, match="movie_id should be bigint.*genres .* missing"
    ):
        read_validated_table(spark, str(tmp_path), "movies")


def test_saving_snapshot_replaces_previous_snapshot(
    spark, tmp_path, tiny_data, odd_data
):
    for source_dir in (tiny_data, odd_data):
        save_snapshot(load_snapshot(spark, source_dir), str(tmp_path))
    loaded = load_snapshot(spark, str(tmp_path))
    original = load_snapshot(spark, odd_data)
    for actual, expected in zip(loaded, original, strict=True):
        assert_same_rows(actual, expected)


def test_unpublished_version_is_not_visible_to_readers(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.publish({"t": spark.range(1)}, note="first")
    with pytest.raises(InterruptedError), folder.draft() as version:
        version.write({"t": spark.range(2)})
        raise InterruptedError
    assert folder.current().notes == {"note": "first"}
    assert read_published(spark, str(tmp_path), "t").count() == 1

    assert folder.publish({"t": spark.range(3)}).name == "v00000003"
    assert read_published(spark, str(tmp_path), "t").count() == 3


def test_publish_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    folder = VersionedFolder(spark, str(tmp_path))
    first_version = folder.publish({"t": spark.range(1)})
    folder.publish({"t": spark.range(2)})
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert first_version.read("t").count() == 1


def test_read_before_publish_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path / "absent"), "t")


def make_counts_table(spark, folder, stays_small=False):
    def merge_counts(df):
        return sum_by(df, ["key"], "n")

    return UpsertTable(
        spark, str(folder), COUNTS_SCHEMA, ["key"], merge_counts, stays_small
    )


@pytest.mark.parametrize(("stays_small", "most_parts"), [(True, 1), (False, 4)])
def test_upsert_result_is_independent_of_compaction_strategy(
    spark, tmp_path, stays_small, most_parts
):
    table = make_counts_table(spark, tmp_path, stays_small)
    assert (table.progress(), table.read().count()) == (None, 0)
    for batch_id, keys in enumerate(
        [["a"], ["a", None], [], [None, "b"], ["a"], ["c"]]
    ):
        table.upsert(
            literal_table(spark, [(key, 1) for key in keys], COUNTS_SCHEMA), batch_id
        )
        assert len(table.parts()) <= most_parts
    assert table.progress() == 5
    assert_same_rows(table.read(), [("a", 3), (None, 2), ("b", 1), ("c", 1)])


def test_small_upserts_do_not_rewrite_or_shuffle_large_base(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    table.upsert(spark.range(50_000).selectExpr("STRING(id) AS key", "1L AS n"), 0)
    [base_part] = table.parts()
    for batch_id in range(1, 10):
        table.upsert(
            literal_table(spark, [("7", 1), (None, 1)], COUNTS_SCHEMA), batch_id
        )
    assert table.parts()[0] == base_part and len(table.parts()) <= 5
    unchanged_df, changed_df = table.read_apart()
    assert (
        "hashpartitioning" not in get_physical_plan(unchanged_df)
        and changed_df.count() < 10
    )
    assert_same_rows(table.read().groupBy("n").count(), [(1, 49_999), (10, 1), (9, 1)])


def test_read_appended_skips_unpublished_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.publish({"t": spark.range(1)})
    with pytest.raises(InterruptedError), folder.draft() as version:
        version.write({"t": spark.range(5, 9)})
        raise InterruptedError
    VersionedFolder(spark, str(tmp_path)).publish({"t": spark.range(1, 2)})
    latest_version = folder.publish({"t": spark.range(2, 3)})
    assert latest_version.published == [[1, 1], [3, 4]]
    assert_same_rows(latest_version.read_appended("t"), spark.range(3))


def test_replay_preserves_rows_and_spans_multiple_batches(spark, odd_data):
    lines_df = read_table(spark, odd_data, "rating_lines")
    source = replay_as_stream_source(lines_df, "text")
    written_df = spark.read.text(source.folder, recursiveFileLookup=True)
    assert_same_rows(written_df, lines_df)
    assert (
        written_df.select(input_file_name()).distinct().count()
        > 2 * source.files_per_batch
    )
