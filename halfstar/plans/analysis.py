"""End-to-end analysis jobs that turn a raw export into the leaderboard or the full report.

Both jobs save their split in the ``snapshot`` subfolder and resume from it after an interruption.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from halfstar.models.diagnostics import effect_distributions
from halfstar.models.grid import ALL_EFFECTS
from halfstar.models.tuning import select_model
from halfstar.operators.frames import union_with_label
from halfstar.operators.genres import genre_stats
from halfstar.operators.histograms import exploration_histograms
from halfstar.operators.profile import (
    count_missing,
    describe_columns,
    apply_per_split,
    year_stats,
)
from halfstar.operators.smoothing import year_trend
from halfstar.operators.split import DEFAULT_SEED
from halfstar.plans.experiments import compare_models
from halfstar.plans.intake import ensure_snapshot
from halfstar.session import run_concurrently
from halfstar.sources.snapshot import load_split
from halfstar.sources.versions import Version, VersionedFolder

SNAPSHOT_FOLDER = "snapshot"

# Report tables in display order, mapped to their key columns.
REPORT_TABLES = {
    "split_sizes": ("split", "column_name", "data_type"),
    "missing_values": ("split", "column_name"),
    "genres": ("genre",),
    "distributions": ("series", "bin"),
    "year_means": ("release_year",),
    "year_trend": ("grid_index",),
    "effect_distributions": ("series", "bin"),
    "tuning_curve": ("lam",),
    "leaderboard": ("step", "model"),
    "verdict": (),
}


def analyse_export(
    spark: SparkSession, input_folder: str, output_folder: str, seed: int = DEFAULT_SEED
) -> Version:
    """Split an export, then fit, tune and compare the six models."""
    snapshot = ensure_snapshot(
        spark, input_folder, f"{output_folder}/{SNAPSHOT_FOLDER}", seed=seed
    )
    return compare_models(spark, snapshot.path, output_folder)


def write_report(
    spark: SparkSession, input_folder: str, output_folder: str, seed: int = DEFAULT_SEED
) -> Version:
    """Split an export, then write all report tables."""
    snapshot = ensure_snapshot(
        spark, input_folder, f"{output_folder}/{SNAPSHOT_FOLDER}", seed=seed
    )
    train, validation = load_split(spark, snapshot.path)
    with VersionedFolder(spark, output_folder).draft(
        snapshot_version=snapshot.name
    ) as report:
        section_writers = (_write_data_sections, _write_model_sections)
        run_concurrently(
            spark,
            [partial(write, report, train, validation) for write in section_writers],
        )
    return report


def collect_report_metrics(report: Version) -> DataFrame:
    """Unpivot all report metrics into one table: ``section``, ``item``, ``measure``, ``value``."""
    sections = {}
    for name, key_columns in REPORT_TABLES.items():
        table_df = report.read(name)
        measures = [
            col(column).cast("double")
            for column in table_df.columns
            if column not in key_columns
        ]
        metrics_df = table_df.select(
            concat_ws(" / ", *key_columns).alias("item"), *measures
        )
        sections[name] = metrics_df.unpivot("item", None, "measure", "value")
    return union_with_label("section", sections)


def _write_data_sections(
    report: Version, train: DataFrame, validation: DataFrame
) -> None:
    report.write(
        {
            "split_sizes": apply_per_split(describe_columns, train, validation),
            "missing_values": apply_per_split(count_missing, train, validation),
            "genres": genre_stats(train),
            "distributions": exploration_histograms(train),
            "year_means": year_stats(train),
            "year_trend": year_trend(train),
        }
    )


def _write_model_sections(
    report: Version, train: DataFrame, validation: DataFrame
) -> None:
    selection = select_model(train, validation)
    report.write(
        {
            "effect_distributions": effect_distributions(
                selection.model(0.0), *ALL_EFFECTS
            ),
            "tuning_curve": selection.tuning_curve(),
            "leaderboard": selection.leaderboard(),
            "verdict": selection.verdict(),
        }
    )
