"""Command-line interface: ``halfstar <job> <input folder> <output folder> [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from halfstar.models.effects import EffectModel
from halfstar.plans import analysis, curation, experiments, intake, retraining, updates
from halfstar.queries import available_queries
from halfstar.session import build_session
from halfstar.sources.replay import Inbox
from halfstar.sources.snapshot import load_tables, resolve_tables_folder
from halfstar.sources.versions import Version, VersionedFolder
from halfstar.streaming import effects, ingest, monitors


def run_query(
    spark: SparkSession, name: str, input_folder: str, output_folder: str
) -> Version:
    """Run a predefined query on a data folder and publish the result under the query's name."""
    result = available_queries()[name](
        spark, resolve_tables_folder(spark, input_folder)
    )
    return VersionedFolder(spark, output_folder).publish({name: result})


BATCH_JOBS = (
    intake.validate_export,
    intake.build_snapshot,
    curation.clean_catalogue,
    curation.build_features,
    curation.find_segments,
    analysis.analyse_export,
    analysis.write_report,
    experiments.explore,
    experiments.compare_models,
    experiments.try_shrinkage,
    experiments.tune_finely,
    experiments.release_model,
    experiments.release_factor_model,
    experiments.release_blend,
    updates.fit_model,
    updates.score_feed,
    updates.merge_feed,
    updates.refresh_model,
    retraining.retrain_model,
    retraining.fold_in_users,
    run_query,
)
STREAM_JOBS = (
    ingest.ingest_rating_files,
    ingest.track_latest_ratings,
    effects.track_movie_effects,
    effects.track_user_effects,
    monitors.track_genre_counts,
    monitors.track_daily_error,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Movie-rating jobs on Spark."
    )
    parser.add_argument(
        "--scratch", help="a shared folder to use as spark.checkpoint.dir"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*BATCH_JOBS, *STREAM_JOBS):
        name = job.__name__.replace("_", "-")
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        add_arguments = (
            _add_stream_arguments if job in STREAM_JOBS else _add_batch_arguments
        )
        add_arguments(command, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print its output path."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    checkpoint_dir = arguments.pop("scratch")
    conf = {"spark.checkpoint.dir": checkpoint_dir} if checkpoint_dir else {}
    spark = SparkSession.getActiveSession() or build_session(
        f"halfstar {job.__name__}", None, conf
    )
    if job in STREAM_JOBS:
        job(spark, **_open_stream_inputs(spark, arguments))
        print(arguments["output_folder"])
    else:
        print(job(spark, **arguments).path)


def _add_batch_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.name == "name":
            command.add_argument("name", choices=available_queries(), metavar="name")
        elif parameter.default is parameter.empty:
            command.add_argument(parameter.name)
        else:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=parameter.annotation,
                default=parameter.default,
                help="default: %(default)s",
            )


def _add_stream_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    command.add_argument("inbox", help="the folder in which files arrive")
    command.add_argument("output_folder")
    if "model" in parameters:
        command.add_argument("model", help="the folder of a saved effect model")
    if "movies" in parameters:
        command.add_argument(
            "movies", help="a snapshot or data folder with a movie table"
        )
    command.add_argument(
        "--files-per-batch", type=int, default=Inbox("").files_per_batch
    )
    command.add_argument(
        "--interval", help='keep running, with a batch every e.g. "1 minute"'
    )


def _open_stream_inputs(spark: SparkSession, arguments: dict) -> dict:
    job_kwargs = dict(arguments)
    job_kwargs["inbox"] = Inbox(job_kwargs["inbox"], job_kwargs.pop("files_per_batch"))
    if "model" in job_kwargs:
        job_kwargs["model"] = EffectModel.load(spark, job_kwargs["model"])
    if "movies" in job_kwargs:
        [job_kwargs["movies"]] = load_tables(spark, job_kwargs["movies"], "movies")
    return job_kwargs
