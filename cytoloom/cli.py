"""Command-line interface for running study steps on CSV files and jobs on a data directory."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cytoloom.jobs import discover_jobs, get_job_summary
from cytoloom.model import Model
from cytoloom.operators.kmeans import DEFAULT_ITERATIONS, DEFAULT_K, init_random_centres
from cytoloom.operators.plot_data import DEFAULT_SCALE
from cytoloom.operators.trimming import DEFAULT_KEEP_FRACTION
from cytoloom.plans import plots, study
from cytoloom.session import build_session
from cytoloom.sources.reports import load_model
from cytoloom.streaming.runner import TriggerConfig

_PLOT_TABLE_BUILDERS = {
    "points": plots.thin_file_3d,
    "points2d": plots.thin_file_2d,
    "centroids": plots.weigh_cluster_file,
}

# Argument definitions shared by the file-based commands.
_ARGUMENTS = {
    "experiments": {"help": "the experiments CSV file"},
    "measurements": {"help": "a measurement CSV file or a folder of them"},
    "model": {"help": "a report written by the cluster command"},
    "report": {"help": "the tab-separated file to write"},
    "folder": {"help": "the folder to write to"},
    "plot": {"choices": list(_PLOT_TABLE_BUILDERS), "help": "the kind of plot"},
    "source": {"help": "labelled points, or a cluster report for centroids"},
    "--iterations": {
        "type": int,
        "default": DEFAULT_ITERATIONS,
        "help": "k-means iterations",
    },
    "--clusters": {
        "type": int,
        "default": DEFAULT_K,
        "help": "centres of a random start",
    },
    "--seed": {"type": int, "default": 0, "help": "seed of the random starts"},
    "--start": {"help": "start from the centres of this cluster report instead"},
    "--keep": {
        "type": float,
        "default": DEFAULT_KEEP_FRACTION,
        "help": "share of each cluster to keep",
    },
    "--scale": {
        "type": int,
        "default": DEFAULT_SCALE,
        "help": "points per drawn point or weight",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop on a malformed line and write nothing",
    },
    "--skipped": {
        "help": "write the malformed lines to this new folder, as JSON lines"
    },
    "--overwrite": {"action": "store_true", "help": "replace an existing report"},
}

# argparse settings for job options, keyed by type annotation. Other types are parsed as strings.
_OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    tuple[int, int]: {"type": int, "nargs": 2},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    TriggerConfig: {
        "type": lambda interval: TriggerConfig(interval=interval),
        "metavar": "INTERVAL",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="cytoloom: %(message)s")
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (AnalysisException, FileExistsError, IsADirectoryError, ValueError) as error:
        print(f"cytoloom: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``command`` to a ``(spark, args)`` handler."""
    parser = ArgumentParser(
        prog="cytoloom", description="Flow-cytometry analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    validation_args = ["--strict", "--skipped"]
    fit_args = ["--iterations", "--clusters", "--seed"]
    report_args = ["report", "--overwrite", *validation_args]
    for name, command, arguments in (
        (
            "study",
            _run_study,
            [
                "experiments",
                "measurements",
                "folder",
                *fit_args,
                "--keep",
                *validation_args,
            ],
        ),
        (
            "leaderboard",
            _run_leaderboard,
            ["experiments", "measurements", *report_args],
        ),
        ("cluster", _run_cluster, ["measurements", *report_args, *fit_args, "--start"]),
        (
            "trim",
            _run_trim,
            ["measurements", "model", *report_args, *fit_args, "--start", "--keep"],
        ),
        ("label", _label, ["measurements", "model", "folder", *validation_args]),
        (
            "plot-data",
            _run_plot_data,
            ["plot", "source", "folder", "--scale", "--strict"],
        ),
    ):
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    run_parser = commands.add_parser(
        "run", help=_run_job.__doc__, description=_run_job.__doc__
    )
    job_parsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        subparser = job_parsers.add_parser(
            name, help=get_job_summary(job), description=job.__doc__
        )
        subparser.set_defaults(command=_run_job, job=job)
        subparser.add_argument(
            "data_dir", help="the folder of the facility's Parquet tables"
        )
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        for option in _get_job_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help="default: %(default)s",
                **_OPTION_TYPES.get(option.annotation, {}),
            )
    return parser


def _run_study(spark: SparkSession, args: Namespace) -> None:
    """Write all three reports, overwriting any from a previous run."""
    result = study.run_study(
        spark,
        args.experiments,
        args.measurements,
        args.folder,
        args.iterations,
        start=init_random_centres(args.clusters, args.seed),
        refit_start=init_random_centres(args.clusters, args.seed + 1),
        keep=args.keep,
        strict=args.strict,
    )
    _write_skipped_lines(result, args)


def _run_leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Rank researchers by their valid measurements."""
    result = study.run_leaderboard(
        spark,
        args.experiments,
        args.measurements,
        args.report,
        strict=args.strict,
        overwrite=args.overwrite,
    )
    _write_skipped_lines(result, args)


def _run_cluster(spark: SparkSession, args: Namespace) -> None:
    """Cluster the valid cells; the report is also the saved model."""
    result = study.run_clustering(
        spark,
        args.measurements,
        args.report,
        args.iterations,
        start=_start(spark, args, args.seed),
        strict=args.strict,
        overwrite=args.overwrite,
    )
    _write_skipped_lines(result, args)


def _run_trim(spark: SparkSession, args: Namespace) -> None:
    """Drop the cells farthest from each saved cluster centre and recluster the rest."""
    result = study.run_trimmed_clustering(
        spark,
        args.measurements,
        args.model,
        args.report,
        args.iterations,
        start=_start(spark, args, args.seed + 1),
        keep=args.keep,
        strict=args.strict,
        overwrite=args.overwrite,
    )
    _write_skipped_lines(result, args)


def _label(spark: SparkSession, args: Namespace) -> None:
    """Write every valid cell with its cluster label, as input for plots."""
    result = study.run_labelling(
        spark, args.measurements, args.model, args.folder, strict=args.strict
    )
    _write_skipped_lines(result, args)


def _run_plot_data(spark: SparkSession, args: Namespace) -> None:
    """Reduce labelled points or a cluster report to a CSV table for plotting."""
    plot_df = _PLOT_TABLE_BUILDERS[args.plot](
        spark, args.source, args.scale, args.strict
    )
    plot_df.write.csv(args.folder, header=True)


def _run_job(spark: SparkSession, args: Namespace) -> None:
    """Run a job on a data directory and show or write its result."""
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result_df = args.job(spark, args.data_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=False)


def _write_skipped_lines(result: study.RunResult, args: Namespace) -> None:
    if args.skipped:
        skipped_dfs = [skipped.lines for skipped in result.skipped.values()]
        reduce(DataFrame.union, skipped_dfs).write.json(args.skipped)


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _start(spark: SparkSession, args: Namespace, seed: int) -> Model:
    return (
        load_model(spark, args.start)
        if args.start
        else init_random_centres(args.clusters, seed)
    )
