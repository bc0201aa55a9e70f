"""Headerless tab-separated output: single-file reports, saved models and point folders."""

from collections.abc import Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from cytoloom.model import Model
from cytoloom.schema import MARKERS, columns_ddl
from cytoloom.sources import files


class ReportSpec(NamedTuple):
    """A report's output path, data, output columns and sort column."""

    path: str
    rows: DataFrame
    columns: Sequence[str]
    order_by: str


def leaderboard_report_spec(leaderboard: DataFrame, path: str) -> ReportSpec:
    """Build the leaderboard report spec: researcher and count, sorted by ``place``."""
    return ReportSpec(path, leaderboard, ("researcher", "n_measurements"), "place")


def cluster_report_spec(summary: DataFrame, path: str) -> ReportSpec:
    """Build the spec for a cluster report or saved model: id, size and centre, sorted by id."""
    return ReportSpec(path, summary, summary.columns, "cluster_id")


def validate_report_path(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Raise if ``path`` is a folder, or if it exists and ``overwrite`` is not set."""
    if files.is_folder(spark, path):
        raise IsADirectoryError(f"{path} is a folder, but a report is one file")
    if not overwrite and files.exists(spark, path):
        raise FileExistsError(f"{path} exists; ask for overwrite to replace it")


def write_reports(*reports: ReportSpec, overwrite: bool = False) -> None:
    """Write each report as a single file, staging all of them before publishing any.

    Each file is written by one task, so use this for summaries and ``write_points`` for points.
    """
    if not reports:
        return
    spark = reports[0].rows.sparkSession
    for report in reports:
        validate_report_path(spark, report.path, overwrite)
    with ExitStack() as stack:
        staged_files = []
        for report in reports:
            staging = files.temporary_folder(
                spark, files.parent_folder(spark, report.path)
            )
            staged_files.append(_stage_report(report, stack.enter_context(staging)))
        for report, staged_file in zip(reports, staged_files):
            files.publish(spark, staged_file, report.path, overwrite)


def write_points(points: DataFrame, folder: str) -> None:
    """Write labelled points to a new folder, one file per task."""
    points.write.csv(folder, sep="\t")


def read_clusters(
    spark: SparkSession, path: str, features: Sequence[str] = MARKERS
) -> DataFrame:
    """Read a cluster report or a folder of labelled points. Doubles round-trip exactly."""
    schema = f"cluster_id bigint, n_points bigint, {columns_ddl(features)}"
    return spark.read.csv(path, schema, sep="\t", mode="FAILFAST")


def save_model(
    spark: SparkSession, model: Model, path: str, overwrite: bool = False
) -> None:
    """Write a model as a cluster report."""
    write_reports(cluster_report_spec(model.to_frame(spark), path), overwrite=overwrite)


def load_model(
    spark: SparkSession, path: str, features: Sequence[str] = MARKERS
) -> Model:
    """Load centres and sizes from a cluster report, identifying clusters by id, not line order."""
    return Model.from_frame(read_clusters(spark, path, features), features)


def _stage_report(report: ReportSpec, folder: str) -> str:
    # Sort after repartitioning, because the shuffle does not preserve row order.
    sorted_df = report.rows.repartition(1).sortWithinPartitions(report.order_by)
    sorted_df.select(_tab_separated(report.columns)).write.option(
        "maxRecordsPerFile", 0
    ).text(folder)
    file_names = files.list_names(report.rows.sparkSession, folder)
    (part_file,) = [name for name in file_names if name.startswith("part-")]
    return f"{folder}/{part_file}"


def _tab_separated(columns: Sequence[str]) -> Column:
    return concat_ws("\t", *[col(name).cast("string") for name in columns])
