"""Jobs that prepare tables for plotting. Rendering is left to the user's plotting tool."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cytoloom.functions.numbers import require_integer
from cytoloom.operators import plot_data
from cytoloom.operators.assignment import assign, compute_cluster_stats
from cytoloom.operators.kmeans import order_clusters
from cytoloom.operators.plot_data import DEFAULT_SCALE
from cytoloom.schema import MARKERS, columns_ddl
from cytoloom.session import create_local_df
from cytoloom.sources.catalog import read_model, read_models, table_path
from cytoloom.sources.delimited import (
    parse_clusters,
    parse_with_line_numbers,
    report_malformed,
    filter_well_formed,
)
from cytoloom.sources.lines import read_lines
from cytoloom.sources.reports import read_clusters, write_points
from cytoloom.views import (
    BASELINE_MODEL,
    FINE_MODEL,
    read_latest_cells,
    read_archive_points,
)
from cytoloom.workspace import (
    materialise,
    require_new_output_path,
    resolve_output_folder,
    releases_scratch,
)


def labelled_points_export(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    out_dir: str | None = None,
) -> DataFrame:
    """Label every valid cell with a saved model, write the point files and return their rows.

    The files use the cluster report format, with each cell written as a cluster of size 1.
    """
    folder = require_new_output_path(
        spark, resolve_output_folder(spark, out_dir, "labelled_points_export"), "points"
    )
    points = read_archive_points(spark, data_dir)
    write_points(
        plot_data.label_points(points, read_model(spark, data_dir, model)), folder
    )
    return read_clusters(spark, folder)


def thin_file_2d(
    spark: SparkSession, path: str, step: int = DEFAULT_SCALE, strict: bool = False
) -> DataFrame:
    """Downsample a file to points ``step``, ``2 * step``, ..., with the full data's view range."""
    require_integer("step", step)
    x, y, _ = MARKERS
    points = _read_numbered_points(spark, path, (x, y), strict)
    downsampled = plot_data.downsample_points(points, step, first=step)
    return _with_literal_columns(
        downsampled, plot_data.compute_view_range(points, x, y)
    )


def thin_file_3d(
    spark: SparkSession, path: str, step: int = DEFAULT_SCALE, strict: bool = False
) -> DataFrame:
    """Downsample a file to points 1, ``1 + step``, ..., with the full data's axis bounds."""
    require_integer("step", step)
    points = _read_numbered_points(spark, path, MARKERS, strict)
    return _with_literal_columns(
        plot_data.downsample_points(points, step),
        plot_data.compute_point_bounds(points),
    )


def weigh_cluster_file(
    spark: SparkSession, path: str, scale: int = DEFAULT_SCALE, strict: bool = False
) -> DataFrame:
    """Read the centres from a cluster report and add their bubble sizes."""
    parsed = parse_clusters(read_lines(spark, path))
    report_malformed(parsed, path, strict)
    summary = filter_well_formed(parsed).select("cluster_id", "n_points", *MARKERS)
    return order_clusters(plot_data.add_bubble_sizes(summary, scale))


@releases_scratch
def plot_points_2d(
    spark: SparkSession, data_dir: str, *, step: int = DEFAULT_SCALE
) -> DataFrame:
    """Downsample the input point file for a scatter plot of Ly6C against CD11b.

    Returns every ``step``-th well-formed point, numbered by ``point_no``. All rows have the same
    axis limits, which cover every input point and at least the range from 0 to 2.
    """
    return thin_file_2d(spark, table_path(data_dir, "point_lines"), step)


@releases_scratch
def plot_points_3d(
    spark: SparkSession, data_dir: str, *, step: int = DEFAULT_SCALE
) -> DataFrame:
    """Downsample the input point file for a scatter plot of all three markers.

    Returns the first well-formed point and every ``step``-th point after it. All rows include each
    marker's minimum and maximum before downsampling.
    """
    return thin_file_3d(spark, table_path(data_dir, "point_lines"), step)


def plot_centroids(
    spark: SparkSession, data_dir: str, *, scale: int = DEFAULT_SCALE
) -> DataFrame:
    """Compute bubble sizes for every saved model's centres, from assigned counts and saved sizes.

    Returns one row per model and centre with archived cells assigned. ``weight`` is the cell count
    divided by ``scale``, rounded down; ``saved_weight`` uses the size stored in the model instead.
    """
    models = read_models(spark, data_dir)
    rows = []
    for name, stats in compute_cluster_stats(
        read_archive_points(spark, data_dir), models
    ).items():
        model = models[name]
        clusters = zip(model.ids, stats.sizes, model.sizes, model.centres)
        rows += [
            (name, cluster_id, n, n_saved, *centre)
            for cluster_id, n, n_saved, centre in clusters
            if n
        ]
    sizes_ddl = columns_ddl(["cluster_id", "n_points", "n_saved"], "bigint")
    centres = create_local_df(
        spark, rows, f"model_name string, {sizes_ddl}, {columns_ddl(MARKERS)}"
    )
    centres = plot_data.add_bubble_sizes(centres, scale)
    centres = plot_data.add_bubble_sizes(
        centres, scale, size="n_saved", name="saved_weight"
    )
    weight_columns = ["n_points", "weight", "saved_weight"]
    return centres.select("model_name", "cluster_id", *weight_columns, *MARKERS)


def plot_density_grid(
    spark: SparkSession, data_dir: str, *, model: str = BASELINE_MODEL
) -> DataFrame:
    """Bin all cells into 2D histograms per cluster, for plots that downsampling would distort.

    Returns one row per ``plane`` (e.g. ``ly6c_cd11b``), cluster and non-empty bin. Bins are 1/16 of
    a marker unit wide, and values outside the range -2 to 5 are clamped to the edge bins.
    """
    points = read_archive_points(spark, data_dir)
    return plot_data.compute_density_grid(
        assign(points, read_model(spark, data_dir, model))
    )


@releases_scratch
def balanced_plot_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = FINE_MODEL,
    per_cluster: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``per_cluster`` cells from each cluster, so that rare populations stay visible.

    Events are deduplicated first. Returns one row per sampled cell, where ``weight`` is the number
    of cells it represents in its cluster.
    """
    cells = materialise(
        assign(read_latest_cells(spark, data_dir), read_model(spark, data_dir, model))
    )
    sampled = plot_data.sample_per_cluster(cells, per_cluster, seed)
    return sampled.select("cluster_id", "draw_no", "event_id", *MARKERS, "weight")


def _read_numbered_points(
    spark: SparkSession, path: str, features: Sequence[str], strict: bool
) -> DataFrame:
    """Read the well-formed points from a file or folder, numbered in file and line order."""
    parsed = parse_with_line_numbers(
        spark, path, partial(parse_clusters, features=features)
    )
    sort_keys = ["file_name", "line_no"]
    columns = [*sort_keys, "line_text", "is_malformed", "cluster_id", *features]
    numbered = plot_data.number_points(
        parsed.select(*columns), sort_keys, skip=col("is_malformed")
    )
    report_malformed(numbered, path, strict)
    return filter_well_formed(numbered).select("point_no", "cluster_id", *features)


def _with_literal_columns(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    values = single_row_df.first().asDict()
    return df.withColumns(
        {name: lit(value).cast("double") for name, value in values.items()}
    )
