"""Jobs that run the standard study and its steps on the typed archive, with no text parsing."""

from pyspark.sql import DataFrame, SparkSession

from cytoloom.operators import attribution, gating, kmeans, plot_data, trimming
from cytoloom.operators.assignment import assign
from cytoloom.schema import CHANNELS, SCATTER_COLUMNS
from cytoloom.sources.catalog import read_model, read_start, read_table
from cytoloom.views import BASELINE_MODEL, FIRST_START, REFIT_START, read_archive_points
from cytoloom.workspace import cached, releases_scratch


@releases_scratch
def researcher_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank researchers by the number of valid archived measurements in their samples.

    Returns one row per ``researcher`` with ``n_measurements`` and ``place``; ties break by name.
    """
    return attribution.researcher_leaderboard(
        read_table(spark, data_dir, "experiments"),
        read_table(spark, data_dir, "measurements"),
    )


def cluster_summary(
    spark: SparkSession, data_dir: str, *, start: str = FIRST_START
) -> DataFrame:
    """Cluster valid archived cells from saved initial centres; return sizes and centres by id."""
    points = read_archive_points(spark, data_dir)
    return kmeans.fit_and_summarise(
        points, read_start(spark, data_dir, start)
    ).to_frame(spark)


@releases_scratch
def trimmed_cluster_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    start: str = REFIT_START
) -> DataFrame:
    """Trim outliers using a saved model's centres and sizes, then recluster the remaining cells."""
    saved_model = read_model(spark, data_dir, model)
    initial_centres = read_start(spark, data_dir, start)
    with cached(read_archive_points(spark, data_dir)) as points:
        return trimming.trim_and_recluster(
            points, saved_model, initial_centres
        ).to_frame(spark)


def valid_measurements(
    spark: SparkSession,
    data_dir: str,
    *,
    bounds: tuple[int, int] = gating.SCATTER_BOUNDS
) -> DataFrame:
    """Return archived rows inside the scatter gate with all channels, for export to other tools."""
    valid = gating.apply_scatter_gate(
        read_table(spark, data_dir, "measurements"), bounds
    )
    return valid.select("event_id", "sample_id", *SCATTER_COLUMNS, *CHANNELS)


def centre_update(
    spark: SparkSession, data_dir: str, *, model: str = BASELINE_MODEL
) -> DataFrame:
    """Compute a saved model's centres after one k-means iteration, preserving cluster ids.

    Returns one row per non-empty cluster, with its cell count, mean and squared error.
    """
    assigned = assign(
        read_archive_points(spark, data_dir), read_model(spark, data_dir, model)
    )
    return kmeans.order_clusters(kmeans.update_centres(assigned))


def marker_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marker's minimum and maximum over the valid cells, for setting plot axes."""
    return plot_data.compute_point_bounds(read_archive_points(spark, data_dir))
