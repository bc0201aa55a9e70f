"""Streaming jobs that score incoming cells against a saved model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from cytoloom.functions.times import utc_midnight
from cytoloom.operators.assignment import join_cluster_lookup, assign_with_distance
from cytoloom.operators.gating import select_valid_points
from cytoloom.operators.trimming import (
    DEFAULT_KEEP_FRACTION,
    flag_kept_points,
    quotas_from_point_counts,
    summarise_trim,
)
from cytoloom.sources.catalog import read_model
from cytoloom.sources.versioned import AppendTable, UpsertTable
from cytoloom.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_foreach_batch,
    write_stream_to_table,
    stream_table,
)
from cytoloom.views import BASELINE_MODEL, read_archive_points
from cytoloom.workspace import resolve_output_folder, releases_scratch

DAILY_MIX_SCHEMA = (
    "day timestamp, cluster_id bigint, n_points bigint, distance_sum double"
)
CUTOFFS_SCHEMA = "cluster_id bigint, cutoff double"

# By default, trim radii are fitted on the cells loaded before this UTC date.
HISTORY_END = date(2025, 3, 1)


@releases_scratch
def stream_cluster_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    days: int = 7,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Track cluster shares and residuals in sliding windows of ``days``, one per UTC midnight.

    The streaming state has one row per day and cluster. Windows are rolled up from these daily
    totals, so each cell is aggregated once rather than once per window. Returns one row per window
    and cluster.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_cluster_mix")
    daily_mix = UpsertTable(
        spark, f"{out_dir}/daily_mix", DAILY_MIX_SCHEMA, ["day", "cluster_id"]
    )
    points = select_valid_points(
        stream_table(spark, data_dir, "measurements", pace), keep=["acquired_at"]
    )
    scored = assign_with_distance(points, read_model(spark, data_dir, model))
    totals = scored.groupBy(window("acquired_at", "1 day"), "cluster_id").agg(
        count("*").alias("n_points"), F.sum("distance").alias("distance_sum")
    )
    totals = totals.withColumn("day", col("window.start")).select(*daily_mix.columns)
    # Replayed batches are written again rather than skipped: the upsert is idempotent, and Spark
    # commits a batch's state only if its rows are consumed.
    run_foreach_batch(
        totals, lambda batch, _: daily_mix.upsert(batch), out_dir, pace, mode="update"
    )

    windows = daily_mix.read().groupBy(
        window("day", f"{days} days", "1 day"), "cluster_id"
    )
    windows = windows.agg(
        F.sum("n_points").alias("n_points"), F.sum("distance_sum").alias("total")
    )
    n_in_window = F.sum("n_points").over(Window.partitionBy("window"))
    return windows.select(
        col("window.start").alias("window_start"),
        "cluster_id",
        "n_points",
        (col("n_points") / n_in_window).alias("point_share"),
        (col("total") / col("n_points")).alias("mean_distance"),
    )


@releases_scratch
def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    since: date = HISTORY_END,
    keep: float = DEFAULT_KEEP_FRACTION,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append an alert for each incoming cell outside its cluster's trim radius.

    The radii are fitted on cells loaded before the UTC date ``since`` and saved on the first run,
    so a restarted job uses the same thresholds. A cluster with no radius alerts on every cell.
    Returns all alerts, each with the cell's ``distance`` and the radius as ``cutoff``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_outlier_alerts")
    saved_model = read_model(spark, data_dir, model)
    cutoffs = AppendTable(spark, f"{out_dir}/cutoffs", CUTOFFS_SCHEMA)
    is_history = col("loaded_at") < utc_midnight(since)
    if cutoffs.last_version() < 0:
        history = read_archive_points(spark, data_dir, ["loaded_at"]).filter(is_history)
        distances = assign_with_distance(history, saved_model).select(
            "cluster_id", "distance"
        )
        cutoffs.append(
            summarise_trim(
                flag_kept_points(distances, quotas_from_point_counts(keep), ties=())
            )
        )

    columns = ["event_id", "sample_id", "loaded_at"]
    measurements = stream_table(spark, data_dir, "measurements", pace).filter(
        ~is_history
    )
    scored = assign_with_distance(
        select_valid_points(measurements, keep=columns), saved_model
    )
    with_cutoffs = join_cluster_lookup(scored, cutoffs.read(), "left")
    alerts = with_cutoffs.filter("cutoff IS NULL OR distance > cutoff")
    alerts = alerts.select(*columns, "cluster_id", "distance", "cutoff")
    return write_stream_to_table(alerts, "alerts", out_dir, pace)
