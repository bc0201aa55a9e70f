"""Streaming jobs that monitor instruments during acquisition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros

from cytoloom.functions.numbers import require_integer
from cytoloom.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    period_index,
    period_start,
)
from cytoloom.operators.attribution import count_valid_rows
from cytoloom.operators.gating import flag_valid
from cytoloom.schema import TABLE_SCHEMAS
from cytoloom.sources.versioned import AppendTable, PartialAggregateTable
from cytoloom.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_foreach_batch,
    stream_table,
    make_sum_combiner,
)
from cytoloom.views import read_sample_values
from cytoloom.workspace import resolve_output_folder

HOURLY_COUNTS_SCHEMA = (
    "instrument string, hour_start timestamp, n_rows bigint, n_valid bigint"
)
RUNS_SCHEMA = "sample_id string, started_at timestamp, ended_at timestamp, n_rows bigint, n_valid bigint"


def stream_gate_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    late_hours: int = 24,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Track each instrument's share of valid measurements per UTC hour of acquisition.

    Rows with no acquisition time, or loaded more than ``late_hours`` after acquisition, are routed
    to the ``late_rows`` table. Unlike a watermark, this check is independent of arrival order.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_gate_windows")
    group_keys = ["instrument", "hour_start"]
    hourly_counts = PartialAggregateTable(
        spark, f"{out_dir}/hours", HOURLY_COUNTS_SCHEMA, make_sum_combiner(group_keys)
    )
    late_rows = AppendTable(
        spark, f"{out_dir}/late_rows", TABLE_SCHEMAS["measurements"]
    )
    instruments = read_sample_values(spark, data_dir, "instrument")

    delay = unix_micros("loaded_at") - unix_micros("acquired_at")
    is_on_time = (
        delay <= late_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    ).eqNullSafe(True)
    hour = period_start("acquired_at", SECONDS_PER_HOUR).alias("hour_start")

    def update_hourly_counts(batch: DataFrame, batch_id: int) -> None:
        late_rows.append(batch.filter(~is_on_time), batch_id)
        per_sample = count_valid_rows(
            flag_valid(batch.filter(is_on_time)), by=["sample_id", hour]
        )
        hourly_counts.append(instruments.join(per_sample, "sample_id"), batch_id)

    run_foreach_batch(
        stream_table(spark, data_dir, "measurements", pace),
        update_hourly_counts,
        out_dir,
        pace,
    )
    return hourly_counts.read().withColumn(
        "valid_share", col("n_valid") / col("n_rows")
    )


def stream_acquisition_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = 60,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Sessionise each sample into acquisition runs, split at gaps longer than ``gap_seconds``.

    Each batch writes only its own runs. Stored runs are merged when a late row closes the gap
    between them. Returns one row per run, with its start time, end time and row counts.
    """
    require_integer("gap_seconds", gap_seconds)
    out_dir = resolve_output_folder(spark, out_dir, "stream_acquisition_sessions")
    runs = PartialAggregateTable(
        spark, f"{out_dir}/runs", RUNS_SCHEMA, lambda df: merge_runs(df, gap_seconds)
    )
    measurements = flag_valid(stream_table(spark, data_dir, "measurements", pace))
    single_row_runs = measurements.dropna(
        subset=["sample_id", "acquired_at"]
    ).selectExpr(
        "sample_id",
        "acquired_at AS started_at",
        "acquired_at AS ended_at",
        "1L AS n_rows",
        "CAST(is_valid AS BIGINT) AS n_valid",
    )
    run_foreach_batch(single_row_runs, runs.append, out_dir, pace)
    return runs.read()


def merge_runs(runs: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge a sample's runs that overlap or are at most ``gap_seconds`` apart.

    Runs that start in the same ``gap_seconds`` period always merge, so they are pre-aggregated.
    The window then processes one row per period, regardless of the sample's size.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_valid").alias("n_valid"),
    ]
    periods = runs.groupBy("sample_id", period_index("started_at", gap_seconds)).agg(
        *aggregations
    )
    sample_window = Window.partitionBy("sample_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        sample_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("started_at") - unix_micros(previous_end)
    flagged = periods.withColumn("is_new", gap_micros > gap_seconds * MICROS_PER_SECOND)
    numbered = flagged.withColumn("run_no", count_if("is_new").over(sample_window))
    return numbered.groupBy("sample_id", "run_no").agg(*aggregations).drop("run_no")
