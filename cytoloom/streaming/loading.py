"""Streaming jobs that keep the facility's core tables up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from cytoloom.operators.attribution import (
    attribute_counts,
    count_listings,
    sum_by_researcher,
    count_valid_rows,
)
from cytoloom.operators.gating import flag_valid, latest_events
from cytoloom.schema import MARKERS, SCATTER_COLUMNS, columns_ddl
from cytoloom.sources.catalog import read_table, table_path
from cytoloom.sources.delimited import parse_measurements, filter_well_formed
from cytoloom.sources.versioned import UpsertTable, MergeOnWriteTable
from cytoloom.streaming.runner import (
    DEFAULT_TRIGGER,
    IDS_PER_BUCKET,
    TriggerConfig,
    run_foreach_batch,
    write_stream_to_table,
    stream_lines,
    stream_table,
)
from cytoloom.workspace import resolve_output_folder, releases_scratch

LEADERBOARD_SCHEMA = "researcher string, n_measurements bigint"
CURRENT_EVENTS_SCHEMA = (
    f"event_id bigint, sample_id string, fsc_a bigint, ssc_a bigint, {columns_ddl(MARKERS)}, "
    "loaded_at timestamp, is_valid boolean"
)


def load_arriving_files(
    spark: SparkSession, path: str, out_dir: str, pace: TriggerConfig = DEFAULT_TRIGGER
) -> DataFrame:
    """Ingest each measurement file that lands at ``path`` into a table exactly once.

    Malformed lines are quarantined with their raw text in the ``is_malformed=true`` partition.
    Using one table lets parsed and quarantined lines be written in one scan and committed together.
    """
    parsed = parse_measurements(stream_lines(spark, path, pace)).select(
        "file_name",
        "line_no",
        "sample_id",
        *SCATTER_COLUMNS,
        *MARKERS,
        when(col("is_malformed"), col("line_text")).alias("line_text"),
        "is_malformed",
    )
    return write_stream_to_table(
        parsed, "measurements", out_dir, pace, partition_by=["is_malformed"]
    )


def stream_file_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Ingest files as they arrive and return file, row and valid row counts per sample."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_file_load")
    loaded = load_arriving_files(
        spark, table_path(data_dir, "measurement_lines"), out_dir, pace
    )
    per_file = count_valid_rows(
        flag_valid(filter_well_formed(loaded)), by=["sample_id", "file_name"]
    )
    return per_file.groupBy("sample_id").agg(
        count("*").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_valid").alias("n_valid"),
    )


@releases_scratch
def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain measurement totals per researcher, upserting only those affected by each batch.

    Attribution matches the batch leaderboard. Returns ``researcher`` and ``n_measurements``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_leaderboard")
    leaderboard = UpsertTable(
        spark, f"{out_dir}/leaderboard", LEADERBOARD_SCHEMA, ["researcher"]
    )
    listing_counts = count_listings(read_table(spark, data_dir, "experiments"))

    def update_leaderboard(batch: DataFrame, batch_id: int) -> None:
        deltas = sum_by_researcher(
            attribute_counts(listing_counts, count_valid_rows(batch))
        )
        totals = deltas.join(
            leaderboard.read().toDF("researcher", "n_before"), "researcher", "left"
        )
        new_total = col("n_measurements") + zeroifnull("n_before")
        leaderboard.upsert(totals.withColumn("n_measurements", new_total), batch_id)

    measurements = flag_valid(stream_table(spark, data_dir, "measurements", pace))
    run_foreach_batch(
        measurements.select("sample_id", "is_valid"), update_leaderboard, out_dir, pace
    )
    return leaderboard.read()


def stream_event_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    ids_per_bucket: int = IDS_PER_BUCKET,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert events, keeping the latest-loaded row for each regardless of arrival order.

    A newer version overwrites the whole row, even with nulls. Each batch rewrites only the affected
    event id ranges. Returns the table of current events as a plain scan.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_event_upsert")
    events = MergeOnWriteTable(
        spark,
        f"{out_dir}/events",
        CURRENT_EVENTS_SCHEMA,
        "event_id",
        ids_per_bucket,
        latest_events,
    )
    measurements = flag_valid(stream_table(spark, data_dir, "measurements", pace))
    run_foreach_batch(
        measurements.select(*events.columns), events.append, out_dir, pace
    )
    return events.read()
