"""Alarms for clogged instruments, detected as streaks of consecutive invalid events.

A late event is ordered by event time and may split a streak, so all events are kept in a journal.
To avoid scanning a large sample's full history in every batch, streaks are stored as segments per
sample and day. Each batch recomputes the affected days and merges the segments again.
The journal is bucketed by day and event id, so a batch reads only the affected buckets.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
)

from cytoloom.functions.numbers import require_integer
from cytoloom.functions.times import SECONDS_PER_DAY, period_index
from cytoloom.operators.gating import get_earliest_events, flag_valid
from cytoloom.operators.ranking import running_total, running_total_by_window
from cytoloom.operators.skew import (
    apply_by_group_size,
    join_lookup,
    filter_by_keys,
    estimate_num_partitions,
)
from cytoloom.session import setting, get_shuffle_partitions
from cytoloom.sources.versioned import BucketedTable, UpsertTable
from cytoloom.streaming.runner import (
    DEFAULT_TRIGGER,
    IDS_PER_BUCKET,
    TriggerConfig,
    run_foreach_batch,
    stream_table,
)
from cytoloom.workspace import materialise, resolve_output_folder, releases_scratch

SAMPLE_DAY_KEY = ["sample_id", "day_no"]
EVENT_COLUMNS = ["event_id", *SAMPLE_DAY_KEY, "acquired_at", "loaded_at", "is_valid"]

# A journal entry inserts an event (sign 1) or retracts it (sign -1).
JOURNAL_SCHEMA = (
    "event_id bigint, sample_id string, day_no bigint, acquired_at timestamp, "
    "loaded_at timestamp, is_valid boolean, sign int, batch_id bigint"
)
ALARMS_SCHEMA = (
    "sample_id string, first_event_id bigint, started_at timestamp, ended_at timestamp, "
    "n_events bigint"
)
SEGMENTS_SCHEMA = (
    f"{ALARMS_SCHEMA}, day_no bigint, n_valid_before bigint, ends_day boolean"
)


@releases_scratch
def stream_clog_alarms(
    spark: SparkSession,
    data_dir: str,
    *,
    min_events: int = 5,
    ids_per_bucket: int = IDS_PER_BUCKET,
    days_per_bucket: int = 7,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain a table of each sample's streaks of at least ``min_events`` invalid events.

    Events are deduplicated to their earliest-loaded row, which is the instrument's original
    reading. Returns one row per streak, with its first event, start time, end time and length.
    """
    require_integer("min_events", min_events)
    out_dir = resolve_output_folder(spark, out_dir, "stream_clog_alarms")
    bucket_widths = {"day_no": days_per_bucket, "event_id": ids_per_bucket}
    journal = BucketedTable(spark, f"{out_dir}/journal", JOURNAL_SCHEMA, bucket_widths)
    segments = UpsertTable(spark, f"{out_dir}/pieces", SEGMENTS_SCHEMA, SAMPLE_DAY_KEY)
    alarms = UpsertTable(spark, f"{out_dir}/alarms", ALARMS_SCHEMA, ["sample_id"])

    def update_alarms(batch: DataFrame, batch_id: int) -> None:
        with _min_shuffle_partitions(
            batch.sparkSession, estimate_num_partitions(spark, batch.count())
        ):
            entries = _build_journal_entries(batch, journal)
            journal.append(
                entries.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
            )
        changes = journal.read_buckets_of(batch, "event_id").filter(
            col("batch_id") == batch_id
        )
        affected_days = materialise(changes.select(*SAMPLE_DAY_KEY).dropna().distinct())
        day_entries = filter_by_keys(
            journal.read_buckets_of(affected_days, "day_no"), affected_days
        )
        n_tasks = estimate_num_partitions(spark, day_entries.count())
        with _min_shuffle_partitions(spark, n_tasks):
            segments.upsert(
                _find_daily_segments(day_entries, min_events, n_tasks),
                batch_id,
                affected_days,
            )
        affected_samples = affected_days.select("sample_id").distinct()
        streaks = _merge_segments(filter_by_keys(segments.read(), affected_samples))
        alarms.upsert(
            streaks.filter(col("n_events") >= min_events), batch_id, affected_samples
        )

    measurements = flag_valid(stream_table(spark, data_dir, "measurements", pace))
    measurements = measurements.withColumn(
        "day_no", period_index("acquired_at", SECONDS_PER_DAY)
    )
    run_foreach_batch(measurements.select(*EVENT_COLUMNS), update_alarms, out_dir, pace)
    return alarms.read()


def _min_shuffle_partitions(
    spark: SparkSession, n_tasks: int
) -> AbstractContextManager:
    """Return a context manager that sets at least ``n_tasks`` shuffle partitions."""
    n_partitions = max(get_shuffle_partitions(spark), n_tasks)
    return setting(spark, "spark.sql.shuffle.partitions", str(n_partitions))


def _build_journal_entries(batch: DataFrame, journal: BucketedTable) -> DataFrame:
    """Return inserts for new events, and a retraction and insert for each earlier-loaded version."""
    incoming = get_earliest_events(batch)
    if journal.last_version() < 0:
        return incoming.withColumn("sign", lit(1))
    incoming = materialise(incoming)
    candidates = journal.read_buckets_of(incoming, "event_id")
    existing = get_earliest_events(
        filter_by_keys(candidates, incoming.select("event_id"))
    )

    def to_entries(events: DataFrame, alias: str, sign: int) -> DataFrame:
        entry = struct(*EVENT_COLUMNS, lit(sign).alias("sign"))
        return events.select("event_id", entry.alias(alias))

    joined = to_entries(incoming, "new", 1).join(
        to_entries(existing, "old", -1), "event_id", "left"
    )
    changes = joined.filter("old IS NULL OR new.loaded_at < old.loaded_at")
    return changes.select(inline(array("new", "old"))).filter(isnotnull("sign"))


def _standing_events(entries: DataFrame) -> DataFrame:
    """Return the events that have not been retracted, with ``n_valid`` set to 1 or 0."""
    events = entries.groupBy(*SAMPLE_DAY_KEY, "acquired_at", "event_id", "is_valid")
    events = events.agg(F.sum("sign").alias("balance")).filter("balance > 0")
    return events.withColumn("n_valid", col("is_valid").cast("int"))


def _find_daily_segments(
    entries: DataFrame, min_events: int, n_tasks: int
) -> DataFrame:
    """Find invalid segments per sample and day that reach ``min_events`` or may cross midnight.

    This is a gaps-and-islands query: invalid events preceded by the same number of valid events
    form one segment. Every day has a final segment, possibly empty, whose ``n_valid_before`` is the
    day's valid event count.

    The partition count is explicit because entries compress so well that Spark, sizing partitions
    by shuffle bytes, would give a single task millions of them to group and sort.
    """
    running_total_args = (SAMPLE_DAY_KEY, ["acquired_at", "event_id"], "n_valid")
    with_totals = apply_by_group_size(
        entries,
        SAMPLE_DAY_KEY,
        small=lambda df: running_total_by_window(
            _standing_events(df.repartition(n_tasks, *SAMPLE_DAY_KEY)),
            *running_total_args,
        ),
        large=lambda df: running_total(
            _standing_events(df.repartition(n_tasks, "event_id")), *running_total_args
        ),
    )
    with_totals = with_totals.selectExpr(
        "*",
        "running_total AS n_valid_before",
        "running_total = group_total AS ends_day",
    )
    invalid_filter = "FILTER (WHERE NOT is_valid)"
    segments = with_totals.filter("NOT is_valid OR ends_day")
    segments = segments.groupBy(*SAMPLE_DAY_KEY, "n_valid_before", "ends_day").agg(
        expr(
            f"min_by(event_id, (acquired_at, event_id)) {invalid_filter} AS first_event_id"
        ),
        expr(f"min(acquired_at) {invalid_filter} AS started_at"),
        expr(f"max(acquired_at) {invalid_filter} AS ended_at"),
        expr(f"count(*) {invalid_filter} AS n_events"),
    )
    return segments.filter(
        f"n_events >= {min_events} OR n_valid_before = 0 OR ends_day"
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Merge daily segments into streaks by their count of preceding valid events across all days."""
    sample_window = Window.partitionBy("sample_id").orderBy("day_no")
    n_earlier = F.sum("n_valid_before").over(sample_window) - col("n_valid_before")
    offsets = segments.filter("ends_day").select(
        *SAMPLE_DAY_KEY, n_earlier.alias("n_earlier")
    )
    with_offsets = join_lookup(segments.filter("n_events > 0"), offsets, SAMPLE_DAY_KEY)
    return with_offsets.groupBy(
        "sample_id", col("n_earlier") + col("n_valid_before")
    ).agg(
        min_by("first_event_id", "day_no").alias("first_event_id"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_events").alias("n_events"),
    )
