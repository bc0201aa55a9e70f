"""Incremental join of the analyst label stream with the measured cell stream.

Spark's stream-stream join needs watermarks to emit unmatched rows, and would drop late rows.
Instead, both streams are appended to one journal. For the events affected by a batch, pairs are
counted with and without the batch, and the delta is added to the output table. The journal is
bucketed by event id, so a batch reads only the affected buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from cytoloom.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from cytoloom.operators.assignment import assign
from cytoloom.operators.gating import select_valid_points
from cytoloom.operators.ranking import running_total
from cytoloom.operators.skew import join_lookup, filter_by_key_range
from cytoloom.sources.catalog import read_model
from cytoloom.sources.versioned import BucketedTable, PartialAggregateTable
from cytoloom.streaming.runner import (
    DEFAULT_TRIGGER,
    IDS_PER_BUCKET,
    TriggerConfig,
    run_foreach_batch,
    stream_table,
    make_sum_combiner,
)
from cytoloom.views import BASELINE_MODEL
from cytoloom.workspace import materialise, resolve_output_folder, releases_scratch

# Each entry is either a label (``population`` is set) or a cell (``cluster_id`` is set).
JOURNAL_SCHEMA = "event_id bigint, micros bigint, population string, cluster_id bigint, batch_id bigint"
PAIRS_SCHEMA = "population string, cluster_id bigint, n_pairs bigint"


@releases_scratch
def stream_label_match(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    days: int = 7,
    ids_per_bucket: int = IDS_PER_BUCKET,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain a contingency table of cell type by cluster.

    A label matches every valid row of its event loaded within ``days`` of the label's timestamp.
    Unmatched labels are counted under a null cluster until a match arrives.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_label_match")
    bucket_widths = {"event_id": ids_per_bucket}
    journal = BucketedTable(spark, f"{out_dir}/journal", JOURNAL_SCHEMA, bucket_widths)
    combiner = make_sum_combiner(["population", "cluster_id"])
    pairs = PartialAggregateTable(spark, f"{out_dir}/pairs", PAIRS_SCHEMA, combiner)
    tolerance_micros = days * SECONDS_PER_DAY * MICROS_PER_SECOND

    def update_pairs(batch: DataFrame, batch_id: int) -> None:
        journal.append(
            batch.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        is_new = col("batch_id") == batch_id
        is_label = isnotnull("population")
        entries = journal.read_buckets_of(batch, "event_id")
        entries = filter_by_key_range(entries, entries.filter(is_new), "event_id")
        events = entries.filter(is_new | is_label).groupBy("event_id")
        events = events.agg((bool_or(is_new) & bool_or(is_label)).alias("is_affected"))
        events = materialise(events.filter("is_affected").select("event_id"))
        affected = join_lookup(entries, events, ["event_id"], "semi")

        # Sign 1 adds the pair counts including this batch; sign -1 retracts the previous counts.
        signs = when(is_new, array(lit(1))).otherwise(array(lit(1), lit(-1)))
        signed = affected.withColumn("sign", explode(signs)).groupBy(
            "sign", *batch.columns
        )
        signed = materialise(signed.agg(count("*").alias("n")))
        pairs.append(_count_pairs(signed, tolerance_micros), batch_id)

    measurements = stream_table(spark, data_dir, "measurements", pace)
    points = select_valid_points(measurements, keep=["event_id", "loaded_at"])
    cells = assign(points, read_model(spark, data_dir, model))
    cells = cells.selectExpr(
        "event_id", "unix_micros(loaded_at) AS micros", "cluster_id"
    )
    labels = stream_table(spark, data_dir, "manual_labels", pace).filter(
        isnotnull("population")
    )
    labels = labels.selectExpr(
        "event_id", "unix_micros(labelled_at) AS micros", "population"
    )
    run_foreach_batch(
        cells.unionByName(labels, allowMissingColumns=True), update_pairs, out_dir, pace
    )
    return pairs.read().filter("n_pairs != 0")


def _count_pairs(entries: DataFrame, tolerance_micros: int) -> DataFrame:
    """Count label-cell pairs separately for each ``sign`` and return them as signed ``n_pairs``.

    A label's match count is the number of cells up to the end of its time interval minus the number
    before its start. A running total gives both, which avoids a many-to-many join for events with
    many labels and many rows.
    """
    event_key = ["sign", "event_id"]
    cells = entries.filter(isnull("population"))
    labels = entries.filter(isnotnull("population")).groupBy(
        *event_key, "population", "micros"
    )
    labels = labels.agg(F.sum("n").alias("n_labels"))

    # Bounds are inclusive: timestamp ties sort as interval start (-1), cells (0), interval end (1).
    intervals = join_lookup(
        labels, cells.select(*event_key, "cluster_id").distinct(), event_key
    )
    bounds = intervals.selectExpr("*", "explode(array(-1, 1)) AS edge", "0L AS n")
    timeline = bounds.unionByName(
        cells.withColumn("edge", lit(0)), allowMissingColumns=True
    )
    timeline = timeline.withColumn("at", expr(f"micros + edge * {tolerance_micros}L"))
    with_totals = running_total(
        timeline, [*event_key, "cluster_id"], ["at", "edge"], "n"
    )
    matches = with_totals.filter("edge != 0").groupBy(*labels.columns, "cluster_id")
    matches = matches.agg(expr("sum(edge * running_total) AS n_cells")).filter(
        "n_cells > 0"
    )

    return labels.join(matches, labels.columns, "left").selectExpr(
        "population", "cluster_id", "sign * n_labels * coalesce(n_cells, 1) AS n_pairs"
    )
