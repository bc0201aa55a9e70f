"""Jobs that keep stored tables up to date: the archive, sample metadata, points and summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    when,
    xxhash64,
)

from cytoloom.functions.times import (
    in_month,
    month_label,
    in_utc_days,
    utc_date,
    utc_month,
)
from cytoloom.operators.gating import apply_scatter_gate, has_finite_markers, in_gate
from cytoloom.operators.skew import coalesce_for_sketching, join_lookup
from cytoloom.plans.ingest import quarantine_malformed
from cytoloom.schema import EXPERIMENT_FIELDS, MARKERS, TABLE_SCHEMAS, columns_ddl
from cytoloom.session import create_local_df
from cytoloom.sources.arrivals import file_id, file_id_filter, list_file_ids
from cytoloom.sources.catalog import read_table, table_path
from cytoloom.sources.delimited import (
    parse_experiments,
    parse_measurements,
    parse_and_materialise,
    filter_well_formed,
)
from cytoloom.sources.versioned import UpsertTable
from cytoloom.workspace import materialise, resolve_output_folder, releases_scratch

MERGED_ARCHIVE_SCHEMA = (
    f"sample_id string, fsc_a bigint, ssc_a bigint, {columns_ddl(MARKERS)}"
)
MONTHLY_POINTS_SCHEMA = (
    f"event_id bigint, sample_id string, {columns_ddl(MARKERS)}, acquired_month string"
)
DAILY_SUMMARY_SCHEMA = "loaded_date date, n_rows bigint, events binary, samples binary"
FILE_DAYS_SCHEMA = "file_id bigint, loaded_date date"

UNKNOWN_MONTH = "unknown"

# A sketch has 2^14 registers: at most 16 KB, for a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def merged_archive_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Return the copy of the archive that incoming batches are merged into."""
    return UpsertTable(
        spark, f"{out_dir}/archive", MERGED_ARCHIVE_SCHEMA, ["sample_id"]
    )


def merge_delivery(
    spark: SparkSession, archive: DataFrame, path: str, out_dir: str
) -> DataFrame:
    """Upsert the measurement files at ``path`` into the copy of ``archive`` in ``out_dir``.

    Incoming rows replace all stored rows for the same sample. The first call creates the copy;
    after that a merge writes only the incoming batch, as a single version, so an interrupted run
    never leaves a sample partially replaced.
    Returns each sample's outcome and its row counts in ``archive`` and in the copy.
    """
    table = merged_archive_table(spark, out_dir)
    table.upsert(archive, version=0)
    parsed = _flag_missing_sample_id(
        parse_and_materialise(spark, path, parse_measurements)
    )
    quarantine_malformed(parsed, out_dir)
    table.upsert(filter_well_formed(parsed))

    # Union and aggregate so that null sample ids form one group; a join would not match them.
    tagged = [
        archive.select(
            "sample_id", lit("before").alias("side"), lit(False).alias("is_valid")
        ),
        filter_well_formed(parsed).select("sample_id", lit("delivery"), lit(False)),
        table.read().select("sample_id", lit("after"), in_gate()),
    ]
    side = col("side")
    by_sample = tagged[0].union(tagged[1]).union(tagged[2]).groupBy("sample_id")
    n_before = count_if(side == "before")
    return by_sample.agg(
        when(~bool_or(side == "delivery"), "kept")
        .when(n_before > 0, "replaced")
        .otherwise("inserted")
        .alias("outcome"),
        n_before.alias("n_before"),
        count_if(side == "after").alias("n_after"),
        count_if("is_valid").alias("n_valid"),
    )


def upsert_sheet(
    spark: SparkSession, experiments: DataFrame, path: str, out_dir: str
) -> DataFrame:
    """Upsert the sheet at ``path`` into the copy of ``experiments`` in ``out_dir``.

    A sample's last line replaces all its stored metadata rows, and empty fields become null.
    Returns the resulting table with each row's outcome.
    """
    table = UpsertTable(
        spark, f"{out_dir}/experiments", TABLE_SCHEMAS["experiments"], ["sample_id"]
    )
    table.upsert(experiments, version=0)
    parsed = _flag_missing_sample_id(
        parse_and_materialise(spark, path, parse_experiments)
    )
    quarantine_malformed(parsed, out_dir)

    fields = struct(
        *[nullif(name, lit("")).alias(name) for name in EXPERIMENT_FIELDS[1:]]
    )
    last_line = max_by(fields, struct("file_name", "line_no")).alias("last_line")
    latest = filter_well_formed(parsed).groupBy("sample_id").agg(last_line)
    latest = materialise(latest.select("sample_id", "last_line.*"))
    table.upsert(latest)

    existing = experiments.select(
        "sample_id", lit("replaced").alias("outcome")
    ).distinct()
    outcomes = latest.select("sample_id").join(existing, "sample_id", "left")
    outcomes = outcomes.fillna({"outcome": "inserted"})
    return join_lookup(table.read(), outcomes, ["sample_id"], "left").fillna(
        {"outcome": "kept"}
    )


def write_monthly_points(
    measurements: DataFrame, out_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Write the valid cells partitioned by acquisition month, and return the full table.

    Gated rows with a null or non-finite marker go to a quarantine table with the same layout. If
    ``months`` is given, only those partitions are overwritten.
    """
    gated = apply_scatter_gate(measurements).select(
        "event_id", "sample_id", *MARKERS, "acquired_at"
    )
    _overwrite_month_partitions(
        gated.filter(~has_finite_markers().eqNullSafe(True)),
        f"{out_dir}/quarantine",
        months,
    )
    _overwrite_month_partitions(
        gated.filter(has_finite_markers()), f"{out_dir}/points", months
    )
    points = gated.sparkSession.read.schema(MONTHLY_POINTS_SCHEMA).parquet(
        f"{out_dir}/points"
    )
    return points.select("event_id", "sample_id", "acquired_month", *MARKERS)


def daily_summaries(measurements: DataFrame) -> DataFrame:
    """Count valid rows and build HyperLogLog sketches of events and samples per UTC load date."""
    # Hash the sample id so that empty ids are counted; the sketch ignores empty strings.
    sample_hash = when(isnotnull("sample_id"), xxhash64("sample_id"))
    by_date = coalesce_for_sketching(apply_scatter_gate(measurements)).groupBy(
        utc_date("loaded_at").alias("loaded_date")
    )
    return by_date.agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("event_id", SKETCH_LG_CONFIG_K).alias("events"),
        hll_sketch_agg(sample_hash, SKETCH_LG_CONFIG_K).alias("samples"),
    )


def estimate_distinct_counts_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into approximate distinct counts per month and for ``all``."""
    period = explode(array(month_label("loaded_date"), lit("all"))).alias("period")
    by_period = summaries.select("*", period).groupBy("period")
    return by_period.agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("events")).alias("n_events"),
        hll_sketch_estimate(hll_union_agg("samples")).alias("n_samples"),
    )


@releases_scratch
def merge_measurement_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge incoming files into the archive, replacing the rows of any remeasured sample.

    Returns one row per sample in the merged table, with its ``outcome`` (inserted, replaced or
    kept), its row counts before and after the merge, and its current number of valid rows.
    """
    return merge_delivery(
        spark,
        read_table(spark, data_dir, "measurements"),
        table_path(data_dir, "measurement_lines"),
        resolve_output_folder(spark, out_dir, "merge_measurement_files"),
    )


@releases_scratch
def upsert_experiments(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming experiments sheet into the stored sample metadata.

    Returns the resulting metadata rows, each with its ``outcome``: inserted, replaced or kept.
    """
    return upsert_sheet(
        spark,
        read_table(spark, data_dir, "experiments"),
        table_path(data_dir, "experiment_lines"),
        resolve_output_folder(spark, out_dir, "upsert_experiments"),
    )


def gated_points_table(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain a narrow, month-partitioned table of valid cells' markers for clustering runs.

    Returns the stored table, one row per valid row with finite markers. ``months`` limits the
    overwrite to the listed UTC acquisition months, given as YYYY-MM or ``unknown``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "gated_points_table")
    return write_monthly_points(
        read_table(spark, data_dir, "measurements"), out_dir, months
    )


@releases_scratch
def approx_distinct_events(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store sketches per load date and use them to estimate distinct event and sample counts.

    Returns one row per ``period``, a UTC load month or ``all``. Only valid rows are counted;
    ``n_rows`` is exact, and ``n_events`` and ``n_samples`` have a standard error below 1%. Reruns
    with the same ``out_dir`` are incremental: only dates affected by new, changed or removed files
    are recomputed.
    """
    out_dir = resolve_output_folder(spark, out_dir, "approx_distinct_events")
    summary_table = UpsertTable(
        spark, f"{out_dir}/daily_summaries", DAILY_SUMMARY_SCHEMA, ["loaded_date"]
    )
    manifest = UpsertTable(
        spark, f"{out_dir}/counted_files", FILE_DAYS_SCHEMA, ["file_id"]
    )
    current_ids = list_file_ids(spark, table_path(data_dir, "measurements"))
    measurements = read_table(spark, data_dir, "measurements").select("*", file_id())

    # One manifest entry per file and date. It is written last, so a failed run is safe to retry.
    processed = manifest.read().collect()
    stale_entries = [entry for entry in processed if entry.file_id not in current_ids]
    unprocessed = measurements.filter(
        file_id_filter(current_ids - {entry.file_id for entry in processed})
    )
    new_entries = (
        unprocessed.select("file_id", utc_date("loaded_at")).distinct().collect()
    )
    if affected_days := sorted({day for _, day in stale_entries + new_entries}):
        summaries = daily_summaries(
            measurements.filter(
                file_id_filter(current_ids) & in_utc_days("loaded_at", affected_days)
            )
        )
        summary_table.upsert(
            summaries,
            keys=create_local_df(spark, zip(affected_days), "loaded_date date"),
        )
        added, removed = (
            create_local_df(spark, entries, FILE_DAYS_SCHEMA)
            for entries in (new_entries, stale_entries)
        )
        manifest.upsert(added, keys=removed)
    return estimate_distinct_counts_by_period(summary_table.read())


def _flag_missing_sample_id(parsed: DataFrame) -> DataFrame:
    """Flag lines with an empty ``sample_id`` as malformed."""
    return parsed.withColumn(
        "is_malformed", col("is_malformed") | (col("sample_id") == "")
    )


def _overwrite_month_partitions(
    df: DataFrame, path: str, months: Sequence[str] | None
) -> None:
    """Overwrite the ``months`` partitions, even if now empty; None means all months in ``df``."""
    if months is None:
        month = coalesce(utc_month("acquired_at"), lit(UNKNOWN_MONTH))
        writer = df.withColumn("acquired_month", month).drop("acquired_at").write
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("acquired_month").parquet(path)
        return
    conditions = {
        month: (
            isnull("acquired_at")
            if month == UNKNOWN_MONTH
            else in_month("acquired_at", month)
        )
        for month in months
    }
    for month, condition in conditions.items():
        writer = df.filter(condition).drop("acquired_at").write
        writer.mode("overwrite").parquet(f"{path}/acquired_month={month}")
