"""Jobs that monitor instruments for bias and drift.

A row is counted once for each instrument listed in its sample's metadata. Where possible, rows are
pre-aggregated per sample before the join, so the large pooled control sample does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    unix_date,
    zeroifnull,
)

from cytoloom.functions.numbers import euclidean_distance, finite_or_null
from cytoloom.functions.times import utc_date
from cytoloom.operators.assignment import assign
from cytoloom.operators.gating import unpivot_channels, apply_scatter_gate
from cytoloom.operators.kmeans import attach_centres
from cytoloom.operators.skew import coalesce_for_sketching, join_lookup
from cytoloom.operators.thresholds import find_otsu_thresholds
from cytoloom.schema import CHANNELS, MARKERS, SCATTER_COLUMNS
from cytoloom.sources.catalog import read_model, read_table
from cytoloom.views import BASELINE_MODEL, read_archive_points, read_sample_values
from cytoloom.workspace import materialise, releases_scratch

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Limits the rank error of approximate percentiles to 0.02%.
PERCENTILE_ACCURACY = 5_000


def centres_by_instrument(
    spark: SparkSession, data_dir: str, *, model: str = BASELINE_MODEL
) -> DataFrame:
    """Recompute each cluster's centre per instrument, with its offset from the saved centre.

    Returns one row per instrument and cluster. A large ``offset_distance`` in all of an
    instrument's clusters suggests detector bias.
    """
    saved_model = read_model(spark, data_dir, model)
    assigned = assign(
        read_archive_points(spark, data_dir, keep=["sample_id"]), saved_model
    )
    sums = _sum_markers_by_instrument(
        assigned, read_sample_values(spark, data_dir, "instrument"), "cluster_id"
    )
    means = [col(f"sum_{name}") / col("n_points") for name in MARKERS]
    return attach_centres(sums, saved_model).select(
        "instrument",
        "cluster_id",
        "n_points",
        *[mean.alias(name) for mean, name in zip(means, MARKERS)],
        euclidean_distance(means, map(col, MARKERS)).alias("offset_distance"),
    )


@releases_scratch
def instrument_aligned_points(
    spark: SparkSession, data_dir: str, *, model: str = BASELINE_MODEL
) -> DataFrame:
    """Remove instrument bias from every valid cell, so that instruments can be pooled.

    Each instrument's clusters are shifted to their overall means, which preserves real differences
    in composition. Cells whose sample does not map to exactly one instrument are left unchanged.
    """
    by_sample = read_sample_values(spark, data_dir, "instrument").groupBy("sample_id")
    instruments = by_sample.agg(
        F.min("instrument").alias("instrument"), count("*").alias("n_named")
    )
    points = read_archive_points(spark, data_dir, keep=["event_id", "sample_id"])
    assigned = assign(points, read_model(spark, data_dir, model))
    enriched = join_lookup(
        assigned, instruments.filter("n_named = 1"), ["sample_id"], "left"
    )

    group_keys = ["instrument", "cluster_id"]
    cluster_window = Window.partitionBy("cluster_id")
    n = col("n")
    sums = enriched.groupBy(*group_keys).agg(
        count("*").alias("n"), *[F.sum(name).alias(name) for name in MARKERS]
    )
    offsets = [
        (
            F.sum(m).over(cluster_window) / F.sum(n).over(cluster_window) - col(m) / n
        ).alias(m)
        for m in MARKERS
    ]
    shifts = materialise(sums.select(*group_keys, struct(*offsets).alias("shift")))
    aligned = [
        (col(name) + zeroifnull(f"shift.{name}")).alias(name) for name in MARKERS
    ]
    with_shifts = join_lookup(enriched, shifts, group_keys, "left")
    return with_shifts.select("event_id", "sample_id", *group_keys, *aligned)


@releases_scratch
def channel_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Otsu threshold between dim and bright valid events, as a suggested gate bound.

    Returns one row per instrument and channel, with the fraction of events above the ``threshold``.
    ``separation`` approaches 1 for a clearly bimodal channel and is about 0.64 for a unimodal one.
    """
    valid = apply_scatter_gate(read_table(spark, data_dir, "measurements")).select(
        "sample_id", *CHANNELS
    )
    enriched = join_lookup(
        valid, read_sample_values(spark, data_dir, "instrument"), ["sample_id"]
    )
    return find_otsu_thresholds(
        unpivot_channels(enriched, "instrument"), ["instrument", "channel"]
    )


def instrument_drift(
    spark: SparkSession, data_dir: str, *, days: int = 14, jump: float = 0.25
) -> DataFrame:
    """Compare each instrument's daily marker means with a trailing mean, and flag jumps.

    Returns one row per instrument, UTC day and marker. ``trailing_mean`` averages all cells in the
    preceding ``days`` days; ``is_jump`` flags daily means that differ from it by over ``jump``.
    """
    points = read_archive_points(spark, data_dir, keep=["sample_id", "acquired_at"])
    dated = points.filter(isnotnull("acquired_at"))
    dated = dated.withColumn("acquired_date", utc_date("acquired_at"))
    daily = _sum_markers_by_instrument(
        dated, read_sample_values(spark, data_dir, "instrument"), "acquired_date"
    )
    daily = daily.unpivot(
        ["instrument", "acquired_date", "n_points"],
        [col(f"sum_{name}").alias(name) for name in MARKERS],
        "marker",
        "total",
    )
    date_window = Window.partitionBy("instrument", "marker").orderBy(
        unix_date("acquired_date")
    )
    lookback = date_window.rangeBetween(-days, -1)
    means = daily.select(
        "instrument",
        "acquired_date",
        "marker",
        "n_points",
        (col("total") / col("n_points")).alias("day_mean"),
        (F.sum("total").over(lookback) / F.sum("n_points").over(lookback)).alias(
            "trailing_mean"
        ),
    )
    is_jump = F.abs(col("day_mean") - col("trailing_mean")) > jump
    return means.withColumn("is_jump", is_jump.eqNullSafe(True))


@releases_scratch
def approx_channel_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate each instrument's scatter and marker percentiles, over gated and ungated rows.

    Returns one row per instrument, channel and ``pct``, for choosing gate bounds and plot ranges.
    Each ``estimate`` is an observed value, not an interpolated one.
    """
    channels = [*SCATTER_COLUMNS, *MARKERS]
    measurements = read_table(spark, data_dir, "measurements").select(
        "sample_id",
        *[finite_or_null(col(name).cast("double")).alias(name) for name in channels],
    )
    measurements = join_lookup(
        measurements, read_sample_values(spark, data_dir, "instrument"), ["sample_id"]
    )

    def summarise_channel(channel: str) -> Column:
        estimates = approx_percentile(
            channel, [p / 100 for p in percents], PERCENTILE_ACCURACY
        )
        return struct(count(channel).alias("n_values"), estimates.alias("estimates"))

    by_instrument = coalesce_for_sketching(measurements).groupBy("instrument")
    summaries = by_instrument.agg(
        *[summarise_channel(name).alias(name) for name in channels]
    )
    by_percent = map_from_arrays(
        lit(list(percents)).cast("array<bigint>"), "summary.estimates"
    )
    estimates = summaries.unpivot("instrument", channels, "channel", "summary")
    estimates = estimates.select("*", explode(by_percent).alias("pct", "estimate"))
    return estimates.select(
        "instrument", "channel", "pct", "summary.n_values", "estimate"
    )


def _sum_markers_by_instrument(
    points: DataFrame, instruments: DataFrame, group_col: str
) -> DataFrame:
    """Aggregate ``n_points`` and ``sum_<marker>`` by instrument and ``group_col``."""
    per_sample = points.groupBy("sample_id", group_col).agg(
        count("*").alias("n_points"),
        *[F.sum(name).alias(f"sum_{name}") for name in MARKERS],
    )
    totals = [F.sum(name).alias(name) for name in per_sample.columns[2:]]
    return (
        per_sample.join(instruments, "sample_id")
        .groupBy("instrument", group_col)
        .agg(*totals)
    )
