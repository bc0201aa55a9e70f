"""Jobs that score cells against a saved model and trim outliers by distance to their centre."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_percentile,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    when,
    zeroifnull,
)

from cytoloom.operators.assignment import (
    assign,
    join_cluster_lookup,
    assign_with_distance,
    assign_with_second_nearest,
)
from cytoloom.operators.moments import shape_distances
from cytoloom.operators.skew import coalesce_for_sketching
from cytoloom.operators.trimming import (
    DEFAULT_KEEP_FRACTION,
    flag_kept_points,
    quotas_from_point_counts,
    quotas_from_saved_sizes,
    summarise_trim,
)
from cytoloom.schema import MARKERS
from cytoloom.session import create_local_df
from cytoloom.sources.catalog import read_model
from cytoloom.views import BASELINE_MODEL, FINE_MODEL, read_archive_points
from cytoloom.workspace import (
    materialise,
    require_new_output_path,
    resolve_output_folder,
    releases_scratch,
)

SWEEP_PERCENTS = (50, 80, 90, 95, 99, 100)

# Limits the rank error of an approximate radius to 1/10,000 of the cluster's point count.
RADIUS_ACCURACY = 10_000


def point_residuals(
    spark: SparkSession, data_dir: str, *, model: str = FINE_MODEL
) -> DataFrame:
    """Return each valid cell's nearest and second-nearest clusters, with their distances.

    A cell whose ``second_distance`` is close to its ``distance`` lies on a cluster boundary.
    """
    points = read_archive_points(spark, data_dir, keep=["event_id", "sample_id"])
    return assign_with_second_nearest(points, read_model(spark, data_dir, model)).drop(
        *MARKERS
    )


@releases_scratch
def trim_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    keep: float = DEFAULT_KEEP_FRACTION,
    out_dir: str | None = None,
) -> DataFrame:
    """Split each cluster into kept cells and outliers, write both, and return the kept cells.

    Each cluster keeps exactly the nearest ``keep`` fraction of the cells assigned in this run,
    rounded down. Ties are broken by markers, then event id. The ``cells/side=kept`` and
    ``cells/side=outliers`` partitions are written in one pass and committed together.
    """
    path = require_new_output_path(
        spark, resolve_output_folder(spark, out_dir, "trim_outliers"), "cells"
    )
    points = read_archive_points(spark, data_dir, keep=["event_id"])
    scored = assign_with_distance(points, read_model(spark, data_dir, model))
    flagged = flag_kept_points(
        scored, quotas_from_point_counts(keep), ties=[*MARKERS, "event_id"]
    )
    side = when(col("is_kept"), "kept").otherwise("outliers").alias("side")
    cells = flagged.select("event_id", "cluster_id", *MARKERS, "distance", side)
    cells.write.partitionBy("side").parquet(path)
    return (
        spark.read.schema(cells.schema)
        .parquet(path)
        .filter("side = 'kept'")
        .drop("side")
    )


@releases_scratch
def trim_by_saved_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    keep: float = DEFAULT_KEEP_FRACTION,
) -> DataFrame:
    """Trim the archive using quotas from a model's saved cluster sizes, and summarise each cluster.

    Returns one row per model centre with its ``quota``, assigned and kept counts, maximum kept
    distance (``cutoff``), and marker means of the kept cells. A cluster is not trimmed if its
    quota exceeds its assigned count.
    """
    saved_model = read_model(spark, data_dir, model)
    quota_fn = quotas_from_saved_sizes(saved_model, keep)
    flagged = flag_kept_points(
        assign_with_distance(read_archive_points(spark, data_dir), saved_model),
        quota_fn,
    )
    quotas = [
        (cluster_id, *quota_fn(cluster_id, size))
        for cluster_id, size in zip(saved_model.ids, saved_model.sizes)
    ]
    quotas = create_local_df(spark, quotas, "cluster_id bigint, quota bigint")
    return quotas.join(summarise_trim(flagged, MARKERS), "cluster_id", "left").select(
        "cluster_id",
        "quota",
        zeroifnull("n_points").alias("n_assigned"),
        zeroifnull("n_kept").alias("n_kept"),
        "cutoff",
        *MARKERS,
    )


@releases_scratch
def trim_by_cluster_shape(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    keep: float = DEFAULT_KEEP_FRACTION,
) -> DataFrame:
    """Trim each cluster by Mahalanobis distance, preserving the tails of elongated populations.

    Returns one row per valid cell, with ``is_kept`` and its ``distance`` from the cluster mean in
    standard deviations. Quotas and tie-breaking match ``trim_outliers``.
    """
    points = read_archive_points(spark, data_dir, keep=["event_id"])
    assigned = assign(points, read_model(spark, data_dir, model))
    scored = shape_distances(
        assigned.select("event_id", "cluster_id", *MARKERS), MARKERS
    )
    return flag_kept_points(
        scored, quotas_from_point_counts(keep), ties=[*MARKERS, "event_id"]
    ).drop("cut_no")


@releases_scratch
def trim_fraction_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Compute each cluster's exact radius and error after trimming at several keep percentages.

    Returns one row per cluster and ``keep_percent``. ``cutoff`` is the maximum kept distance and
    ``sse`` is the sum of the kept cells' squared distances. All percentages share the same scans.
    """
    scored = assign_with_distance(
        read_archive_points(spark, data_dir), read_model(spark, data_dir, model)
    )
    flagged = flag_kept_points(
        scored.select("cluster_id", "distance"),
        lambda cluster_id, n_points: [
            n_points * percent // 100 for percent in percents
        ],
        ties=(),
    )
    keep_percent = (
        get(lit(list(percents)), "cut_no").cast("bigint").alias("keep_percent")
    )
    return summarise_trim(flagged).select(
        "cluster_id", keep_percent, "n_kept", "cutoff", "sse"
    )


@releases_scratch
def sample_outlier_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    keep: float = DEFAULT_KEEP_FRACTION,
) -> DataFrame:
    """Compute the fraction of cells trimmed per sample, to detect poorly stained samples.

    Trimming runs over all samples together. Returns one row per sample, including the mean
    distance of all its cells from their centres.
    """
    points = read_archive_points(spark, data_dir, keep=["sample_id"])
    scored = assign_with_distance(points, read_model(spark, data_dir, model))
    flagged = flag_kept_points(
        scored, quotas_from_point_counts(keep), ties=[*MARKERS, "sample_id"]
    )
    n_trimmed = count_if(~col("is_kept"))
    return flagged.groupBy("sample_id").agg(
        count("*").alias("n_points"),
        n_trimmed.alias("n_trimmed"),
        (n_trimmed / count("*")).alias("trimmed_share"),
        avg("distance").alias("mean_distance"),
    )


@releases_scratch
def approx_trim(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    keep: float = DEFAULT_KEEP_FRACTION,
    out_dir: str | None = None,
) -> DataFrame:
    """Trim by an approximate percentile radius, write the kept cells and summarise each cluster.

    Scans the archive twice regardless of its size and never shuffles the points. Returns one row
    per cluster with the radius as ``cutoff`` and the marker means of the kept cells. All cells
    within the radius are kept, including ties.
    """
    path = require_new_output_path(
        spark, resolve_output_folder(spark, out_dir, "approx_trim"), "kept"
    )
    points = read_archive_points(spark, data_dir, keep=["event_id"])
    scored = assign_with_distance(points, read_model(spark, data_dir, model))
    radius = approx_percentile("distance", keep, RADIUS_ACCURACY).alias("cutoff")
    by_cluster = coalesce_for_sketching(scored).groupBy("cluster_id")
    radii = materialise(by_cluster.agg(count("*").alias("n_points"), radius))
    inliers = join_cluster_lookup(scored, radii).filter("distance <= cutoff")
    inliers.select(*scored.columns).write.parquet(path)

    clusters = spark.read.schema(scored.schema).parquet(path).groupBy("cluster_id")
    means = clusters.agg(
        count("*").alias("n_kept"), *[avg(m).alias(m) for m in MARKERS]
    )
    return radii.join(means, "cluster_id")
