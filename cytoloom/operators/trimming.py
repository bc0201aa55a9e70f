"""Exact outlier trimming: each cluster keeps a quota of the points nearest to its centre.

Ranking a cluster with a window would sort all its points in one task. Trimming only needs to know
which side of the cutoff a point is on, so distance histograms narrow each cutoff down to a small
band. Points outside the band are flagged by a comparison, without a shuffle; only the band is
shuffled and ranked. The histograms affect performance but never the result.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, expr

from cytoloom.functions.numbers import require_integer
from cytoloom.model import Model
from cytoloom.operators.assignment import join_cluster_lookup, assign_with_distance
from cytoloom.operators.kmeans import DEFAULT_ITERATIONS, fit_and_summarise
from cytoloom.operators.ranking import repeat_rows, running_total
from cytoloom.operators.skew import get_max_group_rows
from cytoloom.schema import MARKERS
from cytoloom.session import create_local_df
from cytoloom.workspace import cached, materialise, scratch_scope

# The standard study drops the farthest 10% of each cluster.
DEFAULT_KEEP_FRACTION = 0.9

# The first histogram uses log-scale bins, so it needs no range. Later ones use equal-width bins.
BINS_PER_DOUBLING = 64
BINS_PER_BAND = 4096

# Maps a cluster's id and point count to the number of points to keep for each cutoff.
QuotaFunction = Callable[[int, int], Sequence[int]]


class CutoffBand(NamedTuple):
    """The distance range, ``low`` to ``high``, that holds a cutoff and ``n_inside`` points."""

    cluster_id: int
    cut_no: int
    quota: int
    low: float = 0.0
    high: float = 0.0
    n_nearer: int = 0
    n_inside: int = 0


_CUTOFF_SCHEMA = (
    "cluster_id bigint, cut_no int, _quota bigint, _low double, _high double, "
    "_n_nearer bigint, _n_inside bigint"
)


def quotas_from_point_counts(keep: float = DEFAULT_KEEP_FRACTION) -> QuotaFunction:
    """Build quotas as the fraction ``keep`` of each cluster's point count, rounded down."""
    if not 0 <= keep <= 1:
        raise ValueError(f"keep must lie between 0 and 1, got {keep!r}")
    return lambda cluster_id, n_points: [int(n_points * keep)]


def quotas_from_saved_sizes(
    model: Model, keep: float = DEFAULT_KEEP_FRACTION
) -> QuotaFunction:
    """Build quotas as a fraction of the model's saved sizes, which may come from other data."""
    if None in model.sizes:
        raise ValueError("the model has no saved sizes")
    saved_sizes = dict(zip(model.ids, model.sizes))
    quota_fn = quotas_from_point_counts(keep)
    return lambda cluster_id, n_points: quota_fn(cluster_id, saved_sizes[cluster_id])


def flag_kept_points(
    scored: DataFrame, quota_fn: QuotaFunction, ties: Sequence[str] = MARKERS
) -> DataFrame:
    """Add ``is_kept`` to points that have a ``cluster_id`` and a ``distance``.

    Distance ties are broken by the ``ties`` columns, nulls last. If ``quota_fn`` returns several
    quotas, each point appears once per quota, identified by the zero-based ``cut_no``. The input is
    read three times regardless of its size, so cache it if it is expensive to compute.
    """
    bands, candidates = find_cutoff_bands(scored, quota_fn)
    max_rows = get_max_group_rows(scored)
    order = [asc_nulls_last(name) for name in ("distance", *ties)]
    columns = [*scored.columns, "cut_no", "is_kept"]

    outside_bands = _join_cutoffs(scored, bands).filter(
        "distance NOT BETWEEN _low AND _high"
    )
    flagged = outside_bands.withColumn("is_kept", expr("distance < _low")).select(
        *columns
    )
    for rank_fn, selected in (
        (_rank_small_bands, [band for band in bands if band.n_inside <= max_rows]),
        (_rank_tied_bands, [band for band in bands if band.n_inside > max_rows]),
    ):
        if selected:
            flagged = flagged.union(
                rank_fn(_filter_to_bands(candidates, selected), order).select(*columns)
            )
    return flagged


def trim_outliers(
    scored: DataFrame, quota_fn: QuotaFunction, ties: Sequence[str] = MARKERS
) -> DataFrame:
    """Return the points that fall within their cluster's quota."""
    return (
        flag_kept_points(scored, quota_fn, ties)
        .filter("is_kept")
        .select(*scored.columns)
    )


def summarise_trim(flagged: DataFrame, features: Sequence[str] = ()) -> DataFrame:
    """Summarise each cluster and cutoff: size, and kept points' count, radius, SSE and means."""
    return flagged.groupBy("cluster_id", "cut_no").agg(
        expr("count(*) AS n_points"),
        expr("count_if(is_kept) AS n_kept"),
        expr("max(distance) FILTER (WHERE is_kept) AS cutoff"),
        expr("sum(distance * distance) FILTER (WHERE is_kept) AS sse"),
        *[
            expr(f"avg(`{name}`) FILTER (WHERE is_kept) AS `{name}`")
            for name in features
        ],
    )


def trim_and_recluster(
    points: DataFrame,
    saved_model: Model,
    initial_model: Model,
    keep: float = DEFAULT_KEEP_FRACTION,
    iterations: int = DEFAULT_ITERATIONS,
) -> Model:
    """Trim outliers using a saved model's centres and sizes, then recluster the rest."""
    scored = assign_with_distance(points.select(*saved_model.features), saved_model)
    inliers = trim_outliers(
        scored, quotas_from_saved_sizes(saved_model, keep), saved_model.features
    )
    return fit_and_summarise(inliers, initial_model, iterations)


def fit_trimmed_kmeans(
    points: DataFrame,
    initial_model: Model,
    keep: float = DEFAULT_KEEP_FRACTION,
    iterations: int = DEFAULT_ITERATIONS,
) -> Model:
    """Fit k-means, updating each centre to the mean of only its kept points in every iteration.

    Clusters with no kept points are dropped. Sizes count all points assigned in the last iteration.
    """
    require_integer("iterations", iterations)
    model = initial_model
    features = initial_model.features
    quota_fn = quotas_from_point_counts(keep)
    with cached(points.select(*features)) as coordinates, scratch_scope():
        for _ in range(iterations):
            flagged = flag_kept_points(
                assign_with_distance(coordinates, model), quota_fn, features
            )
            updated_clusters = (
                summarise_trim(flagged, features).filter("n_kept > 0").collect()
            )
            model = Model.from_rows(updated_clusters, features).renumbered()
    return model


def find_cutoff_bands(
    scored: DataFrame, quota_fn: QuotaFunction
) -> tuple[list[CutoffBand], DataFrame]:
    """Narrow each cutoff band until it fits in one task or contains a single distinct distance.

    Also returns a superset of the points in the bands. If the initial bands are large, their points
    are materialised and later passes read only those: usually less than 1% of the input.
    """
    log_bin = expr(f"floor(log2(distance) * {BINS_PER_DOUBLING})")
    bands = [
        _narrow_band(CutoffBand(cluster_id, cut_no, quota), bins)
        for (cluster_id,), bins in _collect_histograms(
            scored, ["cluster_id"], log_bin
        ).items()
        for cut_no, quota in enumerate(quota_fn(cluster_id, sum(n for _, _, n in bins)))
    ]
    max_rows = get_max_group_rows(scored)
    if all(band.n_inside <= max_rows for band in bands):
        return bands, scored

    distinct_bands = {(band.cluster_id, band.low): band for band in bands}.values()
    candidates = materialise(
        _filter_to_bands(scored, distinct_bands).select(*scored.columns)
    )
    linear_bin = expr(f"floor((distance - _low) / (_high - _low) * {BINS_PER_BAND})")
    while oversized := [
        band for band in bands if band.n_inside > max_rows and band.low < band.high
    ]:
        histograms = _collect_histograms(
            _filter_to_bands(candidates, oversized),
            ["cluster_id", "cut_no"],
            linear_bin,
        )
        narrowed = {
            band: _narrow_band(band, histograms[band.cluster_id, band.cut_no])
            for band in oversized
        }
        bands = [narrowed.get(band, band) for band in bands]
    return bands, candidates


def _collect_histograms(
    df: DataFrame, key: list[str], bin_no: Column
) -> dict[tuple, list[tuple]]:
    """Collect the minimum distance, maximum distance and count of each non-empty bin, per key."""
    bins = df.groupBy(*key, bin_no).agg(
        expr("min(distance)"), expr("max(distance)"), expr("count(*)")
    )
    histograms = defaultdict(list)
    for *group, _, low, high, n_points in bins.collect():
        histograms[tuple(group)].append((low, high, n_points))
    return histograms


def _narrow_band(band: CutoffBand, bins: Iterable[tuple]) -> CutoffBand:
    """Narrow the band to the bin where the cumulative count reaches the quota, or else the last."""
    n_nearer = band.n_nearer
    for low, high, n_points in sorted(bins):
        band = band._replace(low=low, high=high, n_nearer=n_nearer, n_inside=n_points)
        n_nearer += n_points
        if n_nearer >= band.quota:
            break
    return band


def _join_cutoffs(scored: DataFrame, bands: Iterable[CutoffBand]) -> DataFrame:
    return join_cluster_lookup(
        scored, create_local_df(scored.sparkSession, bands, _CUTOFF_SCHEMA)
    )


def _filter_to_bands(scored: DataFrame, bands: Iterable[CutoffBand]) -> DataFrame:
    return _join_cutoffs(scored, bands).filter("distance BETWEEN _low AND _high")


def _rank_small_bands(band: DataFrame, order: Sequence[Column]) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("cluster_id", "cut_no").orderBy(*order)
    )
    return band.withColumn("is_kept", row_number <= expr("_quota - _n_nearer"))


def _rank_tied_bands(band: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rank large single-distance bands: collapse duplicates to counts, rank, then expand again."""
    counted = band.groupBy(*band.columns).agg(count("*").alias("_n_copies"))
    ranked = running_total(
        counted, ["cluster_id", "cut_no"], [*order, *band.columns], "_n_copies"
    )
    n_dropped = "least(_n_copies, greatest(0, _n_nearer + running_total - _quota))"
    split_counts = ranked.selectExpr(
        "*",
        f"stack(2, true, _n_copies - {n_dropped}, false, {n_dropped}) AS (is_kept, _n_rows)",
    )
    return repeat_rows(split_counts, "_n_rows")
