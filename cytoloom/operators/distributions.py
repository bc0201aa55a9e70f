"""Exact order statistics for groups of any size: quantiles, deviations, KS distance and AUC."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    first,
    floor,
    isnotnull,
    sort_array,
    var_pop,
)

from cytoloom.functions.numbers import double_sql
from cytoloom.operators.ranking import running_total
from cytoloom.operators.skew import apply_by_group_size, join_lookup
from cytoloom.workspace import materialise

# Each three-decimal value gets its own bin, so ``profile_distribution`` can skip a second scan.
FINE_BINS_PER_UNIT = 2048


def compute_value_ranks(
    values: DataFrame, group_by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return each group's distinct ``value``s with their count ``n`` and its running total.

    Instruments record few decimals, so counting first reduces a large group to a few thousand rows.
    """
    count_expr = count("*") if weight_col is None else F.sum(weight_col)
    value_counts = values.groupBy(*group_by, "value").agg(count_expr.alias("n"))
    return running_total(value_counts, group_by, ["value"], "n")


def quantile(share: float) -> Column:
    """Aggregate ``compute_value_ranks`` output into an exact, linearly interpolated quantile."""
    position = _quantile_position_sql(share)
    lower = f"min(value) FILTER (WHERE running_total > floor({position}))"
    upper = f"min(value) FILTER (WHERE running_total > ceil({position}))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def profile_distribution(
    values: DataFrame, group_by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``n_values``, ``mean``, sample ``sd`` and exact ``q<percentile>``.

    A fine-grained histogram locates the bins containing the quantiles, so only the values in those
    bins need to be ranked.
    """
    binned = values.withColumn("bin", floor(col("value") * FINE_BINS_PER_UNIT))
    bins = binned.groupBy(*group_by, "bin").agg(
        count("*").alias("n"),
        F.min("value").alias("value"),
        F.max("value").alias("bin_max"),
        avg("value").alias("bin_mean"),
        var_pop("value").alias("bin_variance"),
    )
    bins = materialise(running_total(bins, group_by, ["bin"], "n"))

    means = bins.groupBy(*group_by).agg(expr("sum(n * bin_mean) / sum(n) AS mean"))
    sum_of_squares = "sum(n * (bin_variance + (bin_mean - mean) * (bin_mean - mean)))"
    moments = bins.join(means, list(group_by)).groupBy(*group_by)
    moments = moments.agg(
        F.sum("n").alias("n_values"),
        first("mean").alias("mean"),
        expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS sd"),
    )
    ranks = _rank_quantile_bins(binned, bins, group_by, [p / 100 for p in percentiles])
    quantiles = [quantile(p / 100).alias(f"q{p}") for p in percentiles]
    return moments.join(ranks.groupBy(*group_by).agg(*quantiles), list(group_by))


def compute_robust_summary(
    points: DataFrame, key: str, markers: Sequence[str]
) -> DataFrame:
    """Return count, min, max, exact median and median absolute deviation per key and ``marker``.

    Groups that fit in one task are sorted within it, using a single shuffle. Larger groups are
    ranked across range partitions twice: once for the median and once for the deviations from it.
    """
    return apply_by_group_size(
        points,
        [key],
        small=lambda df: _summarise_small_groups(df, key, markers),
        large=lambda df: _summarise_large_groups(df, key, markers),
    )


def compute_ks_distance(
    points: DataFrame, key: str, markers: Sequence[str]
) -> DataFrame:
    """Return the Kolmogorov-Smirnov distance to the pooled data per non-null key and ``marker``.

    The difference between the two empirical CDFs peaks at or just before one of the group's
    values, so they only need to be compared at those values.
    """
    cdf_exprs = [
        "running_total / group_total AS at",
        "(running_total - n) / group_total AS below",
    ]
    pooled = compute_value_ranks(_unpivot_markers(points, key, markers), ["marker"])
    pooled = pooled.selectExpr(
        "marker", "value", f"struct({', '.join(cdf_exprs)}) AS pool"
    )
    group_ranks = apply_by_group_size(
        points.filter(isnotnull(key)),
        [key],
        small=lambda df: _rank_small_groups(df, key, markers),
        large=lambda df: compute_value_ranks(
            _unpivot_markers(df, key, markers), [key, "marker"]
        ),
    )
    joined = join_lookup(
        group_ranks.selectExpr("*", *cdf_exprs),
        materialise(pooled),
        ["marker", "value"],
    )
    return joined.groupBy(key, "marker").agg(
        F.sum("n").alias("n_points"),
        expr("max(greatest(at - pool.at, pool.below - below)) AS ks_distance"),
    )


def compute_one_vs_rest_auc(
    values: DataFrame, key: str, labels: Sequence[int], group_col: str
) -> DataFrame:
    """Return the exact one-vs-rest ROC ``auc`` per ``key`` and ``group_col``, using mean ranks.

    The AUC is the probability that a key's ``value`` exceeds that of another key; ties count as
    half. ``labels`` lists all values of the low-cardinality ``key``, such as a model's cluster ids.
    """
    label_counts_sql = ", ".join(
        f"{label}L, count_if({key} = {label})" for label in labels
    )
    value_counts = values.groupBy(group_col, "value").agg(
        count("*").alias("n"), expr(f"map({label_counts_sql}) AS by_key")
    )
    ranks = running_total(value_counts, [group_col], ["value"], "n").selectExpr(
        "*",
        "running_total - (n - 1) / 2 AS mid_rank",
        f"explode(by_key) AS ({key}, count)",
    )
    auc_numerator = "sum(count * mid_rank) / sum(count) - (sum(count) + 1) / 2"
    return (
        ranks.filter("count > 0")
        .groupBy(key, group_col)
        .agg(
            F.sum("count").alias("n_values"),
            expr(f"try_divide({auc_numerator}, max(group_total) - sum(count)) AS auc"),
        )
    )


def _quantile_position_sql(share: float) -> str:
    """Return SQL for a quantile's zero-based, possibly fractional index in its sorted group."""
    return f"({double_sql(share)} * (group_total - 1))"


def _rank_quantile_bins(
    binned: DataFrame,
    bins: DataFrame,
    group_by: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Return ``compute_value_ranks`` rows for only the bins that contain a requested quantile."""
    predicates = [
        f"running_total > floor({position}) AND running_total - n <= ceil({position})"
        for position in map(_quantile_position_sql, probabilities)
    ]
    quantile_bins = bins.filter(" OR ".join(predicates))
    if quantile_bins.filter("value < bin_max").isEmpty():
        return quantile_bins
    offsets = quantile_bins.selectExpr(
        *group_by, "bin", "running_total - n AS n_before", "group_total AS n_all"
    )
    bin_values = join_lookup(binned, offsets, [*group_by, "bin"])
    return compute_value_ranks(bin_values, offsets.columns).withColumns(
        {"running_total": expr("running_total + n_before"), "group_total": col("n_all")}
    )


def _unpivot_markers(points: DataFrame, key: str, markers: Sequence[str]) -> DataFrame:
    return points.unpivot(key, list(markers), "marker", "value")


def _collect_sorted_values(
    points: DataFrame, key: str, markers: Sequence[str]
) -> DataFrame:
    """Return ``n_points`` and the ``sorted`` values per key and ``marker``.

    Each group must fit in a single task.
    """
    sorted_arrays = [sort_array(collect_list(name)).alias(name) for name in markers]
    groups = points.groupBy(key).agg(count("*").alias("n_points"), *sorted_arrays)
    return groups.unpivot([key, "n_points"], list(markers), "marker", "sorted")


def _rank_small_groups(
    points: DataFrame, key: str, markers: Sequence[str]
) -> DataFrame:
    """Rank values using the ``compute_value_ranks`` schema, keeping duplicates as separate rows."""
    groups = _collect_sorted_values(points, key, markers)
    return groups.selectExpr("*", "posexplode(sorted) AS (i, value)").selectExpr(
        key,
        "marker",
        "value",
        "1L AS n",
        "i + 1L AS running_total",
        "n_points AS group_total",
    )


def _summarise_small_groups(
    points: DataFrame, key: str, markers: Sequence[str]
) -> DataFrame:
    def median_sql(array_col: str) -> str:
        return f"({array_col}[int((n_points - 1) div 2)] + {array_col}[int(n_points div 2)]) / 2"

    return (
        _collect_sorted_values(points, key, markers)
        .selectExpr("*", f"{median_sql('sorted')} AS median_value")
        .selectExpr(
            "*",
            "sort_array(transform(sorted, x -> abs(x - median_value))) AS deviations",
        )
        .selectExpr(
            key,
            "marker",
            "n_points",
            "sorted[0] AS min_value",
            "element_at(sorted, -1) AS max_value",
            "median_value",
            f"{median_sql('deviations')} AS mad",
        )
    )


def _summarise_large_groups(
    points: DataFrame, key: str, markers: Sequence[str]
) -> DataFrame:
    group_by = [key, "marker"]
    ranks = compute_value_ranks(_unpivot_markers(points, key, markers), group_by)
    medians = ranks.groupBy(*group_by).agg(
        F.sum("n").alias("n_points"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        quantile(0.5).alias("median_value"),
    )
    medians = materialise(medians)
    deviation = F.abs(col("value") - col("median_value"))
    deviations = join_lookup(ranks, medians, group_by).withColumn("value", deviation)
    mads = (
        compute_value_ranks(deviations, group_by, "n")
        .groupBy(*group_by)
        .agg(quantile(0.5).alias("mad"))
    )
    return medians.join(mads, group_by)
