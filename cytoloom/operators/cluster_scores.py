"""Clustering quality metrics that avoid pairwise comparisons between points."""

from collections import Counter
from collections.abc import Mapping
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, lit, var_pop

from cytoloom.functions.matrices import squared_distances
from cytoloom.functions.numbers import double_sql, require_finite_variance
from cytoloom.model import Model
from cytoloom.operators.assignment import (
    Tally,
    assign,
    join_cluster_lookup,
    squared_distance_sql,
)
from cytoloom.session import create_local_df


def davies_bouldin(model: Model, stats: Tally) -> float | None:
    """Return the mean of each cluster's maximum spread-to-separation ratio; lower is better."""
    non_empty = stats.winners
    if len(non_empty) < 2:
        return None
    spreads = stats.distance_sums[non_empty] / stats.sizes[non_empty]
    separations = np.sqrt(
        squared_distances(model.matrix[non_empty], model.matrix[non_empty])
    )
    np.fill_diagonal(separations, np.inf)
    return float(((spreads[:, None] + spreads) / separations).max(axis=1).mean())


def adjusted_rand_index(contingency: Mapping[tuple[int, int], int]) -> float:
    """Compute the chance-adjusted agreement of two labellings from their contingency table.

    Python integers keep the pair counts exact; they overflow 64 bits at a few billion points.
    """
    left_sizes, right_sizes = Counter(), Counter()
    for (left_id, right_id), n_points in contingency.items():
        left_sizes[left_id] += n_points
        right_sizes[right_id] += n_points
    shared_pairs, left_pairs, right_pairs = (
        sum(comb(n, 2) for n in counts.values())
        for counts in (contingency, left_sizes, right_sizes)
    )
    n_pairs = comb(left_sizes.total(), 2)
    chance_term = 2 * left_pairs * right_pairs
    denominator = n_pairs * (left_pairs + right_pairs) - chance_term
    return (
        (2 * n_pairs * shared_pairs - chance_term) / denominator if denominator else 1.0
    )


def compute_silhouettes(points: DataFrame, model: Model) -> DataFrame:
    """Return each point's ``cluster_id`` and ``silhouette``, using squared Euclidean distance.

    A point's mean squared distance to a cluster's points is its squared distance to their mean
    plus their variance, so two scans give the exact value.
    """
    features = model.features
    assigned = assign(points, model).select("cluster_id", *features)
    clusters = (
        assigned.groupBy("cluster_id")
        .agg(
            count("*").alias("n_points"),
            *[avg(name).alias(name) for name in features],
            (sum(var_pop(name) for name in features) * count("*")).alias("sse"),
            array(*map(var_pop, features)).alias("variances"),
        )
        .collect()
    )
    for cluster in clusters:
        require_finite_variance(features, cluster.variances)
    means = Model.from_rows(clusters, features)
    if len(means) < 2:
        return assigned.select("cluster_id", lit(0.0).alias("silhouette"))

    distance_exprs = [
        f"{squared_distance_sql(features, list(map(double_sql, mean)))} + {double_sql(sse / n)}"
        for mean, sse, n in zip(means.centres, means.errors, means.sizes)
    ]
    cluster_lookup = create_local_df(
        points.sparkSession,
        zip(means.ids, range(len(means)), means.sizes),
        "cluster_id bigint, own int, n bigint",
    )
    joined = join_cluster_lookup(assigned, cluster_lookup)
    inter_cluster_exprs = [
        f"if(own = {i}, NULL, to_cluster[{i}])" for i in range(len(means))
    ]
    distances = joined.selectExpr(
        "*", f"array({', '.join(distance_exprs)}) AS to_cluster"
    ).selectExpr(
        "cluster_id",
        "to_cluster[own] * try_divide(n, n - 1) AS within",
        f"least({', '.join(inter_cluster_exprs)}) AS nearest_other",
    )
    silhouette = "try_divide(nearest_other - within, greatest(nearest_other, within))"
    return distances.selectExpr(
        "cluster_id", f"coalesce({silhouette}, 0D) AS silhouette"
    )
