"""Fit a separate k-means model for each group of points in a single job.

Most groups are small: one shuffle sends each to a task, which runs all its iterations. Groups too
large for one task stay distributed and take one pass per iteration, with their centres stored in a
lookup table. Both paths have the same semantics as ``kmeans.fit_and_summarise``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    avg,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    struct,
)

from cytoloom.functions.matrices import to_matrix
from cytoloom.functions.numbers import require_integer
from cytoloom.model import Model
from cytoloom.operators.assignment import Tally, assign_to_centre_columns, tally_batch
from cytoloom.operators.kmeans import DEFAULT_ITERATIONS
from cytoloom.operators.skew import apply_by_group_size, choose_lookup_join
from cytoloom.schema import columns_ddl
from cytoloom.workspace import cached, materialise


def cluster_each_group(
    points: DataFrame, key: str, start: Model, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return a cluster summary per non-null ``key``, initialising every fit from ``start``."""
    require_integer("iterations", iterations)
    return apply_by_group_size(
        points.select(key, *start.features),
        [key],
        small=lambda df: _fit_small_groups(df, key, start, iterations),
        large=lambda df: _fit_large_groups(df, key, start, iterations),
    )


def _fit_small_groups(
    points: DataFrame, key: str, start: Model, iterations: int
) -> DataFrame:
    features = start.features
    initial_centres = start.matrix

    def fit_group(group: pa.Table) -> pa.Table:
        coordinates = to_matrix(group, features)
        centres = initial_centres
        for _ in range(iterations):
            centres = Tally.from_totals(tally_batch(coordinates, centres)).means
        stats = Tally.from_totals(tally_batch(coordinates, centres))
        non_empty = stats.winners
        columns = [
            group[key].take(np.zeros_like(non_empty)),
            non_empty + 1,
            stats.sizes[non_empty],
            *centres[non_empty].T,
        ]
        return pa.table(columns, names=[key, "cluster_id", "n_points", *features])

    key_type = points.schema[key].dataType.simpleString()
    schema = (
        f"{key} {key_type}, cluster_id bigint, n_points bigint, {columns_ddl(features)}"
    )
    return points.groupBy(key).applyInArrow(fit_group, schema)


def _fit_large_groups(
    points: DataFrame, key: str, start: Model, iterations: int
) -> DataFrame:
    """Run distributed k-means, storing each group's centres as a flat array in one lookup row.

    The array shrinks as empty clusters are dropped.
    """
    features = start.features
    n_features = len(start.features)
    centre_exprs = {
        position
        + 1: [
            f"get(centres, {position * n_features + axis})"
            for axis in range(n_features)
        ]
        for position in range(len(start))
    }

    with cached(points):
        initial_centres = lit(start.matrix.ravel().tolist())
        centres = materialise(
            points.select(key).distinct().withColumn("centres", initial_centres)
        )
        # The lookup table never grows, so the join strategy only needs to be chosen once.
        join = choose_lookup_join(centres)

        def group_by_cluster(current_centres: DataFrame) -> GroupedData:
            assigned = assign_to_centre_columns(
                join(points, current_centres, [key]), features, centre_exprs
            )
            return assigned.groupBy(key, "cluster_id")

        sorted_means = flatten(
            sort_array(collect_list(struct("cluster_id", "mean")))["mean"]
        )
        for _ in range(iterations):
            means = group_by_cluster(centres).agg(
                array(*map(avg, features)).alias("mean")
            )
            centres = materialise(means.groupBy(key).agg(sorted_means.alias("centres")))
        sizes = materialise(group_by_cluster(centres).agg(count("*").alias("n_points")))

    offset_sql = f"int(cluster_id - 1) * {n_features}"
    feature_exprs = [
        f"centres[{offset_sql} + {axis}] AS `{name}`"
        for axis, name in enumerate(features)
    ]
    return sizes.join(centres, key).selectExpr(
        key, "cluster_id", "n_points", *feature_exprs
    )
