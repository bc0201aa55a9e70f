"""Assign each point to its nearest centre, without a join or a shuffle.

Centres are compared by squared Euclidean distance; ties go to the lowest cluster id.
Expressions are SQL strings because building them with the Column API would cost more than a
k-means iteration on a small table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cytoloom.functions.matrices import (
    map_matrix,
    nearest_centres,
    squared_distances_by_centre,
    sum_over_batches,
)
from cytoloom.functions.numbers import double_sql
from cytoloom.model import Model

# Above this many centre coordinates, the generated method is too long for the JVM to compile,
# and NumPy is faster.
MAX_GENERATED_TERMS = 48


def assign(points: DataFrame, model: Model) -> DataFrame:
    """Add ``cluster_id`` and ``squared_distance`` of the nearest centre."""
    if not model:
        columns = [
            "CAST(NULL AS BIGINT) AS cluster_id",
            "CAST(NULL AS DOUBLE) AS squared_distance",
        ]
        return points.selectExpr("*", *columns).limit(0)
    if len(model) * len(model.features) > MAX_GENERATED_TERMS:
        return _with_kernel_result(points, model, nearest_centres).selectExpr(
            "* EXCEPT (_result)",
            f"{_cluster_id_sql(model, '_result[0]')} AS cluster_id",
            "_result[1] AS squared_distance",
        )

    # Pass the centres as data through a one-row generator. Embedding them in the expression as
    # literals would make Spark compile and warm up new code in every iteration.
    centre_cols = [
        [f"_centre_{i}_{j}" for j in range(len(model.features))]
        for i in range(len(model))
    ]
    coordinates = dict(zip(np.ravel(centre_cols), model.matrix.ravel()))
    fields = ", ".join(
        f"{double_sql(value)} AS {name}" for name, value in coordinates.items()
    )
    with_centres = points.selectExpr("*", f"inline(array(struct({fields})))")
    assigned = assign_to_centre_columns(
        with_centres, model.features, dict(zip(model.ids, centre_cols))
    )
    return assigned.selectExpr(f"* EXCEPT ({', '.join(coordinates)})")


def assign_to_centre_columns(
    df: DataFrame, features: Sequence[str], centres: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Like ``assign``, but read the centres from each row's own columns.

    ``centres`` maps ascending cluster ids to SQL for their coordinates. Null centres are skipped.
    """
    distance_cols = [f"_to_centre_{index}" for index in range(len(centres))]
    distance_exprs = [
        squared_distance_sql(features, centre) for centre in centres.values()
    ]
    min_expr = (
        f"least({', '.join(distance_cols)})"
        if len(distance_cols) > 1
        else distance_cols[0]
    )
    cases = " ".join(
        f"WHEN {name} THEN {cluster_id}L"
        for name, cluster_id in zip(distance_cols, centres)
    )
    distances = [
        f"{expr} AS {name}" for expr, name in zip(distance_exprs, distance_cols)
    ]
    # The generator blocks filter pushdown, which would copy the distance SQL into every filter.
    return df.selectExpr("*", *distances, f"{min_expr} AS _least").selectExpr(
        f"* EXCEPT (_least, {', '.join(distance_cols)})",
        f"inline(array(struct(CASE _least {cases} END AS cluster_id, _least AS squared_distance)))",
    )


def squared_distance_sql(features: Sequence[str], centre: Sequence[str]) -> str:
    """Build SQL for a point's squared distance to a centre given as SQL expressions."""
    diffs = [
        f"(`{name}` - {value})" for name, value in zip(features, centre, strict=True)
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def assign_with_distance(points: DataFrame, model: Model) -> DataFrame:
    """Add ``cluster_id`` and the Euclidean ``distance`` to that centre."""
    return assign(points, model).selectExpr(
        "* EXCEPT (squared_distance)", "sqrt(squared_distance) AS distance"
    )


def assign_with_second_nearest(points: DataFrame, model: Model) -> DataFrame:
    """Like ``assign_with_distance``, but also add ``second_cluster_id`` and ``second_distance``.

    Both are null if the model has only one centre.
    """
    if len(model) < 2:
        return assign_with_distance(points, model).selectExpr(
            "*",
            "CAST(NULL AS BIGINT) AS second_cluster_id",
            "CAST(NULL AS DOUBLE) AS second_distance",
        )
    return _with_kernel_result(points, model, _two_nearest_centres).selectExpr(
        "* EXCEPT (_result)",
        f"{_cluster_id_sql(model, '_result[0]')} AS cluster_id",
        "sqrt(_result[1]) AS distance",
        f"{_cluster_id_sql(model, '_result[2]')} AS second_cluster_id",
        "sqrt(_result[3]) AS second_distance",
    )


def join_cluster_lookup(
    df: DataFrame, clusters: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a small lookup table keyed by one model's ``cluster_id``.

    A model has at most ``MAX_CENTRES`` clusters, so such a table is always safe to broadcast.
    """
    return df.join(broadcast(clusters), "cluster_id", how)


@dataclass(frozen=True)
class Tally:
    """Per-cluster statistics for one model from a pass over the points, in id order."""

    sizes: np.ndarray
    errors: np.ndarray
    distance_sums: np.ndarray
    coordinate_sums: np.ndarray

    @classmethod
    def from_totals(cls, totals: np.ndarray) -> "Tally":
        """Build a tally from a ``tally_batch`` result, or from a sum of such results."""
        return cls(
            totals[:, 0].astype(np.int64), totals[:, 1], totals[:, 2], totals[:, 3:]
        )

    @property
    def winners(self) -> np.ndarray:
        """The indices of the non-empty clusters."""
        return np.flatnonzero(self.sizes)

    @property
    def means(self) -> np.ndarray:
        """The centroid of each non-empty cluster."""
        return self.coordinate_sums[self.winners] / self.sizes[self.winners, None]


def compute_cluster_stats(
    points: DataFrame, models: Mapping[str, Model]
) -> dict[str, Tally]:
    """Compute per-cluster statistics for each model independently, in a single scan.

    All models must use the same features. Tasks return only per-cluster sums.
    """
    if not models:
        return {}
    (features,) = {model.features for model in models.values()}
    matrices = [model.matrix for model in models.values()]
    end_offsets = np.cumsum([len(centres) for centres in matrices])

    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        return np.vstack([tally_batch(batch, centres) for centres in matrices])

    totals = sum_over_batches(
        points, features, aggregate_batch, (end_offsets[-1], 3 + len(features))
    )
    return dict(zip(models, map(Tally.from_totals, np.split(totals, end_offsets[:-1]))))


def tally_batch(
    points: np.ndarray, centres: np.ndarray, scales: np.ndarray | None = None
) -> np.ndarray:
    """Return each cluster's point count and sums of squared distances, distances and coordinates.

    ``scales`` are per-feature multipliers applied only when computing distances.
    """
    distance_inputs = (
        (points, centres) if scales is None else (points * scales, centres * scales)
    )
    nearest_idx, sq_dist = nearest_centres(*distance_inputs)
    weights = [None, sq_dist, np.sqrt(sq_dist), *points.T]
    return np.column_stack(
        [np.bincount(nearest_idx, weight, len(centres)) for weight in weights]
    )


def _two_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return index and squared distance of each point's nearest, then second-nearest, centre."""
    nearest_idx = np.full(len(points), 0)
    second_idx = np.full(len(points), 1)
    nearest_sq_dist, second_sq_dist = np.full((2, len(points)), np.inf)
    for centre_idx, sq_dist in enumerate(squared_distances_by_centre(points, centres)):
        is_nearest = sq_dist < nearest_sq_dist
        np.putmask(second_idx, sq_dist < second_sq_dist, centre_idx)
        np.putmask(second_idx, is_nearest, nearest_idx)
        np.putmask(nearest_idx, is_nearest, centre_idx)
        np.minimum(
            second_sq_dist, np.maximum(nearest_sq_dist, sq_dist), out=second_sq_dist
        )
        np.minimum(nearest_sq_dist, sq_dist, out=nearest_sq_dist)
    return nearest_idx, nearest_sq_dist, second_idx, second_sq_dist


def _with_kernel_result(points: DataFrame, model: Model, kernel: Callable) -> DataFrame:
    """Add an array column ``_result`` with each point's output from ``kernel(points, centres)``."""
    centres = model.matrix
    result = map_matrix(
        lambda batch: np.column_stack(kernel(batch, centres)), model.features
    )
    return points.withColumn("_result", result)


def _cluster_id_sql(model: Model, index_expr: str) -> str:
    ids = ", ".join(f"{cluster_id}L" for cluster_id in model.ids)
    return f"get(array({ids}), CAST({index_expr} AS INT))"
