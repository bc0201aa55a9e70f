"""Streaming k-means with monthly updates and exponential decay of older cells."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cytoloom.functions.times import utc_month
from cytoloom.model import Model
from cytoloom.operators.assignment import assign
from cytoloom.operators.gating import select_valid_points
from cytoloom.schema import MARKERS, columns_ddl
from cytoloom.session import create_local_df
from cytoloom.sources.catalog import read_model
from cytoloom.sources.versioned import AppendTable, UpsertTable
from cytoloom.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_foreach_batch,
    stream_table,
)
from cytoloom.views import BASELINE_MODEL
from cytoloom.workspace import resolve_output_folder, releases_scratch

POINTS_SCHEMA = f"loaded_month string, {columns_ddl(MARKERS)}, batch_id bigint"

# ``won`` holds the count and coordinate sums of the points assigned to a centre in that month.
MODELS_SCHEMA = (
    "loaded_month string, cluster_id bigint, n_points bigint, weight double, "
    f"{columns_ddl(MARKERS)}, won array<double>"
)


@releases_scratch
def stream_kmeans(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    decay: float = 0.5,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Update a saved model's centres once per UTC load month and store each month's model.

    Each update scales the centre weights by ``decay`` and adds the month's cells, assigned to the
    centres as of the start of that month. Monthly sums accumulate across batches, so the result is
    independent of batch boundaries. Points are also stored so that subsequent months can be
    recomputed when a file for an earlier month arrives late. Returns one row per month and centre,
    with its assigned cell count and its updated weight and coordinates.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_kmeans")
    initial_model = read_model(spark, data_dir, model)
    points = AppendTable(spark, f"{out_dir}/points", POINTS_SCHEMA)
    models = UpsertTable(spark, f"{out_dir}/models", MODELS_SCHEMA, ["loaded_month"])

    def update_models(batch: DataFrame, batch_id: int) -> None:
        points.append(
            batch.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        rows = _recompute_monthly_models(
            points.read(), batch_id, models.read(), initial_model, decay
        )
        models.upsert(create_local_df(spark, rows, MODELS_SCHEMA).coalesce(1), batch_id)

    valid_points = select_valid_points(
        stream_table(spark, data_dir, "measurements", pace), keep=["loaded_at"]
    )
    month = utc_month("loaded_at").alias("loaded_month")
    run_foreach_batch(
        valid_points.select(month, *MARKERS), update_models, out_dir, pace
    )
    return models.read().drop("won")


def _recompute_monthly_models(
    points: DataFrame,
    batch_id: int,
    models: DataFrame,
    initial_model: Model,
    decay: float,
) -> list[tuple]:
    """Return updated model rows for the batch's earliest month and all subsequent months."""
    batch_points = points.filter(col("batch_id") == batch_id)
    batch_months = {
        month for (month,) in batch_points.select("loaded_month").distinct().collect()
    }
    monthly_sums = defaultdict(lambda: np.zeros((len(initial_model), 1 + len(MARKERS))))
    for row in models.collect():
        monthly_sums[row.loaded_month][
            initial_model.ids.index(row.cluster_id)
        ] = row.won

    rows, centres, weights = [], initial_model.matrix, np.zeros(len(initial_model))
    for month in sorted(batch_months | set(monthly_sums)):
        in_month = col("loaded_month") == month
        centres_changed = bool(rows)
        if centres_changed:
            monthly_sums[month] = _sum_by_centre(points.filter(in_month), centres)
        elif month in batch_months:
            monthly_sums[month] += _sum_by_centre(
                batch_points.filter(in_month), centres
            )
        centres, weights = _update_centres(
            centres, weights * decay, monthly_sums[month]
        )
        if centres_changed or month in batch_months:
            rows += [
                (month, cluster_id, int(sums[0]), weight, *centre, sums.tolist())
                for cluster_id, sums, weight, centre in zip(
                    initial_model.ids, monthly_sums[month], weights, centres
                )
            ]
    return rows


def _sum_by_centre(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    clusters = assign(points, Model.from_centres(centres)).groupBy("cluster_id")
    cluster_sums = np.zeros((len(centres), 1 + len(MARKERS)))
    for cluster_id, *sums in clusters.agg(count("*"), *map(F.sum, MARKERS)).collect():
        cluster_sums[cluster_id - 1] = sums
    return cluster_sums


def _update_centres(
    centres: np.ndarray, weights: np.ndarray, cluster_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Move each non-empty cluster's centre to the weighted mean of its old centre and new points."""
    counts = cluster_sums[:, :1]
    new_weights = weights[:, None] + cluster_sums[:, :1]
    weighted_sums = centres * weights[:, None] + cluster_sums[:, 1:]
    return (
        np.divide(weighted_sums, new_weights, out=centres.copy(), where=counts > 0),
        new_weights.ravel(),
    )
