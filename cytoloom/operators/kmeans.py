"""Lloyd's k-means with a fixed number of iterations. Empty clusters are dropped.

Each iteration is one aggregation over cached points. Tasks compute partial sums per centre, so
only k rows per task are shuffled and only k rows are collected. MLlib's k-means is unsuitable
because it does not accept initial centres and keeps empty clusters.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytoloom.functions.matrices import pack_blocks, sum_over_batches
from cytoloom.functions.numbers import require_integer, stable_mean_sql
from cytoloom.model import Model
from cytoloom.operators.assignment import (
    Tally,
    assign,
    join_cluster_lookup,
    tally_batch,
    compute_cluster_stats,
)
from cytoloom.operators.moments import measure_moments
from cytoloom.schema import MARKERS
from cytoloom.workspace import cached

# The standard study fits four clusters in ten iterations.
DEFAULT_K = 4
DEFAULT_ITERATIONS = 10


def init_random_centres(
    k: int = DEFAULT_K, seed: int = 0, features: Sequence[str] = MARKERS
) -> Model:
    """Initialise ``k`` centres with coordinates sampled uniformly from [0, 1).

    This suits markers on a log-like scale near 1. For data far from the unit cube, most clusters
    end up empty and are dropped, so provide custom initial centres instead.
    """
    require_integer("k", k)
    require_integer("seed", seed, minimum=0)
    return Model.from_centres(
        np.random.default_rng(seed).random((k, len(features))), features
    )


def update_centres(assigned: DataFrame, features: Sequence[str] = MARKERS) -> DataFrame:
    """Return ``n_points``, the feature means and ``sse`` for each non-empty cluster."""
    return assigned.groupBy("cluster_id").agg(
        expr("count(*) AS n_points"),
        *[expr(f"{stable_mean_sql(name)} AS `{name}`") for name in features],
        expr("sum(squared_distance) AS sse"),
    )


def compute_cluster_sizes(assigned: DataFrame) -> DataFrame:
    """Return ``n_points`` and ``sse`` for each non-empty cluster."""
    return update_centres(assigned, features=())


def attach_centres(sizes: DataFrame, model: Model) -> DataFrame:
    """Add each cluster's centre to rows keyed by ``cluster_id``."""
    centres = model.to_frame(sizes.sparkSession).drop("n_points")
    return join_cluster_lookup(sizes, centres)


def order_clusters(summary: DataFrame) -> DataFrame:
    """Sort rows numerically by ``cluster_id``."""
    return summary.orderBy("cluster_id")


def lloyd_step(points: DataFrame, model: Model) -> Model:
    """Move each centre to the mean of its points, drop empty clusters and renumber the rest.

    The returned sizes and errors refer to the centres before the update.
    """
    updated_centres = update_centres(assign(points, model), model.features).collect()
    return Model.from_rows(updated_centres, model.features).renumbered()


def fit_kmeans(
    points: DataFrame, start: Model, iterations: int = DEFAULT_ITERATIONS
) -> Model:
    """Run exactly ``iterations`` Lloyd steps from ``start`` and return the fitted model."""
    require_integer("iterations", iterations)
    model = start
    with cached(points):
        for _ in range(iterations):
            model = lloyd_step(points, model)
    return model


def compute_cluster_summary(points: DataFrame, model: Model) -> Model:
    """Compute cluster sizes and errors in one assignment pass, without updating the centres.

    Empty clusters are dropped, and the remaining clusters keep their ids.
    """
    summary = attach_centres(compute_cluster_sizes(assign(points, model)), model)
    return Model.from_rows(summary.collect(), model.features)


def fit_and_summarise(
    points: DataFrame, start: Model, iterations: int = DEFAULT_ITERATIONS
) -> Model:
    """Fit k-means and summarise the final clusters, reading the input only once."""
    with cached(points.select(*start.features)) as coordinates:
        return compute_cluster_summary(
            coordinates, fit_kmeans(coordinates, start, iterations)
        )


@dataclass(frozen=True)
class ConvergenceResult:
    """A fitted model with cluster sizes, its iteration count and whether it converged."""

    model: Model
    iterations: int
    converged: bool


def fit_until_converged(
    points: DataFrame, start: Model, tolerance: float = 1e-4, max_iterations: int = 50
) -> ConvergenceResult:
    """Iterate until no cluster is dropped and no centre moves by more than ``tolerance``."""
    require_integer("max_iterations", max_iterations)
    model, iterations, converged = start, 0, False
    with cached(points.select(*start.features)) as coordinates:
        while model and not converged and iterations < max_iterations:
            previous, model = model, lloyd_step(coordinates, model)
            iterations += 1
            if len(model) == len(previous):
                centre_shifts = np.linalg.norm(model.matrix - previous.matrix, axis=1)
                converged = bool(centre_shifts.max() <= tolerance)
        return ConvergenceResult(
            compute_cluster_summary(coordinates, model), iterations, converged
        )


def fit_multiple_starts(
    points: DataFrame, starts: Mapping[str, Model], iterations: int = DEFAULT_ITERATIONS
) -> dict[str, Model]:
    """Return the equivalent of ``fit_and_summarise`` for each initial model in ``starts``.

    The fits share each scan, so they need no more scans than a single fit. The result is empty if
    there are no points.
    """
    require_integer("iterations", iterations)
    if not starts:
        return {}
    models, (features,) = dict(starts), {start.features for start in starts.values()}
    with cached(pack_blocks(points, features)) as blocks:
        for _ in range(iterations):
            models = {
                name: Model.from_centres(stats.means, features)
                for name, stats in compute_cluster_stats(blocks, models).items()
                if len(stats.winners)
            }
        stats_by_model = compute_cluster_stats(blocks, models)
    return {
        name: build_model_with_stats(models[name], stats)
        for name, stats in stats_by_model.items()
    }


def refine_on_more_features(
    points: DataFrame,
    start: Model,
    features: Sequence[str],
    iterations: int = DEFAULT_ITERATIONS,
) -> Model:
    """Fit and summarise clusters on ``features``, a superset of the features of ``start``.

    The first assignment uses ``start`` unchanged. Later assignments use all features, each divided
    by its standard deviation; constant features are ignored. Centres stay in the original units.
    """
    require_integer("iterations", iterations)
    feature_indices = [features.index(name) for name in start.features]
    centres = np.zeros((len(start), len(features)))
    initial_scales = np.zeros(len(features))
    centres[:, feature_indices], initial_scales[feature_indices] = start.matrix, 1.0

    with cached(pack_blocks(points, features)) as blocks:
        moments = measure_moments(blocks, features)
        if not moments.weight:
            return Model.from_centres([], features)
        stddevs = np.sqrt(moments.covariance.diagonal())
        inv_stddevs = np.divide(
            1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0
        )

        def compute_stats(current_centres: np.ndarray, scales: np.ndarray) -> Tally:
            kernel = partial(tally_batch, centres=current_centres, scales=scales)
            shape = (len(current_centres), 3 + len(features))
            return Tally.from_totals(sum_over_batches(blocks, features, kernel, shape))

        for iteration in range(iterations):
            centres = compute_stats(
                centres, inv_stddevs if iteration else initial_scales
            ).means
        return build_model_with_stats(
            Model.from_centres(centres, features), compute_stats(centres, inv_stddevs)
        )


def build_model_with_stats(model: Model, tally: Tally) -> Model:
    """Build a model of the non-empty clusters with sizes and errors from ``tally``, keeping ids."""
    return Model(
        features=model.features,
        ids=tuple(model.ids[position] for position in tally.winners),
        centres=tuple(model.centres[position] for position in tally.winners),
        sizes=tuple(tally.sizes[tally.winners].tolist()),
        errors=tuple(tally.errors[tally.winners].tolist()),
    )
