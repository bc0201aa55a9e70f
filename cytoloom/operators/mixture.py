"""Gaussian mixture model fitted by expectation-maximisation (EM), with one scan per iteration.

MLlib's implementation initialises from a few random points and has no variance floor, so the many
all-zero and saturated cells that instruments produce can make a component's covariance singular.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import prod

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, element_at

from cytoloom.functions.matrices import map_matrix, pack_blocks, sum_over_batches
from cytoloom.functions.numbers import require_integer
from cytoloom.operators.moments import (
    Moments,
    invertible,
    measure_moments,
    scatter_matrix,
)
from cytoloom.workspace import cached

# Minimum component weight, in points, so that empty components keep a non-zero weight.
WEIGHT_FLOOR = 1e-9

# After this many iterations, only the initialisation with the highest likelihood continues.
TRIAL_ITERATIONS = 6

# E-step: maps a batch to responsibilities of shape (n_components, n_points) and log densities.
ExpectationFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Mixture:
    """Weights, means and covariances of a Gaussian mixture, with components ordered by mean."""

    features: tuple[str, ...]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def expectation(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's component membership probabilities and its log density."""
        log_joint = np.empty((len(self.weights), len(points)))
        for i, factor in enumerate(np.linalg.cholesky(self.covariances)):
            whitened = np.linalg.inv(factor) @ (points - self.means[i]).T
            log_normaliser = np.log(np.diag(factor) * np.sqrt(2 * np.pi)).sum()
            log_joint[i] = (
                np.log(self.weights[i]) - log_normaliser - (whitened**2).sum(axis=0) / 2
            )
        max_log_joint = log_joint.max(axis=0)
        unnormalised = np.exp(log_joint - max_log_joint)
        total = unnormalised.sum(axis=0)
        return unnormalised / total, max_log_joint + np.log(total)


def fit_mixture(
    points: DataFrame,
    features: Sequence[str],
    n_components: int = 4,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> Mixture:
    """Run EM until an iteration improves the mean log likelihood by less than ``tolerance``.

    Each initialisation groups points by whether they exceed the mean on a few features, with one
    initialisation per leading feature. They share the first scans, after which only the one with
    the highest likelihood continues. EM never decreases the likelihood, so the result is at least
    as good as every initialisation.
    """
    require_integer("n_components", n_components)
    require_integer("max_iterations", max_iterations)
    if n_components > 2 ** len(features):
        raise ValueError(
            f"{len(features)} features allow at most {2 ** len(features)} components"
        )
    with cached(pack_blocks(points, features)) as blocks:
        overall = measure_moments(blocks, features)

        def init_responsibilities(
            leading_feature: int, batch: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            bit_weights = np.roll(1 << np.arange(len(features)), leading_feature)
            labels = (batch > overall.mean) @ bit_weights % n_components
            return np.arange(n_components)[:, None] == labels, np.zeros(len(batch))

        em_step = partial(_run_em_step, blocks, tuple(features), overall, n_components)
        mixtures, _ = em_step(
            [partial(init_responsibilities, i) for i in range(len(features))]
        )
        previous_log_likelihood = -np.inf
        for iteration in range(1, max_iterations + 1):
            mixtures, log_likelihoods = em_step(
                [mixture.expectation for mixture in mixtures]
            )
            best = mixtures[log_likelihoods.argmax()]
            if iteration >= TRIAL_ITERATIONS:
                if log_likelihoods.max() - previous_log_likelihood < tolerance:
                    break
                mixtures = [best]
            previous_log_likelihood = log_likelihoods.max()
    return best


def predict_memberships(points: DataFrame, mixture: Mixture) -> DataFrame:
    """Add per-component ``probabilities``, the most likely ``component_id`` and ``log_density``."""
    scores = map_matrix(
        lambda batch: np.vstack(mixture.expectation(batch)).T, mixture.features
    )
    probabilities = F.slice("scores", 1, len(mixture.weights))
    return points.withColumn("scores", scores).select(
        *points.columns,
        probabilities.alias("probabilities"),
        array_position(probabilities, array_max(probabilities)).alias("component_id"),
        element_at("scores", -1).alias("log_density"),
    )


def _run_em_step(
    blocks: DataFrame,
    features: tuple[str, ...],
    overall: Moments,
    n_components: int,
    expectations: Sequence[ExpectationFn],
) -> tuple[list[Mixture], np.ndarray]:
    """Run one EM iteration for each E-step function in ``expectations``, sharing a single scan.

    Return the updated mixtures and the mean log likelihoods from before the update.
    """
    shape = (n_components, len(features) + 1, len(features) + 1)

    def compute_sufficient_stats(batch: np.ndarray) -> np.ndarray:
        rows = []
        for responsibilities, log_densities in (
            expectation(batch) for expectation in expectations
        ):
            scatter_matrices = [
                scatter_matrix(batch, overall.mean, weights)
                for weights in responsibilities
            ]
            rows.append(np.append(scatter_matrices, log_densities.sum()))
        return np.array(rows)

    totals = sum_over_batches(
        blocks, features, compute_sufficient_stats, (len(expectations), prod(shape) + 1)
    )
    mixtures = [
        _mixture_from_scatter_matrices(total[:-1].reshape(shape), features, overall)
        for total in totals
    ]
    return mixtures, totals[:, -1] / max(overall.weight, 1)


def _mixture_from_scatter_matrices(
    scatter_matrices: np.ndarray, features: tuple[str, ...], overall: Moments
) -> Mixture:
    components = [
        Moments.from_scatter(scatter, overall.mean) for scatter in scatter_matrices
    ]
    components.sort(key=lambda component: tuple(component.mean))
    weights = np.array(
        [max(component.weight, WEIGHT_FLOOR) for component in components]
    )
    return Mixture(
        features=features,
        weights=weights / weights.sum(),
        means=np.array([component.mean for component in components]),
        covariances=np.array(
            [invertible(component.covariance) for component in components]
        ),
    )
