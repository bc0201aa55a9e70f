"""Landmark-based non-linear 2D embedding that scales to any number of points.

k-means over all points selects a few hundred landmarks that cover the data. These are embedded with
t-SNE (van der Maaten and Hinton, 2008), at a cost independent of the number of points. Each point's
coordinates are then interpolated from its nearest landmarks, in one scan and without a shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from cytoloom.functions.matrices import (
    map_matrix,
    pack_blocks,
    squared_distances,
    sum_over_batches,
    to_matrix,
)
from cytoloom.functions.numbers import require_integer
from cytoloom.operators.moments import principal_axes
from cytoloom.operators.skew import coalesce_for_sketching
from cytoloom.workspace import cached

LANDMARK_ITERATIONS = 2
LAYOUT_STEPS = 400
PLACEMENT_STEPS = 3

# Approximate number of nearest landmarks that influence a landmark and a point, respectively.
LANDMARK_NEIGHBOURS = 20
POINT_NEIGHBOURS = 8

# Points per block, sized so that the point-to-landmark distance matrix fits in the CPU cache.
BLOCK_POINTS = 256


def embed(
    points: DataFrame, features: Sequence[str], n_landmarks: int, seed: int = 0
) -> DataFrame:
    """Add the embedding coordinates ``map_x`` and ``map_y``.

    Only proximity is meaningful; the axes are arbitrary. The input is read three times.
    """
    require_integer("n_landmarks", n_landmarks)
    landmarks = _choose_landmarks(points, features, n_landmarks, seed)
    if len(landmarks) < 2:
        return points.withColumns({"map_x": lit(0.0), "map_y": lit(0.0)})
    embedding = _fit_tsne(landmarks)

    def embed_batch(batch: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                _place(block, embedding)
                for block in _iter_shifted_squared_distances(batch, landmarks)
            ]
        )

    embedded = points.withColumn("_place", map_matrix(embed_batch, features))
    return embedded.selectExpr(
        "* EXCEPT (_place)", "_place[0] AS map_x", "_place[1] AS map_y"
    )


def _choose_landmarks(
    points: DataFrame, features: Sequence[str], n: int, seed: int
) -> np.ndarray:
    """Sample up to ``n`` distinct points as landmarks and refine them with k-means."""
    sampled = (
        coalesce_for_sketching(points)
        .orderBy(xxhash64(lit(seed), *points.columns))
        .limit(n)
    )
    landmarks = np.unique(to_matrix(sampled.toArrow(), features), axis=0)

    def sum_by_landmark(batch: np.ndarray) -> np.ndarray:
        nearest = np.concatenate(
            [
                block.argmin(axis=1)
                for block in _iter_shifted_squared_distances(batch, landmarks)
            ]
        )
        return np.column_stack(
            [np.bincount(nearest, w, len(landmarks)) for w in (None, *batch.T)]
        )

    with cached(pack_blocks(points, features)) as blocks:
        for _ in range(LANDMARK_ITERATIONS):
            shape = (len(landmarks), 1 + len(features))
            sums = sum_over_batches(blocks, features, sum_by_landmark, shape)
            sums = sums[sums[:, 0] > 0]
            landmarks = sums[:, 1:] / sums[:, :1]
    return landmarks


def _iter_shifted_squared_distances(
    points: np.ndarray, landmarks: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield blocks of squared distances to the landmarks, minus each point's squared norm.

    Each block takes a single matrix multiplication.
    """
    coefficients = -2 * landmarks.T
    offsets = (landmarks**2).sum(axis=1)
    for start in range(0, len(points), BLOCK_POINTS):
        yield points[start : start + BLOCK_POINTS] @ coefficients + offsets


def _compute_affinities(sq_distances: np.ndarray, n_neighbours: int) -> np.ndarray:
    """Return row-normalised Gaussian weights that decay to near zero by the n-th neighbour."""
    shifted = sq_distances - sq_distances.min(axis=1, keepdims=True)
    bandwidth = np.partition(shifted, n_neighbours - 1, axis=1)[:, [n_neighbours - 1]]
    weights = np.exp(-3 * shifted / np.maximum(bandwidth, 1e-12))
    return weights / weights.sum(axis=1, keepdims=True)


def _fit_tsne(landmarks: np.ndarray) -> np.ndarray:
    """Fit t-SNE using PCA initialisation and gradient descent with momentum."""
    n = len(landmarks)
    sq_distances = squared_distances(landmarks, landmarks)
    np.fill_diagonal(sq_distances, np.inf)
    affinities = _compute_affinities(sq_distances, min(LANDMARK_NEIGHBOURS, n - 1))
    affinities = (affinities + affinities.T) / (2 * n)

    variances, axes = principal_axes(np.cov(landmarks.T))
    embedding = (
        (landmarks - landmarks.mean(axis=0)) @ axes[:2].T / np.sqrt(variances[0])
    )
    velocity = np.zeros_like(embedding)
    for step in range(LAYOUT_STEPS):
        t_kernel = 1 / (1 + squared_distances(embedding, embedding))
        np.fill_diagonal(t_kernel, 0)
        # Early exaggeration lets clusters form before they spread out.
        attraction = 4 * affinities if step < LAYOUT_STEPS // 4 else affinities
        forces = (attraction - t_kernel / t_kernel.sum()) * t_kernel
        velocity = 0.8 * velocity + n / 4 * (
            forces @ embedding - forces.sum(axis=1)[:, None] * embedding
        )
        embedding += velocity
    return embedding


def _place(sq_distances: np.ndarray, embedding: np.ndarray) -> np.ndarray:
    """Embed each point as an iteratively reweighted mean of its nearest landmarks' coordinates.

    Landmarks that are distant in the embedding are downweighted. A plain mean would put a point
    between two clusters if one of its landmarks belonged to the other cluster.
    """
    k = min(POINT_NEIGHBOURS, len(embedding))
    nearest = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
    landmark_coords = embedding[nearest]
    weights = affinities = _compute_affinities(
        np.take_along_axis(sq_distances, nearest, axis=1), k
    )
    for _ in range(PLACEMENT_STEPS):
        coords = np.einsum("nk,nkd->nd", weights, landmark_coords) / weights.sum(
            axis=1, keepdims=True
        )
        weights = affinities / (
            1 + ((landmark_coords - coords[:, None]) ** 2).sum(axis=2)
        )
    return coords
