"""Cluster stability: how sensitive a clustering is to which samples are included."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from cytoloom.functions.matrices import pack_blocks, sum_over_batches
from cytoloom.functions.numbers import require_integer
from cytoloom.model import Model
from cytoloom.operators.assignment import Tally, tally_batch
from cytoloom.workspace import cached

# A row's half-sample membership bitmask is stored alongside its coordinates as a double.
MAX_HALF_SAMPLES = 52


def half_sample_bitmask(key: str, seed: int) -> Column:
    """Return a bitmask with bit ``i`` set if the key is in the ``i``-th random half-sample."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 64 - MAX_HALF_SAMPLES)


def refit_on_half_samples(
    points: DataFrame,
    key: str,
    initial_model: Model,
    n_halves: int,
    iterations: int,
    seed: int,
) -> np.ndarray:
    """Fit k-means on several random half-samples of the keys and return each fit's centres.

    All fits share each scan. The result has shape (half-samples, centres, features). An empty
    cluster keeps its centre, so a given index refers to the same cluster in every fit.
    """
    require_integer("n_halves", n_halves, minimum=2)
    require_integer("iterations", iterations)
    if n_halves > MAX_HALF_SAMPLES:
        raise ValueError(f"n_halves must be at most {MAX_HALF_SAMPLES}, got {n_halves}")
    fits = np.tile(initial_model.matrix, (n_halves, 1, 1))

    def iter_half_samples(batch: np.ndarray) -> Iterator[np.ndarray]:
        coordinates = batch.T[:-1]
        bitmasks = batch[:, -1].astype(np.int64)
        return (
            coordinates.compress(bitmasks >> i & 1, axis=1).T for i in range(n_halves)
        )

    def tally_half_samples(batch: np.ndarray) -> np.ndarray:
        return np.stack(list(map(tally_batch, iter_half_samples(batch), fits)))

    columns = [*initial_model.features, "_halves"]
    shape = (n_halves, len(initial_model), 3 + len(initial_model.features))
    with cached(
        pack_blocks(
            points.withColumn("_halves", half_sample_bitmask(key, seed)), columns
        )
    ) as blocks:
        for _ in range(iterations):
            totals = sum_over_batches(blocks, columns, tally_half_samples, shape)
            for centres, tally in zip(fits, map(Tally.from_totals, totals)):
                centres[tally.winners] = tally.means
    return fits
