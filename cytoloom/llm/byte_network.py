"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max pooling
and a hidden layer to produce one logit. The sigmoid of the mean logit gives the probability.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

CHUNK_BYTES = 128
FILTER_BYTES = 6
N_FILTERS = 16
N_HIDDEN = 16

# Chunks overlap by more than the filter width, so every convolution window fits in some chunk.
CHUNK_STRIDE = 120

# Number of chunks pooled at once, small enough to keep the activations in the CPU cache.
CHUNKS_PER_BATCH = 1024

_N_CONV_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1


def chunks_of(text: bytes) -> np.ndarray:
    """Return one row of bytes per chunk. The last is end-aligned; short texts are zero-padded."""
    text = text.ljust(CHUNK_BYTES, b"\0")
    last_start = len(text) - CHUNK_BYTES
    chunks = [
        text[start : start + CHUNK_BYTES]
        for start in (*range(0, last_start, CHUNK_STRIDE), last_start)
    ]
    return np.frombuffer(b"".join(chunks), np.uint8).reshape(-1, CHUNK_BYTES)


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[k, b]`` holds each filter's weight for byte b at offset k."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random weights with a zero output layer, so every text has probability 0.5."""
        weights = (
            rng.normal(0, 0.2, (FILTER_BYTES, 256, N_FILTERS)),
            rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
            *(np.zeros(size) for size in (N_HIDDEN, N_HIDDEN, 1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, chunked_texts: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the probability of label 1 for each chunked text."""
        # Precompute byte-pair tables to halve the number of lookups.
        pair_tables = self.filters[0::2, :, None] + self.filters[1::2, None]
        pair_tables = pair_tables.reshape(-1, 256 * 256, N_FILTERS)
        chunks = np.concatenate(chunked_texts)
        batches = np.split(
            chunks, range(CHUNKS_PER_BATCH, len(chunks), CHUNKS_PER_BATCH)
        )
        logits = [
            self._hidden_layer(_max_pool(batch, pair_tables)) @ self.output
            for batch in batches
        ]
        return self._combine(
            np.concatenate(logits), np.array([len(text) for text in chunked_texts])
        )

    def gradient(
        self, chunked_texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> "ByteNetwork":
        """Return the mean cross-entropy gradient, backpropagating through each filter's argmax."""
        chunks = np.concatenate(chunked_texts)
        chunk_counts = np.array([len(text) for text in chunked_texts])
        activations = self.filters[0].take(chunks[:, :_N_CONV_POSITIONS], axis=0)
        for offset in range(1, FILTER_BYTES):
            activations += self.filters[offset].take(
                chunks[:, offset : offset + _N_CONV_POSITIONS], axis=0
            )
        max_positions = activations.argmax(axis=1)
        pooled = np.take_along_axis(activations, max_positions[:, None], axis=1)[:, 0]
        features = self._hidden_layer(pooled)
        errors = (self._combine(features @ self.output, chunk_counts) - labels) / len(
            chunked_texts
        )

        grad_logits = np.repeat(errors / chunk_counts, chunk_counts)
        grad_hidden = grad_logits[:, None] * self.output * (1 - features**2)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        grad_filters = []
        for offset in range(FILTER_BYTES):
            input_bytes = np.take_along_axis(
                chunks, max_positions + offset, axis=1
            ).astype(np.intp)
            flat_indices = (input_bytes * N_FILTERS + np.arange(N_FILTERS)).ravel()
            grad_filters.append(np.bincount(flat_indices, grad_pooled, 256 * N_FILTERS))
        return ByteNetwork(
            np.reshape(grad_filters, self.filters.shape),
            (pooled - 1).T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ features,
            errors.sum(keepdims=True),
        )

    def _hidden_layer(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the hidden layer. Untrained filter maxima are near 1, so subtract 1 to centre them."""
        return np.tanh((pooled - 1) @ self.hidden + self.hidden_bias)

    def _combine(self, logits: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
        mean_logits = (
            np.add.reduceat(
                logits.astype(float), np.cumsum(chunk_counts) - chunk_counts
            )
            / chunk_counts
        )
        return 0.5 + 0.5 * np.tanh((mean_logits + self.output_bias) / 2)


def train(
    chunked_texts: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 48,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train on chunked texts using Adam (Kingma and Ba, 2015) with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(array) for array in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(chunked_texts) else 0):
        batch_indices = rng.integers(len(chunked_texts), size=batch_size)
        gradients = network.gradient(
            [chunked_texts[i] for i in batch_indices], labels[batch_indices]
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _max_pool(chunks: np.ndarray, pair_tables: np.ndarray) -> np.ndarray:
    """Return each filter's maximum activation in each chunk."""
    columns = chunks.T.astype(np.intp, order="C")
    byte_pairs = columns[:-1] * 256 + columns[1:]
    pooled = np.full((len(chunks), N_FILTERS), -np.inf, np.float32)
    for position in range(_N_CONV_POSITIONS):
        activation = pair_tables[0].take(byte_pairs[position], axis=0)
        for k in range(1, len(pair_tables)):
            activation += pair_tables[k].take(byte_pairs[position + 2 * k], axis=0)
        np.maximum(pooled, activation, out=pooled)
    return pooled
