"""Learn a vector space partitioning from a bounded sample of unit vectors.

This follows Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor
Search" (2020): split the sample's k-NN graph into balanced partitions with a small edge cut, then
train a classifier that extends the partitioning to the whole space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_NEIGHBOURS = 10
# Smaller partitions are not bisected, as the classifier would have too few examples to learn from.
MIN_EXAMPLES_TO_SPLIT = 32

_ROW_BATCH_SIZE = 512
_SMOOTHING_STEPS = 30
_REFINING_STEPS = 10
_TRAINING_STEPS = 80
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions contain a vector's neighbours."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def width(self) -> int:
        return len(self.weights)

    def logits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self.weights + self.bias).round(9)

    def ranked(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.logits(unit_vectors), axis=1, kind="stable")


def train_router(
    unit_vectors: np.ndarray, max_partitions: int, seed: int = 0
) -> Router:
    """Train a router over at most ``max_partitions`` partitions.

    The partition count is a power of two, and is reduced when there are few examples.
    """
    halvings = (
        min(
            max_partitions, max(1, 2 * len(unit_vectors) // MIN_EXAMPLES_TO_SPLIT)
        ).bit_length()
        - 1
    )
    if halvings < 1:
        return Router(np.zeros((unit_vectors.shape[1], 1)), np.zeros(1))
    neighbours = build_knn_graph(unit_vectors)
    partition_ids = partition_graph(neighbours, halvings, seed)
    targets = np.zeros((len(unit_vectors), 2**halvings), np.float32)
    for labels in (partition_ids, *partition_ids[neighbours].T):
        targets[np.arange(len(unit_vectors)), labels] += 1 / (NUM_NEIGHBOURS + 1)
    return _fit_softmax(unit_vectors, targets)


def build_knn_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's ``NUM_NEIGHBOURS`` nearest neighbours, excluding itself."""
    unit_vectors = unit_vectors.astype(np.float32)
    neighbours = np.empty((len(unit_vectors), NUM_NEIGHBOURS), np.int64)
    for batch_start in range(0, len(unit_vectors), _ROW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _ROW_BATCH_SIZE)
        cosines = unit_vectors[batch] @ unit_vectors.T
        np.fill_diagonal(cosines[:, batch], -np.inf)
        neighbours[batch] = np.argpartition(cosines, -NUM_NEIGHBOURS, axis=1)[
            :, -NUM_NEIGHBOURS:
        ]
    return neighbours


def partition_graph(neighbours: np.ndarray, halvings: int, seed: int = 0) -> np.ndarray:
    """Recursively bisect a graph with a small edge cut. Partition sizes differ by at most one node.

    Averaging random values along a partition's edges approximates its slowest-mixing direction, and
    splitting at the median gives a spectral bisection. Refinement then moves nodes to their
    neighbours' side while keeping the two sides balanced.
    """
    num_nodes = len(neighbours)
    rng = np.random.default_rng(seed)
    endpoints = np.repeat(np.arange(num_nodes), neighbours.shape[1]), neighbours.ravel()
    sources = np.concatenate(endpoints)
    targets = np.concatenate(endpoints[::-1])
    partition_ids = np.zeros(num_nodes, np.int64)
    for _ in range(halvings):
        same_partition = partition_ids[sources] == partition_ids[targets]
        sources = sources[same_partition]
        targets = targets[same_partition]
        degrees = np.bincount(sources, minlength=num_nodes) + 1
        values = rng.standard_normal(num_nodes)
        for step in range(_SMOOTHING_STEPS + _REFINING_STEPS):
            if step >= _SMOOTHING_STEPS:
                values = _is_above_median(values, partition_ids) + rng.uniform(
                    0, 0.01, num_nodes
                )
            values = (
                values + np.bincount(sources, values[targets], num_nodes)
            ) / degrees
        partition_ids = 2 * partition_ids + _is_above_median(values, partition_ids)
    return partition_ids


def _is_above_median(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    """Return whether each value is above the median of its partition."""
    sizes = np.bincount(partition_ids)
    ranks = np.empty(len(values), np.int64)
    ranks[np.lexsort((values, partition_ids))] = np.arange(len(values))
    return ranks >= (np.cumsum(sizes) - sizes // 2)[partition_ids]


def _fit_softmax(unit_vectors: np.ndarray, targets: np.ndarray) -> Router:
    """Minimise cross-entropy with Adam, on centred vectors scaled to unit mean squared norm."""
    mean = unit_vectors.mean(axis=0)
    scale = np.sqrt(unit_vectors.var(axis=0).sum()) or 1.0
    inputs = np.hstack(
        [(unit_vectors - mean) / scale, np.ones((len(unit_vectors), 1))]
    ).astype(np.float32)
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], targets.shape[1]), np.float32
    )
    for step in range(1, _TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = inputs.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        step_size = (
            _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1)) / (1 - 0.9**step)
        )
        weights -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
        )
    scaled_weights = weights[:-1].astype(np.float64) / scale
    return Router(scaled_weights, weights[-1] - mean @ scaled_weights)
