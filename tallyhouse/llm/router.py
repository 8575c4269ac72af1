"""Learned space partitioning for unit vectors (Dong, Indyk, Razenshteyn and Wagner 2020).

The k-nearest-neighbour graph of a bounded sample is split into balanced partitions with few cut
edges. A small neural network is then trained to predict which partitions hold a vector's
neighbours, which generalizes the partitioning to all vectors.
"""

import math
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import chunks, positions_in_runs
from tallyhouse.llm.vectors import ELEMENTS_PER_STEP, spherical_kmeans

_NEIGHBOURS = 10
_IMBALANCE = 1.05
_PARTITION_PASSES = 20
_HIDDEN_UNITS = 256
_TRAINING_STEPS = 600
_EXAMPLES_PER_STEP = 256
_LEARNING_RATE = 0.01


class Router(NamedTuple):
    """A neural network with one hidden layer that scores partitions for unit vectors."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the logits for all partitions."""
        hidden = np.maximum(points @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias

    def ranking(self, points: np.ndarray) -> np.ndarray:
        """Rank all partitions for each point by descending probability."""
        return np.argsort(-self.forward(points)[1], axis=1, kind="stable")


def learn_router(sample: np.ndarray, num_partitions: int, seed: int) -> Router:
    """Train a router on unit vectors, capping ``num_partitions`` at the distinct vector count."""
    rng = np.random.default_rng(seed)
    points = np.unique(sample.astype(np.float32), axis=0)
    num_partitions = min(num_partitions, len(points))
    graph = neighbour_graph(points)
    labels = balanced_partition(points, graph, num_partitions, rng)
    return _train(
        points, _count_votes(labels[graph], num_partitions) / graph.shape[1], rng
    )


def neighbour_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    k = min(_NEIGHBOURS + 1, len(points))
    neighbours = [
        np.argpartition(points[batch] @ points.T, -k, axis=1)[:, -k:].copy()
        for batch in chunks(len(points), ELEMENTS_PER_STEP // len(points))
    ]
    return np.concatenate(neighbours)


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each point to a partition using size-constrained label propagation.

    Labels are initialized from balanced clusters. In each pass, a random half of the points try
    to move to the partition they share the most edges with. Returns the assignment with the
    fewest cut edges.
    """
    capacity = math.ceil(_IMBALANCE * len(points) / num_partitions)
    similarity = points @ spherical_kmeans(points, num_partitions, rng).T
    best_labels = labels = _assign_with_capacity(
        similarity, np.full(len(points), -1), capacity
    )
    for _ in range(_PARTITION_PASSES):
        edge_counts = _count_votes(labels[graph], num_partitions)
        np.add.at(edge_counts, (graph, labels[:, None]), 1)
        edge_counts[np.arange(len(points)), labels] -= 2
        fixed_labels = np.where(rng.random(len(points)) < 0.5, labels, -1)
        labels = _assign_with_capacity(edge_counts + similarity, fixed_labels, capacity)
        best_labels = min(
            best_labels,
            labels,
            key=lambda candidate: np.sum(candidate[graph] != candidate[:, None]),
        )
    return best_labels


def _count_votes(labels: np.ndarray, num_partitions: int) -> np.ndarray:
    votes = np.zeros((len(labels), num_partitions), dtype=np.float32)
    np.add.at(votes, (np.arange(len(labels))[:, None], labels), 1)
    return votes


def _assign_with_capacity(
    gains: np.ndarray, labels: np.ndarray, capacity: int
) -> np.ndarray:
    """Assign points labelled -1 to their best partition with spare capacity, highest gain first."""
    while len(unassigned := np.flatnonzero(labels < 0)):
        free_slots = capacity - np.bincount(
            labels[labels >= 0], minlength=gains.shape[1]
        )
        preferred = np.where(free_slots > 0, gains[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-gains[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        is_accepted = positions_in_runs(preferred) < free_slots[preferred]
        labels[unassigned[is_accepted]] = preferred[is_accepted]
    return labels


def _train(points: np.ndarray, targets: np.ndarray, rng: np.random.Generator) -> Router:
    """Minimize cross-entropy against soft ``targets`` using Adam with learning rate decay."""
    router = Router(
        rng.standard_normal((points.shape[1], _HIDDEN_UNITS), dtype=np.float32),
        np.zeros(_HIDDEN_UNITS, dtype=np.float32),
        np.zeros((_HIDDEN_UNITS, targets.shape[1]), dtype=np.float32),
        np.zeros(targets.shape[1], dtype=np.float32),
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in router] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(points), size=_EXAMPLES_PER_STEP)
        hidden, logits = router.forward(points[batch])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        hidden_error = (error @ router.output_weights.T) * (hidden > 0)
        gradients = (
            points[batch].T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ error,
            error.sum(axis=0),
        )

        bias_correction = math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        step_size = (
            _LEARNING_RATE * bias_correction * (1 - step / (_TRAINING_STEPS + 1))
        )
        for weights, gradient, m, v in zip(
            router, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return router
