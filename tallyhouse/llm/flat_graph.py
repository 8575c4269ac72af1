"""Vamana graph index for one shard (Subramanya et al. 2019): greedy search and robust pruning.

Points are float32 unit row vectors. A graph has one row of neighbours per point, padded with
self-loops. Searches run in batches so that they can be vectorized with NumPy.
"""

import numpy as np

from tallyhouse.llm.arrays import chunks
from tallyhouse.llm.vectors import spherical_kmeans

UNVISITED = np.float32(-np.inf)

_MEDOIDS = 8
_INSERTS_PER_STEP = 384
_QUERIES_PER_STEP = 128
# Gathered vectors are processed in blocks that fit in the CPU cache.
_CACHE_BLOCK_ELEMENTS = 1 << 18


def medoids(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the indices of the points nearest to a few k-means centroids.

    With a single entry point, a search could get stuck in a tight cluster.
    """
    centroids = spherical_kmeans(points, min(_MEDOIDS, len(points)), rng)
    return np.unique((centroids @ points.T).argmax(axis=1))


def build_graph(
    points: np.ndarray,
    entry_points: np.ndarray,
    degree: int,
    beam_width: int,
    alpha: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Refine a random graph by searching for each point and linking it to the pruned results.

    Each new edge also adds a candidate reverse edge, and the target's neighbours are pruned again.
    """
    n_points = len(points)
    graph = rng.integers(n_points, size=(n_points, min(degree, n_points)))
    order = rng.permutation(n_points)
    for chunk in chunks(n_points, _INSERTS_PER_STEP):
        nodes = order[chunk]
        start_nodes = np.tile(entry_points, (len(nodes), 1))
        scores = greedy_search(points, graph, points[nodes], start_nodes, beam_width)
        graph[nodes] = robust_prune(points, nodes, scores, graph.shape[1], alpha)

        targets, target_rows = np.unique(graph[nodes], return_inverse=True)
        is_candidate = np.zeros((len(targets), n_points), dtype=bool)
        is_candidate[target_rows, nodes[:, None]] = True
        is_candidate[np.arange(len(targets))[:, None], graph[targets]] = True
        candidate_scores = np.full(is_candidate.shape, UNVISITED)
        flat_indices = np.flatnonzero(is_candidate)
        candidate_scores.put(
            flat_indices, _similarities(points[targets], points, flat_indices)
        )
        graph[targets] = robust_prune(
            points, targets, candidate_scores, graph.shape[1], alpha
        )
    return graph


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    start_nodes: np.ndarray,
    beam_width: int,
    radius: float = np.inf,
) -> np.ndarray:
    """Return each query's cosine similarity to the points it visits, and ``UNVISITED`` elsewhere.

    Each search begins at its row of ``start_nodes`` and expands its top ``beam_width`` points until
    no better point is found. The beam grows by one for each point with a similarity of at least
    ``radius``, so a range search is not truncated however many points are in range.
    """
    n_points = len(points)
    result = np.full((len(queries), n_points), UNVISITED)
    for chunk in chunks(len(queries), _QUERIES_PER_STEP):
        scores = result[chunk]
        rows = np.arange(chunk.stop - chunk.start)
        widths = np.full(len(rows), beam_width)
        reached, visited, expanded = np.zeros((3, scores.size), dtype=bool)
        reached[n_points * rows[:, None] + start_nodes[chunk]] = True
        while len(frontier := np.flatnonzero(reached != visited)):
            cosines = _similarities(queries[chunk], points, frontier)
            scores.put(frontier, cosines)
            visited[frontier] = True
            widths += np.bincount(
                frontier[cosines >= radius] // n_points, minlength=len(rows)
            )
            cutoff = np.sort(scores, axis=1)[rows, -np.minimum(widths, n_points)]
            to_expand = np.flatnonzero(
                (scores >= cutoff[:, None]).ravel() & (visited != expanded)
            )
            expanded[to_expand] = True
            nodes = to_expand % n_points
            reached[(to_expand - nodes)[:, None] + graph.take(nodes, axis=0)] = True
    return result


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, scores: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select each node's neighbours from its row of ``scores``, the candidates' cosine similarities.

    Select the nearest candidate, then prune every candidate that is ``alpha`` times closer to it
    than to the node. Repeat until ``degree`` neighbours are selected or no candidates remain.
    """
    neighbours = np.empty((len(nodes), degree), dtype=np.int64)
    pool_size = 3 * degree
    for chunk in chunks(
        len(nodes),
        _CACHE_BLOCK_ELEMENTS // (pool_size * max(pool_size, points.shape[1])),
    ):
        sources = nodes[chunk]
        rows = np.arange(chunk.stop - chunk.start)
        candidates = np.argsort(-scores[chunk], axis=1)[:, :pool_size]
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        distance = 1 - np.take_along_axis(scores[chunk], candidates, axis=1)
        prune_threshold = 1 - (distance - 1e-6) / alpha**2
        vectors = points.take(candidates, axis=0)
        remaining = np.isfinite(distance) & (candidates != sources[:, None])
        for slot in range(degree):
            nearest = remaining.argmax(axis=1)
            neighbours[chunk, slot] = np.where(
                remaining[rows, nearest], candidates[rows, nearest], sources
            )
            remaining &= (vectors @ vectors[rows, nearest, :, None])[
                :, :, 0
            ] <= prune_threshold
            remaining[rows, nearest] = False
    return neighbours


def _similarities(
    queries: np.ndarray, points: np.ndarray, flat_indices: np.ndarray
) -> np.ndarray:
    """Compute cosine similarities at the given row-major indices of the query-by-point matrix."""
    query_idx = flat_indices // len(points)
    point_idx = flat_indices - query_idx * len(points)
    pairs = (
        (queries.take(query_idx[chunk], axis=0), points.take(point_idx[chunk], axis=0))
        for chunk in chunks(
            len(flat_indices), _CACHE_BLOCK_ELEMENTS // 8 // points.shape[1]
        )
    )
    return np.concatenate([np.einsum("ij,ij->i", *pair) for pair in pairs])
