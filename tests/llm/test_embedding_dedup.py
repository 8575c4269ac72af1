import numpy as np
import pytest

from tallyhouse.llm.embedding_dedup import GraphSettings, near_duplicate_vectors
from tallyhouse.llm.flat_graph import build_graph, greedy_search, medoids, robust_prune
from tallyhouse.llm.shards import overlapping_shards
from tests.conftest import LARGE_DATA_SETTINGS
from tests.helpers import make_df, collect_sorted_rows, session_settings
from tests.llm.corpus import (
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    reference_connected_components,
    pairwise_cosine_similarities,
    with_conflicting_columns,
)


def normalize_vectors(matrix):
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def planted_duplicates(spark):
    """Return synthetic vectors and their ground-truth near-duplicate adjacency matrix.

    The data has singletons, pairs on both sides of the similarity threshold, and one dense cluster
    holding a third of the vectors.
    """
    rng = np.random.default_rng(0)
    originals = rng.standard_normal((600, 32))
    noisy_copies = originals[:300] + rng.uniform(
        0.1, 0.5, (300, 1)
    ) * rng.standard_normal((300, 32))
    vectors = np.concatenate(
        [originals, noisy_copies, originals[-1] + 0.05 * rng.standard_normal((450, 32))]
    )
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return make_df(spark, VECTOR_SCHEMA, rows), (
        pairwise_cosine_similarities(vectors) >= 0.93
    ) & (labels[:, None] == labels)


def test_robust_prune_drops_candidates_dominated_by_closer_neighbour():
    angles = np.radians([0, 10, 20, -40, -45])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    neighbours = robust_prune(
        points, np.array([0]), points[:1] @ points.T, degree=4, alpha=1.2
    )
    assert neighbours.tolist() == [[1, 3, 0, 0]]


def test_range_search_returns_more_than_beam_width_without_full_scan():
    rng = np.random.default_rng(0)
    points = normalize_vectors(rng.standard_normal((2000, 4)))
    entry_points = medoids(points, rng)
    graph = build_graph(points, entry_points, 16, 16, 1.2, rng)
    similarities = greedy_search(
        points, graph, points[:100], np.tile(entry_points, (100, 1)), 8, radius=0.9
    )
    ground_truth = points[:100] @ points.T >= 0.9
    assert ground_truth.sum(axis=1).mean() > 24
    assert (similarities >= 0.9).sum() > 0.99 * ground_truth.sum() and np.isfinite(
        similarities
    ).mean() < 0.3


def test_shard_size_is_bounded_for_collinear_vectors(spark):
    rows = [(0, n, [float(n), 0.0]) for n in range(1, 301)]
    points = make_df(spark, "shard bigint, node bigint, embedding array<float>", rows)
    assignments = overlapping_shards(points, shard_size=64, overlap=2)
    assert max(size for _, size in assignments.groupBy("shard").count().collect()) <= 64
    assert collect_sorted_rows(assignments.where("at_home"), "node") == [
        (n,) for n in range(1, 301)
    ]


def test_shards_match_with_and_without_centroid_broadcast(spark):
    random_vectors = np.random.default_rng(0).standard_normal((100, 2)).tolist()
    vectors = [*random_vectors, *([float(n), 0.0] for n in range(1, 51))]
    rows = [(node % 2, node, vector) for node, vector in enumerate(vectors)]
    points = make_df(spark, "shard bigint, node bigint, embedding array<float>", rows)

    def collect_assignments():
        return collect_sorted_rows(
            overlapping_shards(points, 64, 2), "node", "shard", "at_home"
        )

    with session_settings(spark, LARGE_DATA_SETTINGS):
        without_broadcast = collect_assignments()
    assert collect_assignments() == without_broadcast and len(
        without_broadcast
    ) >= 2 * len(rows)


def test_sharded_search_has_high_recall_and_no_false_positives(spark):
    vectors, adjacency = planted_duplicates(spark)
    result = near_duplicate_vectors(vectors, settings=GraphSettings(shard_size=200))
    _, n_links, component_ids, audit_recall = map(
        np.array, zip(*collect_sorted_rows(result))
    )
    roots = reference_connected_components(
        range(len(adjacency)), zip(*np.nonzero(adjacency))
    )
    roots = np.array([roots[node] for node in range(len(adjacency))])

    assert (n_links <= adjacency.sum(axis=1)).all() and (
        roots[component_ids] == roots
    ).all()
    assert (
        n_links.sum() > 0.95 * adjacency.sum()
        and n_links[:599].sum() > 0.9 * adjacency[:599].sum()
    )
    assert (
        (n_links == 0)
        == (
            np.bincount(component_ids, minlength=len(component_ids))[component_ids] == 1
        )
    ).all()
    assert np.mean(component_ids == roots) > 0.97 and audit_recall[0] >= 0.9


def test_raises_when_recall_audit_fails(spark):
    low_recall_settings = GraphSettings(shard_size=2000, degree=1, beam=1, retries=0)
    with pytest.raises(RuntimeError, match="recall"):
        near_duplicate_vectors(
            planted_duplicates(spark)[0], settings=low_recall_settings
        )


def test_handles_edge_case_rows(spark, as_if_large):
    cases = [
        (None, [1.0, 0.01], 0, 3, 2),
        *[(2, [1.0, 0.0], 0, 3, 2)] * 2,
        (3, [3e38, -0.0], 0, 3, 2),
        (4, [1.0, 0.0], 1, 0, 4),
        (5, [1.0, 0.0], None, 0, 5),
        (6, [1.0, 0.0], None, 0, 6),
        (7, [1.0, 0.0, 0.0], 0, 0, 7),
        (8, [0.9, 0.4], 0, 0, 8),
        *(
            (n, vector, 0, 0, n)
            for n, vector in enumerate(INVALID_VECTORS * 2, start=10)
        ),
    ]
    vectors = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, [case[:3] for case in cases])
    )
    actual = collect_sorted_rows(
        near_duplicate_vectors(vectors), "vec_id", "n_links", "component_id"
    )
    assert actual == [(case[0], *case[3:]) for case in cases]
