import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours import IndexSettings, build_index, search
from tallyhouse.llm.router import balanced_partition, neighbour_graph
from tallyhouse.llm.tables import read_corpus_table
from tests.helpers import group_by_first_column, make_df, collect_sorted_rows
from tests.llm.corpus import (
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    pairwise_cosine_similarities,
    with_conflicting_columns,
)


def make_clustered_vectors(size):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((40, 16))[rng.integers(40, size=size)]
    points += 0.4 * rng.standard_normal(points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def compute_recall(result, vectors, query_ids):
    """Validate ranks and scores, then return recall@5. IDs are indices into ``vectors``."""
    similarities = pairwise_cosine_similarities(vectors)
    hits_by_query = group_by_first_column(collect_sorted_rows(result))
    assert list(hits_by_query) == list(query_ids)
    true_positives = 0
    for query_id, rows in hits_by_query.items():
        _, ranks, ids, scores = map(list, zip(*rows))
        assert ranks == [1, 2, 3, 4, 5] and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[query_id, ids].tolist(), abs=1e-12)
        true_positives += len(set(ids) & set(np.argsort(-similarities[query_id])[:5]))
    return true_positives / (5 * len(hits_by_query))


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(2000)
    graph = neighbour_graph(points)
    partition_ids = balanced_partition(points, graph, 8, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= 1.06 * 2000 / 8
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.1


def test_clustered_vectors_need_few_probes(spark):
    points = make_clustered_vectors(3000)
    vectors = make_df(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    index = build_index(vectors, IndexSettings(partitions=16, sample_size=1000))
    assert index.probes <= 3 and index.sizes.sum() == 3000

    result = search(index, vectors.where("vec_id % 10 = 0"), numbers_per_task=16 * 30)
    assert compute_recall(result, points, range(0, 3000, 10)) >= 0.9


def test_query_meets_recall_target(spark, sample_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    result = queries.nearest_neighbours(spark, sample_dir)
    assert (
        compute_recall(result, [vector for _, vector in rows], range(0, len(rows), 50))
        >= 0.9
    )


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark, as_if_large):
    points = make_clustered_vectors(600)
    points[::3] = points[0]
    vectors = make_df(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    result = search(
        build_index(vectors), vectors.where("vec_id = 6"), numbers_per_task=16 * 50
    )
    assert collect_sorted_rows(result, "rank", "vec_id") == list(
        enumerate([0, 3, 9, 12, 15], start=1)
    )


def test_search_handles_duplicate_ids_and_invalid_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 2.0]),
        (2, [5.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        *enumerate(INVALID_VECTORS, start=10),
    ]
    vectors = with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
    assert collect_sorted_rows(
        search(build_index(vectors, IndexSettings(partitions=3)), vectors)
    ) == [
        *[(1, 1, 2, 0.0), (1, 2, 3, -1.0)],
        *[(2, 1, 1, 0.0), (2, 2, 3, 0.0)],
        *[(3, 1, 2, 0.0), (3, 2, 1, -1.0)],
    ]


def test_single_vector_has_no_neighbours(spark):
    vectors = make_df(spark, VECTOR_SCHEMA, [(0, [1.0])])
    assert search(build_index(vectors), vectors).isEmpty()
