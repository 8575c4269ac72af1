"""Approximate nearest neighbour search by cosine similarity over learned partitions.

A router assigns each vector to its most probable partition. A query probes several of its most
probable partitions, and their rows are ranked exactly. The number of probes is calibrated against
a brute-force search over all rows.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm.arrays import chunks, positions_in_runs
from tallyhouse.llm.router import Router, learn_router
from tallyhouse.llm.vectors import (
    ELEMENTS_PER_STEP,
    is_valid_vector,
    normalize_vectors,
    cogroup_in_batches,
)
from tallyhouse.operators.ranking import keep_first, top_k
from tallyhouse.scratch import materialize

log = logging.getLogger(__name__)

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_DEFAULT_PARTITIONS = 512
# A matrix product may round equal vectors differently, so rescore candidates within this tolerance.
_ROUNDING_TOLERANCE = 1e-12


class IndexSettings(NamedTuple):
    """Settings for training the router and calibrating the probe count.

    The router is trained on ``sample_size`` rows. The probe count is the smallest that reaches
    ``target_recall`` for the ``k`` nearest neighbours of ``audit_size`` sampled rows.
    ``partitions`` defaults to a quarter of the square root of the row count, capped at 512.
    """

    k: int = 5
    partitions: int | None = None
    sample_size: int = 16_384
    audit_size: int = 400
    target_recall: float = 0.97
    seed: int = 0


class Index(NamedTuple):
    """Materialized ``rows`` with their ``partition``, partition ``sizes``, and the probe count."""

    rows: DataFrame
    router: Router | None
    sizes: np.ndarray
    probes: int
    recall: float


def build_index(vectors: DataFrame, settings: IndexSettings = IndexSettings()) -> Index:
    """Build an index from ``vec_id`` and ``embedding``. Other columns are ignored.

    A row is dropped if its id is null, or its vector is null, zero or has a null or non-finite
    component. Ids are deduplicated by keeping the vector that sorts first. Only vectors with the
    most common dimension are indexed, preferring the smaller dimension on ties. Empty input
    produces an empty index.
    """
    valid_vectors = materialize(_clean_vectors(vectors))
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("dimensions")
    ).count()
    most_common = dimension_counts.orderBy(desc("count"), "dimensions").first()
    if most_common is None:
        return Index(valid_vectors, None, np.zeros(0, dtype=np.int64), 0, 1.0)
    rows = valid_vectors.where(F.size("embedding") == most_common.dimensions)

    default_partitions = min(
        math.ceil(math.sqrt(most_common["count"]) / 4), _MAX_DEFAULT_PARTITIONS
    )
    sample = normalize_vectors(
        _sample(rows, settings.sample_size, settings.seed)["embedding"]
    )
    router = learn_router(
        sample, settings.partitions or default_partitions, settings.seed
    )

    @arrow_udf("bigint")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.forward(normalize_vectors(embeddings))[1].argmax(axis=1))

    rows = materialize(rows.withColumn("partition", assign_partition("embedding")))
    sizes = np.zeros(len(router.output_bias), dtype=np.int64)
    for partition, size in rows.groupBy("partition").count().collect():
        sizes[partition] = size
    probes, recall = _calibrate_probes(rows, router, settings)
    log.info("%d of %d partitions give a recall of %.4f", probes, len(sizes), recall)
    return Index(rows, router, sizes, probes, recall)


def search(
    index: Index,
    queries: DataFrame,
    k: int = 5,
    numbers_per_task: int = ELEMENTS_PER_STEP,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the cosine similarity in
    double precision, and ties go to the smaller id. A query never matches its own id, and returns
    ``k`` rows unless the index has fewer. Queries are validated and deduplicated like indexed rows,
    and those with a different dimension return no results.

    Large partitions are split into blocks and their queries into batches, each holding about
    ``numbers_per_task`` vector elements. A task returns only the top ``k`` rows per query.
    """
    router = index.router
    sizes = index.sizes
    probes = index.probes
    if router is None:
        return _rank_top_k(queries.sparkSession.createDataFrame([], _HIT_SCHEMA), k)
    dimensions = len(router.hidden_weights)
    vectors_per_task = max(numbers_per_task // dimensions, 1)

    @arrow_udf("array<bigint>")
    def route(embeddings: pa.Array) -> pa.Array:
        ranking = router.ranking(normalize_vectors(embeddings))
        insufficient_probes = (np.cumsum(sizes[ranking], axis=1) <= k).sum(axis=1)
        probe_counts = np.maximum(probes, insufficient_probes + 1)
        return pa.array(
            [partitions[:count] for partitions, count in zip(ranking, probe_counts)]
        )

    def rerank(query_batch: pa.Table, candidates: pa.Table) -> pa.Table:
        return _exact_knn(query_batch.rename_columns({"node": "vec_id"}), candidates, k)

    valid_queries = _clean_vectors(queries).where(F.size("embedding") == dimensions)
    routed = materialize(valid_queries.withColumn("partitions", route("embedding")))
    n_blocks = lit((sizes // vectors_per_task + 1).tolist())[
        col("partition").cast("int")
    ]
    query_blocks = routed.selectExpr(
        "vec_id AS node", "embedding", "explode(partitions) AS partition"
    )
    query_blocks = query_blocks.withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    )
    index_blocks = index.rows.withColumn(
        "block", pmod(xxhash64("vec_id"), n_blocks).cast("int")
    )
    hits = cogroup_in_batches(
        query_blocks,
        index_blocks,
        ["partition", "block"],
        vectors_per_task,
        rerank,
        _HIT_SCHEMA,
    )
    return _rank_top_k(hits, k)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(col("vec_id").cast("bigint"), "embedding")
    valid_vectors = rows.where(isnotnull("vec_id") & is_valid_vector(col("embedding")))
    return keep_first(valid_vectors, ["vec_id"], ["embedding"])


def _sample(rows: DataFrame, size: int, seed: int) -> pa.Table:
    return rows.orderBy(xxhash64(lit(seed), "vec_id")).limit(size).toArrow()


def _calibrate_probes(
    rows: DataFrame, router: Router, settings: IndexSettings
) -> tuple[int, float]:
    """Return the probe count and its recall: the share of true neighbours in probed partitions."""
    audit_queries = _sample(rows, settings.audit_size, settings.seed + 1).sort_by(
        "vec_id"
    )
    k = settings.k

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(
                audit_queries, pa.table(batch), k, "partition"
            ).to_batches()

    hits = rows.mapInArrow(brute_force_search, f"{_HIT_SCHEMA}, partition bigint")
    ground_truth = top_k(
        hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    ).toArrow()
    if not len(ground_truth):
        return 1, 1.0
    partition_ranks = (
        np.argsort(
            router.ranking(normalize_vectors(audit_queries["embedding"])), axis=1
        )
        + 1
    )
    query_idx = np.searchsorted(audit_queries["vec_id"], ground_truth["query_id"])
    required_probes = partition_ranks[query_idx, ground_truth["partition"].to_numpy()]
    probes = int(np.quantile(required_probes, settings.target_recall, method="higher"))
    return probes, float(np.mean(required_probes <= probes))


def _exact_knn(
    queries: pa.Table, candidates: pa.Table, k: int, *extra_columns: str
) -> pa.Table:
    """Return the exact ``k`` nearest candidates for each query, with their ``extra_columns``."""
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    query_vectors = normalize_vectors(queries["embedding"])
    vectors = normalize_vectors(candidates["embedding"])
    results = []
    for batch in chunks(len(query_vectors), ELEMENTS_PER_STEP // len(vectors)):
        not_self = query_ids[batch, None] != ids
        approx_scores = np.where(not_self, query_vectors[batch] @ vectors.T, -np.inf)
        kth_score = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids)), None
        ]
        query_idx, row_idx = np.nonzero(
            not_self & (approx_scores >= kth_score - _ROUNDING_TOLERANCE)
        )
        query_idx += batch.start
        scores = np.empty(len(query_idx))
        for chunk in chunks(len(query_idx), ELEMENTS_PER_STEP // vectors.shape[1]):
            scores[chunk] = (
                query_vectors[query_idx[chunk]] * vectors[row_idx[chunk]]
            ).sum(axis=1)

        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_idx = order[positions_in_runs(query_idx[order]) < k]
        results.append((query_idx[top_idx], row_idx[top_idx], scores[top_idx]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results))
    hits = {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": scores}
    return pa.table(
        {**hits, **{name: candidates[name].take(row_idx) for name in extra_columns}}
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    ranked = top_k(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
