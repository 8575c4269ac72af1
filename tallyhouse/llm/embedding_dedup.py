"""Near-duplicate embeddings, by range searches on a graph that is stitched from shards.

1. Equal vectors are merged into one point, and the points are dealt into overlapping shards.
2. Each shard gets a robust-pruned graph, and a point's lists from all its shards are united. Only
   the lists travel for that: the vectors stay in their shards.
3. Every point searches its shards from their medoids. Where it finds a link that leads into
   another shard, it travels there in the next hop, until no search has anywhere left to go.
4. Candidates are verified in double precision. A link is counted in one place, the home of its
   larger node, and only counts and a spanning forest leave the task.
5. A sample is compared with brute force. If recall falls short, all is redone more thoroughly.
"""

import logging
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import chunks, concat_ranges
from tallyhouse.llm.components import duplicate_groups, merge_labels
from tallyhouse.llm.flat_graph import build_graph, greedy_search, medoids
from tallyhouse.llm.shards import overlapping_shards
from tallyhouse.llm.vectors import (
    ELEMENTS_PER_STEP,
    is_valid_vector,
    normalize_vectors,
    cogroup_in_batches,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

log = logging.getLogger(__name__)

_DEDUP_COLUMNS = ["label", "embedding"]
# Searches run in single precision, so they also propose what falls short by this much.
_SIMILARITY_TOLERANCE = 1e-4

_EDGE_COLUMNS = ["shard", "node", "is_medoid", "neighbours", "exits"]
_EDGE_SCHEMA = "shard bigint, node bigint, is_medoid boolean, neighbours array<bigint>, exits array<bigint>"
_SEARCH_RESULT_SCHEMA = "links bigint, root bigint, onward array<bigint>"


class GraphSettings(NamedTuple):
    """The size and overlap of shards, the graph's parameters, and the audit.

    The audit takes ``audit_size`` points. While their recall is below ``min_recall``, the search
    is repeated up to ``retries`` times with more overlap and twice the beam, and then fails.
    """

    shard_size: int = 1024
    overlap: int = 2
    degree: int = 16
    beam: int = 16
    alpha: float = 1.2
    audit_size: int = 1000
    min_recall: float = 0.9
    retries: int = 3


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and the audit's ``recall`` for every row.

    Rows link if they have the same ``label`` and the cosine of their ``embedding`` is at least
    ``threshold``. A link may be missed but is never false, and it counts for both of its ends. A
    component is named after its smallest id.

    A row links with nothing if its label is null or its vector is null, zero or has a null or
    non-finite component, and vectors of different lengths do not link. Every row is a vector of
    its own, so repeated rows link with each other. A null id links but names no component. Other
    columns are ignored, and no vector gives no row.
    """
    rows = vectors.select("vec_id", *_DEDUP_COLUMNS)
    is_usable = isnotnull("label") & is_valid_vector(col("embedding"))
    points = materialize(
        rows.where(is_usable)
        .groupBy(*_DEDUP_COLUMNS)
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
        .withColumn("shard", xxhash64("label", size("embedding")))
    )
    found, degrees, recall = _find_and_audit_links(points, threshold, settings)
    groups = duplicate_groups(points, found.selectExpr("node AS a", "root AS b"))
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    # Rows find their point by 128 bits of hash, so that no vector is shuffled for that.
    digest = struct(xxhash64(*_DEDUP_COLUMNS), xxhash64(lit(1), *_DEDUP_COLUMNS)).alias(
        "digest"
    )
    digested = materialize(points.select("node", "copies", digest))
    linked = digested.join(groups, "node").join(degrees, "node", "left")
    results = linked.select("digest", n_links, "component_id")
    asked = rows.select("vec_id", when(is_usable, digest).alias("digest"))
    return lookup_join(asked, results, ["digest"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
        lit(recall).alias("recall"),
    )


def _find_and_audit_links(
    points: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, DataFrame, float]:
    """What the searches found, each linked node's number of ``links``, and the recall."""
    points = points.select("shard", "node", "embedding", "copies")
    expected = _count_exact_links(points, threshold, settings.audit_size)
    for _ in range(settings.retries + 1):
        found = _search(points, threshold, settings)
        degrees = materialize(found.groupBy("node").agg(F.sum("links").alias("links")))
        counted = dict(degrees.where(col("node").isin(*expected)).collect())
        recall = _recall(counted, expected)
        log.info(
            "recall of links among %d audited vectors: %.4f", len(expected), recall
        )
        if recall >= settings.min_recall:
            return found, degrees, recall
        settings = settings._replace(
            overlap=settings.overlap + 1, beam=2 * settings.beam
        )
    raise RuntimeError(
        f"recall is only {recall:.3f}: allow larger shards or more retries"
    )


def _search(points: DataFrame, threshold: float, settings: GraphSettings) -> DataFrame:
    """Rows of ``node``, some of its ``links``, and a ``root`` that it is connected to."""
    members = overlapping_shards(points, settings.shard_size, settings.overlap)
    member_columns = members.columns

    def meet(visitors: pa.Table, hosts: pa.Table) -> pa.Table:
        is_member = pc.field("embedding").is_valid()
        edges = hosts.filter(~is_member).select(_EDGE_COLUMNS)
        shard = _join_on_node(hosts.filter(is_member).select(member_columns), edges)
        return _search_shard(visitors, shard, threshold, settings.beam)

    hops = [materialize(_build_and_search_shards(members, threshold, settings))]
    # A union, which the tasks match up, because a join would shuffle the vectors once more.
    graph = members.unionByName(
        hops[0].select(*_EDGE_COLUMNS), allowMissingColumns=True
    )
    visited = members.select("node", "shard")
    schema = f"node bigint, {_SEARCH_RESULT_SCHEMA}"
    while True:
        wanted = hops[-1].select("node", explode("onward").alias("shard")).distinct()
        new = materialize(wanted.join(visited, ["node", "shard"], "left_anti"))
        if new.isEmpty():
            findings = (hop.select("node", "links", "root") for hop in hops)
            return reduce(DataFrame.union, findings).where("links > 0")
        visitors = materialize(
            lookup_join(points.drop("shard"), new, ["node"], "inner")
        )
        found = cogroup_in_batches(
            visitors, graph, ["shard"], settings.shard_size, meet, schema
        )
        hops.append(materialize(found))
        visited = visited.union(new)


def _build_and_search_shards(
    members: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Each membership with its node's united edges, and what the node finds in that shard.

    It is a single plan, so that building and searching read the same shuffle of the vectors.
    """
    by_shard = members.withColumn("lot", xxhash64("embedding")).repartition("shard")

    def in_shards(
        notes: DataFrame, step: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        both = (
            by_shard.toDF(*by_shard.columns)
            .groupBy("shard")
            .cogroup(notes.groupBy("shard"))
        )
        return both.applyInArrow(
            lambda rows, added: step(_join_on_node(rows, added)), schema
        )

    def search(shard: pa.Table) -> pa.Table:
        found = _search_shard(shard, shard, threshold, settings.beam)
        return _join_on_node(shard.select(_EDGE_COLUMNS), found)

    of_node = Window.partitionBy("node")
    home = F.max(when(col("at_home"), col("shard"))).over(of_node).alias("home")
    homes = members.select("shard", "node", home)
    edges = in_shards(
        homes, lambda shard: _build_shard(shard, threshold, settings), _EDGE_SCHEMA
    )
    united = {
        name: array_distinct(flatten(collect_list(name).over(of_node)))
        for name in ("neighbours", "exits")
    }
    return in_shards(
        edges.withColumns(united), search, f"{_EDGE_SCHEMA}, {_SEARCH_RESULT_SCHEMA}"
    )


def _join_on_node(left: pa.Table, right: pa.Table) -> pa.Table:
    """The columns of two tables that hold the same nodes, in the order of the nodes."""
    left = left.sort_by("node")
    right = right.sort_by("node")
    columns = dict(
        zip(left.column_names + right.column_names, left.columns + right.columns)
    )
    return pa.table(columns)


def _build_shard(
    members: pa.Table, threshold: float, settings: GraphSettings
) -> pa.Table:
    """Each member's ``neighbours``, and the shards that it ``exits`` to.

    Those are its own home and the homes of the neighbours that it is linked with.
    """
    members = members.sort_by("lot")
    vectors = normalize_vectors(members["embedding"]).astype(np.float32)
    rng = np.random.default_rng(len(members))
    entries = medoids(vectors, rng)
    graph = build_graph(
        vectors, entries, settings.degree, settings.beam, settings.alpha, rng
    )
    close = (
        np.einsum("id,ijd->ij", vectors, vectors[graph])
        >= threshold - _SIMILARITY_TOLERANCE
    )
    homes = members["home"].to_numpy()
    exits = np.column_stack([homes, np.where(close, homes[graph], homes[:, None])])
    return pa.table(
        {
            "shard": members["shard"],
            "node": members["node"],
            "is_medoid": np.isin(np.arange(len(members)), entries),
            "neighbours": list(members["node"].to_numpy()[graph]),
            "exits": [list(set(shards)) for shards in exits.tolist()],
        }
    )


def _search_shard(
    visitors: pa.Table, members: pa.Table, threshold: float, beam: int
) -> pa.Table:
    seekers = visitors["node"].to_numpy()
    nodes = members["node"].to_numpy()
    queries = normalize_vectors(visitors["embedding"])
    vectors = normalize_vectors(members["embedding"])
    entries = np.flatnonzero(members["is_medoid"].to_numpy())
    own_place = _find_node_indices(nodes, seekers, entries[0])
    starts = np.column_stack([own_place, np.tile(entries, (len(seekers), 1))])
    single = (
        vectors.astype(np.float32),
        _local_graph(members),
        queries.astype(np.float32),
    )
    linked = (
        greedy_search(*single, starts, beam, threshold - _SIMILARITY_TOLERANCE)
        >= threshold - _SIMILARITY_TOLERANCE
    )

    exits = members["exits"].combine_chunks()
    exit_shards = exits.flatten().to_numpy()
    exit_of = exits.value_parent_indices().to_numpy()
    here, onward = members["shard"][0].as_py(), {}
    for query, candidates in enumerate(linked):
        candidates[candidates] = vectors[candidates] @ queries[query] >= threshold
        onward[seekers[query]] = list(
            set(exit_shards[candidates[exit_of]].tolist()) - {here}
        )

    query, member = np.nonzero(
        linked & members["at_home"].to_numpy() & (seekers[:, None] < nodes)
    )
    everyone, place = np.unique(np.concatenate([seekers, nodes]), return_inverse=True)
    a, b = place[query], place[len(seekers) + member]
    links = np.bincount(a, members["copies"].to_numpy()[member], len(everyone))
    links = links + np.bincount(b, visitors["copies"].to_numpy()[query], len(everyone))
    return pa.table(
        {
            "node": everyone,
            "links": links.astype(np.int64),
            "root": everyone[merge_labels(np.arange(len(everyone)), a, b)],
            "onward": pa.array(map(onward.get, everyone), pa.list_(pa.int64())),
        }
    )


def _local_graph(members: pa.Table) -> np.ndarray:
    """The united edges that stay within a shard, as positions among its sorted members."""
    lists = members["neighbours"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    source = lists.value_parent_indices().to_numpy()
    graph = np.tile(np.arange(len(members))[:, None], lengths.max())
    target = _find_node_indices(
        members["node"].to_numpy(), lists.flatten().to_numpy(), source
    )
    graph[source, concat_ranges(np.zeros_like(lengths), lengths)] = target
    return graph


def _find_node_indices(
    nodes: np.ndarray, sought: np.ndarray, otherwise: np.ndarray | int
) -> np.ndarray:
    place = np.minimum(np.searchsorted(nodes, sought), len(nodes) - 1)
    return np.where(nodes[place] == sought, place, otherwise)


def _count_exact_links(
    points: DataFrame, threshold: float, audit_size: int
) -> dict[int, int]:
    """By brute force against all points, the links of those in a sample that have any."""
    sample = points.orderBy(xxhash64("embedding", "shard")).limit(audit_size).toArrow()
    shared = points.sparkSession.sparkContext.broadcast(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in np.intersect1d(batch["shard"], shared.value["shard"]):
                ours, theirs = (
                    t.filter(pc.field("shard") == shard) for t in (shared.value, batch)
                )
                nodes = ours["node"].to_numpy()
                queries = normalize_vectors(ours["embedding"])
                for step in chunks(len(theirs), ELEMENTS_PER_STEP // len(ours)):
                    others = theirs[step]
                    linked = (
                        queries @ normalize_vectors(others["embedding"]).T >= threshold
                    )
                    linked &= nodes[:, None] != others["node"].to_numpy()
                    links = linked @ others["copies"].to_numpy()
                    yield pa.record_batch(
                        {"node": nodes[links > 0], "links": links[links > 0]}
                    )

    counts = points.mapInArrow(count, "node bigint, links bigint")
    return dict(counts.groupBy("node").agg(F.sum("links")).collect())


def _recall(counted: dict[int, int], expected: dict[int, int]) -> float:
    """The share of links found, or its mean over the vectors if large groups flatter that."""
    if not expected:
        return 1.0
    mean = sum(counted.get(node, 0) / links for node, links in expected.items()) / len(
        expected
    )
    return min(mean, sum(counted.values()) / sum(expected.values()))
