"""Connected components of an edge table of any size.

Each iteration first contracts every task's edges into stars, which leaves the task with fewer edges
than nodes. It then applies the large-star and small-star steps of Kiveris et al. (2014). The number
of steps is logarithmic in the node count. They use aggregations and salted joins, so a hot node
with a third of all edges never ends up in one task. Every iteration is materialized to shared storage.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node reachable from it.

    ``links`` has the bigint columns ``a`` and ``b``. Links are undirected and may be duplicated.
    """
    edges = links.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        edges = materialize(_contract_edges(materialize(edges), links_per_task))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def duplicate_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``component_id`` for nodes with a link or exact duplicates.

    ``nodes`` is a materialized table with one row per distinct value: its ``node``, its number of
    ``copies`` and their ``first_id``. A component's id is its minimum ``first_id``.
    """
    components = connected_components(links)
    members = components.unionByName(
        components.select(col("root").alias("node"), "root").distinct()
    )
    duplicates = materialize(
        nodes.join(members, "node", "left")
        .where("root IS NOT NULL OR copies > 1")
        .select("node", "first_id", coalesce("root", "node").alias("root"))
    )
    component_ids = duplicates.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(duplicates, component_ids, ["root"]).select(
        "node", "root", "component_id"
    )


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run a local union-find on the edges ``(a, b)``. A label is its component's minimum index."""
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _contract_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    def contract_bucket(bucket: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [bucket["node"].to_numpy(), bucket["root"].to_numpy()]
        )
        nodes, index = np.unique(endpoints, return_inverse=True)
        roots = nodes[merge_labels(np.arange(len(nodes)), *np.split(index, 2))]
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    n_buckets = max(math.ceil(edges.count() / links_per_task), 1)
    bucketed = edges.withColumn("share", pmod(xxhash64("node", "root"), lit(n_buckets)))
    return bucketed.groupBy("share").applyInArrow(
        contract_bucket, "node bigint, root bigint"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    not_converged = bool_or("has_root") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    with_root_min = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return with_root_min.select(
        "node", coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    with_node_min = lookup_join(edges, _min_neighbours(edges), ["node"])
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return with_node_min.select(relinked_node.alias("node"), col("least").alias("root"))
