"""Build overlapping clusters of bounded size by recursively splitting oversized clusters."""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, posexplode, xxhash64

from tallyhouse.llm.arrays import run_start_mask, splitmix64
from tallyhouse.llm.vectors import (
    nearest_centroids,
    spherical_kmeans,
    normalize_vectors,
    cogroup_in_batches,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_k
from tallyhouse.scratch import materialize
from tallyhouse.sizing import is_small

# Maximum number of points sampled per cluster to fit centroids. All points are then assigned.
CENTROID_SAMPLE = 1000

_MAX_CHILDREN = 32
_TARGET_FILL = 0.6
_POINTS_PER_TASK = 4096


def overlapping_shards(points: DataFrame, shard_size: int, overlap: int) -> DataFrame:
    """Split each ``shard`` of a materialized table until none exceeds ``shard_size`` rows.

    ``points`` has ``shard``, a unique ``node`` and its ``embedding``, which is unique in its shard.
    Each output row is a membership: a point, its new ``shard``, and ``at_home``, which marks its
    primary shard. At each split, a primary membership moves to the nearest centroid and is
    replicated to the next ``overlap - 1``. A replica moves only to its nearest centroid, so
    replication grows linearly with the number of levels rather than exponentially.
    """
    members = points.withColumn("at_home", lit(True))
    finalized = []
    for level in itertools.count():
        oversized = materialize(
            members.groupBy("shard").count().where(col("count") > shard_size)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, members)
        finalized.append(lookup_join(members, oversized, ["shard"], "left_anti"))
        oversized_members = lookup_join(members, oversized, ["shard"], "inner")
        centroids = materialize(
            _fit_centroids(oversized_members, shard_size, overlap, level)
        )
        members = materialize(
            _assign_to_shards(oversized_members.drop("count"), centroids, overlap)
        )


def _fit_centroids(
    members: DataFrame, shard_size: int, overlap: int, level: int
) -> DataFrame:
    def fit(sample: pa.Table) -> pa.Table:
        points = normalize_vectors(sample.sort_by("place")["embedding"])
        target_clusters = math.ceil(
            overlap * sample["count"][0].as_py() / (_TARGET_FILL * shard_size)
        )
        num_clusters = min(
            max(min(target_clusters, _MAX_CHILDREN), 2 * overlap), len(points)
        )
        centroids = spherical_kmeans(points, num_clusters, np.random.default_rng(level))
        return pa.table(
            {"shard": sample["shard"][:1], "centroids": [centroids.ravel()]}
        )

    # Sample before the shuffle; otherwise every task would send a full sample of each cluster.
    sample_hash = xxhash64(lit(level), "embedding")
    candidates = members.where(pmod(sample_hash, col("count")) < CENTROID_SAMPLE)
    sample = top_k(candidates, ["shard"], [sample_hash], CENTROID_SAMPLE, "place")
    return sample.groupBy("shard").applyInArrow(
        fit, "shard bigint, centroids array<double>"
    )


def _assign_to_shards(
    members: DataFrame, centroids: DataFrame, overlap: int
) -> DataFrame:
    """Assign points to child shards.

    The materialized centroids are broadcast if small, and otherwise cogrouped with the points.
    """
    columns = members.columns

    def assign(rows: pa.Table, model: pa.Table) -> pa.Table:
        points = normalize_vectors(rows["embedding"])
        centroid_matrix = (
            model["centroids"][0].values.to_numpy().reshape(-1, points.shape[1])
        )
        seeds = (
            rows["seed"].to_numpy()[:, None] + np.arange(len(centroid_matrix))
        ).view(np.uint64)
        children = nearest_centroids(
            points, centroid_matrix, overlap, splitmix64(seeds) / 2.0**64
        )
        return rows.select(columns).append_column("children", pa.array(list(children)))

    def assign_with_broadcast(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model_shards = models.value["shard"].to_numpy()
        for batch in batches:
            rows = pa.table(batch).sort_by("shard")
            shards = rows["shard"].to_numpy()
            for start, stop in itertools.pairwise(
                [*np.flatnonzero(run_start_mask(shards)), len(rows)]
            ):
                model = models.value.slice(
                    np.searchsorted(model_shards, shards[start]), 1
                )
                yield from assign(rows[start:stop], model).to_batches()

    seeded = members.withColumn("seed", xxhash64("shard", "embedding"))
    schema = f"{members.schema.toDDL()}, children array<bigint>"
    if is_small(centroids):
        models = members.sparkSession.sparkContext.broadcast(
            centroids.toArrow().sort_by("shard")
        )
        assigned = seeded.mapInArrow(assign_with_broadcast, schema)
    else:
        assigned = cogroup_in_batches(
            seeded, centroids, ["shard"], _POINTS_PER_TASK, assign, schema
        )
    updates = {
        "shard": xxhash64("shard", "child"),
        "at_home": expr("at_home AND choice = 0"),
    }
    return (
        assigned.select("*", posexplode("children").alias("choice", "child"))
        .where("at_home OR choice = 0")
        .withColumns(updates)
        .select(*columns)
    )
