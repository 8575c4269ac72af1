"""Shared embedding utilities: validation, normalization, clustering and batched joins."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

# Maximum number of elements in a similarity matrix or a batch of gathered vectors.
ELEMENTS_PER_STEP = 1 << 21

_KMEANS_PASSES = 6
_TIE_BREAK_EPSILON = 1e-9


def is_valid_vector(vector: Column) -> Column:
    """Return false for vectors that are null, empty, zero, or have a null or non-finite element."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize valid, nonzero vectors of equal dimension into the rows of a float64 matrix."""
    matrix = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
    # Rescale first to avoid overflow and underflow when squaring.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def spherical_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster unit vectors and return ``k`` unit centroids. Requires at least ``k`` points."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_KMEANS_PASSES):
        assignments = nearest_centroids(
            points, centroids, 1, rng.random((len(points), k))
        )
        sums = (assignments == np.arange(k)).T.astype(points.dtype) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int, jitter: np.ndarray
) -> np.ndarray:
    """Return the indices of each point's ``count`` nearest centroids, nearest first.

    ``jitter`` in [0, 1] per point and centroid breaks ties, so identical points can be split up.
    """
    return np.argsort(-(points @ centroids.T + _TIE_BREAK_EPSILON * jitter), axis=1)[
        :, :count
    ]


def cogroup_in_batches(
    probe_df: DataFrame,
    build_df: DataFrame,
    on: Sequence[str],
    batch_size: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by key and apply ``func`` to each bounded batch of probe rows and its build rows.

    The build rows of a key are replicated to every batch and must fit in one task. ``probe_df``
    must be materialized. It may have any number of rows per key, provided ``node`` is unique
    within each key.
    """
    num_batches = ceil(F.count("*") / batch_size).alias("batches")
    batch_counts = materialize(probe_df.groupBy(*on).agg(num_batches))
    assigned_batch = pmod(xxhash64("node"), col("batches"))
    all_batches = explode(sequence(lit(0), col("batches") - 1))
    left, right = (
        lookup_join(df, batch_counts, on, "inner")
        .select(*(col(name).alias(name) for name in df.columns), batch.alias("batch"))
        .groupBy(*on, "batch")
        for df, batch in ((probe_df, assigned_batch), (build_df, all_batches))
    )
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def apply_if_nonempty(probe: pa.Table, build: pa.Table) -> pa.Table:
        return func(probe, build) if len(probe) and len(build) else empty_result

    return left.cogroup(right).applyInArrow(apply_if_nonempty, schema)
