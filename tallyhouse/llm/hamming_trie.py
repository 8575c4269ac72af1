"""An exact self-join of 64-bit fingerprints by Hamming distance, using binary tries.

Trie nodes are traversed in pairs, and a pair is pruned as soon as the Hamming distance between its
prefixes exceeds the maximum distance.

Spark partitions on the top of the trie. If the bits are split into ``max_distance + 1`` blocks,
matching fingerprints agree on at least one whole block. Each block therefore gets a trie with that
block as its prefix, which must match exactly, so the subtries are independent and can run in
different tasks. A subtrie that is too large for one task is split recursively on its remaining bits.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.llm.arrays import run_start_mask
from tallyhouse.llm.components import merge_labels
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.sizing import max_shuffle_tasks

_SUBTRIE_KEY = ["trie", "prefix"]
_KEYS_PER_WALK = 50_000
_PAIRS_PER_STEP = 1 << 15


def hamming_links(
    fingerprints: DataFrame, max_distance: int, max_subtrie_size: int = 4096
) -> DataFrame:
    """Return links ``a``, ``b`` that form the same components as all pairs within ``max_distance``.

    ``fingerprints`` is a materialized table with the unique bigint column ``node``. Each task emits
    a spanning forest of its matches, so the link count of a dense group is linear in its size.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the Hamming budget must be between 0 and 63 bits")
    n_blocks = max_distance + 1
    n_buckets = math.ceil(
        max(fingerprints.count() / _KEYS_PER_WALK, max_shuffle_tasks(fingerprints) / 2)
    )
    keys = fingerprints.select("node", col("node").alias("key"), lit("").alias("trie"))
    free_bits, links = 64, []
    while True:
        keys, free_bits = _replicate_keys_per_block(keys, free_bits, n_blocks)
        oversized = materialize(
            keys.groupBy(*_SUBTRIE_KEY).count().where(col("count") > max_subtrie_size)
        )
        if free_bits < n_blocks or oversized.isEmpty():
            return reduce(
                DataFrame.union, links, _walk_subtries(keys, max_distance, n_buckets)
            )
        links.append(
            _walk_subtries(
                lookup_join(keys, oversized, _SUBTRIE_KEY, "left_anti"),
                max_distance,
                n_buckets,
            )
        )
        keys = materialize(lookup_join(keys, oversized, _SUBTRIE_KEY, "left_semi"))


def _replicate_keys_per_block(
    keys: DataFrame, free_bits: int, n_blocks: int
) -> tuple[DataFrame, int]:
    """Replicate each key per block, rotating that block to the top of the low ``free_bits``.

    Also return the number of free bits remaining.
    """
    width = free_bits // n_blocks
    rotated = [
        _rotate_low_bits(col("key"), free_bits, block * width)
        for block in range(n_blocks)
    ]
    replicated = keys.select(
        "node", "trie", posexplode(array(*rotated)).alias("block", "key")
    )
    trie = concat_ws(".", "trie", "block").alias("trie")
    prefix = shiftrightunsigned("key", free_bits - width).alias("prefix")
    return replicated.select("node", "key", trie, prefix), free_bits - width


def _rotate_low_bits(key: Column, n_bits: int, shift: int) -> Column:
    if shift == 0:
        return key
    mask = shiftrightunsigned(lit(-1).cast("bigint"), 64 - n_bits)
    low = key.bitwiseAND(mask)
    rotated = shiftleft(low, shift).bitwiseOR(shiftrightunsigned(low, n_bits - shift))
    return key.bitwiseXOR(low).bitwiseOR(rotated.bitwiseAND(mask))


def _walk_subtries(keys: DataFrame, max_distance: int, n_buckets: int) -> DataFrame:
    def find_spanning_links(subtries: pa.Table) -> pa.Table:
        unsigned_keys = subtries["key"].to_numpy().view(np.uint64)
        order = np.argsort(unsigned_keys)
        nodes, prefixes = (
            subtries[name].to_numpy()[order] for name in ("node", "prefix")
        )
        forest = _Forest.of(
            unsigned_keys[order], np.flatnonzero(run_start_mask(prefixes))
        )
        roots = nodes[_label_components(forest, max_distance)]
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    bucketed = keys.withColumn("walk", pmod(xxhash64("prefix"), lit(n_buckets)))
    return bucketed.groupBy("trie", "walk").applyInArrow(
        find_spanning_links, "a bigint, b bigint"
    )


class _Forest(NamedTuple):
    """Path-compressed binary tries over sorted, distinct keys.

    A node covers the keys from ``first`` to ``last``, and ``known`` is the bitmask of their common
    prefix. Its children are the nodes ``child`` and ``child + 1``, and a leaf's ``child`` is -1.
    """

    keys: np.ndarray
    first: np.ndarray
    last: np.ndarray
    known: np.ndarray
    child: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, first: np.ndarray) -> "_Forest":
        """Build one trie per start index in ``first``, constructing all of them level by level."""
        last = np.append(first[1:], len(keys)) - 1
        levels, n_nodes = [], 0
        while len(first):
            n_nodes += len(first)
            suffix_mask = keys[first] ^ keys[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_internal = first < last
            child = np.where(
                is_internal, n_nodes + 2 * (np.cumsum(is_internal) - 1), -1
            )
            levels.append((first, last, ~suffix_mask, child))
            split = np.searchsorted(
                keys, (keys[last] & ~(suffix_mask >> 1))[is_internal]
            )
            first = np.column_stack([first[is_internal], split]).ravel()
            last = np.column_stack([split - 1, last[is_internal]]).ravel()
        return cls(keys, *map(np.concatenate, zip(*levels)))


def _label_components(forest: _Forest, max_distance: int) -> np.ndarray:
    """Label each key with the index of the first key in its connected component."""
    keys, first, last, prefix_mask, child = forest
    prefix = keys[first]
    labels = run_ids = np.arange(len(keys))
    left_children = child[child >= 0]
    stack = [(left_children, left_children + 1)]
    while stack:
        a, b = stack.pop()
        if len(a) > _PAIRS_PER_STEP:
            stack.append((a[:-_PAIRS_PER_STEP], b[:-_PAIRS_PER_STEP]))
            a, b = a[-_PAIRS_PER_STEP:], b[-_PAIRS_PER_STEP:]

        in_range = (
            np.bitwise_count((prefix[a] ^ prefix[b]) & prefix_mask[a] & prefix_mask[b])
            <= max_distance
        )
        a, b = a[in_range], b[in_range]
        is_leaf_pair = (child[a] < 0) & (child[b] < 0)
        if is_leaf_pair.any():
            labels = merge_labels(
                labels, first[a[is_leaf_pair]], first[b[is_leaf_pair]]
            )
            run_ids = np.cumsum(run_start_mask(labels))

        # Prune pairs whose keys are all in one component, since they cannot add a new connection.
        connected = labels[first[a]] == labels[first[b]]
        for node in (a, b):
            connected[connected] = (
                run_ids[first[node[connected]]] == run_ids[last[node[connected]]]
            )
        a, b = a[~connected], b[~connected]
        if len(a):
            shallower = np.where(prefix_mask[a] <= prefix_mask[b], a, b)
            children = np.concatenate([child[shallower], child[shallower] + 1])
            stack.append((children, np.tile(a + b - shallower, 2)))
    return labels
