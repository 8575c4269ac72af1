"""Task-local suffix sorting using bucket-pointer refinement (Schürmann and Stoye 2007)."""

import numpy as np

from tallyhouse.llm.arrays import run_start_mask

GRAM_BYTES = 8

_SUFFIXES_PER_STEP = 1 << 15


def grams(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a uint64 view of every complete 8-byte sliding window in ``data``."""
    size = max(len(data) - GRAM_BYTES + 1, 0)
    return np.ndarray(size, dtype=f"{byte_order}u8", buffer=data, strides=(1,))


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Suffixes are initially bucketed by their first q-gram, and each has a pointer to its bucket.
    Suffixes in a bucket share a prefix up to some offset, so the bucket is refined by sorting on
    the pointers at that offset. Pointers are updated immediately and used to sort later buckets,
    so each pass at least doubles the offset. The data is treated as zero-padded at the end.
    """
    order = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, dtype=np.int64)

    def refine(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort whole buckets by key, and return the slots that still share a bucket."""
        key_order = np.argsort(keys)
        suffixes = order[slots][key_order]
        is_bucket_start = run_start_mask(keys[key_order])
        order[slots] = suffixes
        pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start) + 1
        return slots[~(is_bucket_start & np.append(is_bucket_start[1:], True))]

    first_grams = grams(data + bytes(GRAM_BYTES - 1), ">").astype(np.uint64)
    tied_slots = refine(order.copy(), first_grams)
    offset = GRAM_BYTES
    while offset < depth and len(tied_slots):
        buckets = pointers[order[tied_slots]]
        batch_starts = np.unique(
            np.searchsorted(buckets, buckets[::_SUFFIXES_PER_STEP])
        )
        remaining_ties = []
        for slots in np.split(tied_slots, batch_starts[1:]):
            suffixes = order[slots]
            keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
            remaining_ties.append(refine(slots, keys))
        tied_slots = np.concatenate(remaining_ties)
        offset = 2 * offset
    return order


def min_by_substring(
    data: bytes, starts: np.ndarray, values: np.ndarray, length: int
) -> np.ndarray:
    """For each start, return the minimum value over starts with the same ``length``-byte substring.

    ``starts`` must be distinct. Relies on equal substrings being adjacent in the suffix array.
    """
    idx_by_position = np.full(len(data), -1)
    idx_by_position[starts] = np.arange(len(starts))
    order = idx_by_position[suffix_array(data, length)]
    order = order[order >= 0]

    qgrams = grams(data)
    positions = starts[order]
    matches = np.arange(1, len(order))
    for offset in (length - GRAM_BYTES, *range(0, length - GRAM_BYTES, GRAM_BYTES)):
        matches = matches[
            qgrams[positions[matches] + offset]
            == qgrams[positions[matches - 1] + offset]
        ]
    is_group_start = np.ones(len(order), dtype=bool)
    is_group_start[matches] = False

    minima = np.empty_like(values)
    minima[order] = np.minimum.reduceat(values[order], np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return minima
