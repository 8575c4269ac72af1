"""Fixed-length sliding windows over a block of documents, grouped by minimizer.

A window's signature is the minimum hash of its fixed-length substrings (Schleimer et al. 2003;
Roberts et al. 2004). Identical windows share a signature, as do most adjacent windows. A run is a
sequence of consecutive windows with the same signature, and a fragment is the bytes it covers.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    run_start_mask,
    chunks,
    offsets,
    concat_ranges,
    splitmix64,
)
from tallyhouse.llm.suffix_sort import GRAM_BYTES, grams

NO_OWNER = np.iinfo(np.int64).max
MAX_RUN = 255

_WINDOWS_PER_STEP = 1 << 15


class Runs(NamedTuple):
    """Parallel arrays of each run's offset in the block, window count, document and signature."""

    start: np.ndarray
    windows: np.ndarray
    doc: np.ndarray
    signature: np.ndarray

    def where(self, selector: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(*(column[selector] for column in self))


class Fragments(NamedTuple):
    """Distinct byte strings, each with its window count, signature and minimum owner id.

    ``source`` maps each window of the input runs to the index of an identical window among the
    fragments' windows.
    """

    content: pa.BinaryArray
    windows: np.ndarray
    signature: np.ndarray
    owner: np.ndarray
    source: np.ndarray


def find_runs(data: bytes, doc_offsets: np.ndarray, length: int) -> Runs:
    """Assign every ``length``-byte window that lies within one document to exactly one run."""
    if len(data) < length:
        return Runs(*np.empty((3, 0), dtype=np.int64), np.empty(0, dtype=np.uint64))
    change_offsets, signatures = _signature_changes(data, length)
    start_limits = np.maximum(doc_offsets[1:] - length + 1, doc_offsets[:-1])
    boundaries = np.sort(
        np.concatenate([change_offsets, doc_offsets, start_limits]), kind="stable"
    )
    start = boundaries[:-1]
    window_counts = np.diff(boundaries)

    split_counts = -(-window_counts // MAX_RUN)
    split_offsets = MAX_RUN * concat_ranges(np.zeros_like(split_counts), split_counts)
    start = np.repeat(start, split_counts) + split_offsets
    window_counts = np.minimum(
        np.repeat(window_counts, split_counts) - split_offsets, MAX_RUN
    )
    doc = np.searchsorted(doc_offsets, start, side="right") - 1
    signature = splitmix64(
        signatures[np.searchsorted(change_offsets, start, side="right") - 1]
    )
    return Runs(start, window_counts, doc, signature).where(start < start_limits[doc])


def distinct_fragments(
    data: bytes, runs: Runs, owners: np.ndarray, is_hot: np.ndarray, length: int
) -> Fragments:
    """Return the deduplicated fragments of ``runs``, sorted by signature.

    Runs flagged by ``is_hot`` are split into single-window fragments whose signature is a hash of
    the whole window. This avoids partition skew when a common phrase occurs in many contexts.
    """
    run_fragments = _extract_fragments(data, runs.start, runs.windows, length)
    run_codes = run_fragments.indices.to_numpy()
    first_run = np.unique(run_codes, return_index=True)[1]
    start = runs.start[first_run]
    window_counts = runs.windows[first_run]
    is_hot = is_hot[first_run]

    split_counts = np.where(is_hot, window_counts, 1)
    parent = np.repeat(np.arange(len(first_run)), split_counts)
    split_starts = concat_ranges(start, split_counts)
    split_sizes = np.where(is_hot, 1, window_counts)[parent]
    splits = (
        _extract_fragments(data, split_starts, split_sizes, length)
        if is_hot.any()
        else None
    )
    fragment_ids = splits.indices.to_numpy() if splits else parent
    content = (splits or run_fragments).dictionary
    first_split = np.unique(fragment_ids, return_index=True)[1]

    signature = runs.signature[first_run][parent[first_split]]
    needs_rehash = is_hot[parent[first_split]]
    checksums = map(zlib.crc32, content.filter(needs_rehash).to_pylist())
    signature[needs_rehash] = splitmix64(np.fromiter(checksums, dtype=np.uint64))
    owner = min_owner_by_group(
        fragment_ids,
        min_owner_by_group(run_codes, owners, len(first_run))[parent],
        len(first_split),
    )

    order = np.argsort(signature, kind="stable")
    sizes = split_sizes[first_split][order]
    window_offsets = np.empty_like(order)
    window_offsets[order] = offsets(sizes)[:-1]
    source = concat_ranges(window_offsets[fragment_ids], split_sizes)[
        concat_ranges(offsets(window_counts)[run_codes], runs.windows)
    ]
    return Fragments(content.take(order), sizes, signature[order], owner[order], source)


def min_owner_by_group(
    group_ids: np.ndarray, owners: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the minimum owner id per group, or ``NO_OWNER`` for empty groups."""
    min_owners = np.full(num_groups, NO_OWNER)
    np.minimum.at(min_owners, group_ids, owners)
    return min_owners


def _extract_fragments(
    data: bytes, starts: np.ndarray, window_counts: np.ndarray, length: int
) -> pa.DictionaryArray:
    spans = zip(starts.tolist(), (starts + window_counts + length - 1).tolist())
    return pa.array(
        [data[start:end] for start, end in spans], pa.binary()
    ).dictionary_encode()


def _signature_changes(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the minimum hash changes, and the hash at each."""
    grams_per_substring = length // 2 // GRAM_BYTES
    substrings_per_window = length - grams_per_substring * GRAM_BYTES + 1
    positions, values = [], []
    for chunk in chunks(len(data) - length + 1, _WINDOWS_PER_STEP):
        ngrams = grams(data[chunk.start : chunk.stop + length - 1]).copy()
        hashes = np.zeros(
            len(ngrams) - (grams_per_substring - 1) * GRAM_BYTES, dtype=np.uint64
        )
        for i in range(grams_per_substring):
            hashes += ngrams[i * GRAM_BYTES :][: len(hashes)]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        span = 1
        while shift := min(span, substrings_per_window - span):
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            span += shift
        run_starts = np.flatnonzero(run_start_mask(hashes))
        positions.append(run_starts + chunk.start)
        values.append(hashes[run_starts])
    positions = np.concatenate(positions)
    values = np.concatenate(values)
    return positions[run_start_mask(values)], values[run_start_mask(values)]
