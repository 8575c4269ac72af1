"""Exact substring deduplication across documents using suffix arrays (Lee et al. 2022).

A suffix array of the whole corpus would take eight times its size. Instead, suffixes are sharded
by signature (see ``windows``), so all occurrences of a string land in the same shard, and only
candidate duplicates are shuffled. Documents are hash-partitioned into blocks, and each block
sends two rounds of requests to the shards:

1. Find the signatures that occur more than once. This costs four bytes per roughly 14 windows.
2. For the fragments with those signatures, find each window's owner: the minimum id of the
   documents containing it. A shard computes this from the suffix array of its distinct fragments.

Hashes are used only for partitioning; equality is checked on bytes. Each block deduplicates its
fragments first, so a passage that appears in a third of all documents costs one entry per block.
Everything runs as a single Spark plan: texts are shuffled once and lost tasks are recomputed.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import run_start_mask, offsets, concat_ranges
from tallyhouse.llm.documents import repeat_rows
from tallyhouse.llm.suffix_sort import GRAM_BYTES, min_by_substring
from tallyhouse.llm.windows import (
    Fragments,
    Runs,
    distinct_fragments,
    find_runs,
    min_owner_by_group,
)
from tallyhouse.sizing import max_shuffle_tasks

_UNIQUE, _REPEATED, _CROWDED = range(3)
_MIN_BLOCK_BYTES = 1 << 18
_BYTES_PER_ROW = 64
_BYTES_PER_SORT = 1 << 17
_MIN_COMPRESSED_BYTES = 256

# A message goes from a block to a shard or back, and each of its parts is an array. Messages get
# smaller and more numerous as the corpus grows, so small ones are always processed in bulk.
_MESSAGE_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("shard", pa.int64()),
        ("compressed", pa.bool_()),
        ("parts", pa.list_(pa.binary())),
    ]
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("removed", pa.list_(_SPAN_TYPE)),
        ("kept", pa.binary()),
        ("copies", pa.int64()),
    ]
)


class _Layout(NamedTuple):
    length: int
    shards: int
    crowd: int


class _MessageField(NamedTuple):
    """One field of a batch of messages: the concatenated ``values`` and the count per message."""

    values: np.ndarray
    sizes: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, block_bytes: int = 4 << 20, crowd: int = 4096
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with its ``doc_id``, ``n_bytes``, the maximal ``removed`` spans
    (``start`` and exclusive ``end`` in the UTF-8 text) and the ``kept`` bytes, which may contain
    partial characters. Matches are found in the original input, may overlap, and never cross
    document boundaries.

    Null text is treated as empty. Duplicates within a text or between rows with the same id are
    not removed. Rows with a null id are excluded from matching and left intact. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input produces empty output.

    The remaining arguments affect only the plan, never the result. A task needs about 50 times
    ``block_bytes`` of memory if all of its text is duplicated. A signature with more than ``crowd``
    runs, and several per block, is treated as a hot key: its windows are sharded individually.
    """
    if length < 2 * GRAM_BYTES:
        raise ValueError(f"length must be {2 * GRAM_BYTES} bytes at least")
    text = coalesce("text", lit("")).cast("binary").alias("text")
    texts = docs.select(col("doc_id").cast("bigint"), text)
    total_bytes = texts.agg(F.sum(F.length("text") + _BYTES_PER_ROW)).first()[0] or 1
    num_blocks = math.ceil(
        max(
            total_bytes / block_bytes,
            min(total_bytes / _MIN_BLOCK_BYTES, max_shuffle_tasks(docs)),
        )
    )
    layout = _Layout(length, num_blocks, max(crowd, 4 * num_blocks))

    blocks = (
        texts.mapInArrow(_compress_texts, "doc_id bigint, text binary, copies bigint")
        .withColumn("block", pmod(xxhash64("doc_id", "text"), lit(num_blocks)))
        .repartition(max(num_blocks // 4, max_shuffle_tasks(docs)), "block")
    )

    def cogroup_with_blocks(replies: DataFrame, func, schema: pa.Schema) -> DataFrame:
        def apply(rows: pa.Table, messages: pa.Table) -> pa.Table:
            return func(_Block(rows, layout), messages)

        cogrouped = (
            blocks.toDF(*blocks.columns)
            .groupBy("block")
            .cogroup(replies.groupBy("block"))
        )
        return cogrouped.applyInArrow(apply, from_arrow_schema(schema))

    def apply_per_shard(requests: DataFrame, func) -> DataFrame:
        return requests.groupBy("shard").applyInArrow(
            lambda group: func(layout, group), message_schema
        )

    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    signatures = blocks.groupBy("block").applyInArrow(
        lambda rows: _Block(rows, layout).ask_for_counts(), message_schema
    )
    counts = apply_per_shard(signatures, _count_signatures)
    owners = apply_per_shard(
        cogroup_with_blocks(counts, _Block.ask_for_owners, _MESSAGE_SCHEMA),
        _find_owners,
    )
    replies = counts.selectExpr("*", "false AS final").union(
        owners.selectExpr("*", "true")
    )
    return repeat_rows(
        cogroup_with_blocks(replies, _Block.cut, _RESULT_SCHEMA), col("copies")
    ).drop("copies")


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts and pre-aggregate duplicate rows, which would otherwise skew one block."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = pa.array(
            [compress(text.as_buffer()) for text in batch["text"]], pa.binary()
        )
        rows = pa.table({"doc_id": batch["doc_id"], "text": texts})
        merged = rows.group_by(rows.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from merged.rename_columns({"count_all": "copies"}).to_batches()


class _Block:
    """A block's distinct rows, sorted deterministically so that every stage sees the same runs."""

    def __init__(self, rows: pa.Table, layout: _Layout) -> None:
        self._number = rows["block"][0].as_py()
        self._layout = layout
        merged = rows.group_by(["doc_id", "text"], use_threads=False).aggregate(
            [("copies", "sum")]
        )
        self._rows = merged.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        decompress = zstandard.ZstdDecompressor().decompress
        texts = [decompress(text) for text in self._rows["text"].to_pylist()]
        self._data = b"".join(texts)
        self._borders = offsets(list(map(len, texts)))
        self._ids = self._rows["doc_id"].fill_null(0).to_numpy()
        runs = find_runs(self._data, self._borders, layout.length)
        self._runs = runs.where(self._rows["doc_id"].is_valid().to_numpy()[runs.doc])

    def ask_for_counts(self) -> pa.Table:
        """Build count requests from each distinct signature's low bits, sharded by its high bits."""
        signatures, run_counts = np.unique(self._runs.signature, return_counts=True)
        shards, sizes = self._by_shard(signatures)
        fields = [
            _MessageField(column.astype(np.uint32), sizes)
            for column in (signatures, run_counts)
        ]
        return _encode_messages(np.full(len(shards), self._number), shards, fields)

    def ask_for_owners(self, counts: pa.Table) -> pa.Table:
        """Build owner requests for the distinct fragments that are candidate duplicates."""
        _, (content, windows, signatures, owners, _) = self._candidates(counts)
        shards, sizes = self._by_shard(signatures)
        data = np.frombuffer(b"".join(content.to_pylist()), dtype=np.uint8)
        text_field = _MessageField(
            data, _segment_sums(windows + self._layout.length - 1, sizes)
        )
        columns = windows.astype(np.uint8), signatures.astype(np.uint8), owners
        fields = [text_field, *(_MessageField(column, sizes) for column in columns)]
        return _encode_messages(np.full(len(shards), self._number), shards, fields)

    def cut(self, replies: pa.Table) -> pa.Table:
        """Remove duplicate spans from each document, using the count and owner replies."""
        is_final = replies["final"].to_numpy()
        runs, fragments = self._candidates(replies.filter(~is_final))
        owners = _decode_replies(replies.filter(is_final), np.int64)[fragments.source]
        is_duplicate = owners < np.repeat(self._ids[runs.doc], runs.windows)
        starts = concat_ranges(runs.start, runs.windows)[is_duplicate]

        results = []
        window_ranges = pairwise(np.searchsorted(starts, self._borders))
        for (first, last), (begin, end) in zip(
            window_ranges, pairwise(self._borders.tolist())
        ):
            text = self._data[begin:end]
            spans = _merge_windows(starts[first:last] - begin, self._layout.length)
            bounds = [0, *(bound for span in spans for bound in span), len(text)]
            deduplicated = b"".join(
                text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
            )
            results.append((len(text), spans, deduplicated))
        return pa.table(
            [self._rows["doc_id"], *zip(*results), self._rows["copies_sum"]],
            _RESULT_SCHEMA,
        )

    def _candidates(self, counts: pa.Table) -> tuple[Runs, Fragments]:
        signature_idx = np.unique(self._runs.signature, return_inverse=True)[1]
        status = _decode_replies(counts, np.uint8)[signature_idx]
        runs = self._runs.where(status != _UNIQUE)
        is_hot = status[status != _UNIQUE] == _CROWDED
        owners = self._ids[runs.doc]
        return runs, distinct_fragments(
            self._data, runs, owners, is_hot, self._layout.length
        )

    def _by_shard(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shards of the sorted signatures and the signature count of each."""
        shards = ((signatures >> 32) * np.uint64(self._layout.shards)) >> 32
        return np.unique(shards.astype(np.int64), return_counts=True)


def _count_signatures(layout: _Layout, requests: pa.Table) -> pa.Table:
    signatures, run_counts = _decode_messages(requests, np.uint32, np.uint32)
    signature_idx = np.unique(signatures.values, return_inverse=True)[1]
    totals = np.bincount(signature_idx, weights=run_counts.values)
    status = np.select(
        [totals > layout.crowd, totals > 1], [_CROWDED, _REPEATED], _UNIQUE
    )
    return _encode_replies(
        requests,
        _MessageField(status.astype(np.uint8)[signature_idx], signatures.sizes),
    )


def _find_owners(layout: _Layout, requests: pa.Table) -> pa.Table:
    """For each window of each fragment, return the minimum id of the documents containing it."""
    fields = _decode_messages(requests, np.uint8, np.uint8, np.uint8, np.int64)
    data, windows, signatures, owners = (field.values for field in fields)
    sizes = windows.astype(np.int64) + layout.length - 1
    order = np.argsort(signatures, kind="stable")
    distinct = _segments_to_binary(data, sizes).take(order).dictionary_encode()
    fragment_ids = np.empty_like(order)
    fragment_ids[order] = distinct.indices.to_numpy()
    first_idx = np.unique(fragment_ids, return_index=True)[1]
    owners = min_owner_by_group(fragment_ids, owners, len(first_idx))

    # Equal windows have equal signatures, so signature groups can be sorted separately in CPU cache.
    group_starts = np.flatnonzero(run_start_mask(signatures[first_idx]))
    batch_starts = group_starts[
        run_start_mask(offsets(sizes[first_idx])[group_starts] // _BYTES_PER_SORT)
    ]
    min_owners = []
    for start, stop in pairwise([*batch_starts, len(first_idx)]):
        text = b"".join(distinct.dictionary[start:stop].to_pylist())
        batch_idx = first_idx[start:stop]
        starts = concat_ranges(offsets(sizes[batch_idx])[:-1], windows[batch_idx])
        values = np.repeat(owners[start:stop], windows[batch_idx])
        min_owners.append(min_by_substring(text, starts, values, layout.length))
    window_owners = np.concatenate(min_owners)[
        concat_ranges(offsets(windows[first_idx])[fragment_ids], windows)
    ]
    return _encode_replies(
        requests, _MessageField(window_owners, _segment_sums(windows, fields[1].sizes))
    )


def _merge_windows(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into maximal spans. ``starts`` must be ascending."""
    if not len(starts):
        return []
    has_gap = np.diff(starts) > length
    first_starts = starts[np.append(True, has_gap)]
    last_starts = starts[np.append(has_gap, True)]
    return list(zip(first_starts.tolist(), (last_starts + length).tolist()))


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive segments of the given sizes."""
    return np.diff(offsets(values)[offsets(sizes)])


def _segments_to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return consecutive segments of the given sizes as a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets(sizes) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def _apply_codec(
    payloads: pa.Array, mask: np.ndarray, codec: Callable[[bytes], bytes]
) -> pa.Array:
    replacements = pa.array(
        map(codec, payloads.filter(mask).to_pylist()), payloads.type
    )
    return pc.replace_with_mask(payloads, mask, replacements)


def _encode_messages(
    blocks: np.ndarray, shards: np.ndarray, fields: Sequence[_MessageField]
) -> pa.Table:
    compress = zstandard.ZstdCompressor(level=1).compress
    is_large = (
        sum(sizes * values.itemsize for values, sizes in fields)
        >= _MIN_COMPRESSED_BYTES
    )
    payloads = pa.concat_arrays(
        [
            _apply_codec(_segments_to_binary(*field), is_large, compress)
            for field in fields
        ]
    )
    by_message = payloads.take(
        np.arange(len(payloads)).reshape(len(fields), len(shards)).T.ravel()
    )
    parts = pa.ListArray.from_arrays(
        len(fields) * np.arange(len(shards) + 1), by_message
    )
    return pa.table([blocks, shards, is_large, parts], schema=_MESSAGE_SCHEMA)


def _decode_messages(messages: pa.Table, *dtypes: type) -> list[_MessageField]:
    decompress = zstandard.ZstdDecompressor().decompress
    parts = messages["parts"].combine_chunks()
    is_compressed = messages["compressed"].to_numpy()

    def decode_field(index: int, dtype: type) -> _MessageField:
        payloads = _apply_codec(
            pc.list_element(parts, index), is_compressed, decompress
        )
        sizes = (
            pc.binary_length(payloads).to_numpy().astype(np.int64)
            // np.dtype(dtype).itemsize
        )
        return _MessageField(
            np.frombuffer(payloads.buffers()[-1] or b"", dtype, sizes.sum()), sizes
        )

    return [decode_field(index, dtype) for index, dtype in enumerate(dtypes)]


def _encode_replies(requests: pa.Table, field: _MessageField) -> pa.Table:
    return _encode_messages(
        requests["block"].to_numpy(), requests["shard"].to_numpy(), [field]
    )


def _decode_replies(replies: pa.Table, dtype: type) -> np.ndarray:
    """Decode the shards' replies to a block and return their values in request order."""
    (field,) = _decode_messages(replies.sort_by("shard"), dtype)
    return field.values
