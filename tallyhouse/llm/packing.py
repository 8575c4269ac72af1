"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Pieces are randomly assigned to groups
of a fixed expected size, and each group is packed independently. This takes one shuffle, avoids
skew from large sources or duplicate documents, and mixes the corpus as a side effect.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import chunks
from tallyhouse.llm.tokens import (
    BYTES_PER_ID,
    Encoder,
    token_ids_to_bytes,
    broadcast_tokenizer,
)
from tallyhouse.sizing import repartition_for_parallelism

SEQUENCE_TOKENS = 2048

_PIECE_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _PIECE_INT_COLUMNS), ("ids", pa.binary())]
)
_SPLIT_PIECE_SCHEMA = _PIECE_SCHEMA.append(pa.field("repeat", pa.int64()))
_PACKED_PIECE_SCHEMA = pa.schema(
    [*_PIECE_SCHEMA, ("sequence_id", pa.int64()), ("offset", pa.int64())]
)
_DOCS_PER_BATCH = 500


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
    pieces_per_group: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and pack all tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its token ``ids`` as little-endian uint32, its ``sequence_id``, and its
    ``offset`` in that sequence. Sequence ids are unique but not consecutive, and the pieces in a
    sequence are contiguous.

    ``eos_id`` is appended to every document, so a null or empty text yields only that token. Rows
    with null or duplicate ids are all packed, and pieces of equal length are placed in a seeded
    random order. Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces
    empty output.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    # Each token is at least one byte, so this bounds the piece count without tokenizing twice.
    (max_pieces,) = texts.agg(F.sum(floor(octet_length("text") / capacity) + 1)).first()
    n_groups = math.ceil((max_pieces or 1) / pieces_per_group)

    def pack_group(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("length", "descending"), ("draw", "ascending")])
        bins, offsets = first_fit(pieces["length"].to_pylist(), capacity)
        sequence_ids = bins * n_groups + pieces["group"][0].as_py()
        return pa.table(
            [*pieces.select(_PIECE_SCHEMA.names).columns, sequence_ids, offsets],
            _PACKED_PIECE_SCHEMA,
        )

    duplicate_salt = when(col("repeat") > 1, spark_partition_id())
    random_draw = xxhash64(
        lit(seed), "doc_id", "start", "ids", "repeat", duplicate_salt
    )
    return (
        _tokenize_and_split(
            repartition_for_parallelism(texts), tokenizer_path, capacity, eos_id
        )
        .withColumn("draw", random_draw)
        .withColumn("group", pmod("draw", lit(n_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, from_arrow_schema(_PACKED_PIECE_SCHEMA))
    )


def padded_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Build training rows: ``sequence_id``, ``ids`` padded to ``capacity``, and piece ``lengths``.

    The lengths give a trainer the attention boundaries and the start of the padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, capacity * BYTES_PER_ID, lit(token_ids_to_bytes([pad_id]))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), expr("pieces.length AS lengths")
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the first bin it fits in, and return the bins and offsets.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in
    its subtree, so both lookup and update take logarithmic time.
    """
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = np.empty((2, len(lengths)), dtype=np.int64)
    for i, length in enumerate(lengths):
        node = 1
        while node < n_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        bins[i], offsets[i] = node - n_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _tokenize_and_split(
    texts: DataFrame, tokenizer_path: str | None, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize texts and split them into pieces of at most ``capacity`` tokens.

    ``repeat`` numbers the duplicate rows within a task so that they can be spread across groups.
    """
    tokenizer = broadcast_tokenizer(texts.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer.value)
        occurrences = Counter()

        def split_document(doc_id: int | None, text_ids: bytes) -> Iterator[tuple]:
            ids = text_ids + token_ids_to_bytes([eos_id])
            n_tokens = len(ids) // BYTES_PER_ID
            key = doc_id, zlib.crc32(ids)
            occurrences[key] += 1
            for chunk in chunks(n_tokens, capacity):
                piece_ids = ids[chunk.start * BYTES_PER_ID : chunk.stop * BYTES_PER_ID]
                yield doc_id, chunk.start, chunk.stop - chunk.start, n_tokens, piece_ids, occurrences[
                    key
                ]

        for batch in batches:
            encoded = zip(
                batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"])
            )
            for rows in batched(encoded, _DOCS_PER_BATCH):
                pieces = [piece for row in rows for piece in split_document(*row)]
                yield pa.record_batch(list(zip(*pieces)), schema=_SPLIT_PIECE_SCHEMA)
        encoder.close()

    valid_texts = texts.withColumn("text", make_valid_utf8("text"))
    return valid_texts.mapInArrow(
        tokenize_batches, from_arrow_schema(_SPLIT_PIECE_SCHEMA)
    )
