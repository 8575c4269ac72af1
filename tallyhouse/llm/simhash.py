"""Near-duplicate document detection with SimHash (Charikar 2002; Manku et al. 2007).

Each text is read once and reduced to a 64-bit fingerprint. Identical fingerprints are aggregated,
so a group of duplicates of any size enters the trie join as a single key.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    to_json,
    xxhash64,
)

from tallyhouse.llm.components import duplicate_groups
from tallyhouse.llm.documents import document_key, join_by_document_key
from tallyhouse.llm.hamming_trie import hamming_links
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import keep_first
from tallyhouse.scratch import materialize
from tallyhouse.sizing import repartition_for_parallelism

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
# The largest batch whose per-bit vote counts fit in a uint16.
_SHINGLES_PER_STEP = 65_535


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed bigint) and ``component_id`` for every row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and each
    connected component is labelled with its smallest id. Null and blank texts have fingerprint
    zero, which is linked like any other. Duplicate rows are preserved, and sharing an id does not
    by itself link rows. Rows with a null id are linked too but never supply the label, so
    ``component_id`` is null if all ids in a component are null. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    labelled = _assign_components(docs, shingle_words, max_distance)
    return labelled.select(
        "key.doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``near_duplicates``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of
    the row's content.
    """
    rows = _assign_components(docs, shingle_words, max_distance).where(
        "root IS NOT NULL"
    )
    candidates = materialize(rows.groupBy("root", "key").count())
    order = [asc_nulls_last("key.doc_id"), col("key.text_hash")]
    canonical_keys = keep_first(candidates, ["root"], order).select(
        "key", lit(True).alias("stays")
    )
    affected = candidates.join(canonical_keys, "key", "left").where(
        "stays IS NULL OR count > 1"
    )
    affected_keys = materialize(affected.select("key", "stays"))
    deduplicated = join_by_document_key(docs, affected_keys, "left_anti")
    tied_keys = affected_keys.where("stays")
    if not tied_keys.isEmpty():
        tied_rows = join_by_document_key(docs, tied_keys, "left_semi")
        deduplicated = deduplicated.unionByName(
            keep_first(tied_rows, ["key"], [xxhash64(to_json("doc"))])
        )
    return deduplicated.select("doc.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Repeated shingles count once per
    occurrence, and a text shorter than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    votes = np.zeros(64, dtype=np.int64)
    while batch := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(batch, dtype=np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint16)
    majority = 2 * votes > len(words) - width + 1
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "node": pa.array(fingerprints, pa.int64())}
            )

    texts = docs.select(document_key(), col("text").cast("binary"))
    key_type = texts.schema["key"].dataType.simpleString()
    return repartition_for_parallelism(texts).mapInArrow(
        fingerprint_batches, f"key {key_type}, node bigint"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``node``, ``component_id`` and ``root`` (null for singletons)."""
    rows = materialize(_compute_fingerprints(docs, shingle_words))
    first_id = F.min("key.doc_id").alias("first_id")
    copies = count("*").alias("copies")
    nodes = materialize(rows.groupBy("node").agg(first_id, copies))
    groups = duplicate_groups(nodes, hamming_links(nodes, max_distance))
    labelled = lookup_join(rows, groups, ["node"])
    return labelled.withColumn("component_id", coalesce("component_id", "key.doc_id"))
