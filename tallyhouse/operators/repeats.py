"""Deduplicate wide tables that have few duplicates, without shuffling the unique rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.operators.ranking import Order, keep_first
from tallyhouse.scratch import materialize

# Maximum number of 64-bit words in the duplicate-key bitmap, so it can always be broadcast.
BITMAP_WORDS = 1 << 19


def drop_sparse_duplicates(
    df: DataFrame, key: Sequence[str], order: Order
) -> DataFrame:
    """Deduplicate like ``keep_first``, optimized for mostly unique keys.

    ``df`` is materialized once, eagerly. Each key hash that occurs more than once sets a bit in a
    bitmap. A row whose bit is unset has a unique key and is not shuffled. The rest are deduplicated
    by their actual keys, so collisions increase the shuffle size but never lose a row.
    """
    hashed = materialize(df).withColumn("_hash", xxhash64(*key))
    word_index = pmod(shiftright("_hash", 6), lit(BITMAP_WORDS)).alias("_word")
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    duplicate_hashes = hashed.groupBy("_hash").count().where("count > 1")
    bitmap = materialize(
        duplicate_hashes.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    )

    flagged = hashed.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_unique = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) == 0
    deduplicated = keep_first(flagged.where(~is_unique), key, order)
    return flagged.where(is_unique).union(deduplicated).select(*df.columns)
