"""Helpers for joining results computed on narrow tables back to the full document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join

_COPIES_PER_ARRAY = 100_000


def document_key() -> Column:
    """Return the join key column ``key``, a non-null struct of ``doc_id`` and ``text_hash``.

    It distinguishes rows even if their ids are null or duplicated. Duplicate rows share a key.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def join_by_document_key(
    docs: DataFrame, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a table with one row per ``key``.

    The document columns are nested in the struct ``doc`` to avoid name collisions.
    """
    return lookup_join(
        docs.select(struct("*").alias("doc"), document_key()), lookup, ["key"], how
    )


def repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row ``n_copies`` times, exploding in two stages to bound the array size."""
    chunk_start = explode(
        when(n_copies > 0, sequence(lit(1), n_copies, lit(_COPIES_PER_ARRAY)))
    )
    chunk_end = least(col("first_copy") + _COPIES_PER_ARRAY - 1, n_copies)
    chunked = df.withColumn("first_copy", chunk_start)
    return chunked.select("*", explode(sequence("first_copy", chunk_end))).select(
        *df.columns
    )
