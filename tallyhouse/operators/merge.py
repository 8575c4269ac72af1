"""Merge a batch into stored rows using plain DataFrame operations.

Each merge returns only the rows to write. The stored side is first filtered to the batch's keys,
which avoids shuffling it if it is bucketed by the key, as a store's tables are. The merges are
idempotent unless noted otherwise, so retries and replays are safe.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from tallyhouse.operators.ranking import Order, keep_first, keep_last
from tallyhouse.sizing import is_small


def get_matched_rows(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key occurs in the batch."""
    keys = batch.select(*key)
    # Duplicates don't affect the result, but a hot key would cause skew in a shuffle join.
    return stored.join(
        keys if is_small(keys) else keys.distinct(), list(key), "left_semi"
    )


def get_rows_to_upsert(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest batch row for each key, unless the same or a later version is stored.

    Rows are compared by version, not arrival time, so batches may arrive out of order. Only keys
    and versions are read from ``stored``, which may also contain superseded rows.
    """
    stored_versions = stored.select(*key, struct(*version).alias("_version"))
    matched_versions = get_matched_rows(stored_versions, batch, key).alias("stored")
    key_conditions = [
        col(f"stored.{column}") == col(f"batch.{column}") for column in key
    ]
    is_not_newer = struct(*version) <= col("_version")
    latest = keep_last(batch, key, version).alias("batch")
    return latest.join(matched_versions, [*key_conditions, is_not_newer], "left_anti")


def get_rows_to_insert(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], order: Order
) -> DataFrame:
    """Return the first batch row for each key that is not stored yet."""
    existing_keys = get_matched_rows(stored.select(*key), batch, key)
    return keep_first(batch, key, order).join(existing_keys, list(key), "left_anti")


def apply_upserts(
    base: DataFrame, changes: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Upsert each DataFrame in ``changes`` into ``base``, in order.

    Each input is joined directly with the later ones, so identically bucketed inputs need no shuffle.
    """
    merged = base
    for upserts in changes:
        merged = merged.join(upserts.select(*key), list(key), "left_anti").unionByName(
            upserts
        )
    return merged.select(*base.columns)


def diff_snapshots(
    after: DataFrame, before: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compare two snapshots of a table, row by row.

    Adds the earlier row as the struct ``previous``, and ``action``: ``inserted`` if there was
    none, ``updated`` if any column differs, else ``kept``.
    """
    row = struct(*after.columns)
    action = (
        when(isnull("previous"), "inserted")
        .when(col("previous") != row, "updated")
        .otherwise("kept")
    )
    previous_rows = before.select(*key, row.alias("previous"))
    return after.join(previous_rows, list(key), "left").withColumn("action", action)


def update_group_counts(
    counts: DataFrame,
    removed: DataFrame,
    added: DataFrame,
    by: Sequence[str],
    count: str,
) -> DataFrame:
    """Update group counts for the ``removed`` and ``added`` rows, dropping groups that reach zero."""
    count_dfs = [
        counts.select(*by, count),
        removed.select(*by, lit(-1).alias(count)),
        added.select(*by, lit(1).alias(count)),
    ]
    totals = (
        reduce(DataFrame.unionByName, count_dfs)
        .groupBy(*by)
        .agg(F.sum(count).alias(count))
    )
    return totals.where(col(count) != 0)


def accumulate_totals(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return updated totals for the batch's keys, adding each non-key column to its stored value.

    Unlike the other merges, this is not idempotent: apply each batch only once.
    """
    sums = (F.sum(name).alias(name) for name in stored.drop(*key).columns)
    return (
        get_matched_rows(stored, batch, key).unionByName(batch).groupBy(*key).agg(*sums)
    )
