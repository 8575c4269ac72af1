"""Equi-joins that are robust to skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tallyhouse.functions.sql_text import quoted
from tallyhouse.operators.sketches import frequent_items
from tallyhouse.scratch import materialize
from tallyhouse.sizing import is_plain_scan, is_small, max_shuffle_tasks

# Keys with at least this fraction of the rows are hot, which caps the hot key list at 2,000.
_HOT_KEY_FRACTION = 0.001
_MAX_SALTS = 1000
_SALT_COLUMN = "_salt"


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with one or a few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A small table is broadcast. If
    its inputs do not show it to be small, it is materialized and measured first. A large table
    uses a shuffle join, with the hot keys of ``df`` salted across tasks.
    """
    if not is_small(table):
        table = materialize(table)
        if not is_small(table):
            return _salted_join(df, table, on, how)
    return df.join(broadcast(table), list(on), how)


def join_to_aggregate(df: DataFrame, agg_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join ``df`` to an aggregate grouped by ``on`` without reshuffling the aggregate.

    The result matches an inner ``lookup_join``. Only the few groups for the hot keys of ``df`` are
    computed separately and broadcast.
    """
    if is_small(agg_df):
        return df.join(broadcast(agg_df), list(on))
    if (is_hot := build_hot_key_condition(df, on)) is None:
        return df.join(agg_df, list(on))
    hot_joined = df.where(is_hot).join(broadcast(agg_df.where(is_hot)), list(on))
    return df.where(~is_hot).join(agg_df, list(on)).union(hot_joined)


def build_hot_key_condition(df: DataFrame, on: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys, or None if there are none. Scans the keys once."""
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    hot_keys = frequent_items(
        df.selectExpr(f"{key_hash} AS hash"), "hash", _HOT_KEY_FRACTION
    ).collect()
    hash_literals = ", ".join(f"{row.hash}L" for row in hot_keys)
    return expr(f"{key_hash} IN ({hash_literals})") if hash_literals else None


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join on grouping columns, treating nulls as equal."""
    aliases = {column: f"_right_{i}" for i, column in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(column)} <=> {alias}" for column, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def _salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    df = df if is_plain_scan(df) else materialize(df)
    if (is_hot := build_hot_key_condition(df, on)) is None:
        return df.join(table, list(on), how)

    num_tasks = min(_MAX_SALTS, max_shuffle_tasks(df))
    num_salts = when(is_hot, num_tasks).otherwise(1)
    # Salting by input partition spreads even identical rows and is stable across task retries.
    salted = df.withColumn(_SALT_COLUMN, spark_partition_id() % num_salts)
    replicated = table.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)
