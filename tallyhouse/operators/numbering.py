"""Row numbers and running totals over groups of any size, including the whole table.

A plain window sorts each group in one task. Here the rows are range-partitioned evenly, so a
large group spans many tasks. Each partition computes local totals and then adds an offset for the
group's rows in other partitions. The partitions are materialized before use: their boundaries are
sampled, so recomputing them after an executor failure could produce different ones.

``order`` must be a total order within each group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ranking import Order
from tallyhouse.scratch import materialize, materialize_if_large
from tallyhouse.sizing import is_small, max_shuffle_tasks

_SLICE_COLUMN = "_slice"


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-group sums of non-null amounts, using the mapping keys as column names.

    ``running`` amounts are summed up to and including the current row, ``overall`` amounts over
    the whole group.
    """
    overall = overall or {}
    repartitioned = df.repartitionByRange(*by, *order)
    partitioned = materialize(
        repartitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
    )

    # At most two rows per partition to broadcast: only its first and last group can span partitions.
    offsets = broadcast(_cross_partition_offsets(partitioned, by, running, overall))
    local_window = Window.partitionBy(_SLICE_COLUMN, *by)
    running_window = local_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = [
        (F.sum(amount).over(window) + coalesce(f"_carried_{name}", lit(0))).alias(name)
        for amounts, window in ((running, running_window), (overall, local_window))
        for name, amount in amounts.items()
    ]
    # Hash partitioning would give some tasks several range partitions and others none.
    balanced = partitioned.repartitionById(
        max(len(partitioned.inputFiles()), 1), _SLICE_COLUMN
    )
    return null_safe_join(balanced, offsets, [_SLICE_COLUMN, *by], "left").select(
        *df.columns, *totals
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group. ``by`` may be empty."""
    if not by:
        return _with_global_row_number(df, order, name)
    return with_running_totals(df, by, order, {name: lit(1)})


def with_rank(df: DataFrame, by: Sequence[str], order: Order, name: str) -> DataFrame:
    """Add an int row number, for leaderboards and other groups that are usually small.

    Uses a plain window if the groups are small enough, and ``with_row_number`` otherwise.
    """
    df = materialize_if_large(df)
    if by and (is_small(df) or _all_groups_fit_in_partition(df, by)):
        return df.withColumn(
            name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    return with_row_number(df, by, order, name).withColumn(name, col(name).cast("int"))


def _all_groups_fit_in_partition(df: DataFrame, by: Sequence[str]) -> bool:
    group_sizes = df.groupBy(*by).agg(count("*").alias("_size"))
    max_group_size, total_rows = group_sizes.agg(F.max("_size"), F.sum("_size")).first()
    return not total_rows or max_group_size <= total_rows / max_shuffle_tasks(df)


def _cross_partition_offsets(
    partitioned: DataFrame,
    by: Sequence[str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column],
) -> DataFrame:
    sums = [
        F.sum(amount).alias(name) for name, amount in {**running, **overall}.items()
    ]
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = {
        **{f"_carried_{name}": F.sum(name).over(preceding_window) for name in running},
        **{
            f"_carried_{name}": F.sum(name).over(group_window) - col(name)
            for name in overall
        },
    }
    return (
        partitioned.groupBy(_SLICE_COLUMN, *by)
        .agg(*sums)
        .withColumns({**offsets, "_slices": count("*").over(group_window)})
        .where("_slices > 1")
        .select(_SLICE_COLUMN, *by, *offsets)
    )


def _with_global_row_number(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Number each sorted partition locally and add its offset, avoiding the window's shuffle."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        _SLICE_COLUMN: spark_partition_id(),
        name: monotonically_increasing_id(),
    }
    partitioned = materialize(ordered.withColumns(id_columns))

    running_count = F.sum(count("*")).over(Window.orderBy(_SLICE_COLUMN))
    offsets = partitioned.groupBy(_SLICE_COLUMN).agg(
        (running_count - F.max(name)).alias("_shift")
    )
    row_number = (col(name) + col("_shift")).alias(name)
    return partitioned.join(broadcast(offsets), _SLICE_COLUMN).select(
        *df.columns, row_number
    )
