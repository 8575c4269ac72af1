"""Select the first, last or top k rows of each group.

Spark applies a filter on ``row_number`` both before and after the shuffle, so each task shuffles
at most k rows per group, however many it read. Skewed groups therefore cost no more than others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, desc, spark_partition_id

Order = Sequence[Column | str]

_RANK = "_rank"
_TASK = "_task"


def top_k(
    df: DataFrame, by: Sequence[str], order: Order, k: int, rank: str
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, numbered from 1 in column ``rank``."""
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark does not push down the limit for k this large, so limit each partition first.
        with_partition_id = df.withColumn(_TASK, spark_partition_id())
        df = _window_top_k(with_partition_id, [*by, _TASK], order, k, rank).drop(
            _TASK, rank
        )
    return _window_top_k(df, by, order, k, rank)


def keep_first(df: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order``."""
    return top_k(df, key, order, 1, _RANK).drop(_RANK)


def keep_last(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row by the ascending ``order`` columns."""
    return keep_first(df, key, [desc(column) for column in order])


def filter_max_rows(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with the maximum value of ``column``."""
    return df.where(col(column) == df.agg(F.max(column)).scalar())


def filter_min_max_rows(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with the minimum or maximum value of ``column``."""
    min_max = df.agg(array(F.min(column), F.max(column))).scalar()
    return df.where(array_contains(min_max, col(column)))


def _window_top_k(
    df: DataFrame, by: Sequence[str], order: Order, k: int, rank: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank, row_number).where(col(rank) <= k)
