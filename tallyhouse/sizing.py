"""Size checks for choosing between equivalent execution strategies. None triggers a Spark job."""

import re

from pyspark.sql import DataFrame, SparkSession

_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Aggregate|Deduplicate|Join|Window|\w+InArrow|\w+InPandas)\b",
    re.MULTILINE,
)


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the files ``df`` reads. Unknown sizes are treated as very large."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def is_small(df: DataFrame) -> bool:
    """Whether everything that ``df`` reads is within ``spark.sql.autoBroadcastJoinThreshold``.

    Unlike the optimizer's estimate, this is a bound on any filter, projection or aggregate of
    those files. For a plan that multiplies rows, allow for the factor.
    """
    return (
        input_bytes(df) <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only scans, filters and projects, making it cheap to recompute."""
    return not _EXPENSIVE_OPERATOR_PATTERN.search(
        df._jdf.queryExecution().analyzed().toString()
    )


def max_shuffle_tasks(df: DataFrame) -> int:
    """Return the configured shuffle partition count, which caps the tasks after a shuffle."""
    return _get_sql_conf(df.sparkSession).numShufflePartitions()


def max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with few splits across all cores before expensive per-row work.

    An input with at least one full split per core is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_splits = input_bytes(df) >= num_cores * max_split_bytes(df.sparkSession)
    return df if has_enough_splits else df.repartition(num_cores)


def _get_sql_conf(spark: SparkSession):
    """Return the session's JVM ``SQLConf``, which parses sizes such as ``10MB`` into bytes."""
    return spark._jsparkSession.sessionState().conf()
