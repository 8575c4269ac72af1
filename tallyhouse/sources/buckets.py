"""Parquet directories bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark only gets bucketing metadata from the catalog, so these functions temporarily register a
uniquely named table. The table is external, so dropping it does not delete any files.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql_text import quoted, string_literal
from tallyhouse.sizing import input_bytes, max_shuffle_tasks, max_split_bytes


def bucket_count(df: DataFrame) -> int:
    """Return the input split count, capped at the shuffle partitions but at least one per core."""
    num_splits = math.ceil(input_bytes(df) / max_split_bytes(df.sparkSession))
    return max(
        min(num_splits, max_shuffle_tasks(df)),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def write_buckets(
    df: DataFrame, path: str, key: Sequence[str], num_buckets: int
) -> None:
    """Write a new directory with at most one sorted file per bucket.

    These tables are large and long-lived, so they use zstd to compress better than Spark's default.
    """
    writer = (
        df.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key).sortBy(*key)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read the output of ``write_buckets``. The key and bucket count must match the write."""
    key_columns = ", ".join(map(quoted, key))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({key_columns})"
            f" SORTED BY ({key_columns}) INTO {num_buckets} BUCKETS LOCATION {string_literal(path)}"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
