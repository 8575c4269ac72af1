"""Materialize intermediate results in the cluster's shared folder.

A materialized table survives executor loss, truncates lineage and gives Spark accurate size
statistics. DataFrames returned to the caller may still read these tables, so they are cleaned up
only when created inside ``passing_scratch``. Configure a retention policy on the shared folder.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sizing import is_small
from tallyhouse.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Set as a Spark local property so that it propagates only to threads started within the block.
_TEMP_FOLDER_SETTING = "tallyhouse.scratch.folder"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to the shared folder as Parquet and return a DataFrame that reads it."""
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a temporary folder that is deleted on exit."""
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(_TEMP_FOLDER_SETTING)
    with Folder(spark, _get_shared_folder(spark)).passing_subfolder() as path:
        sc.setLocalProperty(_TEMP_FOLDER_SETTING, path)
        try:
            yield
        finally:
            sc.setLocalProperty(_TEMP_FOLDER_SETTING, previous_folder)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = (
        sc.getLocalProperty(_TEMP_FOLDER_SETTING)
        or spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    )
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
