"""Register tables in the session catalog so that they can be queried with SQL."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql_text import quoted
from tallyhouse.sources.filesystem import Folder


def save_table(
    rows: DataFrame, name: str, root: str, append: bool = False
) -> DataFrame:
    """Save ``rows`` as an external Parquet table under ``root`` and return the table.

    An existing table is replaced unless ``append`` is set. Replacing writes a new directory and
    then repoints the table, so ``rows`` may be derived from the table itself. No files are deleted.
    """
    spark = rows.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and append:
        empty_target_df = spark.table(name).limit(0)
        empty_target_df.unionByName(rows, allowMissingColumns=True).write.insertInto(
            name
        )
        return spark.table(name)

    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table, so replacing it could destroy data"
        )
    # Use an absolute path: the catalog would resolve a relative one against its own directory.
    path = Folder(spark, root).path(f"{name}/{uuid.uuid4().hex}")
    rows.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {'.'.join(map(quoted, name.split('.')))}")
    return spark.catalog.createTable(name, path, "parquet", rows.schema)


def list_tables(spark: SparkSession) -> list[str]:
    """Return the sorted names of the non-temporary tables in the current database."""
    tables = spark.sql("SHOW TABLES").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)
