"""Small literal DataFrames, built in the JVM without a Python worker."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Columns missing from a row are null."""
    rows_array = from_json(
        lit(json.dumps(list(rows))), ArrayType(StructType.fromDDL(schema))
    )
    df = spark.range(1, numPartitions=1).select(inline(rows_array))
    # The optimizer treats limit(0) as an empty relation and prunes joins and unions with it.
    return df if rows else df.limit(0)
