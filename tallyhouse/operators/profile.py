"""Data profiling for flat tables: null and distinct counts, summary statistics, head and tail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    row_number,
    stddev_samp,
)
from pyspark.sql.types import NumericType

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.functions.sql_text import quoted, string_literal
from tallyhouse.operators.quantiles import quartile_aggregates, rank_distinct_values
from tallyhouse.operators.reshape import unpivot_columns, stack

# 2^14 HyperLogLog registers give a relative standard error of 0.8%.
SKETCH_PRECISION = 14


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type, row and null counts, and exact distinct count."""
    # Group nulls like any other value first, so they are partially aggregated before the shuffle.
    counts = (
        unpivot_columns(df, df.columns, "string")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(if(value IS NULL, 0, count)) AS non_null"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_values"),
        )
    )
    return _column_metadata(df).join(counts, "column_name", "left").fillna(0)


def approximate_profile(df: DataFrame) -> DataFrame:
    """Return exact null counts and approximate distinct counts, shuffling one sketch per column."""
    projections = (
        {
            "column_name": string_literal(name),
            "value": f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))",
        }
        for name in df.columns
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("value", SKETCH_PRECISION))
    counts = (
        stack(df, [], projections)
        .groupBy("column_name")
        .agg(
            count("value").alias("non_null"),
            count_if(isnull("value")).alias("null_count"),
            estimate.alias("distinct_estimate"),
        )
    )
    return (
        _column_metadata(df)
        .select("column_name")
        .join(counts, "column_name", "left")
        .fillna(0)
    )


def describe(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each numeric column."""
    numeric_df = df.select(*map(quoted, numeric_columns(df)))
    values = unpivot_columns(numeric_df, numeric_df.columns, "double").where(
        "value IS NOT NULL"
    )
    moments = values.groupBy("column_name").agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
    )
    order_statistics = (
        rank_distinct_values(values, ["column_name"], "value")
        .groupBy("column_name")
        .agg(
            F.min("value").alias("min_value"),
            *quartile_aggregates(),
            F.max("value").alias("max_value"),
        )
    )
    summaries = moments.join(order_statistics, "column_name")
    column_names = _column_metadata(numeric_df).select("column_name")
    return column_names.join(summaries, "column_name", "left").fillna({"n": 0})


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def head_and_tail(df: DataFrame, order: Sequence[str], rows: int = 5) -> DataFrame:
    """Return the first and last rows by ``order``, without a full sort."""
    head = df.orderBy(*order).limit(rows).withColumn("section", lit("head"))
    tail = df.orderBy(*map(desc, order)).limit(rows).withColumn("section", lit("tail"))
    position = row_number().over(Window.partitionBy("section").orderBy(*order))
    return head.unionByName(tail).select(
        "section", position.alias("position"), *df.columns
    )


def _column_metadata(df: DataFrame) -> DataFrame:
    rows = [
        {"column_name": name, "position": position, "data_type": data_type}
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return create_literal_df(
        df.sparkSession, rows, "column_name string, position int, data_type string"
    )
