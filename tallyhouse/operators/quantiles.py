"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here equal
values are counted first, the counts are ranked across the cluster, and a quantile is then an
ordinary aggregate that selects the values at two ranks::

    rank_distinct_values(sales, ["shop"], "price").groupBy("shop").agg(quantile(0.5), mean())
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from tallyhouse.operators.numbering import with_running_totals


def rank_distinct_values(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and distinct ``value``, with its count ``n`` and its rank.

    ``first_rank`` is the 0-based rank of the value's first occurrence among the group's ``size``
    non-null values. Nulls also get a row, but do not count toward the ranks.
    """
    counts = df.groupBy(*by, col(column).cast("double").alias("value")).agg(
        count("*").alias("n")
    )
    n_non_null = when(col("value").isNotNull(), col("n")).otherwise(0)
    ranked = with_running_totals(
        counts,
        by,
        ["value"],
        running={"first_rank": n_non_null},
        overall={"size": n_non_null},
    )
    return ranked.withColumn("first_rank", col("first_rank") - n_non_null)


def quantile(q: float) -> Column:
    """Aggregate ranked values to a quantile, interpolated linearly at rank ``q * (size - 1)``."""
    position = f"{float(q)!r}D * (size - 1)"
    lower = f"max(if(first_rank <= floor({position}), value, NULL))"
    upper = f"max(if(first_rank <= ceil({position}), value, NULL))"
    interpolated = f"{lower} + ({upper} - {lower}) * (max({position}) % 1)"
    return expr(f"if({lower} = {upper}, {lower}, {interpolated})")


def quartile_aggregates() -> list[Column]:
    """Aggregate ranked values to ``q1``, ``median`` and ``q3``."""
    return [
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    ]


def mean() -> Column:
    """Aggregate ranked values to their mean, weighted by count."""
    return expr("try_divide(sum(value * n), max(size))")
