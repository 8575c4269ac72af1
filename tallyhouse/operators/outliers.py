"""Box plot statistics and outlier detection using Tukey's fences, for groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quantiles import quartile_aggregates, rank_distinct_values

IQR_MULTIPLIER = 1.5
# Values this close to a fence count as inliers, so rounding error cannot create an outlier.
TOLERANCE = 1e-9


def box_plot_stats(df: DataFrame, by: str, column: str) -> DataFrame:
    """Compute quartiles, whisker ends and the outlier count for each non-null group."""
    ranked = rank_distinct_values(df.dropna(subset=[by, column]), [by], column)
    return (
        lookup_join(ranked, compute_iqr_fences(ranked, by), [by], "inner")
        .withColumn("inside", outlier_side("value").isNull())
        .groupBy(by, "q1", "median", "q3")
        .agg(
            expr("sum(n) AS n"),
            expr("min(value) FILTER (WHERE inside) AS whisker_low"),
            expr("max(value) FILTER (WHERE inside) AS whisker_high"),
            expr("sum(if(inside, 0, n)) AS outliers"),
        )
        .select(
            by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
        )
    )


def find_outliers(df: DataFrame, by: str, column: str) -> DataFrame:
    """Return the rows outside their group's fences, with the ``side`` and the ``fence`` crossed."""
    fences = compute_iqr_fences(rank_distinct_values(df, [by], column), by)
    return (
        lookup_join(df, fences, [by], "inner")
        .withColumn("side", outlier_side(column))
        .where("side IS NOT NULL")
        .select(
            *df.columns,
            "side",
            expr("if(side = 'low', low_fence, high_fence) AS fence"),
        )
    )


def compute_iqr_fences(ranked: DataFrame, by: str) -> DataFrame:
    """Compute the quartiles, ``low_fence`` and ``high_fence`` for each group of ranked values."""
    margin = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    quartiles = ranked.groupBy(by).agg(*quartile_aggregates())
    return quartiles.selectExpr(
        "*", f"q1 - {margin} AS low_fence", f"q3 + {margin} AS high_fence"
    )


def outlier_side(column: str) -> Column:
    """Return ``low`` below ``low_fence``, ``high`` above ``high_fence``, and null otherwise."""
    too_low = col("low_fence") - col(column) > TOLERANCE
    too_high = col(column) - col("high_fence") > TOLERANCE
    return when(too_low, "low").when(too_high, "high")
