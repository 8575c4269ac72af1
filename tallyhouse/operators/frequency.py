"""Frequency tables, rates and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import unpivot_columns
from tallyhouse.scratch import materialize_if_large


def with_percent(
    counts: DataFrame, count_col: str = "n", within: Sequence[str] = ()
) -> DataFrame:
    """Add ``pct``, each count as a percentage of its non-null group or of the whole table."""
    shares = with_share(counts, count_col, within)
    return shares.select(*counts.columns, (100 * col("share")).alias("pct"))


def with_share(
    counts: DataFrame, count_col: str = "n", within: Sequence[str] = ()
) -> DataFrame:
    """Add ``share``, each count as a fraction of its non-null group or of the whole table.

    Totals are aggregated separately because a window function would shuffle all rows to one task.
    """
    counts = materialize_if_large(counts)
    totals = counts.groupBy(*within).agg(F.sum(count_col).alias("_total"))
    if within:
        with_total = lookup_join(counts, totals, within)
    else:
        with_total = counts.withColumn("_total", totals.scalar())
    return with_total.select(
        *counts.columns, try_divide(count_col, "_total").alias("share")
    )


def frequency_table(
    df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` and percentage ``pct`` of each value, excluding nulls from both."""
    non_null = df.where(col(column).isNotNull())
    return with_percent(
        non_null.groupBy(*within, column).agg(count("*").alias("n")), "n", within
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute frequency tables for several columns in one scan, with ``level`` cast to string."""
    levels = unpivot_columns(df, columns, "string").withColumnRenamed("value", "level")
    return frequency_table(levels, "level", within=["column_name"])


def rates_by_factor(df: DataFrame, flag_col: str, factors: Sequence[str]) -> DataFrame:
    """Compute the rate of a 0/1 flag for each non-null level of several factors in one scan.

    Per level, ``n`` counts rows, ``known`` counts non-null flags and ``hits`` counts flags of 1.
    """
    return (
        unpivot_columns(df, factors, "string", keep=[flag_col])
        .where("value IS NOT NULL")
        .groupBy(col("column_name").alias("factor"), col("value").alias("level"))
        .agg(
            count("*").alias("n"),
            count(flag_col).alias("known"),
            count_if(col(flag_col) == 1).alias("hits"),
        )
        .withColumn("rate", try_divide("hits", "known"))
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram over each column's min-max range, including empty bins.

    Each bin includes its ``low`` edge, and the last bin also includes its ``high`` edge. A constant
    column gets a range of width 1 centred on its value.
    """
    values = unpivot_columns(df, columns, "double").where("value IS NOT NULL")
    counts = materialize_if_large(values.groupBy("column_name", "value").count())
    padding = "if(min(value) = max(value), 0.5D, 0)"
    ranges = counts.groupBy("column_name").agg(
        expr(f"min(value) - {padding} AS start"),
        expr(f"max(value) - min(value) + 2 * {padding} AS width"),
    )
    # Multiply before dividing so that rounding does not push integers across a bin edge.
    bin_index = f"least(int(floor((value - start) * {bins} / width)), {bins - 1})"
    binned = lookup_join(counts, ranges, ["column_name"]).selectExpr(
        *ranges.columns, f"{bin_index} AS bin", "count"
    )
    all_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin", "0L AS count"
    )
    return (
        binned.unionByName(all_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("count").alias("n"))
        .selectExpr(
            "column_name",
            "bin",
            f"start + width * bin / {bins} AS low",
            f"start + width * (bin + 1) / {bins} AS high",
            "n",
        )
    )
