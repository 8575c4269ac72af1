"""Find the most frequent values (heavy hitters) of a very large column using fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from tallyhouse.functions.sql_text import quoted

# Sketches are first merged into this many buckets, so that no task has to read them all.
_MERGE_BUCKETS = 1000


def frequent_items(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return values with a relative frequency of at least ``support``, without shuffling by value.

    Each task builds a Misra-Gries sketch, and only the sketches are merged. Every such value is
    reported, none below ``support / 2`` is, and ``n_estimate`` is within ``support * total / 4``
    of the true count. The result therefore has at most ``2 / support`` rows.
    """
    # The sketch's error is at most 3.5 * total / num_counters.
    num_counters = math.ceil(16 / support)
    max_candidates = math.ceil(2 / support)
    sketches = (
        df.where(f"{quoted(column)} IS NOT NULL")
        .groupBy(spark_partition_id() % _MERGE_BUCKETS)
        .agg(
            expr(
                f"approx_top_k_accumulate({quoted(column)}, {num_counters}) AS sketch"
            ),
            count("*").alias("n"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_candidates})"
    return (
        # Group by a constant so empty input yields no rows; a global aggregate would yield one.
        sketches.groupBy(lit(True))
        .agg(expr(top_k_expr).alias("top"), F.sum("n").alias("total"))
        .selectExpr(f"inline(top) AS ({quoted(column)}, n_estimate)", "total")
        .where(col("n_estimate") >= 0.75 * support * col("total"))
    )
