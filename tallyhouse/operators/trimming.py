"""Remove outliers iteratively until none remain.

The input is read and ranked once. A group's remaining values always form a contiguous rank range,
so no data is rewritten. Each pass is a single action that returns the new ranges for all groups.
Quartile values are read with range filters on a sorted table, so Parquet predicate pushdown skips
nearly all of it.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, from_json, lit

from tallyhouse.functions.sql_text import string_literal
from tallyhouse.operators.outliers import compute_iqr_fences, outlier_side
from tallyhouse.operators.quantiles import mean, rank_distinct_values
from tallyhouse.scratch import materialize

_RANK_RANGE_MAP_TYPE = "map<string, struct<lowest bigint, highest bigint, passes int>>"
_IN_RANK_RANGE = "first_rank BETWEEN span.lowest AND span.highest"


class _RankRange(NamedTuple):
    """A group's remaining rank range. ``passes`` counts the passes that removed outliers."""

    name: str
    lowest: int
    highest: int
    passes: int = 0


def trim_outliers(
    df: DataFrame, by: str, groups: Sequence[str], column: str
) -> DataFrame:
    """Trim outliers from each of the given groups and return before and after statistics."""
    values = (
        df.where(col(by).isin(*groups)).select(col(by).alias("name"), column).dropna()
    )
    last_rank = col("first_rank") + col("n") - 1
    ranked = materialize(
        rank_distinct_values(values, ["name"], column).withColumn(
            "last_rank", last_rank
        )
    )

    first_rows = ranked.where("first_rank = 0").collect()
    active_ranges = [_RankRange(row.name, 0, row.size - 1) for row in first_rows]
    final_ranges = {}
    while active_ranges:
        final_ranges |= {bounds.name: bounds for bounds in active_ranges}
        active_ranges = _trim_rank_ranges(ranked, active_ranges)

    inlier_filter = f"FILTER (WHERE {_IN_RANK_RANGE})"
    return (
        _with_rank_range(ranked, list(final_ranges.values()))
        .groupBy(col("name").alias(by), "span.passes")
        .agg(
            expr("sum(n) AS n_before"),
            expr(f"sum(n) {inlier_filter} AS n_after"),
            mean().alias("mean_before"),
            expr(
                f"sum(value * n) {inlier_filter} / sum(n) {inlier_filter} AS mean_after"
            ),
            expr(f"max(value) {inlier_filter} AS max_after"),
        )
    )


def _trim_rank_ranges(
    ranked: DataFrame, rank_ranges: Sequence[_RankRange]
) -> list[_RankRange]:
    """Run one trimming pass and return the new rank ranges of the groups that still had outliers."""
    quartile_filter = " OR ".join(
        f"name = {string_literal(bounds.name)}"
        f" AND first_rank <= {math.ceil(rank)} AND last_rank >= {math.floor(rank)}"
        for bounds in rank_ranges
        for rank in (
            bounds.lowest + q * (bounds.highest - bounds.lowest) for q in (0.25, 0.75)
        )
    )
    remaining = _with_rank_range(ranked, rank_ranges).where(_IN_RANK_RANGE)
    # Each quartile needs at most two rows. The limit lets Spark fetch them without an extra job.
    quartile_rows = (
        remaining.where(quartile_filter)
        .orderBy("first_rank")
        .limit(4 * len(rank_ranges))
    )
    renumbered = quartile_rows.selectExpr(
        "name",
        "value",
        "first_rank - span.lowest AS first_rank",
        "span.highest - span.lowest + 1 AS size",
    )
    # One row per requested group. Groups with infinite quartiles get no fences and are not trimmed.
    fences = compute_iqr_fences(renumbered, "name").where(
        "high_fence - low_fence < double('inf')"
    )
    inliers = remaining.join(broadcast(fences), "name").where(
        outlier_side("value").isNull()
    )
    new_ranges = inliers.groupBy("name", "span").agg(
        F.min("first_rank"), F.max("last_rank")
    )
    return [
        _RankRange(name, min_rank, max_rank, bounds.passes + 1)
        for name, bounds, min_rank, max_rank in new_ranges.collect()
        if (min_rank, max_rank) != (bounds.lowest, bounds.highest)
    ]


def _with_rank_range(ranked: DataFrame, rank_ranges: Sequence[_RankRange]) -> DataFrame:
    """Add each group's rank range as ``span``. A single constant map avoids repeated codegen."""
    ranges_json = json.dumps({bounds.name: bounds._asdict() for bounds in rank_ranges})
    ranges_by_name = from_json(lit(ranges_json), _RANK_RANGE_MAP_TYPE)
    return ranked.withColumn("span", ranges_by_name[col("name")])
