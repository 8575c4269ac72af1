from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, expr, lit

from tallyhouse.operators import numbering
from tests.helpers import (
    SKEWED_SCHEMA,
    assert_rows,
    group_by_first_column,
    make_df,
    largest_partition_share,
    plan_of,
    session_settings,
    make_skewed_rows,
)

ROWS = make_skewed_rows(500)
GROUPS = [
    sorted(group, key=lambda row: row.id)
    for group in group_by_first_column(ROWS).values()
]


def test_running_totals_accumulate_across_slices(spark, either_size):
    totals = numbering.with_running_totals(
        make_df(spark, SKEWED_SCHEMA, ROWS),
        ["name"],
        ["id"],
        running={"so_far": col("amount")},
        overall={"in_all": col("amount")},
    )
    expected = [
        (*row, running_total, sum(row.amount for row in group))
        for group in GROUPS
        for row, running_total in zip(group, accumulate(row.amount for row in group))
    ]
    assert_rows(totals, expected)


def test_rank_restarts_in_each_group(spark, either_size):
    ranked = numbering.with_rank(
        make_df(spark, SKEWED_SCHEMA, ROWS), ["name"], ["id"], "rank"
    )
    assert ranked.dtypes[-1] == ("rank", "int")
    assert_rows(
        ranked, [(*row, rank) for group in GROUPS for rank, row in enumerate(group, 1)]
    )


def test_rank_uses_slices_for_skewed_groups(spark, as_if_large):
    ranked = numbering.with_rank(
        make_df(spark, SKEWED_SCHEMA, ROWS), ["name"], ["id"], "rank"
    )
    assert "windowspecdefinition(_slice" in plan_of(ranked)


def test_rank_skips_slicing_for_small_groups(spark, as_if_large):
    pairs = spark.range(100).withColumn("pair", expr("id DIV 2"))
    ranked = numbering.with_rank(pairs, ["pair"], ["id"], "rank")
    assert "_slice" not in plan_of(ranked)
    assert_rows(
        ranked, [(number, number // 2, number % 2 + 1) for number in range(100)]
    )


@pytest.mark.parametrize("size", [0, 1, len(ROWS)])
def test_global_row_numbers_are_consecutive(spark, as_if_large, size):
    df = make_df(spark, SKEWED_SCHEMA, ROWS[:size])
    numbered = numbering.with_row_number(df, [], [desc("amount"), "id"], "number")
    sorted_rows = sorted(ROWS[:size], key=lambda row: (-row.amount, row.id))
    assert_rows(
        numbered, [(*row, number) for number, row in enumerate(sorted_rows, start=1)]
    )


def test_hot_key_is_distributed_across_partitions(spark, as_if_large):
    hot_key_df = spark.range(20_000).withColumn("name", lit("hot"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        numbered = numbering.with_row_number(hot_key_df, ["name"], ["id"], "number")
        assert largest_partition_share(numbered.where("number = id + 1")) < 2 / 24
        assert (
            "hashpartitioning(_slice"
            not in plan_of(numbered).split("BroadcastExchange")[0]
        )
