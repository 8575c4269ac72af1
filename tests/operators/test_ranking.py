import pytest
from pyspark.sql.functions import desc

from tallyhouse.operators import ranking
from tests.helpers import (
    SKEWED_SCHEMA,
    assert_rows,
    group_by_first_column,
    make_df,
    plan_of,
    make_skewed_rows,
)


@pytest.mark.parametrize("k", [3, 1001])
def test_top_k_matches_sorting_each_group(spark, k):
    rows = make_skewed_rows(4000)
    top = ranking.top_k(
        make_df(spark, SKEWED_SCHEMA, rows), ["name"], [desc("id")], k, "rank"
    )
    expected = [
        (*row, rank)
        for group in group_by_first_column(rows).values()
        for rank, row in enumerate(sorted(group, key=lambda row: -row.id)[:k], start=1)
    ]
    assert_rows(top, expected)


def test_group_limit_is_applied_before_shuffle(spark):
    deduplicated = ranking.keep_first(
        make_df(spark, SKEWED_SCHEMA, make_skewed_rows(9)), ["name"], ["id"]
    )
    _, before_shuffle = plan_of(deduplicated).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_keep_last_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark, SKEWED_SCHEMA, [("a", 1, 5), ("a", 2, None), (None, 3, 7), (None, 3, 7)]
    )
    assert_rows(ranking.keep_last(df, ["name"], ["id"]), [("a", 2, None), (None, 3, 7)])


def test_min_max_filters_keep_ties_without_duplicating_rows(spark):
    rows = [("a", 1, 5), ("b", 2, 9), ("c", 3, 9), ("d", 4, 7), ("e", 5, None)]
    df = make_df(spark, SKEWED_SCHEMA, rows)
    assert_rows(ranking.filter_max_rows(df, "amount"), rows[1:3])
    assert_rows(ranking.filter_min_max_rows(df, "amount"), rows[:3])
    assert_rows(ranking.filter_min_max_rows(df.where("id = 1"), "amount"), rows[:1])
