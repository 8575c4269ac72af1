import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.joins import null_safe_join, join_to_aggregate, lookup_join
from tests.helpers import (
    SKEWED_SCHEMA,
    assert_rows,
    make_df,
    largest_partition_share,
    plan_of,
    collect_sorted_rows,
    session_settings,
    make_skewed_rows,
)

LABELS = [
    ("hot", "one"),
    ("hot", "two"),
    ("g1", "three"),
    ("unused", "four"),
    (None, "five"),
]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    df = make_df(spark, SKEWED_SCHEMA, make_skewed_rows(3000) + [("rare", 0, 0)] * 2)
    lookup_df = make_df(spark, "name string, label string", [*LABELS, ("rare", "six")])
    assert_rows(
        lookup_join(df, lookup_df, ["name"], how),
        collect_sorted_rows(df.join(lookup_df, "name", how)),
    )


def test_large_lookup_avoids_broadcast_and_partition_skew(spark, as_if_large):
    df = spark.range(0, 48_000, numPartitions=48).selectExpr(
        "if(id % 2 = 0, 7, id) AS key"
    )
    lookup_df = spark.range(48_000).selectExpr("id AS key", "-id AS label")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        joined_df = lookup_join(df, lookup_df, ["key"])
        assert "Broadcast" not in plan_of(joined_df)
        assert largest_partition_share(joined_df.where("label <=> -key")) < 0.2


def test_small_aggregate_of_large_input_is_broadcast(spark):
    lookup_df = spark.range(5_000_000).groupBy((col("id") % 3).alias("key")).count()
    joined_df = lookup_join(spark.range(10**9).toDF("key"), lookup_df, ["key"])
    assert "BroadcastHashJoin" in plan_of(joined_df)


def test_expensive_input_is_materialized_once_for_sketch_and_join(spark, as_if_large):
    df = spark.range(1000).groupBy((col("id") % 10).alias("key")).count()
    assert "Aggregate" not in plan_of(
        lookup_join(df, spark.range(5).toDF("key"), ["key"])
    )


def test_join_to_aggregate_reuses_existing_partitioning(spark, as_if_large):
    df = spark.range(20_000).selectExpr("if(id % 3 = 0, 7, id) AS key")
    aggregated_df = (
        spark.range(30_000).groupBy((col("id") % 15_000).alias("key")).count()
    )
    joined_df = join_to_aggregate(df, aggregated_df, ["key"])
    # Each side is shuffled once for non-skewed keys; the aggregate is shuffled again for the hot key.
    assert plan_of(joined_df).count("Exchange hashpartitioning") == 3
    assert_rows(joined_df, collect_sorted_rows(df.join(aggregated_df, "key")))


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "name string, n int", [(None, 1), ("g1", 2), ("alone", 3)])
    joined_df = null_safe_join(
        left_df, make_df(spark, "name string, label string", LABELS), ["name"], "left"
    )
    assert_rows(joined_df, [(None, 1, "five"), ("g1", 2, "three"), ("alone", 3, None)])
