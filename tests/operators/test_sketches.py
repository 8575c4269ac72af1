from collections import Counter

from tallyhouse.operators.sketches import frequent_items
from tests.helpers import make_df, collect_sorted_rows


def test_frequent_items_stay_within_error_bounds_when_sketches_overflow(spark):
    support = 0.02
    heavy_tailed_expr = "string(int(pow(100000, pmod(xxhash64(id), 10000) / 10000)))"
    df = spark.range(0, 60_000, numPartitions=7).selectExpr(
        f"{heavy_tailed_expr} AS item"
    )
    true_counts = Counter(item for (item,) in collect_sorted_rows(df))
    assert len(true_counts) > 16 / support

    reported = {row.item: row for row in frequent_items(df, "item", support).collect()}
    min_count = support * true_counts.total()
    assert (
        {item for item, n in true_counts.items() if n >= min_count}
        <= reported.keys()
        != set()
    )
    for item, row in reported.items():
        assert row.total == true_counts.total()
        assert true_counts[item] >= min_count / 2
        assert abs(row.n_estimate - true_counts[item]) <= min_count / 4


def test_all_null_column_has_no_frequent_items(spark):
    assert frequent_items(
        make_df(spark, "item string", [(None,)]), "item", 0.1
    ).isEmpty()
