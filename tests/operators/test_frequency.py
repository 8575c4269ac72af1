import numpy as np

from tallyhouse.operators import frequency
from tests.helpers import assert_rows, make_df


def test_value_counts_excludes_nulls_from_counts_and_percentages(spark, either_size):
    df = make_df(
        spark,
        "colour string, size int",
        [("red", 1), ("red", 1), ("", None), (None, 1)],
    )
    assert_rows(
        frequency.value_counts(df, ["colour", "size"]),
        [
            ("colour", "red", 2, 200 / 3),
            ("colour", "", 1, 100 / 3),
            ("size", "1", 3, 100.0),
        ],
    )


def test_rate_is_null_when_all_outcomes_are_null(spark):
    df = make_df(
        spark, "sex string, hit int", [("F", 1), ("F", 0), ("F", None), ("M", None)]
    )
    assert_rows(
        frequency.rates_by_factor(df, "hit", ["sex"]),
        [("sex", "F", 3, 2, 1, 0.5), ("sex", "M", 1, 0, 0, None)],
    )


def test_histograms_match_numpy(spark):
    columns = {"spread": [-10, 0, 0, 9, 10, 89, 90], "constant": [4] * 7}
    df = make_df(spark, "spread int, constant int, empty int", zip(*columns.values()))
    expected = []
    for name, values in columns.items():
        counts, edges = np.histogram(values, bins=10)
        expected += [(name, i, edges[i], edges[i + 1], counts[i]) for i in range(10)]
    assert_rows(frequency.histograms(df, df.columns), expected)
