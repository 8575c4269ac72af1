import math
import random

import numpy as np

from tallyhouse.operators import outliers, quantiles
from tallyhouse.operators.trimming import trim_outliers
from tests.helpers import assert_rows, make_df

RNG = random.Random(5)
SAMPLES = {
    "long tails": [
        round(RNG.choice([-1, 1, 1]) * RNG.paretovariate(0.9), 1) for _ in range(300)
    ],
    "it's tied": [3.0] * 20 + [4.0],
    "single": [2.5],
    "on the fence": [0.0, 1.0, 2.0, 3.0, 6.0],
}


def make_samples_df(spark, samples=SAMPLES):
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    return make_df(spark, "sample string, x double", rows)


def filter_within_iqr_fences(values):
    q1, q3 = np.quantile(values, [0.25, 0.75])
    margin = 1.5 * (q3 - q1) + 1e-9
    return [value for value in values if q1 - margin <= value <= q3 + margin]


def test_quantiles_and_mean_match_numpy(spark, either_size):
    levels = [0, 0.1, 0.5, 0.99, 1]
    ranked = quantiles.rank_distinct_values(
        make_samples_df(spark, {**SAMPLES, "none": []}), ["sample"], "x"
    )
    summary = ranked.groupBy("sample").agg(
        quantiles.mean(), *map(quantiles.quantile, levels)
    )
    expected = [
        (name, np.mean(xs), *np.quantile(xs, levels)) for name, xs in SAMPLES.items()
    ]
    assert_rows(summary, [*expected, ("none", *[None] * 6)])


def test_box_plot_and_outlier_rows_match_numpy(spark, as_if_large):
    expected_stats, expected_outliers = [], []
    for name, values in SAMPLES.items():
        inliers = filter_within_iqr_fences(values)
        quartiles = np.quantile(values, [0.25, 0.5, 0.75])
        expected_stats.append(
            (
                name,
                len(values),
                *quartiles,
                min(inliers),
                max(inliers),
                len(values) - len(inliers),
            )
        )
        expected_outliers += [
            (name, x, "low" if x < quartiles[0] else "high")
            for x in values
            if x not in inliers
        ]
    assert_rows(
        outliers.box_plot_stats(make_samples_df(spark), "sample", "x"), expected_stats
    )
    assert_rows(
        outliers.find_outliers(make_samples_df(spark), "sample", "x").drop("fence"),
        expected_outliers,
    )


def test_trimming_matches_iterative_iqr_filter(spark, as_if_large):
    expected = []
    for name, values in SAMPLES.items():
        inliers, passes = values, 0
        while (filtered := filter_within_iqr_fences(inliers)) != inliers:
            inliers, passes = filtered, passes + 1
        sizes = (len(values), len(inliers))
        expected.append(
            (name, passes, *sizes, np.mean(values), np.mean(inliers), max(inliers))
        )
    assert max(row[1] for row in expected) > 1

    df = make_samples_df(spark, {**SAMPLES, "unlisted": [1.0]})
    assert_rows(trim_outliers(df, "sample", [*SAMPLES, "absent"], "x"), expected)


def test_trimming_terminates_with_infinite_quartile(spark):
    df = make_samples_df(spark, {"wild": [1.0, math.inf, math.inf]})
    assert_rows(
        trim_outliers(df, "sample", ["wild"], "x").select("passes", "n_after"), [(0, 3)]
    )
