import math
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import statistics
from tallyhouse.functions.statistics import AlternativeHypothesis
from tests.helpers import assert_column_mapping, assert_rows, make_df


def test_normal_cdf_is_accurate_in_extreme_tails(spark):
    exact = {
        z: math.erfc(-z / math.sqrt(2)) / 2
        for z in (-30.0, -8.0, -1.311, 0.0, 1.645, 8.0)
    }
    expected = {
        z: pytest.approx(probability, rel=1e-12, abs=0)
        for z, probability in exact.items()
    }
    assert_column_mapping(
        spark, statistics.normal_cdf, "double", {**expected, None: None}
    )


def test_student_t_with_one_degree_of_freedom_is_cauchy(spark):
    expected = {
        t: pytest.approx(1 - 2 * math.atan(abs(t)) / math.pi) for t in (-40.0, 0.0, 1.5)
    }
    assert_column_mapping(
        spark, lambda t: statistics.student_t_p_value(t, lit(1)), "double", expected
    )


def test_chi_squared_with_two_degrees_of_freedom_is_exponential(spark):
    expected = {x: pytest.approx(math.exp(-x / 2)) for x in (0.0, 0.3, 12.0)}
    expected |= {-5.0: 1.0, None: None}
    assert_column_mapping(
        spark, lambda x: statistics.chi_squared_p_value(x, lit(2)), "double", expected
    )


@pytest.mark.parametrize(
    ("alternative", "p_value", "critical_z"),
    [
        (AlternativeHypothesis.SMALLER, NormalDist().cdf(1.311), 1.644854),
        (AlternativeHypothesis.LARGER, NormalDist().cdf(-1.311), 1.644854),
        (AlternativeHypothesis.TWO_SIDED, 2 * NormalDist().cdf(-1.311), 1.959964),
    ],
)
def test_alternative_hypothesis_p_value_and_critical_z(
    spark, alternative, p_value, critical_z
):
    assert_column_mapping(
        spark, alternative.p_value, "double", {1.311: pytest.approx(p_value)}
    )
    assert alternative.critical_z(0.05) == pytest.approx(critical_z)


def test_z_is_null_for_empty_group_or_zero_variance(spark):
    cases = [(30, 100, 20, 100, 0.1 / math.sqrt(0.25 * 0.75 / 50)), (0, 0, 2, 9, None)]
    cases += [(0, 5, 0, 9, None), (5, 5, 9, 9, None)]
    counts = make_df(spark, "a bigint, n_a bigint, b bigint, n_b bigint", cases)
    z = statistics.two_proportion_z(*map(col, counts.columns))
    assert_rows(counts.withColumn("z", z), cases)
