import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import col, expr

from tallyhouse.operators import logistic
from tallyhouse.operators.evaluation import area_under_roc
from tallyhouse.operators.linear import (
    fit_linear_regressions,
    summarize_linear_regressions,
)
from tallyhouse.operators.logistic import fit_logistic
from tests.helpers import assert_rows, make_df, pairwise_auc

LINEAR_TERMS = {"intercept": 1, "x": "x"}


def make_terms(expressions):
    return {name: expr(str(expression)) for name, expression in expressions.items()}


def test_logistic_fit_matches_spark_ml(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=800)
    large = rng.integers(0, 5, 800) * 1000.0
    y = rng.random(800) < 1 / (1 + np.exp(1 - x - large / 4000))
    df = make_df(spark, "x double, large double, y int", zip(x, large, y.astype(int)))

    model = fit_logistic(
        df, "y", make_terms({"x": "x", "large": "large", "intercept": 1})
    )
    features = VectorAssembler(
        inputCols=["x", "large"], outputCol="features"
    ).transform(df)
    reference_model = GeneralizedLinearRegression(
        family="binomial", labelCol="y", tol=1e-12
    ).fit(features)

    assert model.coefficients == pytest.approx(
        [*reference_model.coefficients, reference_model.intercept], rel=1e-7
    )
    assert model.std_errors == pytest.approx(
        reference_model.summary.coefficientStandardErrors, rel=1e-7
    )
    fit_stats = model.goodness_of_fit(spark).first()
    assert fit_stats.aic == pytest.approx(reference_model.summary.aic)
    assert -2 * fit_stats.null_log_likelihood == pytest.approx(
        reference_model.summary.nullDeviance
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(0, 0), (1, 0), (2, 1), (3, 1)], id="separated"),
        pytest.param([(0, 0), (0, 1), (1, 1), (1, 1)], id="one group always hits"),
        pytest.param(
            [(0, 1), (0, 1), (1, 0), (1, 1), (1, 1)], id="the baseline always hits"
        ),
        pytest.param(
            [(0, 0), (1, 0), (2, 1), (2**31 - 1, 1)], id="separated with an extreme row"
        ),
        pytest.param([(2, 0), (2, 1), (2, 1)], id="collinear"),
        pytest.param([], id="empty"),
    ],
)
def test_estimates_are_null_without_unique_finite_mle(spark, rows):
    model = fit_logistic(
        make_df(spark, "x int, y int", rows), "y", make_terms(LINEAR_TERMS)
    )
    assert_rows(
        model.summary(spark),
        [(term, *[None] * 5, len(rows), None) for term in LINEAR_TERMS],
    )


@pytest.mark.parametrize("label", [0, 1])
def test_logistic_fit_converges_with_extreme_outlier(spark, label):
    rng = np.random.default_rng(5)
    a = rng.integers(0, 90, 2000)
    b = rng.integers(0, 2, 2000)
    y = rng.random(2000) < 1 / (1 + np.exp(1 - a / 100 - b / 2))
    rows = np.array([*zip(a, b, y), (2**31 - 1, 2**31 - 1, label)])
    df = make_df(spark, "a int, b int, y int", rows.tolist())

    beta = fit_logistic(
        df, "y", make_terms({"a": "a", "b": "b", "intercept": 1})
    ).coefficients
    # The outlier either adds no loss or forces the coefficients of a and b to cancel out.
    terms = (
        {"a": "a", "b": "b", "intercept": 1}
        if label
        else {"a": "a - b", "intercept": 1}
    )
    inlier_beta = fit_logistic(df.where("a < 90"), "y", make_terms(terms)).coefficients
    assert beta == pytest.approx(
        inlier_beta if label else (inlier_beta[0], -inlier_beta[0], inlier_beta[1]),
        abs=1e-6,
    )


def test_raises_convergence_error_at_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_STEPS", 1)
    df = make_df(spark, "x int, y int", [(0, 0), (0, 1), (1, 0), (1, 1), (1, 1)])
    with pytest.raises(logistic.ConvergenceError):
        fit_logistic(df, "y", make_terms(LINEAR_TERMS))


def test_null_model_uses_even_odds_without_intercept(spark):
    df = make_df(spark, "x int, y int", [(1, 1)] * 8 + [(1, 0)] * 2 + [(0, 0)])
    model = fit_logistic(df, "y", make_terms({"x": "x"}))
    likelihood_ratio_stat = 2 * (8 * math.log(1.6) + 2 * math.log(0.4))
    p_value = math.erfc(math.sqrt(likelihood_ratio_stat / 2))
    assert model.goodness_of_fit(spark).first().p_value == pytest.approx(p_value)
    ci_lower, ci_upper = (
        math.log(4) + z * math.sqrt(1 / 8 + 1 / 2) for z in (-1.959963985, 1.959963985)
    )
    odds_ratios = 4.0, math.exp(ci_lower), math.exp(ci_upper)
    assert_rows(
        model.intervals(spark), [("x", math.log(4), ci_lower, ci_upper, *odds_ratios)]
    )


def test_ridge_penalty_gives_finite_fit_on_separable_data(spark):
    separable_df = make_df(
        spark, "x int, y int", [(-1, 0), (1, 1), (None, 1), (1, None)]
    )
    model = fit_logistic(separable_df, "y", make_terms(LINEAR_TERMS), ridge=1.0)
    intercept, slope = model.coefficients
    assert (model.n, intercept) == (2, pytest.approx(0, abs=1e-9))
    assert slope == pytest.approx(2 / (1 + math.exp(slope)))


def test_linear_fits_match_numpy_and_degenerate_groups_have_null_statistics(spark):
    x, y = [1, 2, 4, 7], [2, 5, 4, 11]
    groups = {
        "noisy": zip(x, y),
        "exact": [(1, 3), (2, 6), (7, 21)],
        "upright": [(1, 1), (1, 2), (1, 3)],
        "two points": [(1, 1), (2, 3), (3, None)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    fits = fit_linear_regressions(
        make_df(spark, "name string, x int, y int", rows), ["name"], "y", "x"
    )

    (slope, intercept), covariance = np.polyfit(x, y, 1, cov=True)
    slope_se = math.sqrt(covariance[0, 0])
    r = np.corrcoef(x, y)[0, 1]
    # With two degrees of freedom, the two-sided p-value is 1 - |r|.
    expected_noisy = (
        "noisy",
        4,
        slope,
        intercept,
        slope_se,
        slope / slope_se,
        1 - r,
        r,
        r * r,
    )
    expected_exact = ("exact", 3, 3.0, 0.0, 0.0, None, None, 1.0, 1.0)
    assert_rows(
        fits,
        [
            expected_noisy,
            expected_exact,
            ("upright", 3, *[None] * 7),
            ("two points", 2, *[None] * 7),
        ],
    )


def test_linear_regression_summary_matches_manual_calculation(spark, either_size):
    groups = {
        "noisy": [1, 4, 4, 5, 11],
        "exact": [3, 5, 7],
        "flat": [2, 2, 2],
        "short": [1, 2],
    }
    rows = [(name, x, y) for name, ys in groups.items() for x, y in enumerate(ys)]
    df = make_df(spark, "name string, x int, y int", rows).withColumn(
        "row_no", col("x")
    )

    # The fitted line is y = 0.8 + 2.1x; 3.18 is the 97.5th percentile of Student's t with 3 degrees of freedom.
    residuals = np.array([0.2, 1.1, -1.0, -2.1, 1.8])
    t = 3.182446305284263
    intercept_se = math.sqrt(3.3 * 0.6)
    slope_se = math.sqrt(3.3 / 10)
    angle = math.atan(0.8 / intercept_se / math.sqrt(3))
    log_likelihood = -2.5 * (math.log(2 * math.pi * 1.98) + 1)
    skew = np.mean(residuals**3) / 1.98**1.5
    kurtosis = np.mean(residuals**4) / 1.98**2
    expected_noisy = (
        *(intercept_se, 1 - (2 * angle + math.sin(2 * angle)) / math.pi),
        *(
            0.8 - t * intercept_se,
            0.8 + t * intercept_se,
            2.1 - t * slope_se,
            2.1 + t * slope_se,
        ),
        *(1 - 3.3 / 13.5, 44.1 / 3.3, log_likelihood),
        *(4 - 2 * log_likelihood, 2 * math.log(5) - 2 * log_likelihood),
        *(skew, kurtosis, 5 / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4), 21.64 / 9.9),
    )
    assert_rows(
        summarize_linear_regressions(df, ["name"], "y", "x", "row_no"),
        [
            ("noisy", 5, *expected_noisy),
            ("exact", 3, 0.0, None, 3.0, 3.0, 2.0, 2.0, 1.0, *[None] * 8),
            ("flat", 3, *[None] * 15),
            ("short", 2, *[None] * 15),
        ],
    )


def test_area_under_roc_matches_pairwise_auc(spark, as_if_large):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 300)
    scores = np.round(labels + rng.normal(size=300), 1)
    rows = [*zip(labels, scores, [1.0] * 300), (None, 9.0, 9.0), (1, None, None)]
    df = make_df(spark, "label int, score double, constant double", rows)
    assert_rows(
        area_under_roc(df, "label", ["score", "constant"]),
        [("score", 300, pairwise_auc(labels, scores)), ("constant", 300, 0.5)],
    )
