import math
from datetime import datetime
from statistics import NormalDist

import pytest

from tallyhouse.plans.experiment import (
    cleaning,
    duckdb_sql,
    models,
    queries,
    resampling,
)
from tallyhouse.plans.experiment.significance import cumulative_z_test_by_day
from tallyhouse.sources.schemas import AB_VISITS
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_df,
    name_of,
    collect_sorted_rows,
)

EXPECTED = {
    queries.ab_test_report: duckdb_sql.DECISION_REPORT,
    queries.ab_log_overview: duckdb_sql.LOG_OVERVIEW,
    queries.ab_clean_visits: duckdb_sql.CLEAN_VISITS,
    queries.ab_assignment_audit: duckdb_sql.ASSIGNMENT_AUDIT,
    queries.ab_repeat_visits: duckdb_sql.REPEAT_VISITS,
    queries.ab_country_conversion: duckdb_sql.COUNTRY_TESTS,
    queries.ab_daily_running_test: duckdb_sql.DAILY_TESTS,
    queries.ab_continuous_test: duckdb_sql.CONTINUOUS_TEST,
    queries.ab_design_matrix: duckdb_sql.DESIGN_MATRIX,
    queries.ab_logit_treatment: duckdb_sql.PAGE_EFFECT,
    queries.ab_logit_country: duckdb_sql.COUNTRY_ODDS,
    queries.ab_logit_interaction: duckdb_sql.PAGE_BY_COUNTRY,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


def make_visits(spark, control, treatment):
    """Build cleaned visits from each group's (conversion count, user count) pair."""
    groups = {"control": control, "treatment": treatment}
    rows = [
        (name, int(user < conversions))
        for name, (conversions, n) in groups.items()
        for user in range(n)
    ]
    return make_df(spark, "test_group string, converted int", rows)


def test_cleaning_filters_before_dedup_keeps_entire_rows_and_is_idempotent(spark):
    noon = datetime(2024, 5, 1, 12)
    visits = [
        (1, 7, noon, "control", "new_page", 1),
        (2, 7, None, "treatment", "new_page", 0),
        (3, 7, noon, "control", "old_page", 1),
        (4, None, noon, "control", "old_page", 1),
    ]
    clean_df = cleaning.clean_visits(make_df(spark, AB_VISITS, visits))
    for result in (clean_df, cleaning.clean_visits(clean_df)):
        assert_rows(result, [(7, 2, None, "treatment", "new_page", 0)])


def test_significance_streak_resets_and_restarts(spark):
    # Daily (control, treatment) conversion flags, each applied to all 20 users in the group.
    days = [(0, 0), (0, 1), (0, 0), (1, 0), (0, 1)]
    rows = [
        (datetime(2024, 5, day), group, converted)
        for day, results in enumerate(days, start=1)
        for group, converted in zip(("control", "treatment"), results)
    ]
    clean_df = make_df(
        spark, "visited_at timestamp_ntz, test_group string, converted int", rows * 20
    )
    streaks = [
        streak
        for _, streak in collect_sorted_rows(
            cumulative_z_test_by_day(clean_df), "visit_day", "streak"
        )
    ]
    assert streaks == [0, 1, 2, 0, 1]


def test_simulated_p_value_matches_exact_value_excluding_ties(spark):
    def binomial_pmf(k):
        return math.comb(10, k) * 0.4**k * 0.6 ** (10 - k)

    exact_p_value = sum(
        binomial_pmf(old) * binomial_pmf(new)
        for old in range(11)
        for new in range(old + 3, 11)
    )
    summary = resampling.null_summary(
        resampling.sample_null_distribution(make_visits(spark, (3, 10), (5, 10)))
    )
    assert summary.first().p_value == pytest.approx(exact_p_value, abs=0.015)


def test_null_simulation_and_bootstrap_agree_with_z_test(spark, sample_dir):
    z_test = queries.ab_test_report(spark, sample_dir).first()
    difference = z_test.rate_treatment - z_test.rate_control
    std_error = -difference / z_test.z

    null_summary = queries.ab_null_distribution(spark, sample_dir).first()
    assert (null_summary.draws, null_summary.observed_diff) == (
        10_000,
        pytest.approx(difference),
    )
    assert null_summary.null_mean == pytest.approx(0, abs=0.05 * std_error)
    assert null_summary.null_sd == pytest.approx(std_error, rel=0.05)
    assert null_summary.p_value == pytest.approx(z_test.p_value, abs=0.025)
    assert (
        sum(row.n for row in queries.ab_null_histogram(spark, sample_dir).collect())
        == 10_000
    )

    interval = queries.ab_bootstrap_interval(spark, sample_dir).first()
    expected_bounds = [
        NormalDist(difference, std_error).inv_cdf(q) for q in (0.025, 0.975)
    ]
    assert (interval.resamples, interval.std_error) == (
        500,
        pytest.approx(std_error, rel=0.1),
    )
    assert [interval.ci_low, interval.ci_high] == pytest.approx(
        expected_bounds, abs=0.5 * std_error
    )


def test_bootstrap_depends_on_seed_but_not_partitioning(spark):
    clean_df = make_visits(spark, (30, 100), (45, 120))
    baseline = collect_sorted_rows(resampling.bootstrap_interval(clean_df, seed=1))
    assert (
        collect_sorted_rows(
            resampling.bootstrap_interval(clean_df.repartition(7), seed=1)
        )
        == baseline
    )
    assert (
        collect_sorted_rows(resampling.bootstrap_interval(clean_df, seed=2)) != baseline
    )


def test_bootstrap_returns_no_rows_when_a_group_is_empty(spark):
    assert resampling.bootstrap_interval(make_visits(spark, (3, 10), (0, 0))).isEmpty()


def test_model_fits_match_closed_form_log_likelihoods(spark):
    conversion_counts = {
        "control": {"CA": 1, "US": 3, "UK": 2},
        "treatment": {"CA": 6, "US": 2, "UK": 4},
    }
    rows = [
        (group, country, int(user < conversions))
        for group, countries in conversion_counts.items()
        for country, conversions in countries.items()
        for user in range(10)
    ]
    visits = make_df(spark, "test_group string, country string, converted int", rows)

    def log_likelihood(n, *cell_conversions):
        return sum(
            k * math.log(k / n) + (n - k) * math.log(1 - k / n)
            for k in cell_conversions
        )

    null_loglik = log_likelihood(60, 18)
    expected = {
        "page": log_likelihood(30, 6, 12),
        "country": log_likelihood(20, 7, 5) + 20 * math.log(0.5),
        "page_by_country": log_likelihood(10, 1, 3, 2, 6, 2, 4),
    }
    # The country model has no intercept, so its nested null model is fixed at p = 0.5.
    null_loglik_by_model = {
        "page": null_loglik,
        "country": 60 * math.log(0.5),
        "page_by_country": null_loglik,
    }
    fits = models.compare_fits(visits)
    assert_rows(
        fits.select("model", "log_likelihood", "pseudo_r_squared"),
        [
            (model, value, 1 - value / null_loglik_by_model[model])
            for model, value in expected.items()
        ],
    )
    expected_p_value = math.erfc(math.sqrt(expected["page"] - null_loglik))
    assert_rows(fits.where("model = 'page'").select("p_value"), [(expected_p_value,)])


def test_confidence_intervals_match_standard_errors(spark, sample_dir):
    coefficients = collect_sorted_rows(
        queries.ab_logit_interaction(spark, sample_dir), "term", "coef", "std_error"
    )
    intervals = queries.ab_logit_intervals(spark, sample_dir).where(
        "model = 'page_by_country'"
    )
    z = 1.959963985
    assert_rows(
        intervals.select("term", "coef_low", "coef_high"),
        [
            (term, coef - z * std_error, coef + z * std_error)
            for term, coef, std_error in coefficients
        ],
    )
