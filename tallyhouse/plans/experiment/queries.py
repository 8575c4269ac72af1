"""A/B test jobs that run on the ``ab_visits`` and ``ab_countries`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.experiment import cleaning, models, resampling, significance
from tallyhouse.reporting import report
from tallyhouse.scratch import materialize
from tallyhouse.sources.files import read_table


def ab_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the new page has a higher conversion rate, starting from the raw log."""
    return significance.decision_report(_read_visits(spark, data_dir))


def ab_log_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw log: visits, users, conversion rate, and misaligned and incomplete rows."""
    return cleaning.summarize_log(_read_visits(spark, data_dir))


def ab_clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table: one visit per user, with a matching group and page."""
    return cleaning.validate_visits(_read_clean_visits(spark, data_dir))


def ab_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw log by test group and landing page, flagging mismatches."""
    return cleaning.audit_assignments(_read_visits(spark, data_dir))


def ab_repeat_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat visits dropped when deduplicating by user."""
    return cleaning.find_repeat_visits(_read_visits(spark, data_dir))


def ab_country_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a z-test of the page effect within each country."""
    return significance.z_test_by_country(_read_visits_with_countries(spark, data_dir))


def ab_daily_running_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cumulative z-test as of the end of each day."""
    return significance.cumulative_z_test_by_day(_read_clean_visits(spark, data_dir))


def ab_continuous_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative z-statistic after each observation."""
    return significance.cumulative_z_test_by_visit(_read_clean_visits(spark, data_dir))


def ab_null_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p-value from 10,000 draws under the null hypothesis, and log their histogram."""
    draws = materialize(
        resampling.sample_null_distribution(_read_clean_visits(spark, data_dir))
    )
    report("null draws", resampling.null_histogram(draws))
    return resampling.null_summary(draws)


def ab_null_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin histogram of the same 10,000 draws as ``ab_null_distribution``."""
    return resampling.null_histogram(
        resampling.sample_null_distribution(_read_clean_visits(spark, data_dir))
    )


def ab_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the conversion rate difference from 500 resamples."""
    return resampling.bootstrap_interval(_read_clean_visits(spark, data_dir))


def ab_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix by one-hot encoding test group and country."""
    return models.design_matrix(_read_visits_with_countries(spark, data_dir))


def ab_logit_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of conversion on landing page."""
    return models.fit_page_effect(_read_clean_visits(spark, data_dir))


def ab_logit_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of conversion on country, without an intercept."""
    return models.fit_country_odds(_read_visits_with_countries(spark, data_dir)).drop(
        "log_likelihood"
    )


def ab_logit_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of conversion on page, country and their interaction."""
    return models.page_by_country(_read_visits_with_countries(spark, data_dir)).drop(
        "log_likelihood"
    )


def ab_logit_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the goodness of fit of the three regressions on users with a country record."""
    return models.compare_fits(_read_visits_with_countries(spark, data_dir))


def ab_logit_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% confidence intervals for the three regressions' coefficients and odds ratios."""
    return models.compare_intervals(_read_visits_with_countries(spark, data_dir))


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ab_visits")


def _read_clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_visits(_read_visits(spark, data_dir))


def _read_visits_with_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    countries = read_table(spark, data_dir, "ab_countries")
    return cleaning.join_countries(_read_clean_visits(spark, data_dir), countries)
