"""Market analysis queries over the ``coder_survey`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.values import contains_any
from tallyhouse.operators import outliers, trimming
from tallyhouse.plans.markets import interests, spending
from tallyhouse.plans.markets.spending import MARKETS
from tallyhouse.sources.files import read_table


def survey_best_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four candidate markets by monthly spend and flag the top two."""
    return spending.market_report(_read_answers(spark, data_dir))


def survey_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the answers removed by each filter before the markets are ranked."""
    return spending.filter_funnel(_read_answers(spark, data_dir))


def survey_role_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency table of job role answers."""
    return interests.role_frequencies(_read_answers(spark, data_dir))


def survey_interest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents by the number of roles they are interested in."""
    return interests.interest_counts(_read_answers(spark, data_dir))


def survey_web_or_mobile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of respondents interested in web or mobile development."""
    return interests.web_or_mobile_share(_read_answers(spark, data_dir))


def survey_country_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents with a role interest by country of residence."""
    return interests.country_frequencies(_read_answers(spark, data_dir))


def survey_country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each numeric survey column by country."""
    return spending.country_means(_read_answers(spark, data_dir))


def survey_spend_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend box plot statistics for countries whose name contains a market name."""
    spend_df = spending.compute_monthly_spend(_read_answers(spark, data_dir))
    market_df = spend_df.where(contains_any(col("country"), MARKETS))
    return outliers.box_plot_stats(market_df, "country", "spend")


def survey_spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return respondents whose monthly spend is an outlier within their country."""
    spend_df = spending.compute_monthly_spend(_read_answers(spark, data_dir))
    return outliers.find_outliers(
        spend_df.select("respondent_id", "country", "spend"), "country", "spend"
    )


def survey_trimmed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend in the four markets before and after iterative outlier removal."""
    spend_df = spending.compute_monthly_spend(_read_answers(spark, data_dir))
    trimmed = trimming.trim_outliers(spend_df, "country", MARKETS, "spend")
    return trimmed.withColumnRenamed("passes", "rounds")


def _read_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coder_survey")
