"""Compute respondents' monthly spend on learning and use it to rank markets."""

from collections.abc import Sequence
from itertools import accumulate, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
)

from tallyhouse.functions.values import is_finite
from tallyhouse.operators import quantiles
from tallyhouse.operators.profile import numeric_columns
from tallyhouse.operators.reshape import stack
from tallyhouse.reporting import reported

# The four countries with the most respondents, and the course's monthly price in dollars.
MARKETS = ("United States of America", "India", "United Kingdom", "Canada")
PRICE = 59.0

# Survey columns needed to rank markets.
RANKING_INPUT_COLUMNS = (
    "country_live",
    "job_role_interest",
    "money_for_learning",
    "months_programming",
)


def has_spend() -> Column:
    """Return whether the amount spent and the number of months are both present and finite."""
    return is_finite(col("money_for_learning")) & is_finite(col("months_programming"))


def compute_monthly_spend(answers: DataFrame) -> DataFrame:
    """Return the answers that pass every filter, with ``country`` and monthly ``spend`` columns.

    Respondents who have just started report 0 months, which is treated as 1.
    """
    for condition in _filters().values():
        answers = answers.where(condition)
    return (
        answers.withColumnRenamed("country_live", "country")
        .replace(0, 1, "months_programming")
        .withColumn("spend", col("money_for_learning") / col("months_programming"))
    )


def filter_funnel(answers: DataFrame, markets: Sequence[str] = MARKETS) -> DataFrame:
    """Count the answers removed and kept by each successive filter before markets are ranked."""
    removed_aggs = _removed_count_aggregates(markets)
    counts = answers.agg(count("*").alias("answers"), *removed_aggs.values())
    remaining_exprs = accumulate(
        removed_aggs, lambda acc, name: f"{acc} - {name}", initial="answers"
    )
    steps = (
        {
            "step": str(step),
            "kept_if": f"'{name}'",
            "removed": name,
            "kept": f"{before} - {name}",
        }
        for step, (name, before) in enumerate(
            zip(removed_aggs, remaining_exprs), start=1
        )
    )
    return stack(counts, [], steps)


def country_means(answers: DataFrame) -> DataFrame:
    """Return the mean of each numeric survey column and of monthly spend, by country."""
    spend_df = compute_monthly_spend(answers).drop("respondent_id")
    means = (avg(column).alias(column) for column in numeric_columns(spend_df))
    return spend_df.groupBy("country").agg(count("*").alias("n"), *means)


def market_report(
    answers: DataFrame, markets: Sequence[str] = MARKETS, price: float = PRICE
) -> DataFrame:
    """Rank markets from the raw answers and log the number of rows removed by each filter."""
    with reported(
        "removed by filters", answers, *_removed_count_aggregates(markets).values()
    ) as observed_df:
        return rank_markets(observed_df, markets, price)


def rank_markets(
    answers: DataFrame,
    markets: Sequence[str] = MARKETS,
    price: float = PRICE,
    top_n: int = 2,
) -> DataFrame:
    """Rank the candidate markets by mean monthly spend and flag the best ``top_n`` as chosen."""
    market_df = compute_monthly_spend(answers).where(col("country").isin(*markets))
    summary = (
        quantiles.rank_distinct_values(market_df, ["country"], "spend")
        .groupBy("country")
        .agg(
            F.sum("n").alias("respondents"),
            quantiles.mean().alias("mean_spend"),
            quantiles.quantile(0.5).alias("median_spend"),
        )
    )
    # Unpartitioned windows are safe here: there is one row per market, regardless of input size.
    rank_window = Window.orderBy(desc("mean_spend"), "country")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return summary.select(
        "country",
        "respondents",
        (100 * col("respondents") / F.sum("respondents").over(total_window)).alias(
            "pct"
        ),
        "mean_spend",
        "median_spend",
        (col("mean_spend") >= price).alias("covers_price"),
        row_number().over(rank_window).alias("market_rank"),
    ).withColumn("chosen", col("market_rank") <= top_n)


def _removed_count_aggregates(markets: Sequence[str]) -> dict[str, Column]:
    """Build aggregates that count removed answers by the first filter they fail."""
    filters = {**_filters(), "in_market": col("country_live").isin(*markets)}
    count_pairs = pairwise(
        map(count_if, accumulate(filters.values(), and_, initial=lit(True)))
    )
    return {
        name: (before - after).alias(name)
        for name, (before, after) in zip(filters, count_pairs)
    }


def _filters() -> dict[str, Column]:
    return {
        "has_interest": isnotnull("job_role_interest"),
        "has_spend": has_spend(),
        "has_country": isnotnull("country_live"),
    }
