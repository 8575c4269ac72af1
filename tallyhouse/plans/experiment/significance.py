"""Two-proportion z-tests of the new page's conversion rate: overall, by country and over time.

``z`` is the control rate minus the treatment rate, in standard errors, so it is negative when the
new page converts better. The default alternative hypothesis is that the control rate is smaller.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number, to_date

from tallyhouse.functions.statistics import AlternativeHypothesis, two_proportion_z
from tallyhouse.operators.frequency import with_percent
from tallyhouse.operators.numbering import with_running_totals
from tallyhouse.plans.experiment.cleaning import clean_visits, validate_visits

# The four counts every test needs, mapped to the SQL for one cleaned visit's contribution.
ARM_COUNTS = {
    "n_control": "int(test_group = 'control')",
    "n_treatment": "int(test_group = 'treatment')",
    "converted_control": "if(test_group = 'control', converted, 0)",
    "converted_treatment": "if(test_group = 'treatment', converted, 0)",
}

_RATES = (
    "try_divide(converted_control, n_control) AS rate_control",
    "try_divide(converted_treatment, n_treatment) AS rate_treatment",
)


def arm_count_aggregates(weight: str = "1") -> list[Column]:
    """Build the ``ARM_COUNTS`` aggregates, counting each cleaned visit as ``weight`` users."""
    return [
        expr(f"coalesce(sum({increment} * {weight}), 0) AS {name}")
        for name, increment in ARM_COUNTS.items()
    ]


def with_z_test(
    counts: DataFrame,
    alternative: AlternativeHypothesis = AlternativeHypothesis.SMALLER,
) -> DataFrame:
    """Add ``z`` and ``p_value`` to a DataFrame that has the ``ARM_COUNTS`` columns."""
    return counts.withColumn("z", _z_statistic()).withColumn(
        "p_value", alternative.p_value(col("z"))
    )


def decision_report(
    visits: DataFrame,
    alpha: float = 0.05,
    alternative: AlternativeHypothesis | str = AlternativeHypothesis.SMALLER,
) -> DataFrame:
    """Summarize raw visits in one row: conversion rates, z-test and adoption decision.

    The new page is adopted if the test rejects the null hypothesis in its favour.
    """
    alternative = AlternativeHypothesis(alternative)
    z = col("z")
    should_adopt = (alternative.evidence(z) > col("critical_z")) & (z < 0)
    counts = validate_visits(clean_visits(visits)).agg(*arm_count_aggregates())
    rates = counts.select(
        visits.agg(count("*")).scalar().alias("rows_read"), "*"
    ).selectExpr(
        "*",
        "try_divide(converted_control + converted_treatment, n_control + n_treatment) rate_overall",
        *_RATES,
        "try_divide(n_treatment, n_control + n_treatment) AS new_page_share",
    )
    return (
        with_z_test(rates, alternative)
        .withColumn("critical_z", lit(alternative.critical_z(alpha)))
        .withColumn("adopt_new_page", should_adopt.eqNullSafe(True))
    )


def z_test_by_country(visits_with_country: DataFrame) -> DataFrame:
    """Return the sample size and a two-sided z-test of the page's effect for each country."""
    counts = (
        visits_with_country.where("country IS NOT NULL")
        .groupBy("country")
        .agg(count("*").alias("n"), *arm_count_aggregates())
    )
    return with_z_test(
        with_percent(counts), AlternativeHypothesis.TWO_SIDED
    ).selectExpr(
        "country", "n", "pct", "n_control", "n_treatment", *_RATES, "z", "p_value"
    )


def cumulative_z_test_by_day(clean_df: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Return the cumulative z-test as of each day's end, with the streak of significant days."""
    daily_counts = (
        clean_df.where("visited_at IS NOT NULL")
        .groupBy(to_date("visited_at").alias("visit_day"))
        .agg(*arm_count_aggregates())
    )
    # An unpartitioned window is safe here: there is one row per day, regardless of visit volume.
    day_window = Window.orderBy("visit_day")
    cumulative_counts = daily_counts.select(
        "visit_day",
        row_number().over(day_window).alias("day_no"),
        *(F.sum(name).over(day_window).alias(name) for name in ARM_COUNTS),
    )
    last_nonsignificant_day = F.max(expr("if(significant, 0, day_no)")).over(day_window)
    return (
        with_z_test(cumulative_counts)
        .withColumn("significant", (col("p_value") < alpha).eqNullSafe(True))
        .withColumn("streak", col("day_no") - last_nonsignificant_day)
        .drop("day_no")
    )


def cumulative_z_test_by_visit(clean_df: DataFrame) -> DataFrame:
    """Compute the cumulative z-statistic after each visit, in chronological order."""
    timestamped = clean_df.where("visited_at IS NOT NULL").drop("landing_page")
    increments = {name: expr(increment) for name, increment in ARM_COUNTS.items()}
    return with_running_totals(
        timestamped, [], ["visited_at", "line_no"], increments
    ).select(
        expr("n_control + n_treatment AS observation_no"),
        "user_id",
        *ARM_COUNTS,
        _z_statistic().alias("z"),
    )


def _z_statistic() -> Column:
    column_names = (
        "converted_control",
        "n_control",
        "converted_treatment",
        "n_treatment",
    )
    return two_proportion_z(*map(col, column_names))
