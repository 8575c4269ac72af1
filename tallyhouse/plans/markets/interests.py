"""Frequency tables of respondents' job role interests and countries of residence."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    regexp_count,
)

from tallyhouse.functions.values import contains_any
from tallyhouse.operators.frequency import frequency_table, with_percent
from tallyhouse.operators.numbering import with_rank, with_row_number
from tallyhouse.operators.reshape import unpivot_columns
from tallyhouse.plans.markets.spending import has_spend

ROLES_COLUMN = "job_role_interest"

# Substrings that indicate interest in web or mobile development. The first rule also requires an
# adjacent space, so it misses many answers; both rules are reported for comparison.
WEB_OR_MOBILE_RULES = {
    "as_written": ("Web Developer ", " Mobile Developer"),
    "intended": ("Web Developer", "Mobile Developer"),
}


def role_frequencies(answers: DataFrame) -> DataFrame:
    """Rank distinct job role answers by frequency. Cardinality can approach the input row count."""
    counts = (
        answers.where(isnotnull(ROLES_COLUMN))
        .groupBy(ROLES_COLUMN)
        .agg(count("*").alias("n"))
    )
    ranked = with_row_number(counts, [], [desc("n"), ROLES_COLUMN], "frequency_rank")
    return with_percent(ranked).select(ROLES_COLUMN, "n", "pct", "frequency_rank")


def interest_counts(answers: DataFrame) -> DataFrame:
    """Return the distribution of roles per respondent, counting every comma-separated item."""
    num_interests = regexp_count(ROLES_COLUMN, lit(",")) + 1
    return frequency_table(
        answers.select(num_interests.alias("interests")), "interests"
    )


def web_or_mobile_share(answers: DataFrame) -> DataFrame:
    """Return the share interested in web or mobile roles under each of ``WEB_OR_MOBILE_RULES``."""
    flagged = answers.withColumns(
        {
            rule: contains_any(col(ROLES_COLUMN), phrases)
            for rule, phrases in WEB_OR_MOBILE_RULES.items()
        }
    )
    by_rule = unpivot_columns(flagged, list(WEB_OR_MOBILE_RULES), "boolean").toDF(
        "rule", "interested"
    )
    return frequency_table(by_rule, "interested", within=["rule"])


def country_frequencies(answers: DataFrame) -> DataFrame:
    """Count respondents with a role interest by country, and how many of them have spend data."""
    counts = (
        answers.dropna(subset=[ROLES_COLUMN, "country_live"])
        .groupBy(col("country_live").alias("country"))
        .agg(count("*").alias("n"), count_if(has_spend()).alias("with_spend"))
    )
    ranked = with_rank(counts, [], [desc("n"), "country"], "country_rank")
    return with_percent(ranked).select(
        "country", "n", "pct", "with_spend", "country_rank"
    )
