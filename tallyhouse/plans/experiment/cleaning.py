"""Clean and deduplicate the raw visit log to one valid observation per user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from tallyhouse.operators.constraints import require, require_unique
from tallyhouse.operators.frequency import with_percent
from tallyhouse.operators.joins import null_safe_join, join_to_aggregate, lookup_join
from tallyhouse.operators.numbering import with_row_number

# If the group and page do not match, there is no way to tell which page the user actually saw.
_PAGE_MATCHES_GROUP = """
    (test_group <=> 'control' AND landing_page <=> 'old_page')
    OR (test_group <=> 'treatment' AND landing_page <=> 'new_page')
"""


def filter_valid_visits(visits: DataFrame) -> DataFrame:
    """Keep visits with a non-null user ID, an outcome of 0 or 1, and a page matching their group."""
    return visits.where("user_id IS NOT NULL AND converted IN (0, 1)").where(
        _PAGE_MATCHES_GROUP
    )


def clean_visits(visits: DataFrame) -> DataFrame:
    """Return each user's first valid visit, in file order."""

    # Encoding the two labels as booleans lets Spark use hash aggregation instead of sorting the log.
    def first_label(column: str, true_label: str, false_label: str) -> Column:
        return expr(
            f"if(min_by({column} = '{true_label}', line_no), '{true_label}', '{false_label}') AS {column}"
        )

    return (
        filter_valid_visits(visits)
        .groupBy("user_id")
        .agg(
            expr("min(line_no) AS line_no"),
            expr("min_by(visited_at, line_no) AS visited_at"),
            first_label("test_group", "control", "treatment"),
            first_label("landing_page", "old_page", "new_page"),
            expr("min_by(converted, line_no) AS converted"),
        )
    )


def validate_visits(cleaned_visits: DataFrame) -> DataFrame:
    """Add checks that fail at evaluation time on a duplicate user or a group/page mismatch."""
    unique_visits = require_unique(cleaned_visits, ["user_id"])
    return require(
        unique_visits,
        expr(_PAGE_MATCHES_GROUP),
        "a visit's page does not belong to its group",
    )


def find_repeat_visits(visits: DataFrame) -> DataFrame:
    """Return the valid visits after each user's first, flagging those in a different test group."""
    valid_visits = filter_valid_visits(visits).select(
        "line_no", "user_id", "test_group", "converted"
    )
    returning_users = (
        valid_visits.groupBy("user_id")
        .agg(
            expr("count(*) AS visits"),
            expr("min(line_no) AS first_line_no"),
            expr("min_by(test_group = 'control', line_no) AS began_in_control"),
        )
        .where("visits > 1")
    )
    repeat_visits = lookup_join(
        valid_visits, returning_users, ["user_id"], "inner"
    ).where("line_no > first_line_no")
    return with_row_number(
        repeat_visits, ["user_id"], ["line_no"], "repeat_no"
    ).selectExpr(
        *valid_visits.columns,
        "repeat_no + 1 AS visit_no",
        "first_line_no",
        "(test_group = 'control') != began_in_control AS switched",
    )


def summarize_log(visits: DataFrame) -> DataFrame:
    """Summarize the raw log in one row: visits, users, conversion rate and data quality counts."""
    has_null = " OR ".join(f"{column} IS NULL" for column in visits.columns)
    return visits.selectExpr(
        "count(*) AS visits",
        "count(DISTINCT user_id) AS users",
        "avg(converted) FILTER (WHERE converted IN (0, 1)) AS conversion_rate",
        f"count_if(NOT ({_PAGE_MATCHES_GROUP})) AS misaligned",
        f"count_if({has_null}) AS incomplete",
    )


def audit_assignments(visits: DataFrame) -> DataFrame:
    """Summarize raw visits by test group and landing page, including the count after cleaning."""
    group_keys = ["test_group", "landing_page"]
    raw_counts = visits.groupBy(*group_keys).agg(
        count("*").alias("visits"),
        count_distinct("user_id").alias("users"),
        count_if(col("converted") == 1).alias("conversions"),
    )
    audit = with_percent(raw_counts, "visits").withColumn(
        "aligned", expr(_PAGE_MATCHES_GROUP)
    )
    cleaned_counts = (
        clean_visits(visits).groupBy(*group_keys).agg(count("*").alias("kept"))
    )
    return null_safe_join(audit, cleaned_counts, group_keys, "left").fillna({"kept": 0})


def join_countries(cleaned_visits: DataFrame, countries: DataFrame) -> DataFrame:
    """Join each cleaned visit to every country row for its user, dropping unmatched users."""
    outcomes = cleaned_visits.select("user_id", "test_group", "converted")
    return join_to_aggregate(countries, outcomes, ["user_id"])
