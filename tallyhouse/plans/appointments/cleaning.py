"""Cast the raw appointment export and derive the columns used by the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, first, hour

from tallyhouse.functions.times import days_between, parse_zulu_time
from tallyhouse.functions.values import decade, labelled_bins, recode

# Waiting time bins in days. Lower edges are exclusive; letter prefixes keep the labels sortable.
WAIT_BIN_EDGES = (-1, 0, 3, 7, 14, 30, 200)
WAIT_BIN_LABELS = (
    "A: Same Day",
    "B: 1-3 Days",
    "C: 4-7 Days",
    "D: 8-14 Days",
    "E: 14-30 Days",
    "F: 31+ Days",
)

NO_SHOW_CODES = {"Yes": 1, "No": 0}


def with_derived_columns(raw_df: DataFrame) -> DataFrame:
    """Parse timestamps and add booking hour, waiting time and bin, age group and handicap flag."""
    return _with_category_columns(_with_time_columns(raw_df))


def clean_appointments(raw_df: DataFrame) -> DataFrame:
    """Return one typed row per appointment, with ``no_show`` encoded as 1, 0 or null."""
    return audit_appointments(raw_df).drop("copies", "unmapped")


def audit_appointments(raw_df: DataFrame) -> DataFrame:
    """Return clean appointments with a ``copies`` count and an ``unmapped`` outcome flag.

    Exports overlap, so rows with the same id are exact duplicates. Columns are cast before
    deduplication because numbers are cheaper to shuffle than strings.
    """
    outcome = col("no_show")
    outcome_columns = {
        "no_show": recode(outcome, NO_SHOW_CODES),
        "unmapped": ~outcome.isin(*NO_SHOW_CODES),
    }
    typed_df = _with_time_columns(raw_df).withColumns(outcome_columns)
    first_values = (
        first(name).alias(name) for name in typed_df.drop("appointment_id").columns
    )
    return _with_category_columns(
        typed_df.groupBy("appointment_id").agg(
            *first_values, count("*").alias("copies")
        )
    )


def quality_aggregates() -> list[Column]:
    """Return aggregates that count rows, duplicate ids and invalid outcomes in audited data."""
    return [
        expr("coalesce(sum(copies), 0) AS rows_read"),
        expr("count(*) AS appointments"),
        expr("count_if(copies > 1) AS repeated_ids"),
        expr("count_if(unmapped) AS unmapped_no_show"),
        expr("count_if(unmapped IS NULL) AS missing_no_show"),
    ]


def summarize_export_quality(raw_df: DataFrame) -> DataFrame:
    """Return a single row of data quality metrics for the raw export."""
    return audit_appointments(raw_df).agg(*quality_aggregates())


def _with_time_columns(raw_df: DataFrame) -> DataFrame:
    timestamps = {
        name: parse_zulu_time(col(name))
        for name in ("scheduled_day", "appointment_day")
    }
    derived_columns = {
        "scheduled_hour": hour("scheduled_day"),
        "days_between": days_between(col("scheduled_day"), col("appointment_day")),
    }
    return raw_df.withColumns(timestamps).withColumns(derived_columns)


def _with_category_columns(df: DataFrame) -> DataFrame:
    category_columns = {
        "days_between_group": labelled_bins(
            col("days_between"), WAIT_BIN_EDGES, WAIT_BIN_LABELS
        ),
        "generation": decade(col("age")),
        "is_handicapped": col("handicap") > 0,
    }
    return df.withColumns(category_columns)
