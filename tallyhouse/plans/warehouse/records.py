"""Shared helpers for service request records: date parsing, version ordering and lot IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from tallyhouse.functions.times import hours_between, parse_millisecond_time
from tallyhouse.operators.ranking import keep_last

# A request is resent whenever it changes. These columns order all records, oldest first.
VERSION_COLUMNS = ("landed_at", "record_no")
VERSION_SCHEMA = "landed_at timestamp_ntz, record_no bigint"

DATE_COLUMNS = ("created_date", "closed_date", "resolution_action_updated_date")

UNKNOWN = "Unknown"
UNKNOWN_ID = -1


def parse_dates(records: DataFrame) -> DataFrame:
    """Parse the three date columns and count each row's parse failures in ``bad_dates``."""
    non_null_date_count = expr(
        " + ".join(f"int({column} IS NOT NULL)" for column in DATE_COLUMNS)
    )
    return (
        records.withColumn("bad_dates", non_null_date_count)
        .withColumns(
            {column: parse_millisecond_time(col(column)) for column in DATE_COLUMNS}
        )
        .withColumn("bad_dates", col("bad_dates") - non_null_date_count)
    )


def get_latest_requests(records: DataFrame) -> DataFrame:
    """Return the latest version of each request."""
    return keep_last(records, ["unique_id"], VERSION_COLUMNS)


def latest_version_order() -> list[Column]:
    """Return sort expressions that put the latest version first."""
    return [desc(column) for column in VERSION_COLUMNS]


def parse_lot_id() -> Column:
    """Parse ``bbl`` as a numeric lot ID, returning null unless it is exactly ten digits."""
    return when(col("bbl").rlike(r"\A[0-9]{10}\z"), col("bbl").try_cast("bigint"))


def coalesce_unknown(column: str) -> Column:
    """Replace nulls in ``column`` with the unknown dimension member."""
    return coalesce(column, lit(UNKNOWN)).alias(column)


def hours_to_close() -> Column:
    """Return hours between the parsed created and closed dates; null if missing or out of order."""
    created_date = col("created_date")
    closed_date = col("closed_date")
    return when(closed_date >= created_date, hours_between(created_date, closed_date))
