"""Daily extract: write requests closed in the previous day to the landing zone as JSON."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, date_add, explode, lit, when

from tallyhouse.functions.times import parse_millisecond_time
from tallyhouse.operators.ranking import filter_max_rows, keep_last
from tallyhouse.plans.warehouse.records import VERSION_COLUMNS
from tallyhouse.sources import schemas
from tallyhouse.sources.landing import LandingZone

log = logging.getLogger(__name__)

_MIDNIGHT_SUFFIX = "T00:00:00.000"


def get_request_landing_zone(spark: SparkSession, root: str) -> LandingZone:
    """Return the service request landing zone under ``root``, stored as gzipped JSON Lines."""
    return LandingZone(spark, root, schemas.SERVICE_REQUESTS, compression="gzip")


def extract_and_land(
    source_df: DataFrame,
    landing_zone: LandingZone,
    start_date: date | None = None,
    end_date: date | None = None,
) -> bool:
    """Extract and land all run dates from ``start_date`` to ``end_date`` in a single pass.

    Pass the same date twice for a single run, or omit a bound for an open-ended range. Each run
    date's partition is overwritten with the latest record of every request in its window.
    Returns whether any records were landed.
    """
    extracted_df = extract_window(source_df, start_date, end_date)
    date_range = (start_date or date.min, end_date or date.max)
    if extracted_df.isEmpty():
        log.info("nothing to land from %s to %s", start_date, end_date)
        landing_zone.clear(*date_range)
        return False
    landing_zone.write(
        keep_last(extracted_df, ["run_date", "unique_id"], VERSION_COLUMNS), date_range
    )
    return True


def extract_window(
    source_df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """For each ``run_date``, return the records closed the previous day, midnight to midnight.

    Both bounds are inclusive, so a request closed exactly at midnight belongs to two run dates.
    """
    closed_str = col("closed_date")
    closed_date = parse_millisecond_time(closed_str).cast("date")
    day_offsets = when(closed_str.endswith(_MIDNIGHT_SUFFIX), lit([0, 1])).otherwise(
        lit([1])
    )
    extracted_df = (
        source_df.withColumn("run_date", explode(day_offsets))
        .withColumn("run_date", date_add(closed_date, col("run_date")))
        .where("run_date IS NOT NULL")
    )
    # Filter on the raw string to allow predicate pushdown; valid timestamps sort lexicographically.
    if start_date:
        window_start = f"{start_date - timedelta(days=1)}{_MIDNIGHT_SUFFIX}"
        extracted_df = extracted_df.where(
            (closed_str >= window_start) & (col("run_date") >= start_date)
        )
    if end_date:
        extracted_df = extracted_df.where(
            (closed_str <= f"{end_date}{_MIDNIGHT_SUFFIX}")
            & (col("run_date") <= end_date)
        )
    return extracted_df


def deduplicate_latest_landing(records: DataFrame) -> DataFrame:
    """Return each request's last record and ``versions`` count within the most recent landing."""
    latest_landing_df = filter_max_rows(records, "landed_at")
    version_counts_df = latest_landing_df.groupBy("unique_id").agg(
        count_distinct("record_no").alias("versions")
    )
    return keep_last(latest_landing_df, ["unique_id"], ["record_no"]).join(
        version_counts_df, "unique_id"
    )
