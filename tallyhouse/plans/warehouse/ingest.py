"""End-to-end ingestion of JSON array files from the city's API into the published star schema.

The files contain neither a landing timestamp nor a sequence number. The landing timestamp is the
last timestamp in the file path, formatted like ``20240305T021500`` with an optional six-digit
fraction. Files within a landing are ordered by path.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    regexp_extract,
    to_date,
    to_timestamp_ntz,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.warehouse import load
from tallyhouse.plans.warehouse.records import VERSION_COLUMNS
from tallyhouse.scratch import materialize
from tallyhouse.sources import schemas
from tallyhouse.sources.files import read_json_arrays
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.store import TableStore

LANDING_TIME_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"

_LANDING_TIME_PATTERN = r".*([0-9]{8}T[0-9]{6}(?:\.[0-9]{6})?)"


def load_extracts(
    store: TableStore, landing_zone: LandingZone, path: str, merge: bool = False
) -> bool:
    """Land all extract files under ``path`` and rebuild the star schema from the landing zone.

    With ``merge``, only these landings are merged into the existing star schema, and empty input
    is a no-op. Returns whether the star schema was loaded. A landing overwrites any earlier one
    with the same timestamp, so runs are idempotent and safe to retry after an interruption.
    """
    extracts_df = read_extracts(store.spark, path)
    is_valid = expr("problem IS NULL AND unique_id IS NOT NULL")
    landed_df = _land_records(
        landing_zone, extracts_df.where(is_valid).drop("source_file", "problem")
    )
    records = landed_df if merge else landing_zone.read()
    with_rejects_df = records.unionByName(
        extracts_df.where(~is_valid), allowMissingColumns=True
    )
    if merge:
        return load.load_batch(store, with_rejects_df)
    load.rebuild_star_schema(store, with_rejects_df)
    return True


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read extract files, adding ``landed_at`` and ``record_no`` (position within the landing)."""
    timestamp_str = regexp_extract("source_file", _LANDING_TIME_PATTERN, 1)
    landed_at = when(
        timestamp_str != "", to_timestamp_ntz(timestamp_str, lit(LANDING_TIME_FORMAT))
    )
    extracts_df = materialize(read_json_arrays(spark, path, schemas.REQUEST_FIELDS))

    cumulative_window = Window.partitionBy("landed_at").orderBy("source_file")
    file_offsets_df = (
        extracts_df.groupBy("source_file")
        .agg(count("place").alias("objects"))
        .withColumn("landed_at", landed_at)
        .withColumn("before", F.sum("objects").over(cumulative_window) - col("objects"))
    )
    reject_reason = coalesce(
        "problem", when(isnull("landed_at"), "no landing time in the path")
    )
    derived_columns = {
        "record_no": col("before") + col("place"),
        "problem": reject_reason,
    }
    numbered_df = lookup_join(
        extracts_df, file_offsets_df, ["source_file"]
    ).withColumns(derived_columns)
    return numbered_df.select(*VERSION_COLUMNS, *extracts_df.drop("place").columns)


def _land_records(landing_zone: LandingZone, records: DataFrame) -> DataFrame:
    """Write records to their date partitions, preserving other landings, and read them back."""
    landing_times_df = materialize(records.select("landed_at").distinct())
    start_date, end_date = landing_times_df.selectExpr(
        "date(min(landed_at))", "date(max(landed_at))"
    ).first()
    if start_date is None:
        return landing_zone.read().limit(0)
    incoming_df = records.withColumn("run_date", to_date("landed_at"))
    run_dates_df = landing_times_df.selectExpr("date(landed_at) AS run_date")
    existing_df = lookup_join(
        landing_zone.read(start_date, end_date), run_dates_df, ["run_date"], "left_semi"
    )
    other_landings_df = lookup_join(
        existing_df, landing_times_df, ["landed_at"], "left_anti"
    )
    landing_zone.write(
        incoming_df.union(other_landings_df.select(*incoming_df.columns)), gather=False
    )
    return lookup_join(
        landing_zone.read(start_date, end_date),
        landing_times_df,
        ["landed_at"],
        "left_semi",
    )
