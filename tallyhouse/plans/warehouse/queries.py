"""Warehouse jobs that run on the ``service_requests`` table in a data directory.

Jobs that persist tables write them to a new scratch path in the cluster's shared folder.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.operators.merge import get_matched_rows, diff_snapshots
from tallyhouse.plans.warehouse import dimensions, extract, load, reports
from tallyhouse.plans.warehouse.dimensions import (
    DIMENSIONS,
    LOCATION_TABLE,
    STATUS,
    union_dimensions,
)
from tallyhouse.plans.warehouse.fact import (
    FACT_TABLE,
    FACT_KEY,
    build_fact_rows,
    join_dimensions,
)
from tallyhouse.plans.warehouse.records import (
    UNKNOWN_ID,
    VERSION_COLUMNS,
    get_latest_requests,
    parse_lot_id,
    parse_dates,
)
from tallyhouse.scratch import scratch_path
from tallyhouse.sources.files import read_table
from tallyhouse.sources.store import TableStore

_MergeFunction = Callable[[TableStore, DataFrame], None]

_MEMBER_COLUMNS = ("dimension", "member", "member_id", "detail")


def requests_extract_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run date's extract to the landing zone as JSON and read it back."""
    landing_zone = extract.get_request_landing_zone(
        spark, scratch_path(spark, "landing")
    )
    extract.extract_and_land(_read_service_requests(spark, data_dir), landing_zone)
    landed_df = parse_dates(landing_zone.read())
    return landed_df.select(
        "run_date", "unique_id", "record_no", "closed_date", "status"
    )


def requests_latest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last record of each request in the most recent landing."""
    return parse_dates(
        extract.deduplicate_latest_landing(_read_service_requests(spark, data_dir))
    ).select(
        "unique_id",
        "landed_at",
        "record_no",
        "versions",
        "status",
        "complaint_type",
        "closed_date",
    )


def dim_members_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four small dimensions and return their members."""
    store = _create_store(load.merge_members, _read_service_requests(spark, data_dir))
    return union_dimensions(load.read_members(store)).select(*_MEMBER_COLUMNS)


def dim_members_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last landing day into the small dimensions and return the action per member."""
    tables_before, tables_after = map(
        load.read_members, _merge_last_day(load.merge_members, spark, data_dir)
    )
    diff_df = diff_snapshots(
        union_dimensions(tables_after),
        union_dimensions(tables_before),
        ["dimension", "member_id"],
    )
    return diff_df.select(*_MEMBER_COLUMNS, "action")


def dim_location_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location dimension and return every lot with its latest address."""
    return load.read_locations(
        _create_store(load.merge_locations, _read_service_requests(spark, data_dir))
    )


def dim_location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last landing day into the location dimension and return the action per lot."""
    stores = _merge_last_day(load.merge_locations, spark, data_dir)
    before_df, after_df = (store.read(f"prod.{LOCATION_TABLE}") for store in stores)
    previous_address = when(
        col("action") == "updated", col("previous.incident_address")
    )
    diff_df = diff_snapshots(after_df, before_df, ["bbl_id"])
    return diff_df.withColumn("previous_address", previous_address).drop(
        "previous", *VERSION_COLUMNS
    )


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's keys in the dimensions as they were before the last landing day."""
    records = _read_service_requests(spark, data_dir)
    history_df, _ = _split_off_last_day(records)
    lot_ids_df = history_df.select(parse_lot_id().alias("bbl_id")).distinct()
    fact_df = build_fact_rows(
        get_latest_requests(records),
        dimensions.merge_dimensions(history_df),
        lot_ids_df,
    )
    foreign_keys = [*(dimension.id for dimension in DIMENSIONS), "bbl_id"]
    unknown_count_sql = " + ".join(f"int({key} = {UNKNOWN_ID})" for key in foreign_keys)
    return fact_df.selectExpr(
        FACT_KEY, *foreign_keys, f"{unknown_count_sql} AS unknown_keys"
    )


def fact_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last landing day into the fact table and return old and new values per request."""
    store_before, store_after = _merge_last_day(load.merge_star, spark, data_dir)
    dimension_tables = {STATUS: store_after.read(f"prod.{STATUS.table}")}
    new_df = store_after.read(f"staging.{FACT_TABLE}")
    old_df = get_matched_rows(
        store_before.read(f"prod.{FACT_TABLE}"), new_df, [FACT_KEY]
    )
    diff_df = diff_snapshots(
        join_dimensions(new_df, dimension_tables),
        join_dimensions(old_df, dimension_tables),
        [FACT_KEY],
    )
    return diff_df.selectExpr(
        FACT_KEY,
        "action",
        "previous.status AS old_status",
        "status AS new_status",
        "previous.closed_date AS old_closed_date",
        "closed_date AS new_closed_date",
        "NOT (old_status <=> new_status AND old_closed_date <=> new_closed_date) AS changed",
    )


def warehouse_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed, inserted and updated row counts for each daily load."""
    return reports.build_load_audit(_read_service_requests(spark, data_dir))


def requests_resolution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request volume and resolution time by agency, borough and month."""
    return reports.resolution_times(*_build_requests_and_locations(spark, data_dir))


def requests_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lots by request count for each complaint type."""
    return reports.top_locations(*_build_requests_and_locations(spark, data_dir))


def warehouse_backlog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return the daily backlog of open requests by agency and borough."""
    store = _create_store(
        load.merge_star, parse_dates(_read_service_requests(spark, data_dir))
    )
    return reports.backlog(load.read_requests(store), load.read_locations(store))


def requests_resolution_quantiles_approx(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate p50, p90 and p99 resolution times for each complaint type."""
    return reports.estimate_resolution_quantiles(
        parse_dates(get_latest_requests(_read_service_requests(spark, data_dir)))
    )


def requests_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct request and lot counts by agency and landing month, with rollup totals."""
    return reports.estimate_distinct_counts(_read_service_requests(spark, data_dir))


def _read_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_requests")


def _build_requests_and_locations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Build report inputs directly, to avoid persisting the whole star schema for a single use."""
    records = _read_service_requests(spark, data_dir)
    requests = get_latest_requests(records).withColumn("bbl_id", parse_lot_id())
    return parse_dates(requests), dimensions.build_location_dimension(records)


def _split_off_last_day(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    (last_day,) = records.selectExpr("string(date(max(landed_at)))").first()
    is_last_day = col("landed_at") >= lit(last_day).cast("timestamp_ntz")
    return records.where(~is_last_day), records.where(is_last_day)


def _create_store(merge: _MergeFunction, records: DataFrame) -> TableStore:
    store = TableStore(
        records.sparkSession, scratch_path(records.sparkSession, "warehouse")
    )
    with store.transaction():
        merge(store, records)
    return store


def _merge_last_day(
    merge: _MergeFunction, spark: SparkSession, data_dir: str
) -> tuple[TableStore, TableStore]:
    """Load all earlier days, merge the last day, and return store snapshots before and after."""
    history_df, last_day_df = _split_off_last_day(
        parse_dates(_read_service_requests(spark, data_dir))
    )
    store_before = _create_store(merge, history_df)
    store_after = TableStore(spark, store_before.folder.path())
    with store_after.transaction():
        merge(store_after, last_day_df)
    return store_before, store_after
