"""Streaming jobs that load service requests into the star schema and maintain status counts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from tallyhouse.plans.warehouse.extract import get_request_landing_zone
from tallyhouse.plans.warehouse.load import create_zones, load_batch
from tallyhouse.plans.warehouse.records import (
    VERSION_SCHEMA,
    latest_version_order,
    coalesce_unknown,
    parse_dates,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.files import stream_json_lines
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.feed import FileFeed
from tallyhouse.streaming.tally import IncrementalCounter

STATUS_COUNTS = IncrementalCounter(
    name="status_counts",
    groups="created_day date, agency string, status string",
    count="requests",
    identity=f"unique_id string, {VERSION_SCHEMA}",
    key=("unique_id",),
)


def keep_warehouse_current(
    store: TableStore, feed: FileFeed, is_landing_zone: bool = False
) -> None:
    """Load new JSON Lines files into the star schema. Files may arrive in any order.

    For a landing zone, the stream watches the marker files so that incomplete attempts are never
    loaded. Landing zones are detected automatically unless empty, so set ``is_landing_zone`` if
    the zone may still be empty.
    """
    with store.transaction():
        create_zones(store)
    landing_zone = get_request_landing_zone(store.spark, feed.folder)

    def load_completed_attempts(marker_paths: list[str]) -> None:
        load_batch(store, landing_zone.read_marked(marker_paths))

    if is_landing_zone or landing_zone.is_in_use():
        feed.follow_paths(
            landing_zone.marker_folder(), store, "landing_zone", load_completed_attempts
        )
    else:
        schema = schemas.SERVICE_REQUESTS
        stream_df = stream_json_lines(
            store.spark, feed.folder, schema, feed.files_per_batch
        )
        feed.run(stream_df, store, "warehouse", partial(load_batch, store))


def keep_status_counts_current(store: TableStore, feed: FileFeed) -> None:
    """Count requests by creation date, agency and status, using each request's latest version."""
    with store.transaction():
        STATUS_COUNTS.create(store)

    def prepare(records: DataFrame) -> DataFrame:
        group_columns = {
            "created_day": to_date("created_date"),
            "agency": coalesce_unknown("agency"),
            "status": coalesce_unknown("status"),
        }
        valid_df = (
            parse_dates(records)
            .where("unique_id IS NOT NULL")
            .withColumns(group_columns)
        )
        return STATUS_COUNTS.needed_columns(valid_df)

    merge_batch = partial(STATUS_COUNTS.merge, store, order=latest_version_order())
    feed.follow(
        store, STATUS_COUNTS.name, schemas.SERVICE_REQUESTS, prepare, merge_batch
    )
