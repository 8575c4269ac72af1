"""Full and daily incremental loads of the star schema, through three zones.

``raw`` holds the current load's records. ``staging`` holds a complete star schema of the affected
rows for validation. ``prod`` is what analysts query. Each load is idempotent and runs in a single
transaction, so it is published atomically.

A daily load writes only the requests and lots affected that day. It reads only the key and version
columns of the existing fact table, and never shuffles that table.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.constraints import check_star
from tallyhouse.operators.merge import get_rows_to_upsert
from tallyhouse.plans.warehouse import dimensions
from tallyhouse.plans.warehouse.dimensions import (
    DIMENSIONS,
    LOCATION_TABLE,
    LOCATION_SCHEMA,
    DimensionTables,
)
from tallyhouse.plans.warehouse.fact import (
    FACT_TABLE,
    FACT_KEY,
    FACT_SCHEMA,
    build_fact_rows,
    join_dimensions,
)
from tallyhouse.plans.warehouse.raw import load_raw
from tallyhouse.plans.warehouse.records import VERSION_COLUMNS
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)

ZONES = ("raw", "staging", "prod")

# Schema and upsert key for each table. The small dimensions have no key and are fully overwritten.
_STAR_TABLES = {
    **{dimension.table: (dimension.schema, ()) for dimension in DIMENSIONS},
    LOCATION_TABLE: (LOCATION_SCHEMA, ("bbl_id",)),
    FACT_TABLE: (FACT_SCHEMA, (FACT_KEY,)),
}


def full_load(
    store: TableStore, landing_zone: LandingZone, until: date | None = None
) -> None:
    """Rebuild the star schema from all records landed through run date ``until``."""
    rebuild_star_schema(store, landing_zone.read(last=until))


def rebuild_star_schema(store: TableStore, landed_df: DataFrame) -> None:
    """Drop the tables in all three zones and rebuild the star schema from ``landed_df``."""
    with store.transaction():
        for table_name in store.names():
            if table_name.partition(".")[0] in ZONES:
                store.drop(table_name)
        merge_star(store, load_raw(store, landed_df))


def daily_load(store: TableStore, landing_zone: LandingZone, run_date: date) -> bool:
    """Merge one run date's landed records into the star schema. Returns whether there were any."""
    loaded = load_batch(store, landing_zone.read(run_date, run_date))
    log.info("%s: %s", run_date, "loaded" if loaded else "nothing landed, skipped")
    return loaded


def load_batch(store: TableStore, landed_df: DataFrame) -> bool:
    """Load landed records through all three zones. An empty batch is a no-op and returns False."""
    if landed_df.isEmpty():
        return False
    with store.transaction():
        merge_star(store, load_raw(store, landed_df))
    return True


def create_zones(store: TableStore) -> None:
    """Create any missing staging and production tables. Call within a transaction."""
    for table, (schema, upsert_key) in _STAR_TABLES.items():
        store.create(f"staging.{table}", schema)
        store.create(f"prod.{table}", schema, upsert_key)


def merge_star(store: TableStore, records: DataFrame) -> None:
    """Stage, validate and publish all six tables from typed records. Call within a transaction."""
    create_zones(store)
    staging_steps = (_stage_locations, _stage_dimensions_and_fact)
    run_concurrently(
        store.spark, [partial(step, store, records) for step in staging_steps]
    )

    staged_dimensions = {
        dimension.id: df for dimension, df in read_members(store, "staging").items()
    }
    staged_dimensions["bbl_id"] = store.read(f"staging.{LOCATION_TABLE}")
    check_star(store.read(f"staging.{FACT_TABLE}"), FACT_KEY, staged_dimensions)
    _promote_tables(store, *_STAR_TABLES)


def merge_members(store: TableStore, records: DataFrame) -> None:
    """Merge records into the four small dimensions only. Call within a transaction."""
    create_zones(store)
    dimension_tables = dimensions.merge_dimensions(records, read_members(store))
    run_concurrently(store.spark, _build_dimension_writers(store, dimension_tables))
    _promote_tables(store, *(dimension.table for dimension in DIMENSIONS))


def merge_locations(store: TableStore, records: DataFrame) -> None:
    """Merge records into the location dimension only. Call within a transaction."""
    create_zones(store)
    _stage_locations(store, records)
    _promote_tables(store, LOCATION_TABLE)


def read_members(store: TableStore, zone: str = "prod") -> DimensionTables:
    """Read the four small dimension tables from ``zone``."""
    return {
        dimension: store.read(f"{zone}.{dimension.table}") for dimension in DIMENSIONS
    }


def read_requests(store: TableStore, *extra_exprs: str) -> DataFrame:
    """Read the production fact table joined to the small dimensions.

    ``extra_exprs`` adds SQL expressions over dimension detail columns and fact version columns.
    """
    fact_df = store.read(f"prod.{FACT_TABLE}")
    dimension_columns = [dimension.name for dimension in DIMENSIONS]
    ids_and_measures = fact_df.drop(FACT_KEY, "landed_at", "record_no").columns
    denormalized_df = join_dimensions(fact_df, read_members(store))
    return denormalized_df.selectExpr(
        FACT_KEY, *dimension_columns, *ids_and_measures, *extra_exprs
    )


def read_locations(store: TableStore) -> DataFrame:
    """Read the production location dimension without its version columns."""
    return store.read(f"prod.{LOCATION_TABLE}").drop(*VERSION_COLUMNS)


def _build_dimension_writers(
    store: TableStore, dimension_tables: DimensionTables
) -> list[Callable[[], None]]:
    return [
        partial(store.replace, f"staging.{dimension.table}", df)
        for dimension, df in dimension_tables.items()
    ]


def _stage_locations(store: TableStore, records: DataFrame) -> None:
    existing_df = store.read(f"prod.{LOCATION_TABLE}")
    store.stage(
        f"staging.{LOCATION_TABLE}",
        f"prod.{LOCATION_TABLE}",
        dimensions.build_location_dimension(records, existing_df),
    )


def _stage_dimensions_and_fact(store: TableStore, records: DataFrame) -> None:
    dimension_tables = dimensions.merge_dimensions(records, read_members(store))

    def stage_fact() -> None:
        existing_df = store.read_with_replaced(f"prod.{FACT_TABLE}")
        upserts_df = get_rows_to_upsert(
            existing_df,
            build_fact_rows(records, dimension_tables),
            [FACT_KEY],
            VERSION_COLUMNS,
        )
        store.stage(f"staging.{FACT_TABLE}", f"prod.{FACT_TABLE}", upserts_df)

    run_concurrently(
        store.spark, [stage_fact, *_build_dimension_writers(store, dimension_tables)]
    )


def _promote_tables(store: TableStore, *tables: str) -> None:
    for table in tables:
        store.promote(f"staging.{table}", f"prod.{table}")
