"""The fact table: one row per service request, with foreign keys to the dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.warehouse.dimensions import DimensionTables
from tallyhouse.plans.warehouse.records import (
    UNKNOWN_ID,
    VERSION_COLUMNS,
    VERSION_SCHEMA,
    parse_lot_id,
)

FACT_TABLE = "fact_service_request"
FACT_KEY = "service_request_id"
FACT_SCHEMA = f"""
    service_request_id string, complaint_type_id bigint, agency_id bigint, status_id bigint,
    submission_channel_id bigint, bbl_id bigint,
    created_date timestamp_ntz, closed_date timestamp_ntz,
    resolution_action_updated_date timestamp_ntz, resolution_description string, {VERSION_SCHEMA}
"""


def build_fact_rows(
    records: DataFrame,
    dimension_tables: DimensionTables,
    locations: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per typed record. Unmatched dimension values get ``UNKNOWN_ID``.

    Pass ``locations`` only if the location dimension may be missing some of these records' lots.
    A load merges that dimension first, which avoids the only large, skewed join.
    """
    fact_df = records.withColumns({FACT_KEY: col("unique_id"), "lot": parse_lot_id()})
    for dimension, dimension_df in dimension_tables.items():
        key_lookup_df = dimension_df.selectExpr(
            f"{dimension.name} AS {dimension.source}", dimension.id
        )
        fact_df = lookup_join(fact_df, key_lookup_df, [dimension.source])
    if locations is None:
        fact_df = fact_df.withColumnRenamed("lot", "bbl_id")
    else:
        fact_df = lookup_join(
            fact_df, locations.selectExpr("bbl_id AS lot", "bbl_id"), ["lot"]
        )
    foreign_keys = [*(dimension.id for dimension in dimension_tables), "bbl_id"]
    return fact_df.fillna(UNKNOWN_ID, foreign_keys).selectExpr(
        *StructType.fromDDL(FACT_SCHEMA).names
    )


def join_dimensions(fact_df: DataFrame, dimension_tables: DimensionTables) -> DataFrame:
    """Join fact rows to the dimensions, adding each member's value and detail columns."""
    for dimension, dimension_df in dimension_tables.items():
        fact_df = lookup_join(
            fact_df, dimension_df.drop(*VERSION_COLUMNS), [dimension.id]
        )
    return fact_df
