"""Define the star schema's five dimensions and merge batches of records into them.

Each row stores the version of the record that last updated it, so a late-arriving batch cannot
overwrite newer data.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import get_matched_rows
from tallyhouse.operators.numbering import with_rank
from tallyhouse.operators.ranking import keep_last
from tallyhouse.operators.reshape import stack
from tallyhouse.plans.warehouse.records import (
    UNKNOWN,
    UNKNOWN_ID,
    VERSION_COLUMNS,
    VERSION_SCHEMA,
    parse_lot_id,
)
from tallyhouse.scratch import materialize

LOCATION_TABLE = "dim_location"
LOCATION_SCHEMA = f"""
    bbl_id bigint, incident_address string, city string, borough string, community_board string,
    incident_zip string, latitude double, longitude double, {VERSION_SCHEMA}
"""

_COMBINED_MEMBERS_SCHEMA = f"""
    dimension string, member string, member_id bigint, detail string, {VERSION_SCHEMA}
"""


@dataclass(frozen=True)
class Dimension:
    """A dimension with sequential surrogate keys and one member per distinct ``source`` value.

    The ``detail`` column keeps its latest value (SCD type 1). Dimensions without one are insert-only.
    """

    name: str
    source: str
    detail: str | None = None

    @property
    def table(self) -> str:
        """The dimension's table name within a zone."""
        return f"dim_{self.name}"

    @property
    def id(self) -> str:
        """The surrogate key column name, in both the dimension and fact tables."""
        return f"{self.name}_id"

    @property
    def schema(self) -> str:
        """The dimension table's schema as a DDL string."""
        attributes = f", {self.detail} string, {VERSION_SCHEMA}" if self.detail else ""
        return f"{self.id} bigint, {self.name} string{attributes}"

    def to_list(self, table: DataFrame) -> DataFrame:
        """Rename columns to the names shared by all dimensions and add a ``dimension`` column."""
        renames = {
            table_col: shared_col
            for shared_col, table_col in self._column_names().items()
        }
        return table.withColumnsRenamed(renames).withColumn("dimension", lit(self.name))

    def from_list(self, members: DataFrame) -> DataFrame:
        """Extract this dimension's table from the combined members of all dimensions."""
        columns = [
            f"{shared_col} AS {table_col}"
            for shared_col, table_col in self._column_names().items()
        ]
        version_columns = VERSION_COLUMNS if self.detail else ()
        return members.where(col("dimension") == self.name).selectExpr(
            *columns, *version_columns
        )

    def _column_names(self) -> dict[str, str]:
        column_mapping = {
            "member_id": self.id,
            "member": self.name,
            "detail": self.detail,
        }
        return {
            shared_col: table_col
            for shared_col, table_col in column_mapping.items()
            if table_col
        }


COMPLAINT_TYPE = Dimension("complaint_type", "complaint_type", detail="descriptor")
AGENCY = Dimension("agency", "agency", detail="agency_name")
STATUS = Dimension("status", "status")
SUBMISSION_CHANNEL = Dimension("submission_channel", "open_data_channel_type")
DIMENSIONS = (COMPLAINT_TYPE, AGENCY, STATUS, SUBMISSION_CHANNEL)

DimensionTables = Mapping[Dimension, DataFrame]


def union_dimensions(tables: DimensionTables) -> DataFrame:
    """Union dimension tables under their shared column names."""
    renamed_tables = (dimension.to_list(table) for dimension, table in tables.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        renamed_tables,
    )


def merge_dimensions(
    records: DataFrame, existing: DimensionTables | None = None
) -> DimensionTables:
    """Merge ``records`` into the four small dimensions in a single scan.

    Existing members keep their surrogate keys. New members get the next keys in first-seen order.
    """
    unknown_rows = [
        {"dimension": dimension.name, "member": UNKNOWN, "member_id": UNKNOWN_ID}
        for dimension in DIMENSIONS
    ]
    unknown_members = create_literal_df(
        records.sparkSession, unknown_rows, _COMBINED_MEMBERS_SCHEMA
    )
    existing_members = (
        union_dimensions(existing) if existing else unknown_members.limit(0)
    ).where("member_id > 0")
    merged = (
        _aggregate_member_occurrences(records)
        .unionByName(existing_members, allowMissingColumns=True)
        .groupBy("dimension", "member")
        .agg(
            expr("max(member_id) AS stored_id"),
            expr("max(member_id) IS NULL AS is_new"),
            expr("min(struct(landed_at, first_record_no)) AS first_seen"),
            expr("max(struct(landed_at, record_no, detail)) AS latest"),
        )
    )
    ranked = with_rank(
        merged, ["dimension", "is_new"], ["first_seen", "member"], "arrival"
    )
    max_ids = existing_members.groupBy("dimension").agg(
        F.max("member_id").alias("last_id")
    )
    keyed_members = lookup_join(ranked, max_ids, ["dimension"]).selectExpr(
        "dimension",
        "member",
        "coalesce(stored_id, coalesce(last_id, 0) + arrival) AS member_id",
        "latest.*",
    )
    all_members = materialize(keyed_members.unionByName(unknown_members))
    return {dimension: dimension.from_list(all_members) for dimension in DIMENSIONS}


def build_location_dimension(
    records: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the latest row for each lot referenced in ``records``, plus the unknown member.

    All of a lot's attributes come from its latest record. The lot number is a natural key, so no
    surrogate keys are assigned, and only these rows need to be upserted into ``existing``.
    """
    unknown_row = {"bbl_id": UNKNOWN_ID, "incident_address": UNKNOWN}
    unknown_member = create_literal_df(
        records.sparkSession, [unknown_row], LOCATION_SCHEMA
    )
    keyed_records = records.withColumn("bbl_id", parse_lot_id()).where(
        "bbl_id IS NOT NULL"
    )
    versions = keyed_records.selectExpr(*unknown_member.columns)
    if existing is not None:
        versions = versions.unionByName(
            get_matched_rows(existing, versions, ["bbl_id"])
        )
    return keep_last(versions, ["bbl_id"], VERSION_COLUMNS).unionByName(unknown_member)


def _aggregate_member_occurrences(records: DataFrame) -> DataFrame:
    """Return the first and last record number for each member and detail in each landed batch.

    Comparing full version structs would force a sort aggregate. Within a batch the version is just
    the record number, so a hash aggregate can reduce the records to a few rows first.
    """
    projections = (
        {
            "dimension": f"'{dimension.name}'",
            "member": dimension.source,
            "detail": dimension.detail or "string(NULL)",
        }
        for dimension in DIMENSIONS
    )
    return (
        stack(records, VERSION_COLUMNS, projections)
        .where(col("member") != UNKNOWN)
        .groupBy("dimension", "member", "detail", "landed_at")
        .agg(
            F.min("record_no").alias("first_record_no"),
            F.max("record_no").alias("record_no"),
        )
    )
