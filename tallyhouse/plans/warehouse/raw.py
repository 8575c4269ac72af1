"""The raw zone: the current load's records with parsed dates, and its rejected records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, struct, when

from tallyhouse.operators.repeats import drop_sparse_duplicates
from tallyhouse.plans.warehouse.records import parse_dates
from tallyhouse.reporting import report
from tallyhouse.sources import schemas
from tallyhouse.sources.files import read_json_arrays
from tallyhouse.sources.store import TableStore

RAW_TABLE = "raw.service_request"
REJECTED_TABLE = "raw.rejected"

_TYPED_RECORD_SCHEMA = schemas.SERVICE_REQUESTS.replace(
    "_date string", "_date timestamp_ntz"
)


def load_raw(store: TableStore, landed_df: DataFrame) -> DataFrame:
    """Overwrite the raw table with landed records and return it. Call within a transaction.

    Malformed records and records without an ID go to the rejected table instead. Records with
    invalid dates are still loaded, with those dates set to null.
    """
    store.create(RAW_TABLE, f"{_TYPED_RECORD_SCHEMA}, bad_dates int")
    store.create(REJECTED_TABLE, "source_file string, record_no bigint, reason string")
    reject_reason = coalesce("problem", when(isnull("unique_id"), "no unique_id"))
    target_table = when(isnull("reason"), RAW_TABLE).otherwise(REJECTED_TABLE)
    validated_df = parse_dates(landed_df).withColumn("reason", reject_reason)
    store.replace_split(
        [RAW_TABLE, REJECTED_TABLE], validated_df, target_table, lopsided=True
    )
    if store.has_files(REJECTED_TABLE):
        report("rejected", store.read(REJECTED_TABLE).groupBy("reason").count())
    return store.read(RAW_TABLE)


def load_json_arrays(
    store: TableStore, path: str, latest_only: bool = False
) -> DataFrame:
    """Load the raw table from JSON array files, deduplicating records resent by retries."""
    landed_df = read_json_arrays(
        store.spark, path, schemas.SERVICE_REQUESTS, latest_only
    )
    # Malformed records and those without a record_no can only be identified by file and position.
    needs_position_key = isnull("record_no") | isnotnull("problem")
    keyed_df = landed_df.withColumn(
        "_at", when(needs_position_key, struct("source_file", "place"))
    )
    deduplicated_df = drop_sparse_duplicates(
        keyed_df, ["record_no", "unique_id", "_at"], ["source_file"]
    ).drop("_at")
    with store.transaction():
        return load_raw(store, deduplicated_df)
