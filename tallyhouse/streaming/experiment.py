"""Streaming job that updates the A/B significance test as visits arrive."""

from pyspark.sql import DataFrame

from tallyhouse.plans.experiment.cleaning import filter_valid_visits
from tallyhouse.plans.experiment.significance import (
    ARM_COUNTS,
    arm_count_aggregates,
    with_z_test,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.feed import FileFeed
from tallyhouse.streaming.tally import IncrementalCounter

CURRENT_TEST_TABLE = "current_test"

_TEST_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in ARM_COUNTS), "z double, p_value double"]
)
_OUTCOME_COUNTS = IncrementalCounter(
    name="outcomes",
    groups="test_group string, converted int",
    count="users",
    identity="user_id bigint, line_no bigint",
    key=("user_id",),
)


def keep_test_current(store: TableStore, feed: FileFeed) -> None:
    """Update the outcome counts and the z-test result after each micro-batch.

    Visits are deduplicated by user, keeping the lowest ``line_no`` even if it arrives late.
    """

    def save_test_result() -> None:
        counts = store.read(_OUTCOME_COUNTS.name).agg(
            *arm_count_aggregates(weight=_OUTCOME_COUNTS.count)
        )
        store.save(CURRENT_TEST_TABLE, _TEST_SCHEMA, with_z_test(counts))

    def prepare(visits: DataFrame) -> DataFrame:
        return _OUTCOME_COUNTS.needed_columns(filter_valid_visits(visits))

    def merge_batch(batch_df: DataFrame) -> None:
        _OUTCOME_COUNTS.merge(store, batch_df, ["line_no"])
        save_test_result()

    with store.transaction():
        if CURRENT_TEST_TABLE not in store.names():
            _OUTCOME_COUNTS.create(store)
            save_test_result()
    feed.follow(store, CURRENT_TEST_TABLE, schemas.AB_VISITS, prepare, merge_batch)
