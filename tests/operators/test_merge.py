import pytest

from tallyhouse.operators import merge
from tests.helpers import assert_rows, make_df

SCHEMA = "key string, version int, value string"


@pytest.fixture
def stored(spark):
    return make_df(
        spark, SCHEMA, [("kept", 5, "x"), ("late", 5, "x"), ("changed", 5, "x")]
    )


@pytest.fixture
def batch(spark):
    rows = [
        ("late", 4, "y"),
        ("changed", 6, None),
        ("new", 1, "first"),
        ("new", 2, "last"),
    ]
    return make_df(spark, SCHEMA, rows + rows)


def test_upserts_only_newer_versions(stored, batch, either_size):
    upserts_df = merge.get_rows_to_upsert(stored, batch, ["key"], ["version"])
    assert_rows(upserts_df, [("changed", 6, None), ("new", 2, "last")])


def test_replayed_batch_produces_no_upserts(stored, batch):
    assert merge.get_rows_to_upsert(
        stored.union(batch), batch, ["key"], ["version"]
    ).isEmpty()


def test_inserts_earliest_row_for_new_keys(stored, batch):
    assert_rows(
        merge.get_rows_to_insert(stored, batch, ["key"], ["version"]),
        [("new", 1, "first")],
    )


def test_later_batches_override_earlier_batches(spark, stored):
    batches = [[("changed", 9, "a"), ("new", 1, "b")], [("changed", 2, "c")]]
    merged_df = merge.apply_upserts(
        stored, [make_df(spark, SCHEMA, rows) for rows in batches], ["key"]
    )
    assert_rows(
        merge.diff_snapshots(merged_df, stored, ["key"]).select(
            "key", "value", "action"
        ),
        [
            ("changed", "c", "updated"),
            ("kept", "x", "kept"),
            ("late", "x", "kept"),
            ("new", "b", "inserted"),
        ],
    )


def test_update_group_counts_drops_empty_groups(spark):
    counts_df = make_df(spark, "status string, n bigint", [("open", 1), (None, 2)])
    removed_df = make_df(spark, "status string", zip(["open", None]))
    added_df = make_df(spark, "status string", zip(["closed", "closed"]))
    updated_df = merge.update_group_counts(
        counts_df, removed_df, added_df, ["status"], "n"
    )
    assert_rows(updated_df, [(None, 1), ("closed", 2)])


def test_accumulates_totals_for_batch_keys_only(spark):
    stored = make_df(spark, "key string, n bigint", [("kept", 1), ("grows", 2)])
    batch = make_df(spark, "key string, n bigint", [("grows", 3), ("new", 4)])
    assert_rows(
        merge.accumulate_totals(stored, batch, ["key"]), [("grows", 5), ("new", 4)]
    )
