from pathlib import Path

import pytest
from pyspark.sql.functions import expr, upper

from tallyhouse.sources import store as store_module
from tallyhouse.sources.store import TableStore
from tests.helpers import assert_rows, make_df

SCHEMA = "id bigint, value string"


def save(store, table_name, rows):
    store.save(table_name, SCHEMA, make_df(store.spark, SCHEMA, rows))


def reopen_store(store):
    return TableStore(store.spark, store.folder.path())


def test_transaction_commits_tables_atomically(store):
    with store.transaction():
        save(store, "a", [(1, "x")])
        save(store, "b", [])
        assert reopen_store(store).names() == []
    assert reopen_store(store).names() == ["a", "b"]
    assert_rows(reopen_store(store).read("a"), [(1, "x")])


def test_failed_transaction_rolls_back(store):
    with store.transaction():
        save(store, "a", [(1, "old")])
    with pytest.raises(RuntimeError), store.transaction():
        save(store, "a", [(1, "new")])
        store.create("b", SCHEMA)
        raise RuntimeError
    assert store.names() == ["a"]
    assert_rows(store.read("a"), [(1, "old")])
    assert len(store.obsolete_paths()) == 1


def test_overwriting_table_from_itself_preserves_earlier_snapshot(store):
    with store.transaction():
        save(store, "a", [(1, "x")])
    snapshot_df = store.read("a")
    with store.transaction():
        store.replace("a", snapshot_df.withColumn("value", upper("value")))
    assert_rows(store.read("a"), [(1, "X")])
    assert_rows(snapshot_df, [(1, "x")])


def test_write_outside_transaction_raises(store):
    with pytest.raises(RuntimeError, match="outside a transaction"):
        save(store, "a", [])


def test_commit_fails_after_concurrent_write(store):
    concurrent_store = reopen_store(store)
    with pytest.raises(FileExistsError), store.transaction():
        store.create("ours", SCHEMA)
        with concurrent_store.transaction():
            concurrent_store.create("theirs", SCHEMA)
    assert store.names() == ["theirs"]


def test_noop_transaction_writes_no_manifest(store):
    for _ in range(2):
        with store.transaction():
            store.create("a", SCHEMA)
    assert len(store.folder.glob("_manifests/*.json")) == 1


@pytest.mark.parametrize("bulk", [3, 20_000], ids=["small bulk", "large bulk"])
def test_compaction_preserves_upserts(store, monkeypatch, bulk):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    batches = [
        [(n, "bulk") for n in range(bulk)],
        [(1, "a"), (-1, "b")],
        [(1, "c")],
        [(2, "d")],
    ]
    for rows in batches:
        with store.transaction():
            store.create("a", SCHEMA, key=["id"])
            store.add("a", make_df(store.spark, SCHEMA, rows))

    df = store.read("a")
    assert_rows(df, dict(row for rows in batches for row in rows).items())
    active_folders = {Path(file).parent.name for file in df.inputFiles()}
    obsolete_names = {Path(path).name for path in store.obsolete_paths()}
    assert len(active_folders) <= 2
    assert active_folders.isdisjoint(obsolete_names)
    assert (
        len([name for name in obsolete_names if name.endswith(".json")])
        == len(batches) - 1
    )


def test_replace_split_routes_rows_and_truncates_unmatched_tables(store):
    with store.transaction():
        for table_name in ("odd", "even", "other"):
            save(store, table_name, [(0, "old")])
        df = make_df(store.spark, SCHEMA, [(1, "x"), (2, "y")])
        store.replace_split(store.names(), df, expr("if(id % 2 = 1, 'odd', 'even')"))
    assert_rows(store.read("odd"), [(1, "x")])
    assert_rows(store.read("even"), [(2, "y")])
    assert_rows(store.read("other"), [])


def test_batch_claim_is_recorded_only_on_commit(store):
    with pytest.raises(RuntimeError), store.transaction():
        assert store.claim_batch("feed", 0)
        raise RuntimeError
    for is_new in (True, False):
        with store.transaction():
            assert store.claim_batch("feed", 0) == is_new
