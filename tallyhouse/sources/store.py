"""Parquet table store with atomic multi-table transactions.

Parquet supports neither transactions nor MERGE, and a table cannot be overwritten while it is being
read. Every write therefore goes to a new directory, and a small versioned manifest lists each
table's directories. Writing the next manifest commits all of a job's changes atomically. A job that
fails before the commit has no visible effect, and previously read DataFrames remain valid.

Keyed tables are bucketed by their key, so merging a batch and reading the table afterwards shuffle
at most the batch, never the existing rows.

Concurrent writers are not supported. The store never deletes files; ``obsolete_paths`` lists what a
retention job may remove while no other job is running.
"""

import dataclasses
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.operators.merge import apply_upserts
from tallyhouse.sources.buckets import bucket_count, read_buckets, write_buckets
from tallyhouse.sources.filesystem import Folder

# When a table exceeds this many directories, the most recent ones are compacted.
MAX_FOLDERS = 6

_MANIFEST_GLOB = "_manifests/*.json"
# A bucketed directory's name ends with this separator followed by the bucket count.
_BUCKET_COUNT_SEPARATOR = "-buckets-"


@dataclasses.dataclass
class _Table:
    schema: str
    key: list[str]
    folders: list[str]
    insert_only: bool = False


class TableStore:
    """The tables under one root directory, as of the last ``refresh`` or transaction."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        # Data directories are immutable, so their DataFrames can be memoized.
        self._read_buckets = lru_cache(partial(read_buckets, spark))
        self._version = 0
        self._tables: dict[str, _Table] = {}
        self._batches: dict[str, int] = {}
        self._in_transaction = False
        self.refresh()

    def refresh(self) -> None:
        """Load the latest committed manifest."""
        manifest_path = self.folder.last_match(_MANIFEST_GLOB)
        manifest = (
            json.loads(self.folder.read_text(manifest_path)) if manifest_path else {}
        )
        self._version = manifest.get("version", 0)
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }
        self._batches = manifest.get("batches", {})

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically on exit, or roll them back if it raises.

        A nested transaction joins the enclosing one.
        """
        if self._in_transaction:
            yield
            return
        self.refresh()
        initial_state = self._state()
        self._in_transaction = True
        try:
            yield
            if (state := self._state()) != initial_state:
                manifest = json.dumps({"version": self._version + 1, **state}, indent=2)
                self.folder.create_text(
                    f"_manifests/{self._version + 1:010}.json", manifest
                )
        finally:
            self._in_transaction = False
            self.refresh()

    def claim_batch(self, stream_id: str, batch_id: int) -> bool:
        """Return whether a micro-batch is new, recording it as merged in the open transaction."""
        is_new = batch_id > self._batches.get(stream_id, -1)
        if is_new:
            self._batches[stream_id] = batch_id
        return is_new

    def names(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(self._tables)

    def has_files(self, name: str) -> bool:
        """Return whether a table has been written to, without triggering a Spark job."""
        return bool(self._tables[name].folders)

    def read(self, name: str) -> DataFrame:
        """Return the current snapshot of a table. Later changes do not affect it."""
        table = self._tables[name]
        return self._scan(table, table.folders)

    def read_with_replaced(self, name: str) -> DataFrame:
        """Read a table without merging upserts, so the result may include superseded rows."""
        table = self._tables[name]
        return self._scan(dataclasses.replace(table, insert_only=True), table.folders)

    def create_views(self) -> None:
        """Register every table as a temporary view. The table ``prod.x`` becomes ``prod_x``."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name.replace(".", "_"))

    def obsolete_paths(self) -> list[str]:
        """Return old manifests and unreferenced directories, including those of a running job."""
        referenced = {
            "/".join(folder.split("/")[:2])
            for table in self._tables.values()
            for folder in table.folders
        }
        orphaned = [
            folder for folder in self.folder.glob("[^_]*/*") if folder not in referenced
        ]
        return [
            self.folder.path(path)
            for path in (*self.folder.glob(_MANIFEST_GLOB)[:-1], *orphaned)
        ]

    def create(
        self, name: str, schema: str, key: Sequence[str] = (), insert_only: bool = False
    ) -> None:
        """Create an empty table if it does not exist. ``key`` is the merge key for upserts.

        With ``insert_only``, the caller guarantees no key is added twice, so reads can skip a join.
        """
        self._draft.setdefault(
            name, _Table(" ".join(schema.split()), list(key), [], insert_only)
        )

    def drop(self, name: str) -> None:
        """Remove a table from the manifest, if it exists."""
        self._draft.pop(name, None)

    def save(self, name: str, schema: str, rows: DataFrame) -> None:
        """Create or replace a table with ``rows``."""
        self.drop(name)
        self.create(name, schema)
        self.replace(name, rows)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table's contents with ``rows``."""
        table = self._draft[name]
        table.folders = [self._write(name, rows)]

    def replace_split(
        self,
        names: Sequence[str],
        rows: DataFrame,
        target: Column,
        lopsided: bool = False,
    ) -> None:
        """Overwrite several tables in one pass, routing each row to the table named by ``target``.

        Spark sorts each task's rows by table, which spills wide rows to disk. Set ``lopsided`` to
        skip the sort when all rows usually go to one table; if they do not, they are written twice.
        """
        folder = _new_folder(names[0])
        routed_df = rows.withColumn("target", target)
        if lopsided:
            self._write_then_split(names, routed_df, folder)
            return
        routed_df.write.partitionBy("target").parquet(self.folder.path(folder))
        for name in names:
            self._draft[name].folders = self.folder.glob(f"{folder}/target={name}")

    def add(self, name: str, rows: DataFrame) -> None:
        """Append rows, or upsert them if the table has a key. Upserted rows must be unique by key.

        Only the new rows are written. They supersede earlier rows with the same key at read time.
        """
        self._add_folders(
            name, [self._write(name, rows, beside=self._draft[name].folders)]
        )

    def stage(self, name: str, target: str, rows: DataFrame) -> None:
        """Write ``rows`` to a staging table with the layout of ``target``, ready for promotion."""
        self._draft[name] = dataclasses.replace(self._draft[target], folders=[])
        self._draft[name].folders = [
            self._write(name, rows, beside=self._draft[target].folders)
        ]

    def promote(self, source: str, target: str) -> None:
        """Upsert ``source`` into ``target``, or overwrite an unkeyed one. No files are copied."""
        folders = list(self._tables[source].folders)
        if self._tables[target].key:
            self._add_folders(target, folders)
        else:
            self._draft[target].folders = folders

    def compact(self, name: str, start: int = 0) -> None:
        """Compact a table's directories from index ``start`` into one, readable without a join."""
        table = self._draft[name]
        if len(folders := table.folders[start:]) > 1:
            rows = self._scan(table, folders)
            table.folders[start:] = [
                self._write(name, rows, beside=table.folders[:start])
            ]

    @property
    def _draft(self) -> dict[str, _Table]:
        if not self._in_transaction:
            raise RuntimeError(
                "a change outside a transaction would never be published"
            )
        return self._tables

    def _state(self) -> dict[str, dict]:
        tables = {
            name: dataclasses.asdict(table) for name, table in self._tables.items()
        }
        return {"tables": tables, "batches": dict(self._batches)}

    def _add_folders(self, name: str, folders: list[str]) -> None:
        table = self._draft[name]
        table.folders += folders
        if len(table.folders) > MAX_FOLDERS:
            # A directory becomes a compaction candidate once later ones total 25% of its size.
            sizes = list(map(self.folder.size, table.folders))
            candidates = (
                i
                for i, size in enumerate(sizes[:-1])
                if 4 * sum(sizes[i + 1 :]) >= size
            )
            self.compact(name, next(candidates, len(sizes) - 2))

    def _write(self, name: str, rows: DataFrame, beside: Sequence[str] = ()) -> str:
        """Write ``rows`` to a new directory and return its relative path.

        Keyed tables reuse the bucket count of the ``beside`` directories, if any, and otherwise
        derive it from the input size.
        """
        table = self._tables[name]
        folder = _new_folder(name)
        schema = StructType.fromDDL(table.schema)
        rows = rows.selectExpr(*schema.names).to(schema)
        if not table.key:
            rows.write.parquet(self.folder.path(folder))
            return folder
        num_buckets = max(map(_parse_bucket_count, beside), default=0) or bucket_count(
            rows
        )
        folder += f"{_BUCKET_COUNT_SEPARATOR}{num_buckets}"
        write_buckets(rows, self.folder.path(folder), table.key, num_buckets)
        return folder

    def _write_then_split(
        self, names: Sequence[str], routed_df: DataFrame, folder: str
    ) -> None:
        path = self.folder.path(folder)
        routed_df.write.parquet(path)
        written_df = self.spark.read.schema(routed_df.schema).parquet(path)
        targets = {
            row.target for row in written_df.select("target").distinct().collect()
        }
        for name in names:
            if name not in targets:
                self._draft[name].folders = []
            elif len(targets) == 1:
                self._draft[name].folders = [folder]
            else:
                self.replace(name, written_df.where(written_df["target"] == name))

    def _scan(self, table: _Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], table.schema)
        if not table.key:
            return self.spark.read.schema(table.schema).parquet(
                *map(self.folder.path, folders)
            )
        base_df, *delta_dfs = (self._scan_layer(table, folder) for folder in folders)
        if table.insert_only:
            return reduce(DataFrame.union, delta_dfs, base_df)
        return apply_upserts(base_df, delta_dfs, table.key)

    def _scan_layer(self, table: _Table, folder: str) -> DataFrame:
        path = self.folder.path(folder)
        if num_buckets := _parse_bucket_count(folder):
            return self._read_buckets(path, table.schema, tuple(table.key), num_buckets)
        return self.spark.read.schema(table.schema).parquet(path)


def _new_folder(table_name: str) -> str:
    return f"{table_name}/{uuid.uuid4().hex}"


def _parse_bucket_count(folder: str) -> int:
    return int(folder.partition(_BUCKET_COUNT_SEPARATOR)[2] or 0)
