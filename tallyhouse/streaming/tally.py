"""Incremental group counts over each key's current row, where updates can change a key's group.

A streaming aggregation cannot retract rows it has already counted, so the current rows are kept in
a state table. Each micro-batch looks up the rows it supersedes, subtracts them from the counts and
adds their replacements.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.operators.merge import update_group_counts, get_matched_rows
from tallyhouse.operators.ranking import Order, keep_first
from tallyhouse.scratch import materialize_if_large
from tallyhouse.sources.store import TableStore


@dataclass(frozen=True)
class IncrementalCounter:
    """Maintains the counts table ``name`` and the state tables holding each key's current row.

    ``groups`` is the DDL schema of the group-by columns. ``identity`` is the DDL schema of the
    ``key`` columns and the ordering columns that determine a key's current row.
    """

    name: str
    groups: str
    count: str
    identity: str
    key: Sequence[str]

    @property
    def row_schema(self) -> str:
        """The DDL schema of the state table."""
        return f"{self.identity}, {self.groups}"

    def needed_columns(self, stream_df: DataFrame) -> DataFrame:
        """Select only the columns that ``merge`` requires."""
        return stream_df.select(*StructType.fromDDL(self.row_schema).names)

    def create(self, store: TableStore) -> None:
        """Create the state and counts tables if they do not exist. Call inside a transaction."""
        store.create(f"{self.name}.current", self.row_schema, self.key)
        store.create(self.name, f"{self.groups}, {self.count} bigint")

    def merge(self, store: TableStore, batch_df: DataFrame, order: Order) -> None:
        """Upsert a batch into the state table and update the counts. Call inside a transaction.

        A key's current row is its first row when sorted by ``order``.
        """
        state_table = f"{self.name}.current"
        staging_table = f"{self.name}.touched"
        previous_df = materialize_if_large(
            get_matched_rows(store.read(state_table), batch_df, self.key)
        )
        store.stage(
            staging_table,
            state_table,
            keep_first(previous_df.unionByName(batch_df), self.key, order),
        )
        store.promote(staging_table, state_table)

        group_columns = StructType.fromDDL(self.groups).names
        counts = update_group_counts(
            store.read(self.name),
            previous_df,
            store.read(staging_table),
            group_columns,
            self.count,
        )
        store.replace(self.name, counts)
        store.drop(staging_table)
