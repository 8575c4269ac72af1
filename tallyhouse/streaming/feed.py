"""Ingest files into a table store with Structured Streaming."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.scratch import passing_scratch
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.files import stream_files, stream_paths
from tallyhouse.sources.filesystem import literal_path
from tallyhouse.sources.store import TableStore

MergeFunction = Callable[[DataFrame], object]


@dataclass(frozen=True)
class FileFeed:
    """A streaming file source: an input folder with its format, batch size and trigger.

    With an ``interval`` such as ``"1 minute"``, the job runs until it is stopped. Without one, it
    processes the new files that are available and returns, which suits scheduled runs.
    """

    folder: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    interval: str | None = None

    def follow(
        self,
        store: TableStore,
        stream_name: str,
        schema: str,
        prepare: Callable[[DataFrame], DataFrame],
        merge: MergeFunction,
    ) -> None:
        """Stream rows from new files through ``prepare`` and pass each micro-batch to ``merge``.

        Spark cannot see which columns ``merge`` reads, so column pruning must happen in ``prepare``.
        """
        spark = store.spark
        max_files = self.files_per_batch

        def merge_csv(paths: list[str]) -> None:
            merge(prepare(read_csv(spark, list(map(literal_path, paths)), schema)))

        # Avoid Spark's built-in CSV streaming source, which matches columns by position.
        if self.file_format == "csv":
            self.follow_paths(self.folder, store, stream_name, merge_csv)
        else:
            stream_df = stream_files(
                spark, self.folder, schema, self.file_format, max_files
            )
            self.run(prepare(stream_df), store, stream_name, merge)

    def follow_paths(
        self,
        folder: str,
        store: TableStore,
        stream_name: str,
        merge: Callable[[list[str]], object],
    ) -> None:
        """Watch ``folder`` and pass each micro-batch of new file paths to ``merge``."""
        paths_df = stream_paths(store.spark, folder, self.files_per_batch)
        self.run(
            paths_df,
            store,
            stream_name,
            lambda batch_df: merge([row.path for row in batch_df.collect()]),
        )

    def run(
        self,
        stream_df: DataFrame,
        store: TableStore,
        stream_name: str,
        merge: MergeFunction,
    ) -> None:
        """Merge each micro-batch of ``stream_df`` exactly once, resuming from the last checkpoint.

        The checkpoint is kept inside the store so that the two cannot be lost or restored separately.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.option(
                "checkpointLocation", store.folder.path(f"_streams/{stream_name}")
            )
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.publish(
                    store, stream_name, batch_id, merge, batch_df
                )
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def publish(
        self,
        store: TableStore,
        stream_name: str,
        batch_id: int,
        merge: MergeFunction,
        batch_df: DataFrame,
    ) -> None:
        """Merge a micro-batch and record its ID in one transaction, unless already committed.

        This must be idempotent: Spark replays a batch if a run stops before checkpointing it.
        """
        with passing_scratch(store.spark), store.transaction():
            if store.claim_batch(stream_name, batch_id):
                merge(batch_df)
