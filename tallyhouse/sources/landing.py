"""Landing zone for JSON records, partitioned by run date as ``year=/month=/day=``.

Each write is an attempt with its own subdirectory in every date partition it has records for. An
attempt is committed once its marker file exists. The marker's name encodes the date range that the
attempt covers. Each date resolves to the latest committed attempt covering it, even if that attempt
had no records for the date. As a result, a rerun replaces only its own dates, readers never see a
partially written partition, and nothing is deleted.

Concurrent writers are not supported. To backfill many dates, write them in a single call.
"""

import re
import time
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, month, spark_partition_id, year

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.sizing import is_plain_scan
from tallyhouse.sources.files import TIMESTAMP_OPTIONS, ORIGIN_SCHEMA, read_json_lines
from tallyhouse.sources.filesystem import Folder

# A compressed file is read by a single task, so file size must not grow with daily volume.
RECORDS_PER_FILE = 50_000
# Below this average record count per task and date, a direct write creates too many small files.
MIN_RECORDS_IN_PLACE = 2_000

_MARKER_FOLDER = "_complete"
_ATTEMPT_GLOB = "year=*/month=*/day=*/attempt=*"
_PARTITION_PATH_PATTERN = re.compile(r"year=(\d+)/month=(\d+)/day=(\d+)/attempt=(\d+)")

_DateParts = tuple[int, ...]


class LandingZone:
    """Landing zone for a single feed with the given schema.

    ``compression`` is a codec supported by Spark's JSON writer. It only applies to new files;
    existing files are read with the codec they were written with.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, compression: str = "none"
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)
        self._schema = f"run_date date, {schema}"
        self._compression = compression

    def write(
        self,
        df: DataFrame,
        covering: tuple[date, date] | None = None,
        gather: bool = True,
    ) -> None:
        """Write records to the partitions given by their ``run_date`` column.

        Dates in the inclusive ``covering`` range that get no records become empty. With ``gather``,
        records are repartitioned by date only if the write might otherwise create many small files.
        Disable it when each input file holds a single date.
        """
        attempt_id = time.time_ns()
        date_columns = {
            "year": year("run_date"),
            "month": month("run_date"),
            "day": F.day("run_date"),
        }
        dated_df = df.withColumns(date_columns)
        # Rebalancing writes a low-volume date as one file and splits a skewed date across tasks.
        output_df = (
            dated_df.hint("rebalance", *date_columns)
            if gather and _may_need_repartition(df)
            else dated_df
        )
        writer = output_df.withColumn("attempt", lit(attempt_id)).write.options(
            **TIMESTAMP_OPTIONS
        )
        writer.options(
            compression=self._compression, maxRecordsPerFile=RECORDS_PER_FILE
        )
        writer.partitionBy(*date_columns, "attempt").json(
            self._folder.path(), mode="append"
        )
        self._complete(attempt_id, covering or ())

    def clear(self, first: date, last: date) -> None:
        """Mark a date range as empty. This is a no-op if it is already empty."""
        if self._folders_between(first, last):
            self._complete(time.time_ns(), (first, last))

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read the run dates from ``first`` to ``last`` inclusive, using ``read_json_lines``.

        Either bound may be omitted. Only the matching partitions are scanned.
        """
        return self._scan(self._folders_between(first, last))

    def is_in_use(self) -> bool:
        """Return whether any write attempt has been started in this landing zone."""
        return self._folder.exists(_MARKER_FOLDER) or bool(
            self._folder.last_match(_ATTEMPT_GLOB)
        )

    def marker_folder(self) -> str:
        """Return the commit marker directory for a stream to watch, creating it if needed."""
        self._folder.create_folder(_MARKER_FOLDER)
        return self._folder.path(_MARKER_FOLDER)

    def read_marked(self, marker_paths: Iterable[str]) -> DataFrame:
        """Read the attempts committed by these marker files, skipping superseded partitions."""
        attempt_ids = {_parse_marker(marker_path)[0] for marker_path in marker_paths}
        current_attempts = self._current().values()
        return self._scan(
            [
                folder
                for attempt_id, folder in current_attempts
                if attempt_id in attempt_ids
            ]
        )

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded and uncommitted attempts, including any in progress."""
        current_folders = set(self._folders_between(None, None))
        attempt_folders = self._folder.glob(_ATTEMPT_GLOB)
        return [
            self._folder.path(folder)
            for folder in attempt_folders
            if folder not in current_folders
        ]

    def _complete(self, attempt_id: int, covering: Collection[date]) -> None:
        marker_name = "_".join(map(str, (attempt_id, *covering)))
        self._folder.create_text(f"{_MARKER_FOLDER}/{marker_name}", marker_name)

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_literal_df(
                self._spark, [], f"{self._schema}, {ORIGIN_SCHEMA}"
            )
        return read_json_lines(
            self._spark, list(map(self._folder.path, folders)), self._schema
        )

    def _folders_between(self, first: date | None, last: date | None) -> list[str]:
        return [
            folder
            for day, (_, folder) in self._current().items()
            if _in_date_range(day, first, last)
        ]

    def _current(self) -> dict[_DateParts, tuple[int, str]]:
        """Return the current attempt ID and directory for each date that has records."""
        committed = dict(
            map(_parse_marker, self._folder.glob(f"{_MARKER_FOLDER}/[0-9]*"))
        )
        attempts = sorted(
            (*map(int, _PARTITION_PATH_PATTERN.fullmatch(folder).groups()), folder)
            for folder in self._folder.glob(_ATTEMPT_GLOB)
        )
        latest_by_day = {
            tuple(day): (attempt_id, folder)
            for *day, attempt_id, folder in attempts
            if attempt_id in committed
        }
        ranges = [
            (attempt_id, bounds) for attempt_id, bounds in committed.items() if bounds
        ]
        return {
            day: (attempt_id, folder)
            for day, (attempt_id, folder) in latest_by_day.items()
            if not any(
                other_id > attempt_id and _in_date_range(day, *bounds)
                for other_id, bounds in ranges
            )
        }


def _may_need_repartition(df: DataFrame) -> bool:
    """Return whether writing ``df`` without a shuffle might create too many small files.

    Counts records per task and date. If ``df`` is expensive to recompute, returns True instead.
    """
    if not is_plain_scan(df):
        return True
    task_dates_df = df.select(spark_partition_id().alias("task"), "run_date")
    (avg_per_file,) = (
        task_dates_df.groupBy("task", "run_date").count().agg(avg("count")).first()
    )
    return (avg_per_file or 0) < MIN_RECORDS_IN_PLACE


def _parse_marker(path: str) -> tuple[int, list[date]]:
    attempt_id, *bounds = path.rpartition("/")[2].split("_")
    return int(attempt_id), list(map(date.fromisoformat, bounds))


def _in_date_range(day: _DateParts, first: date | None, last: date | None) -> bool:
    return (first is None or day >= _date_parts(first)) and (
        last is None or day <= _date_parts(last)
    )


def _date_parts(day: date) -> _DateParts:
    return day.year, day.month, day.day
