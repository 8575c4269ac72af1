"""Build the normalized database: eight tables with unique keys and referential integrity."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, isnull, when

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.literals import create_literal_df
from tallyhouse.operators.constraints import (
    ConstraintError,
    ForeignKey,
    with_foreign_key_violations,
)
from tallyhouse.plans.baseball import appearances, games
from tallyhouse.plans.baseball.codes import code_schema, code_table, union_code_files
from tallyhouse.reporting import report
from tallyhouse.sizing import repartition_for_parallelism
from tallyhouse.sources import schemas
from tallyhouse.sources.files import read_input, read_numbered
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)

_RAW_LOG = "raw.game_log"
_RAW_CODES = "raw.codes"


@dataclass(frozen=True)
class _TableSpec:
    """Specifies how to derive a table's ``candidates`` from a raw table, and its parent tables.

    Each parent is referenced through the foreign key column ``<parent>_id``.
    """

    name: str
    schema: str
    source: str
    candidates: Callable[[DataFrame], DataFrame]
    parents: tuple[str, ...] = ()

    @property
    def quarantine(self) -> str:
        return f"quarantine.{self.name}"


def _code_table_spec(name: str, parents: tuple[str, ...] = ()) -> _TableSpec:
    return _TableSpec(
        name, code_schema(name), _RAW_CODES, partial(code_table, table=name), parents
    )


# Parent tables load before their children. Tables in the same stage load concurrently.
_LOAD_STAGES = (
    [
        _code_table_spec(name)
        for name in ("person", "park", "league", "appearance_type")
    ],
    [
        _code_table_spec("team", parents=("league",)),
        _TableSpec(
            "game", games.GAME_SCHEMA, _RAW_LOG, games.game_table, parents=("park",)
        ),
    ],
    [
        _TableSpec(
            "team_appearance",
            appearances.TEAM_APPEARANCE_SCHEMA,
            _RAW_LOG,
            appearances.team_appearances,
            parents=("team", "game"),
        ),
        _TableSpec(
            "person_appearance",
            appearances.PERSON_APPEARANCE_SCHEMA,
            _RAW_LOG,
            appearances.numbered_appearances,
            parents=("person", "team", "game", "appearance_type"),
        ),
    ],
)
_TABLES = [table for stage in _LOAD_STAGES for table in stage]


def build_database(
    store: TableStore, game_log_df: DataFrame, codes_df: DataFrame, strict: bool = False
) -> None:
    """Rebuild the database from the game log and the unioned code files.

    Rows that violate a foreign key go to ``quarantine.<table>`` with a reason, as do their child
    rows. With ``strict``, a violation raises ``ConstraintError`` and leaves the store unchanged.
    """

    def ingest_game_log() -> None:
        with games.counted_reports(
            repartition_for_parallelism(game_log_df)
        ) as reports_df:
            store.save(_RAW_LOG, f"{schemas.GAME_LOG}, game_id string", reports_df)

    ingest_tasks = [
        ingest_game_log,
        partial(store.save, _RAW_CODES, schemas.BASEBALL_CODES, codes_df),
    ]
    with store.transaction():
        run_concurrently(store.spark, ingest_tasks)
        for stage in _LOAD_STAGES:
            run_concurrently(
                store.spark,
                [partial(_load_table, store, table, strict) for table in stage],
            )
        store.drop(_RAW_LOG)
        store.drop(_RAW_CODES)
    report("games with people", count_games_with_people(store))
    log.info("stored tables: %s", ", ".join(store.names()))


def build_from_files(
    store: TableStore,
    log_path: str,
    code_paths: Mapping[str, str],
    file_format: str = "csv",
    add_line_numbers: bool = False,
    strict: bool = False,
) -> None:
    """Read the game log and each of ``schemas.BASEBALL_CODE_FILES``, then run ``build_database``.

    CSV columns are matched by name. With ``add_line_numbers``, the files may omit ``line_no``.
    """
    reader = read_numbered if add_line_numbers else read_input
    code_dfs = {
        name: reader(store.spark, code_paths[name], schema, file_format)
        for name, schema in schemas.BASEBALL_CODE_FILES.items()
    }
    game_log_df = reader(store.spark, log_path, schemas.GAME_LOG, file_format)
    build_database(store, game_log_df, union_code_files(code_dfs), strict)


def count_games_with_people(store: TableStore) -> DataFrame:
    """Return one row with the total number of games and the number with person appearances."""
    games_with_people = (
        store.read("person_appearance").agg(count_distinct("game_id")).scalar()
    )
    return (
        store.read("game")
        .selectExpr("count(*) AS games")
        .withColumn("with_people", games_with_people)
    )


def row_counts(store: TableStore) -> DataFrame:
    """Return the ``loaded`` and ``quarantined`` row counts for each table."""
    table_name_rows = [{"table_name": table.name} for table in _TABLES]
    loaded_df = _union_tables(
        store, {table.name: table.name for table in _TABLES}, "true AS is_loaded"
    )
    return (
        create_literal_df(store.spark, table_name_rows, "table_name string")
        .unionByName(loaded_df, allowMissingColumns=True)
        .unionByName(_read_quarantined(store), allowMissingColumns=True)
        .groupBy("table_name")
        .agg(count("is_loaded").alias("loaded"), count("reason").alias("quarantined"))
    )


def quarantine_reasons(store: TableStore) -> DataFrame:
    """Count quarantined rows by table and reason."""
    by_reason = _read_quarantined(store).groupBy("table_name", "reason")
    return by_reason.agg(count("*").alias("quarantined"))


def _read_quarantined(store: TableStore) -> DataFrame:
    quarantine_tables = {
        table.name: table.quarantine for table in _TABLES if table.parents
    }
    return _union_tables(store, quarantine_tables, "reason")


def _union_tables(
    store: TableStore, stored_names: Mapping[str, str], column: str
) -> DataFrame:
    """Union one column from several stored tables, tagging each row with its ``table_name``."""
    table_dfs = (
        store.read(stored_name).selectExpr(f"'{name}' AS table_name", column)
        for name, stored_name in stored_names.items()
    )
    return reduce(DataFrame.union, table_dfs)


def _load_table(store: TableStore, table: _TableSpec, strict: bool) -> None:
    candidates_df = table.candidates(store.read(table.source))
    if not table.parents:
        store.save(table.name, table.schema, candidates_df)
        return

    store.create(table.name, table.schema)
    store.create(table.quarantine, f"{table.schema}, reason string")
    foreign_keys = [
        ForeignKey(f"{parent}_id", store.read(parent)) for parent in table.parents
    ]
    checked_df = with_foreign_key_violations(candidates_df, foreign_keys)
    target_table = when(isnull("reason"), table.name).otherwise(table.quarantine)
    store.replace_split([table.name, table.quarantine], checked_df, target_table)
    if strict and (invalid_row := store.read(table.quarantine).first()):
        raise ConstraintError(
            f"{table.name} has a row with {invalid_row.reason}: {invalid_row.asDict()}"
        )
