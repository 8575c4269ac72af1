"""Code tables referenced by the game log: persons, parks, teams, appearance types and leagues."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.literals import create_literal_df
from tallyhouse.operators.ranking import keep_first
from tallyhouse.sources.store import TableStore

# Current and historical major leagues, hardcoded because they have no code file.
LEAGUES = {
    "NL": "National League",
    "AL": "American League",
    "AA": "American Association",
    "FL": "Federal League",
    "PL": "Players League",
    "UA": "Union Association",
}

# Non-key columns of each table. The primary key is ``<table>_id``, and all columns are strings.
CODE_TABLES = {
    "person": ("first_name", "last_name"),
    "park": ("name", "nickname", "city", "state", "notes"),
    "team": ("league_id", "city", "nickname", "franch_id"),
    "appearance_type": ("name", "category"),
    "league": ("name",),
}

_SOURCE_COLUMN_NAMES = {("park", "nickname"): "aka", ("team", "league_id"): "league"}


def union_code_files(code_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the code files, adding a ``code_file`` column that identifies each row's source."""
    tagged_dfs = (
        df.selectExpr("*", f"'{name}' AS code_file") for name, df in code_dfs.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def code_table(codes: DataFrame, table: str) -> DataFrame:
    """Extract one of ``CODE_TABLES`` from the unioned files, keeping the first row per code."""
    if table == "league":
        return _leagues(codes.sparkSession)
    table_df = codes.where(f"code_file = '{table}' AND code IS NOT NULL")
    columns = (
        f"{_SOURCE_COLUMN_NAMES.get((table, name), name)} AS {name}"
        for name in CODE_TABLES[table]
    )
    return keep_first(table_df, ["code"], ["line_no"]).selectExpr(
        f"code AS {table}_id", *columns
    )


def code_schema(table: str) -> str:
    """Return the DDL schema string for one of ``CODE_TABLES``."""
    return ", ".join(
        f"{column} string" for column in (f"{table}_id", *CODE_TABLES[table])
    )


def load_code_tables(store: TableStore, codes: DataFrame) -> None:
    """Insert new codes into the stored code tables, leaving existing rows unchanged."""

    def insert_new_codes(table: str) -> None:
        store.create(table, code_schema(table))
        new_codes_df = code_table(codes, table).join(
            store.read(table), f"{table}_id", "left_anti"
        )
        store.add(table, new_codes_df)

    with store.transaction():
        run_concurrently(
            store.spark, [partial(insert_new_codes, table) for table in CODE_TABLES]
        )


def read_code_tables(store: TableStore) -> DataFrame:
    """Read and union the stored code tables, filling missing columns with nulls."""
    table_dfs = (
        store.read(table).selectExpr(
            f"'{table}' AS table_name", f"{table}_id AS code", *columns
        )
        for table, columns in CODE_TABLES.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs)


def _leagues(spark: SparkSession) -> DataFrame:
    rows = [{"league_id": code, "name": name} for code, name in LEAGUES.items()]
    return create_literal_df(spark, rows, code_schema("league"))
