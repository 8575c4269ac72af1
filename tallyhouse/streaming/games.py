"""Streaming job that appends to the game table as log files arrive."""

from pyspark.sql import DataFrame

from tallyhouse.operators.merge import get_rows_to_insert
from tallyhouse.plans.baseball.games import (
    GAME_SCHEMA,
    select_game_columns,
    keyed_reports,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.feed import FileFeed

GAME_TABLE = "game"


def append_new_games(store: TableStore, feed: FileFeed) -> None:
    """Insert the first report of each game. Existing games are never updated."""
    with store.transaction():
        store.create(
            GAME_TABLE, f"{GAME_SCHEMA}, line_no bigint", ["game_id"], insert_only=True
        )

    def prepare(game_log: DataFrame) -> DataFrame:
        return select_game_columns(keyed_reports(game_log), "line_no")

    def merge_batch(batch_df: DataFrame) -> None:
        store.add(
            GAME_TABLE,
            get_rows_to_insert(
                store.read(GAME_TABLE), batch_df, ["game_id"], ["line_no"]
            ),
        )

    feed.follow(store, GAME_TABLE, schemas.GAME_LOG, prepare, merge_batch)
