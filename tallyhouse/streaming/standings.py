"""Streaming job that updates league standings as match results arrive."""

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import accumulate_totals
from tallyhouse.plans.soccer.names import LEAGUE_KEY, Names
from tallyhouse.plans.soccer.standings import (
    RESULT_COLUMNS,
    SUMMARY_TOTAL_COLUMNS,
    LEAGUE_SEASON_KEY,
    TOTAL_COLUMNS,
    build_standings,
    aggregate_team_totals,
    with_position,
)
from tallyhouse.scratch import materialize_if_large
from tallyhouse.sources import schemas
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.feed import FileFeed

STANDINGS_TABLE = "standings"

_TEAM_TOTALS_TABLE = "team_totals"
_TOTALS_KEY = (*LEAGUE_KEY, "season", "team_id")


def keep_standings_current(store: TableStore, feed: FileFeed, names: Names) -> None:
    """Add each micro-batch's results to the stored totals and re-rank the affected league seasons.

    Totals are stored for all teams, so earlier away matches are included in the standings once a
    team has played its first home match.
    """
    totals_schema = _schema("country_id", *TOTAL_COLUMNS)
    with store.transaction():
        store.create(_TEAM_TOTALS_TABLE, totals_schema, _TOTALS_KEY)
        store.create(
            STANDINGS_TABLE,
            f"{_schema(*SUMMARY_TOTAL_COLUMNS)}, position int",
            [*LEAGUE_SEASON_KEY, "team_id"],
        )

    def prepare(matches: DataFrame) -> DataFrame:
        return matches.select(*LEAGUE_KEY, "season", *RESULT_COLUMNS)

    def merge_batch(matches: DataFrame) -> None:
        batch_totals = materialize_if_large(aggregate_team_totals(matches))
        store.add(
            _TEAM_TOTALS_TABLE,
            accumulate_totals(
                store.read(_TEAM_TOTALS_TABLE), batch_totals, _TOTALS_KEY
            ),
        )
        affected_seasons = batch_totals.select(*LEAGUE_SEASON_KEY).distinct()
        totals = lookup_join(
            store.read(_TEAM_TOTALS_TABLE),
            affected_seasons,
            LEAGUE_SEASON_KEY,
            "left_semi",
        )
        store.add(STANDINGS_TABLE, with_position(build_standings(totals, names)))

    feed.follow(store, STANDINGS_TABLE, schemas.SOCCER_MATCHES, prepare, merge_batch)


def _schema(*bigint_columns: str) -> str:
    fields = (f"{name} bigint" for name in bigint_columns)
    return ", ".join(["league_id bigint, season string, team_id bigint", *fields])
