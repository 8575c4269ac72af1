"""Build league tables for all leagues and seasons at once.

Matches are aggregated to one row per team and season before any join or ranking, so only that
aggregation processes the full match table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import with_rank
from tallyhouse.operators.reshape import stack
from tallyhouse.plans.soccer.names import LEAGUE_KEY, Names
from tallyhouse.scratch import materialize_if_large

LEAGUE_SEASON_KEY = ("league_id", "season")
RESULT_COLUMNS = (
    "home_team_api_id",
    "away_team_api_id",
    "home_team_goal",
    "away_team_goal",
)

_TOTAL_EXPRESSIONS = {
    "played": "count(*)",
    "won": "count_if(scored > conceded)",
    "drawn": "count_if(scored = conceded)",
    "lost": "count_if(scored < conceded)",
    "goals_for": "sum(scored)",
    "goals_against": "sum(conceded)",
    "goal_difference": "sum(scored) - sum(conceded)",
    "points": "3 * count_if(scored > conceded) + count_if(scored = conceded)",
    "hosted": "count_if(at_home)",
}
TOTAL_COLUMNS = tuple(_TOTAL_EXPRESSIONS)
SUMMARY_TOTAL_COLUMNS = (
    "played",
    "points",
    "goals_for",
    "goals_against",
    "goal_difference",
)


def aggregate_team_totals(
    matches: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate played matches into ``TOTAL_COLUMNS`` by league, season, team and ``extra_keys``."""
    played_matches = matches.dropna(
        subset=[*LEAGUE_KEY, "season", *extra_keys, *RESULT_COLUMNS]
    )
    projections = (
        {
            "team_id": f"{side}_team_api_id",
            "scored": f"{side}_team_goal",
            "conceded": f"{opponent}_team_goal",
            "at_home": at_home,
        }
        for side, opponent, at_home in (
            ("home", "away", "true"),
            ("away", "home", "false"),
        )
    )
    group_keys = [*LEAGUE_KEY, "season", *extra_keys]
    aggregations = (
        expr(f"{expression} AS {name}")
        for name, expression in _TOTAL_EXPRESSIONS.items()
    )
    return (
        stack(played_matches, group_keys, projections)
        .groupBy(*group_keys, "team_id")
        .agg(*aggregations)
    )


def build_standings(
    totals: DataFrame, names: Names, include_away_only: bool = False
) -> DataFrame:
    """Join league and team names to the totals, dropping rows with no lookup entry.

    Teams with no home match in a season are not considered league members and are excluded
    unless ``include_away_only`` is set.
    """
    eligible_totals = totals if include_away_only else totals.where("hosted > 0")
    with_league = lookup_join(eligible_totals, names.leagues, LEAGUE_KEY, "inner")
    enriched = lookup_join(with_league, names.teams, ["team_id"], "inner")
    return enriched.selectExpr(
        *LEAGUE_SEASON_KEY, "team_id", "league", "team", *TOTAL_COLUMNS
    ).drop("hosted")


def standings_order() -> list[Column]:
    """Return the sort order for standings: points, then goal difference, then goals."""
    measures = ("points", "goal_difference", "goals_for", "goals_against")
    return [*map(desc, measures), asc("team_id")]


def with_position(df: DataFrame, table: Sequence[str] = LEAGUE_SEASON_KEY) -> DataFrame:
    """Add each team's rank as ``position``, best first, partitioned by the ``table`` columns."""
    return with_rank(df, table, standings_order(), "position")


def build_league_tables(
    matches: DataFrame, names: Names, include_away_only: bool = False
) -> DataFrame:
    """Build the final standings for every league and season."""
    return with_position(
        build_standings(aggregate_team_totals(matches), names, include_away_only)
    )


def build_tables_by_stage(matches: DataFrame, names: Names) -> DataFrame:
    """Build cumulative standings after each stage, including teams that did not play in it."""
    stage_totals = aggregate_team_totals(matches, ["stage"])
    valid_totals = materialize_if_large(
        lookup_join(stage_totals, names.leagues, LEAGUE_KEY, "left_semi")
    )
    home_teams = (
        valid_totals.where("hosted > 0")
        .select(*LEAGUE_SEASON_KEY, "team_id")
        .distinct()
    )
    league_teams = lookup_join(home_teams, names.teams, ["team_id"], "left_semi")
    team_stages = lookup_join(
        league_teams,
        valid_totals.select(*LEAGUE_SEASON_KEY, "stage").distinct(),
        LEAGUE_SEASON_KEY,
        "inner",
    )

    join_keys = [*LEAGUE_SEASON_KEY, "stage", "team_id"]
    cumulative_window = Window.partitionBy(*LEAGUE_SEASON_KEY, "team_id").orderBy(
        "stage"
    )
    running_totals = (
        F.sum(name).over(cumulative_window).alias(name)
        for name in SUMMARY_TOTAL_COLUMNS
    )
    totals = (
        team_stages.join(valid_totals, join_keys, "left")
        .fillna(0, SUMMARY_TOTAL_COLUMNS)
        .select(*join_keys, *running_totals)
    )
    return with_position(totals, [*LEAGUE_SEASON_KEY, "stage"])
