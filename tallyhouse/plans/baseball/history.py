"""Season statistics, all-time records, and league, franchise and career histories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import with_rank
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.reshape import unpivot_columns, stack
from tallyhouse.plans.baseball.appearances import LINEUP_COLUMNS, ROLE_COLUMNS
from tallyhouse.plans.baseball.games import SEASON, unpivot_sides
from tallyhouse.sources.schemas import TEAM_STATISTICS

_CAREER_COLUMNS = {
    "player": (*LINEUP_COLUMNS, "h_starting_pitcher_id", "v_starting_pitcher_id"),
    "manager": ("h_manager_id", "v_manager_id"),
    "umpire": tuple(column for column in ROLE_COLUMNS if column.endswith("_umpire_id")),
}


def season_stats(games: DataFrame) -> DataFrame:
    """Aggregate totals and rates by team and season."""
    has_batting_stats = "hits IS NOT NULL AND at_bats IS NOT NULL"
    aggregates = (
        "count(*) AS games",
        "count_if(score > opponent_score) AS wins",
        "count_if(score < opponent_score) AS losses",
        "count_if(score = opponent_score) AS ties",
        "sum(score) AS runs",
        "sum(opponent_score) AS runs_allowed",
        *(
            f"sum({name}) AS {name}"
            for name in ("at_bats", "hits", "homeruns", "errors")
        ),
        "avg(int(score > opponent_score)) FILTER (WHERE score != opponent_score) AS win_rate",
        f"try_divide(sum(hits) FILTER (WHERE {has_batting_stats}), sum(at_bats) FILTER (WHERE {has_batting_stats}))"
        " AS batting_average",
    )
    team_games = _team_games(games, ["score", "at_bats", "hits", "homeruns", "errors"])
    return team_games.groupBy("team_id", "season").agg(*map(expr, aggregates))


def all_time_records(games: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` single-game and single-season team totals for each statistic."""
    statistics = ["score", *TEAM_STATISTICS]
    by_game = _team_games(games, statistics).withColumn("scope", lit("game"))
    by_season = (
        by_game.groupBy("team_id", "season")
        .agg(*(expr(f"sum({name}) AS {name}") for name in statistics))
        .withColumn("scope", lit("season"))
    )
    id_columns = ["season", "team_id", "game_id"]
    combined = by_game.unionByName(by_season, allowMissingColumns=True)
    candidates = (
        unpivot_columns(combined, statistics, "bigint", keep=["scope", *id_columns])
        .withColumnsRenamed({"column_name": "statistic", "value": "total"})
        .where("total IS NOT NULL")
    )
    order_by = [desc("total"), *id_columns]
    top_records = top_k(
        candidates, ["statistic", "scope"], order_by, top_n, "record_rank"
    )
    return top_records.select(
        "scope", "statistic", "record_rank", "team_id", "season", "game_id", "total"
    )


def league_spans(game_log: DataFrame) -> DataFrame:
    """Return the game log's row count and date range for each home league."""
    return (
        game_log.where("h_league IS NOT NULL")
        .groupBy(col("h_league").alias("league_id"))
        .agg(count("*").alias("n"), *_date_range_aggregates("first_date"))
    )


def franchise_history(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's active date range and chronological rank within its franchise."""
    games_by_team = _team_games(games, []).groupBy("team_id")
    date_ranges = (
        teams.select("team_id", "franch_id", "city", "nickname")
        .join(
            games_by_team.agg(
                count("*").alias("games"), *_date_range_aggregates("first_date")
            ),
            "team_id",
            "left",
        )
        .fillna({"games": 0})
    )
    team_counts = teams.groupBy("franch_id").agg(count("*").alias("franchise_teams"))
    ranked = with_rank(
        date_ranges, ["franch_id"], [asc_nulls_last("first_date"), "team_id"], "seq"
    )
    return lookup_join(ranked, team_counts, ["franch_id"]).selectExpr(
        *date_ranges.columns,
        "franchise_teams",
        "if(franch_id IS NULL, NULL, seq) AS seq",
    )


def person_careers(reports: DataFrame, persons: DataFrame) -> DataFrame:
    """Return each person's debut date, last date and game count as player, manager or umpire."""
    projections = (
        {"person_id": column, "role": f"'{role}'"}
        for role, columns in _CAREER_COLUMNS.items()
        for column in columns
    )
    return (
        stack(reports, ["game_id", "game_date"], projections)
        .where("person_id IS NOT NULL")
        .groupBy("person_id", "role")
        .agg(
            count_distinct("game_id").alias("games"),
            *_date_range_aggregates("debut_date"),
        )
        .join(persons, "person_id", "left")
        .select(
            "person_id",
            "role",
            "first_name",
            "last_name",
            "games",
            "debut_date",
            "last_date",
        )
    )


def _team_games(games: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per game and team. A team listed on both sides keeps only its home row."""
    both_sides = unpivot_sides(games, fields, keep=["game_date"]).selectExpr(
        "*", SEASON
    )
    return both_sides.where("home = 1 OR team_id != opponent_id")


def _date_range_aggregates(start_alias: str) -> list[Column]:
    return [
        F.min("game_date").alias(start_alias),
        F.max("game_date").alias("last_date"),
    ]
