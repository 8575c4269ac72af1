"""Build the game and inning tables from the game log, where each row is one report of a game."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode_outer,
    regexp_extract_all,
    transform,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.times import date_from_digits
from tallyhouse.functions.values import recode
from tallyhouse.operators.ranking import keep_first
from tallyhouse.operators.reshape import stack
from tallyhouse.reporting import reported

SEASON = "int(game_date DIV 10000) AS season"

GAME_SCHEMA = """
    game_id string, game_date int, played_on date, number_of_game int, park_id string,
    length_outs int, is_day int, completion string, forfeit string, protest string,
    attendance int, length_minutes int, additional_info string, acquisition_info string
"""

INNING_SCHEMA = (
    "game_id string, home int, inning int, team_id string, runs int, adds_up boolean"
)

# Matches one inning of a line score: the runs (parenthesized if multi-digit), or x if not batted.
_INNING_PATTERN = r"[0-9]|\([0-9]{1,3}\)|x"


def with_game_id(game_log: DataFrame) -> DataFrame:
    """Add the ``game_id`` key column, or fill its nulls if it already exists.

    The key concatenates the date, home team and game number, and is null if any of them is null.
    """
    game_id = expr("game_date || h_name || number_of_game")
    if "game_id" in game_log.columns:
        game_id = coalesce("game_id", game_id)
    return game_log.withColumn("game_id", game_id)


def keyed_reports(game_log: DataFrame) -> DataFrame:
    """Return the game log rows with a non-null ``game_id``. A game may appear more than once."""
    return with_game_id(game_log).where("game_id IS NOT NULL")


@contextmanager
def counted_reports(game_log: DataFrame) -> Iterator[DataFrame]:
    """Yield ``keyed_reports`` for the block to consume, then log the number of null-key rows."""
    metrics = (
        "count(*) AS rows_read",
        "count_if(game_id IS NULL) AS rows_without_key",
        "min(if(game_id IS NULL, line_no, NULL)) AS first_line_no",
    )
    with reported("game keys", with_game_id(game_log), *map(expr, metrics)) as reports:
        yield reports.where("game_id IS NOT NULL")


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by ``game_id``, keeping the first in file order."""
    return keep_first(reports, ["game_id"], ["line_no"])


def game_table(reports: DataFrame) -> DataFrame:
    """Build the game table: one row per game, with a day-game flag and a parsed date."""
    return select_game_columns(deduplicate_reports(reports))


def select_game_columns(reports: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the game table's columns, plus any ``extra_exprs``, from each report."""
    derived_columns = {
        "played_on": date_from_digits(col("game_date")),
        "is_day": recode(col("day_night"), {"D": 1, "N": 0}),
    }
    return reports.withColumns(derived_columns).selectExpr(
        *StructType.fromDDL(GAME_SCHEMA).names, *extra_exprs
    )


def unpivot_sides(
    reports: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each report into a home row and a visitor row, each with that team's ``fields``."""
    projections = (
        {
            "team_id": f"{team_prefix}_name",
            "home": home_flag,
            "opponent_id": f"{opponent_prefix}_name",
            "opponent_score": f"{opponent_prefix}_score",
            **{field: f"{team_prefix}_{field}" for field in fields},
        }
        for team_prefix, opponent_prefix, home_flag in (
            ("h", "v", "1"),
            ("v", "h", "0"),
        )
    )
    return stack(reports, ["game_id", *keep], projections)


@contextmanager
def innings(games: DataFrame) -> Iterator[DataFrame]:
    """Explode valid line scores into one row per team and inning, checked against the final score.

    Yields the rows for the block to consume, then logs the number of invalid line scores.
    """
    tokens = regexp_extract_all("line_score", lit(_INNING_PATTERN), 0)
    runs = transform(tokens, lambda token: btrim(token, lit("()")).try_cast("int"))
    total_runs = expr(
        "aggregate(array_compact(line), 0L, (so_far, runs) -> so_far + runs)"
    )
    invalid_count = count_if(~_is_valid_line_score()).alias("invalid")
    with reported(
        "line scores", unpivot_sides(games, ["score", "line_score"]), invalid_count
    ) as line_scores:
        yield (
            line_scores.where(_is_valid_line_score())
            .withColumn("line", runs)
            .withColumn("adds_up", total_runs == col("score"))
            .select("*", posexplode_outer("line").alias("place", "runs"))
            .selectExpr(
                "game_id", "home", "place + 1 AS inning", "team_id", "runs", "adds_up"
            )
        )


def invalid_line_scores(games: DataFrame) -> DataFrame:
    """Return the non-null line scores that cannot be parsed into innings."""
    invalid = unpivot_sides(games, ["line_score"]).where(~_is_valid_line_score())
    return invalid.select("game_id", "home", "team_id", "line_score")


def _is_valid_line_score() -> Column:
    # The possessive quantifier keeps the regex engine from recursing once per inning.
    return col("line_score").rlike(rf"\A(?:{_INNING_PATTERN})++\z")
