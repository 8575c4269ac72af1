"""Unpivot the game log's repeated column groups into team and person appearances."""

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import build_hot_key_condition
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.ranking import keep_first
from tallyhouse.operators.reshape import stack
from tallyhouse.plans.baseball.games import unpivot_sides
from tallyhouse.sizing import is_small, max_shuffle_tasks
from tallyhouse.sources.schemas import LINEUP_SLOTS, TEAM_STATISTICS

TEAM_APPEARANCE_SCHEMA = f"""
    team_id string, game_id string, home int, league_id string, score int, line_score string,
    {", ".join(f"{statistic} int" for statistic in TEAM_STATISTICS)}
"""

PERSON_APPEARANCE_SCHEMA = """
    appearance_id bigint, game_id string, team_id string, person_id string,
    appearance_type_id string
"""

# Both expressions fall back to the visiting team if the game is tied or a score is null.
_WINNER = "if(h_score > v_score, h_name, v_name)"
_LOSER = "if(h_score < v_score, h_name, v_name)"
_NULL_TEAM = "string(NULL)"

# Maps each non-lineup person column to its appearance type and team expression.
ROLE_COLUMNS = {
    "hp_umpire_id": ("UHP", _NULL_TEAM),
    "b1_umpire_id": ("U1B", _NULL_TEAM),
    "b2_umpire_id": ("U2B", _NULL_TEAM),
    "b3_umpire_id": ("U3B", _NULL_TEAM),
    "lf_umpire_id": ("ULF", _NULL_TEAM),
    "rf_umpire_id": ("URF", _NULL_TEAM),
    "h_manager_id": ("MM", "h_name"),
    "v_manager_id": ("MM", "v_name"),
    "h_starting_pitcher_id": ("PSP", "h_name"),
    "v_starting_pitcher_id": ("PSP", "v_name"),
    "winning_pitcher_id": ("AWP", _WINNER),
    "losing_pitcher_id": ("ALP", _LOSER),
    "saving_pitcher_id": ("ASP", _WINNER),
    "winning_rbi_batter_id": ("AWB", _WINNER),
}

_LINEUPS = [(side, slot) for side in "hv" for slot in LINEUP_SLOTS]
LINEUP_COLUMNS = tuple(f"{side}_player_{slot}_id" for side, slot in _LINEUPS)
PERSON_COLUMNS = (*ROLE_COLUMNS, *LINEUP_COLUMNS)
HAS_PEOPLE = f"coalesce({', '.join(PERSON_COLUMNS)}) IS NOT NULL"


def team_appearances(reports_df: DataFrame) -> DataFrame:
    """Return one row per team and game, taken from the first report that lists the team."""
    fields = ["score", "line_score", *TEAM_STATISTICS]
    teams_df = unpivot_sides(reports_df, ["league", *fields], keep=["line_no"]).where(
        "team_id IS NOT NULL"
    )
    deduped_df = keep_first(
        teams_df, ["team_id", "game_id"], ["line_no", teams_df["home"].desc()]
    )
    return deduped_df.selectExpr(
        "team_id", "game_id", "home", "league AS league_id", *fields
    )


def role_appearances(reports_df: DataFrame) -> DataFrame:
    """Return the distinct appearances of umpires, managers, starting pitchers and award winners."""
    return _unpivot_people(reports_df, _role_layouts()).distinct().drop("block")


def player_appearances(reports_df: DataFrame) -> DataFrame:
    """Return a batting and a fielding row per lineup slot, even if a player fills two slots."""
    return _deduplicate_appearances(reports_df, _player_layouts()).drop("block")


def person_appearances(reports_df: DataFrame) -> DataFrame:
    """Return role and player appearances, with a ``block`` column giving their load order."""
    return _deduplicate_appearances(reports_df, _role_layouts() + _player_layouts())


def numbered_appearances(reports_df: DataFrame) -> DataFrame:
    """Return all person appearances with sequential ids: roles first, then by lineup slot."""
    columns = ["game_id", "team_id", "person_id", "appearance_type_id"]
    numbered_df = with_row_number(
        person_appearances(reports_df), [], ["block", *columns], "appearance_id"
    )
    return numbered_df.select("appearance_id", *columns)


def _role_layouts() -> list[dict[str, str]]:
    return [
        _layout(0, team, column, f"'{role}'")
        for column, (role, team) in ROLE_COLUMNS.items()
    ]


def _player_layouts() -> list[dict[str, str]]:
    return [
        _layout(block, f"{side}_name", f"{side}_player_{slot}_id", appearance_type)
        for block, (side, slot) in enumerate(_LINEUPS, start=1)
        for appearance_type in (f"'O{slot}'", f"'D' || {side}_player_{slot}_def_pos")
    ]


def _deduplicate_appearances(
    reports_df: DataFrame, layouts: list[dict[str, str]]
) -> DataFrame:
    """Unpivot reports into appearances and deduplicate them within each block.

    Reports are repartitioned by game before each expands to dozens of rows, which avoids a later
    shuffle. Hot keys (games with very many reports) are shuffled on the full unpivoted row instead.
    """
    if is_small(reports_df):
        num_partitions = reports_df.sparkSession.sparkContext.defaultParallelism
        return _unpivot_people(
            reports_df.repartition(num_partitions, "game_id"), layouts
        ).distinct()
    is_hot_key = build_hot_key_condition(reports_df, ["game_id"])
    non_skewed_df = reports_df if is_hot_key is None else reports_df.where(~is_hot_key)
    deduped_df = _unpivot_people(
        non_skewed_df.repartition(max_shuffle_tasks(reports_df), "game_id"), layouts
    ).distinct()
    if is_hot_key is None:
        return deduped_df
    return deduped_df.union(
        _unpivot_people(reports_df.where(is_hot_key), layouts).distinct()
    )


def _unpivot_people(reports_df: DataFrame, layouts: list[dict[str, str]]) -> DataFrame:
    return stack(reports_df, ["game_id"], layouts).where("person_id IS NOT NULL")


def _layout(block: int, team: str, person: str, appearance_type: str) -> dict[str, str]:
    return {
        "block": str(block),
        "team_id": team,
        "person_id": person,
        "appearance_type_id": appearance_type,
    }
