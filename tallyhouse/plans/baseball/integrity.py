"""Integrity checks on the raw game log and code files, showing what a load would drop or quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tallyhouse.functions.values import recode
from tallyhouse.operators import constraints
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import filter_min_max_rows, filter_max_rows
from tallyhouse.operators.reshape import unpivot_columns, stack
from tallyhouse.plans.baseball import appearances
from tallyhouse.plans.baseball.appearances import HAS_PEOPLE, PERSON_COLUMNS
from tallyhouse.plans.baseball.codes import code_table
from tallyhouse.plans.baseball.games import SEASON, with_game_id
from tallyhouse.scratch import materialize_if_large

# Parent table of each foreign key column. Columns not listed here reference the person table.
_FOREIGN_KEYS = {
    "park_id": "park",
    "h_name": "team",
    "v_name": "team",
    "league": "league",
}


def find_primary_key_violations(game_log: DataFrame, codes: DataFrame) -> DataFrame:
    """Find duplicate and incomplete primary keys for each table loaded from the inputs."""
    keyed_log = with_game_id(game_log)
    code_rows = codes.where(
        "code_file IN ('person', 'park', 'team', 'appearance_type')"
    )
    simple_keys = code_rows.selectExpr(
        "code_file AS table_name", "code AS key_1"
    ).union(keyed_log.selectExpr("'game'", "game_id"))
    projections = (
        {"table_name": "'team_appearance'", "key_1": "game_id", "key_2": team_column}
        for team_column in ("h_name", "v_name")
    )
    composite_keys = stack(keyed_log, [], projections)
    return constraints.key_violations(
        composite_keys, composite_keys.columns
    ).unionByName(
        constraints.key_violations(simple_keys, simple_keys.columns),
        allowMissingColumns=True,
    )


def find_foreign_key_violations(game_log: DataFrame, codes: DataFrame) -> DataFrame:
    """Find codes missing from their parent table, with each one's count and first line number."""
    log_refs = unpivot_columns(
        game_log,
        ["park_id", "h_name", "v_name", *PERSON_COLUMNS],
        "string",
        ["line_no"],
    )
    league_refs = unpivot_columns(
        codes.where("code_file = 'team'"), ["league"], "string", ["line_no"]
    )
    referenced_keys = (
        log_refs.union(league_refs)
        .where("value IS NOT NULL")
        .groupBy("column_name", col("value").alias("code"))
        .agg(count("*").alias("n"), F.min("line_no").alias("first_line_no"))
        .withColumn(
            "parent", coalesce(recode(col("column_name"), _FOREIGN_KEYS), lit("person"))
        )
    )
    parent_keys = (
        codes.where("code_file IN ('person', 'park', 'team')")
        .selectExpr("code_file AS parent", "code")
        .union(code_table(codes, "league").selectExpr("'league'", "league_id"))
        .distinct()
    )
    orphaned_keys = referenced_keys.join(parent_keys, ["parent", "code"], "left_anti")
    return orphaned_keys.select("column_name", "code", "parent", "n", "first_line_no")


def game_coverage(reports: DataFrame) -> DataFrame:
    """Count each season's games with and without person data in any of their reports."""
    return (
        reports.groupBy("game_id")
        .agg(
            expr("min_by(game_date, line_no) AS game_date"),
            expr(f"any({HAS_PEOPLE}) AS people"),
        )
        .groupBy(expr(SEASON))
        .agg(
            expr("count(*) AS games"),
            expr("count_if(people) AS covered"),
            expr("count_if(NOT people) AS uncovered"),
            expr("min(game_id) FILTER (WHERE NOT people) AS first_uncovered"),
        )
    )


def first_and_last_game(reports: DataFrame) -> DataFrame:
    """Return the team appearances for the minimum and maximum ``game_id``, as a spot check."""
    return appearances.team_appearances(filter_min_max_rows(reports, "game_id"))


def last_game_people(reports: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the people and role descriptions of the last game with person data, as a spot check."""
    last_game = materialize_if_large(
        filter_max_rows(reports.where(HAS_PEOPLE), "game_id")
    )
    person_appearances = appearances.person_appearances(last_game)
    appearance_types = code_table(codes, "appearance_type")
    return lookup_join(
        person_appearances, appearance_types, ["appearance_type_id"], "inner"
    ).select(
        "game_id", "team_id", "person_id", "appearance_type_id", "name", "category"
    )
