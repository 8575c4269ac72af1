import pytest

from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.plans.baseball import (
    appearances,
    codes,
    database,
    duckdb_sql,
    games,
    queries,
)
from tallyhouse.plans.baseball.importing import import_game_log
from tallyhouse.sources import schemas
from tallyhouse.sources.csv_files import CSV_DIALECT
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_df,
    name_of,
    collect_sorted_rows,
    run_sql,
)

EXPECTED = {
    queries.baseball_database_build: duckdb_sql.DATABASE_ROW_COUNTS,
    queries.baseball_quarantine_reasons: duckdb_sql.QUARANTINE_REASONS,
    queries.game_log_head_tail: duckdb_sql.HEAD_AND_TAIL,
    queries.baseball_code_tables: duckdb_sql.CODE_TABLES,
    queries.baseball_game_table: duckdb_sql.GAME_TABLE,
    queries.baseball_team_appearances: duckdb_sql.TEAM_APPEARANCES,
    queries.baseball_role_appearances: duckdb_sql.ROLE_APPEARANCES,
    queries.baseball_player_appearances: duckdb_sql.PLAYER_APPEARANCES,
    queries.baseball_appearance_ids: duckdb_sql.NUMBERED_APPEARANCES,
    queries.baseball_innings: duckdb_sql.INNINGS,
    queries.baseball_invalid_line_scores: duckdb_sql.INVALID_LINE_SCORES,
    queries.baseball_key_violations: duckdb_sql.KEY_VIOLATIONS,
    queries.baseball_reference_violations: duckdb_sql.REFERENCE_VIOLATIONS,
    queries.baseball_game_coverage: duckdb_sql.GAME_COVERAGE,
    queries.baseball_first_last_game: duckdb_sql.FIRST_AND_LAST_GAME,
    queries.baseball_last_game_people: duckdb_sql.LAST_GAME_PEOPLE,
    queries.baseball_league_spans: duckdb_sql.LEAGUE_SPANS,
    queries.baseball_franchise_history: duckdb_sql.FRANCHISE_HISTORY,
    queries.baseball_person_careers: duckdb_sql.PERSON_CAREERS,
    queries.baseball_season_stats: duckdb_sql.SEASON_STATS,
    queries.baseball_all_time_records: duckdb_sql.ALL_TIME_RECORDS,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(spark, data_dir):
    sql = (
        "SELECT [count(COLUMNS(*)), count(*), count(DISTINCT COLUMNS(*))] FROM game_log"
    )
    names, (counts,) = run_sql(data_dir, sql)
    expected = [
        (name, non_null, total - non_null, pytest.approx(distinct, rel=0.08, abs=2))
        for name, (non_null, total, distinct) in sorted(zip(names, counts, strict=True))
    ]
    assert (
        collect_sorted_rows(queries.game_log_profile_approx(spark, data_dir))
        == expected
    )


def make_game_log(spark, *reports):
    """Build a game log with one row per report, each overriding the same default game fields."""
    defaults = {
        "game_date": 20010405,
        "number_of_game": 0,
        "h_name": "AAA",
        "v_name": "BBB",
    }
    rows = [
        {"line_no": line_no, **defaults, **report}
        for line_no, report in enumerate(reports)
    ]
    return make_df(spark, schemas.GAME_LOG, rows)


def make_codes(spark, *code_rows):
    rows = [(line_no, *row) for line_no, row in enumerate(code_rows)]
    return make_df(spark, schemas.BASEBALL_CODES, rows)


def test_player_appearances_are_deduplicated_per_lineup_slot(spark, either_size):
    two_slots = {"h_player_1_id": "p", "h_player_1_def_pos": 3, "h_player_2_id": "p"}
    log = make_game_log(
        spark, two_slots, two_slots, {**two_slots, "h_player_2_def_pos": 3}
    )
    types = appearances.player_appearances(games.keyed_reports(log)).select(
        "appearance_type_id"
    )
    assert_rows(types, zip(["O1", "D3", "O2", None, "D3"]))


def test_import_fills_only_null_game_ids(spark, tmp_path):
    log = make_game_log(spark, {}, {}).selectExpr(
        "if(line_no = 0, 'kept', NULL) AS game_id", "*"
    )
    log.write.options(**CSV_DIALECT).csv(str(tmp_path / "log"))
    table = import_game_log(
        spark, str(tmp_path / "log"), str(tmp_path / "tables"), "keyed_log"
    )
    assert_rows(table.select("game_id"), [("kept",), ("20010405AAA0",)])


def test_import_overwrites_unless_append_is_set(spark, tmp_path):
    csv_path = str(tmp_path / "log")
    root = str(tmp_path / "tables")
    make_game_log(spark, {"h_line_score": "001"}).write.options(**CSV_DIALECT).csv(
        csv_path
    )
    for append, copies in [(False, 1), (True, 2), (False, 1)]:
        table = import_game_log(spark, csv_path, root, "small_log", append)
        assert_rows(
            table.select("game_id", "h_line_score"), [("20010405AAA0", "001")] * copies
        )


def test_reloading_codes_inserts_only_new_keys(spark, store):
    codes.load_code_tables(
        store, make_codes(spark, ("person", "a", None), ("person", "a", "Al"))
    )
    codes.load_code_tables(
        store, make_codes(spark, ("person", "a", "Abe"), ("person", "b", "Bo"))
    )
    assert_rows(store.read("person").drop("last_name"), [("a", None), ("b", "Bo")])
    assert store.read("league").count() == len(codes.LEAGUES)


def test_quarantine_cascades_to_child_rows_and_strict_mode_raises(spark, store):
    umpire_fields = {"hp_umpire_id": "u"}
    log = make_game_log(
        spark,
        umpire_fields,
        {**umpire_fields, "number_of_game": 1, "park_id": "nowhere"},
    )
    teams = ("team", "AAA"), ("team", "BBB")
    codes_df = make_codes(spark, *teams, ("person", "u"), ("appearance_type", "UHP"))

    database.build_database(store, log, codes_df)
    assert not [name for name in store.names() if name.startswith("raw.")]
    assert_rows(database.count_games_with_people(store), [(1, 1)])
    assert_rows(
        database.quarantine_reasons(store),
        [
            ("game", "unknown park_id", 1),
            ("team_appearance", "unknown game_id", 2),
            ("person_appearance", "unknown game_id", 1),
        ],
    )

    counts = collect_sorted_rows(database.row_counts(store))
    with pytest.raises(ConstraintError, match="game has a row with unknown park_id"):
        database.build_database(store, log, make_codes(spark, *teams), strict=True)
    assert_rows(database.row_counts(store), counts)
    database.build_database(store, log, codes_df)
    assert_rows(database.row_counts(store), counts)
