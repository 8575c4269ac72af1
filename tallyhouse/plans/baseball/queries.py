"""Baseball jobs that run on the ``game_log`` and ``baseball_codes`` tables in a data directory.

Jobs that write tables use a new scratch path in the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import profile
from tallyhouse.plans.baseball import (
    appearances,
    codes,
    database,
    games,
    history,
    integrity,
)
from tallyhouse.scratch import scratch_path
from tallyhouse.sizing import repartition_for_parallelism
from tallyhouse.sources.files import read_table
from tallyhouse.sources.store import TableStore


def baseball_database_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalized database, and count each table's loaded and quarantined rows."""
    return database.row_counts(_build_scratch_database(spark, data_dir))


def baseball_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalized database, and count the quarantined rows by reason."""
    return database.quarantine_reasons(_build_scratch_database(spark, data_dir))


def game_log_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every game log column."""
    return profile.approximate_profile(
        repartition_for_parallelism(_read_game_log(spark, data_dir))
    )


def game_log_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five rows of the game log."""
    columns = [
        "line_no",
        "game_date",
        "number_of_game",
        "v_name",
        "h_name",
        "v_score",
        "h_score",
    ]
    return profile.head_and_tail(
        _read_game_log(spark, data_dir).select(*columns), ["line_no"]
    )


def baseball_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five code tables and return their rows."""
    store = _create_scratch_store(spark)
    codes.load_code_tables(store, _read_codes(spark, data_dir))
    return codes.read_code_tables(store)


def baseball_game_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the game table, with one row per ``game_id``."""
    with games.counted_reports(_read_game_log(spark, data_dir)) as reports:
        return _write_and_read_back(
            "game", games.GAME_SCHEMA, games.game_table(reports)
        )


def baseball_team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the team appearance table, with one row per team and game."""
    df = appearances.team_appearances(_read_reports(spark, data_dir))
    return _write_and_read_back(
        "team_appearance", appearances.TEAM_APPEARANCE_SCHEMA, df
    )


def baseball_role_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot umpires, managers, starting pitchers and award winners into rows."""
    return appearances.role_appearances(_read_reports(spark, data_dir))


def baseball_player_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the lineups into batting and fielding rows."""
    return appearances.player_appearances(_read_reports(spark, data_dir))


def baseball_appearance_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the person appearance table, with consecutive IDs."""
    df = appearances.numbered_appearances(_read_reports(spark, data_dir))
    return _write_and_read_back(
        "person_appearance", appearances.PERSON_APPEARANCE_SCHEMA, df
    )


def baseball_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inning table, with runs by game, team and inning."""
    with games.innings(_read_games(spark, data_dir)) as innings:
        return _write_and_read_back("inning", games.INNING_SCHEMA, innings)


def baseball_invalid_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line scores that cannot be parsed into innings."""
    return games.invalid_line_scores(_read_games(spark, data_dir))


def baseball_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and missing primary keys in the raw inputs."""
    return integrity.find_primary_key_violations(
        _read_game_log(spark, data_dir), _read_codes(spark, data_dir)
    )


def baseball_reference_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the raw inputs that are missing from their parent table."""
    return integrity.find_foreign_key_violations(
        _read_game_log(spark, data_dir), _read_codes(spark, data_dir)
    )


def baseball_game_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each season's games with and without person data."""
    return integrity.game_coverage(_read_reports(spark, data_dir))


def baseball_first_last_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team appearances for the minimum and maximum ``game_id``."""
    return integrity.first_and_last_game(_read_reports(spark, data_dir)).select(
        "game_id",
        "home",
        "team_id",
        "league_id",
        "score",
        "line_score",
        "hits",
        "errors",
    )


def baseball_last_game_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people and their roles in the last game with person data."""
    return integrity.last_game_people(
        _read_reports(spark, data_dir), _read_codes(spark, data_dir)
    )


def baseball_league_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's game count and date range."""
    return history.league_spans(_read_game_log(spark, data_dir))


def baseball_franchise_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's active date range and chronological rank within its franchise."""
    teams = codes.code_table(_read_codes(spark, data_dir), "team")
    return history.franchise_history(_read_games(spark, data_dir), teams)


def baseball_person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's debut date, last date and game count by role."""
    persons = codes.code_table(_read_codes(spark, data_dir), "person")
    return history.person_careers(
        repartition_for_parallelism(_read_reports(spark, data_dir)), persons
    )


def baseball_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season totals and rates, and register the ``season_stats`` temp view."""
    return _register_view(
        "season_stats", history.season_stats(_read_games(spark, data_dir))
    )


def baseball_all_time_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten totals per statistic, and register the ``all_time_records`` temp view."""
    return _register_view(
        "all_time_records",
        history.all_time_records(
            repartition_for_parallelism(_read_games(spark, data_dir))
        ),
    )


def _read_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_log")


def _read_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "baseball_codes")


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.keyed_reports(_read_game_log(spark, data_dir))


def _read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.deduplicate_reports(_read_reports(spark, data_dir))


def _create_scratch_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch_path(spark, "baseball"))


def _build_scratch_database(spark: SparkSession, data_dir: str) -> TableStore:
    store = _create_scratch_store(spark)
    database.build_database(
        store, _read_game_log(spark, data_dir), _read_codes(spark, data_dir)
    )
    return store


def _write_and_read_back(name: str, schema: str, rows: DataFrame) -> DataFrame:
    store = _create_scratch_store(rows.sparkSession)
    with store.transaction():
        store.save(name, schema, rows)
    return store.read(name)


def _register_view(name: str, rows: DataFrame) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows
