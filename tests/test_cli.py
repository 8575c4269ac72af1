"""Tests for running jobs from the command line. All files the tests write contain synthetic data."""

import logging
import re
from functools import partial
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.named import named_queries
from tallyhouse.plans.warehouse.duckdb_sql import LANDED_EXTRACTS
from tallyhouse.sources import schemas
from tests.helpers import assert_rows, make_df, collect_sorted_rows, run_sql

SOCCER_TABLES = ["soccer_matches", "soccer_names"]


@pytest.fixture
def table(spark, tables_root):
    return lambda name: tables_root / "sf0.001" / f"{name}.parquet"


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_and_read_output(*args):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        run(*args, "--output", output_path)
        return spark.read.parquet(str(output_path))

    return run_and_read_output


@pytest.fixture
def csv(tmp_path):
    def write_csv(*lines):
        path = tmp_path / "input.csv"
        path.write_text("\n".join(lines))
        return path, "--format", "csv"

    return write_csv


def run(*args):
    main([str(arg) for arg in args])


def test_prints_named_query_result(table, capsys):
    run("query", "baseball_league_spans", table("game_log").parent)
    assert "first_date" in capsys.readouterr().out


def test_documented_queries_match_named_queries():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert (
        set(re.findall(r"^\| `(\w+)` ", docs_text, re.MULTILINE))
        == named_queries().keys()
    )


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "no_such_query", "anywhere")
    assert "soccer_league_tables" in capsys.readouterr().err


def test_ab_test_reads_csv_log_in_file_order(result_of, csv):
    input_args = csv(
        "user_id,visited_at,test_group,landing_page,converted",
        "1,2024-05-02 10:00:00.123456,treatment,new_page,1",
        "2,2024-05-01 10:00:00,control,old_page,0",
        "1,2024-05-01 09:00:00,control,old_page,0",
    )
    options = ["--number-lines", "--level", 0.2, "--alternative", "two-sided"]
    report = result_of("ab-test", *input_args, *options).first()
    assert (report.rows_read, report.converted_treatment, report.adopt_new_page) == (
        3,
        1,
        True,
    )
    assert report.critical_z == pytest.approx(1.281552)


def test_best_markets_applies_markets_and_price_options(result_of, csv, caplog):
    input_args = csv(
        "id,age,country_live,job_role_interest,money_for_learning,months_programming,hours,income",
        '1,30,Peru,"Web Developer, Other",40,0,5,',
        "2,30,Chad,Other,40,4,5,",
        "3,30,Chad,,40,4,5,",
    )
    with caplog.at_level(logging.INFO):
        ranking_df = result_of(
            "best-markets", *input_args, "--markets", "Chad", "Peru", "--price", 20
        )
    actual_df = ranking_df.select("market_rank", "country", "covers_price")
    assert_rows(actual_df, [(1, "Peru", True), (2, "Chad", False)])
    assert "'has_interest': 1" in caplog.text


def test_appointment_columns_are_mapped_by_position(result_of, csv, caplog):
    row_template = (
        "1,{},F,2023-04-24T11:14:54Z,2023-04-29T00:00:00Z,34,Centre,0,0,0,0,0,1,{}"
    )
    rows = [
        row_template.format(*fields)
        for fields in [(1, "Yes"), (1, "Yes"), (2, "No"), (3, "maybe")]
    ]
    with caplog.at_level(logging.INFO):
        rates_df = result_of("no-shows", *csv(",".join("abcdefghijklmn"), *rows))
    assert_rows(
        rates_df.where("factor = 'generation'"), [("generation", "3", 3, 2, 1, 0.5)]
    )
    assert "'repeated_ids': 1, 'unmapped_no_show': 1" in caplog.text


def test_extract_to_star_schema_end_to_end(result_of, table, tmp_path, capsys):
    source = table("service_requests")
    landing = tmp_path / "landing"
    store = tmp_path / "store"
    run("extract", source, landing, "2024-02-01", "2024-02-05")
    run("full-load", landing, store)
    run("extract", source, landing, "2024-02-06")
    run("daily-load", landing, store, "2024-02-06")

    _, expected_ids = run_sql(
        source.parent,
        f"SELECT DISTINCT unique_id FROM ({LANDED_EXTRACTS})"
        " WHERE run_date BETWEEN '2024-02-01' AND '2024-02-06'",
    )
    fact_query = "SELECT service_request_id FROM prod_fact_service_request"
    assert expected_ids
    assert_rows(result_of("sql", store, fact_query), expected_ids)
    run("compact", store)
    assert_rows(result_of("sql", store, fact_query), expected_ids)
    assert "Join" not in result_of("sql", store, f"EXPLAIN {fact_query}").first().plan
    run("list-tables", store)
    assert "prod.dim_agency" in capsys.readouterr().out.split()
    run("list-obsolete", store)
    assert "_manifests/0000000001.json" in capsys.readouterr().out
    for folder_in_use in (landing, tmp_path):
        run("list-obsolete", folder_in_use)
        assert capsys.readouterr().out == ""


def test_loads_json_arrays_into_raw_table(result_of, tmp_path):
    extract = tmp_path / "extract.json"
    store = tmp_path / "store"
    extract.write_text('[{"record_no": 1, "unique_id": "a", "incident_zip": "00501"}]')
    run("raw-load", extract, store, "--newest-only")
    raw_df = result_of(
        "sql", store, "SELECT unique_id, incident_zip FROM raw_service_request"
    )
    assert_rows(raw_df, [("a", "00501")])


def test_builds_star_schema_report_from_json_arrays(result_of, tmp_path):
    extract = tmp_path / "20240305T020000.json"
    store = tmp_path / "store"
    extract.write_text(
        '[{"unique_id": "a", "bbl": "1000010001", "incident_address": "1 Main"}]'
    )
    run("load-extracts", extract, tmp_path / "landing", store)
    top_locations_df = result_of("star-report", "top-locations", store)
    assert_rows(top_locations_df, [("Unknown", 1000010001, "1 Main", 1, 1.0, 1)])


def test_import_answers_loads_valid_rows_and_quarantines_malformed_rows(
    result_of, csv, tmp_path
):
    path, *_ = csv("age,respondent_id", "30,1", "old,2")
    for _ in range(2):
        run("import-answers", path, tmp_path / "store")
    query_store = partial(result_of, "sql", tmp_path / "store")
    assert_rows(
        query_store("SELECT respondent_id, age, income FROM answers"), [(1, 30, None)]
    )
    assert_rows(query_store("SELECT unreadable FROM answers_unreadable"), [("old,2",)])


def test_accepts_soccer_names_as_three_lookup_tables(spark, result_of, table, tmp_path):
    names_df = spark.read.parquet(str(table("soccer_names")))
    paths = [tmp_path / kind for kind in ("country", "league", "team")]
    for path in paths:
        lookup_df = names_df.where(names_df.kind == path.name).withColumn(
            f"{path.name}_id", names_df.entity_id
        )
        lookup_df.write.parquet(str(path))
    actual_df = result_of("points-regression", table("soccer_matches"), *paths)
    expected_df = named_queries()["soccer_regression_summary"](
        spark, str(table("any").parent)
    )
    assert_rows(
        actual_df.select(*expected_df.columns), collect_sorted_rows(expected_df)
    )


def test_builds_game_sheets_from_separate_lookup_files(spark, result_of, tmp_path):
    game = {"game_date": 20010405, "number_of_game": 0, "h_name": "AAA", "park_id": "P"}
    person_ids = {
        "h_manager_id": "m",
        "h_player_1_id": "z",
        "h_player_2_id": "a",
        "h_player_3_id": "?",
    }
    game_log_df = make_df(spark, schemas.GAME_LOG, [game | person_ids]).drop("line_no")
    game_log_df.write.csv(str(tmp_path / "log"), header=True)
    lookup_files = {
        "persons": "last_name,first_name,code\nMoss,,m\nZane,Zoe,z\n,,a",
        "parks": "code,name,aka,city,state,notes\nP,Green Field,,,,",
        "teams": "code,league,city,nickname,franch_id\nAAA,NL,,Ants,",
        "types": "code,name,category\nMM,,\nO1,,\nO2,,\nO3,,",
    }
    for name, content in lookup_files.items():
        (tmp_path / name).write_text(content)
    paths = (tmp_path / name for name in ("log", *lookup_files, "store"))
    run("build-baseball", *paths, "--format", "csv", "--number-lines")
    sheets_df = result_of("game-sheets", tmp_path / "store")
    actual_df = sheets_df.select("park", "nickname", "managers", "lineup")
    assert_rows(actual_df, [("Green Field", "Ants", ["Moss"], ["Zoe Zane", "a"])])


def test_streaming_job_stops_after_processing_available_files(
    result_of, csv, tmp_path_factory
):
    path, *format_args = csv(
        "body,message_id,handle_id,is_from_me,date_ns", "tea or Tea,1,1,1,0"
    )
    store = tmp_path_factory.mktemp("store")
    run("stream-word-counts", path.parent, store, *format_args)
    assert_rows(
        result_of("sql", store, "SELECT word, n FROM monthly_word_counts"), [("tea", 2)]
    )


@pytest.mark.parametrize(
    ("job", "inputs", "options", "holds_for_all_rows"),
    [
        ("profile", ["ab_countries"], ["--approximate"], "distinct_estimate > 0"),
        ("ab-null-draws", ["ab_visits"], ["--draws", 50, "--seed", 1], "draws = 50"),
        ("ab-bootstrap", ["ab_visits"], ["--resamples", 40], "resamples = 40"),
        ("league-tables", SOCCER_TABLES, ["--include-away-only"], "played > 0"),
        ("team-trends", SOCCER_TABLES, [], "team_rank <= 6"),
        ("top-words", ["text_messages"], ["--top", 2], "word_rank <= 2"),
    ],
)
def test_options_are_passed_to_job(
    result_of, table, job, inputs, options, holds_for_all_rows
):
    result_df = result_of(job, *map(table, inputs), *options)
    assert_rows(result_df.selectExpr(f"every({holds_for_all_rows})"), [(True,)])


@pytest.mark.parametrize(
    ("job", "inputs", "written"),
    [
        ("export-messages", ["text_messages"], "*.txt"),
        ("build-playlists", ["liked_video_pages", "track_catalog"], "bodies/*.json"),
    ],
)
def test_jobs_write_output_files(table, tmp_path, job, inputs, written):
    run(job, *map(table, inputs), tmp_path / "out")
    assert list((tmp_path / "out").glob(written))
