"""Test each job with two input batches, a restart between them, and a replay of the last batch.

All test data is synthetic.
"""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.soccer.names import Names
from tallyhouse.plans.warehouse.extract import get_request_landing_zone
from tallyhouse.plans.warehouse.load import read_requests
from tallyhouse.sources import schemas
from tallyhouse.sources.csv_files import CSV_DIALECT
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import experiment, games, requests, standings, word_counts
from tallyhouse.streaming.feed import FileFeed
from tests.helpers import (
    assert_rows,
    fail,
    make_df,
    collect_sorted_rows,
    shuffled_scans,
    written_plans,
)


class FailBeforeCommitFeed(FileFeed):
    """Feed that fails after a batch is merged but before Spark commits it to the checkpoint."""

    def publish(self, *args):
        fail(super().publish(*args))


@pytest.fixture
def deliver(spark, store, tmp_path, as_if_large):
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()

    def run_with_replay(job, schema, first_batch, second_batch, file_format="parquet"):
        def run_job(feed_cls):
            job(
                TableStore(spark, store.folder.path()),
                feed_cls(str(input_dir), file_format),
            )

        def write_batch(rows):
            writer = make_df(spark, schema, rows).write.options(**CSV_DIALECT)
            writer.save(str(input_dir), file_format, mode="append")

        write_batch(first_batch)
        run_job(FileFeed)
        bucketed_paths = store.folder.glob("*/*-buckets-*")
        write_batch(second_batch)
        with pytest.raises(
            StreamingQueryException, match="stopped for"
        ), written_plans() as plans:
            run_job(FailBeforeCommitFeed)
        run_job(FileFeed)

        shuffle_flags = shuffled_scans(plans, bucketed_paths)
        assert shuffle_flags and not any(
            shuffle_flags
        ), "a batch leaves the stored rows in place"
        assert not store.folder.glob("_streams/*/state"), "Spark keeps no state"

        manifests = store.folder.glob("_manifests/*.json")
        run_job(FileFeed)
        assert store.folder.glob("_manifests/*.json") == manifests, "no file was new"
        store.refresh()

    return run_with_replay


def make_request(record_no, unique_id, status):
    return {
        "record_no": record_no,
        "landed_at": datetime(2024, 3, record_no),
        "unique_id": unique_id,
        "created_date": "2024-02-29T10:00:00.000",
        "status": status,
    }


REQUEST_BATCHES = (
    [make_request(5, "late news", "Closed"), make_request(2, "moves", "Pending")],
    [
        make_request(1, "late news", "Open"),
        make_request(6, "moves", "Closed"),
        make_request(7, "new", None),
    ],
)


def test_warehouse_ignores_late_arriving_older_versions(deliver, store):
    job = requests.keep_warehouse_current
    deliver(job, schemas.SERVICE_REQUESTS, *REQUEST_BATCHES, "json")
    assert_rows(
        read_requests(store).select("service_request_id", "status", "status_id"),
        [("late news", "Closed", 2), ("moves", "Closed", 2), ("new", "Unknown", -1)],
    )


def test_ignores_incomplete_landing_zone_writes(spark, store, tmp_path, monkeypatch):
    feed = FileFeed(str(tmp_path / "landing"), "json")

    def write_to_landing_zone(record):
        rows = [{"run_date": date(2024, 3, 1), **record}]
        extract_df = make_df(spark, f"run_date date, {schemas.SERVICE_REQUESTS}", rows)
        get_request_landing_zone(spark, feed.folder).write(extract_df)

    write_to_landing_zone(make_request(1, "complete", "Open"))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Folder, "create_text", fail)
        write_to_landing_zone(make_request(2, "cut off", "Open"))
    requests.keep_warehouse_current(store, feed)
    assert_rows(read_requests(store).select("service_request_id"), [("complete",)])


def test_malformed_record_fails_stream_instead_of_producing_nulls(store, tmp_path):
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "a.json").write_text('{"date_ns": 0, "body": "cut')
    with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE|MALFORMED"):
        word_counts.keep_word_counts_current(
            store, FileFeed(str(tmp_path / "incoming"), "json")
        )


def test_updated_request_is_removed_from_previous_status_count(deliver, store):
    deliver(
        requests.keep_status_counts_current, schemas.SERVICE_REQUESTS, *REQUEST_BATCHES
    )
    created_date = date(2024, 2, 29)
    assert_rows(
        store.read(requests.STATUS_COUNTS.name),
        [
            (created_date, "Unknown", "Closed", 2),
            (created_date, "Unknown", "Unknown", 1),
        ],
    )


def test_keeps_first_visit_per_user_when_it_arrives_late(deliver, store):
    control = (None, "control", "old_page")
    treatment = (None, "treatment", "new_page")
    first_batch = [(8, 1, *control, 1), (2, 2, *control, 0)]
    second_batch = [
        (3, 1, *treatment, 1),
        (9, 2, *treatment, 1),
        (1, 2, None, "control", "new_page", 1),
    ]
    deliver(experiment.keep_test_current, schemas.AB_VISITS, first_batch, second_batch)
    assert_rows(
        store.read(experiment.CURRENT_TEST_TABLE).drop("p_value"),
        [(1, 1, 0, 1, -(2**0.5))],
    )


def test_existing_games_are_not_updated(deliver, store):
    def make_game(line_no, home_team):
        return {
            "line_no": line_no,
            "game_date": 20010405,
            "h_name": home_team,
            "number_of_game": 0,
        }

    first = [make_game(2, "AAA"), make_game(1, "AAA")]
    second = [make_game(3, "AAA"), make_game(4, "BBB")]
    deliver(
        games.append_new_games,
        schemas.GAME_LOG,
        first,
        [*second, make_game(5, None)],
        "csv",
    )
    games_df = store.read(games.GAME_TABLE).select("game_id", "line_no")
    assert_rows(games_df, [("20010405AAA0", 1), ("20010405BBB0", 4)])


def test_away_matches_count_once_team_has_home_match(spark, deliver, store):
    name_rows = [
        (1, "league", "First", 9),
        *((team_id, "team") for team_id in (10, 20, 30)),
    ]
    names = Names.from_stacked(make_df(spark, schemas.SOCCER_NAMES, name_rows))
    common_fields = (9, 1, "2020/2021", 1, None)
    first_batch = [(1, *common_fields, 10, 20, 0, 2)]
    second_batch = [
        (2, *common_fields, 20, 30, 1, 1),
        (3, *common_fields, 10, 30, None, None),
    ]
    job = partial(standings.keep_standings_current, names=names)
    deliver(job, schemas.SOCCER_MATCHES, first_batch, second_batch)
    standings_df = store.read(standings.STANDINGS_TABLE).select(
        "position", "team_id", "played", "points"
    )
    assert_rows(standings_df, [(1, 20, 2, 4), (2, 10, 1, 0)])


def test_late_messages_are_counted_in_event_time_month(deliver, store):
    february_start_ns = 31 * 86_400 * 10**9
    first_batch = [
        (1, 1, 1, february_start_ns, "Pizza, pizza"),
        (2, 1, 1, 0, "the pizza"),
    ]
    second_batch = [
        (3, 1, 0, february_start_ns - 1, "PIZZA"),
        (4, 1, 0, None, "undated"),
    ]
    deliver(
        word_counts.keep_word_counts_current,
        schemas.TEXT_MESSAGES,
        first_batch,
        second_batch,
    )
    assert_rows(
        store.read(word_counts.WORD_COUNTS_TABLE),
        [(date(2001, 1, 1), "pizza", 2), (date(2001, 2, 1), "pizza", 2)],
    )


def test_tables_are_readable_before_first_file_arrives(store, tmp_path):
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    experiment.keep_test_current(store, FileFeed(str(input_dir)))
    requests.keep_warehouse_current(store, FileFeed(str(input_dir)))
    assert_rows(store.read(experiment.CURRENT_TEST_TABLE), [(0, 0, 0, 0, None, None)])
    assert_rows(read_requests(store), [])


def test_stream_processes_one_file_per_batch_until_stopped(spark, store, tmp_path):
    feed = FileFeed(
        str(tmp_path / "incoming"), files_per_batch=1, interval="100 milliseconds"
    )
    message_df = make_df(spark, schemas.TEXT_MESSAGES, [(1, 1, 1, 0, "pizza")])

    def await_count(expected):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            reader = TableStore(spark, store.folder.path())
            if (
                reader.names()
                and collect_sorted_rows(reader.read(word_counts.WORD_COUNTS_TABLE), "n")
                == expected
            ):
                return
            time.sleep(0.2)
        pytest.fail(f"the stored counts never became {expected}")

    for _ in range(2):
        message_df.write.parquet(feed.folder, mode="append")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(word_counts.keep_word_counts_current, store, feed)
        try:
            await_count([(2,)])
            message_df.write.parquet(feed.folder, mode="append")
            await_count([(3,)])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()
    assert len(store.folder.glob("_streams/*/commits/[0-9]")) == 3
