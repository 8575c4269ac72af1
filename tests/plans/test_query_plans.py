"""Test the physical plan properties that the jobs need to scale to large inputs."""

import logging
import re
from datetime import date

import pytest

from tallyhouse.plans.messages.backup import filter_by_conversation
from tallyhouse.plans.named import named_queries
from tallyhouse.plans.warehouse.extract import extract_window
from tallyhouse.sources.files import read_table
from tests.helpers import fail, plan_of, written_plans

SLICE_WINDOW_PATTERN = re.compile(r"windowspecdefinition\(_slice#\d+,")


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: plan_of(named_queries()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "appointments_clean",
        "ab_clean_visits",
        "baseball_role_appearances",
        "baseball_player_appearances",
        "baseball_league_spans",
        "message_conversation_overview",
        "survey_country_means",
    ],
)
def test_one_scan_and_one_shuffle(plan, name):
    plan_text = plan(name)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    ("name", "logged"),
    [
        ("noshow_report", "'repeated_ids'"),
        ("survey_best_markets", "'has_interest'"),
        ("baseball_game_table", "'rows_without_key'"),
        ("baseball_innings", "'invalid'"),
        ("baseball_appearance_ids", ""),
    ],
)
def test_job_and_logged_metrics_share_one_scan(
    plan, sample_dir, caplog, monkeypatch, name, logged
):
    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.collect", fail)
    with caplog.at_level(logging.INFO), written_plans() as plans:
        plans.append(plan(name))
    assert "".join(plans).count(sample_dir) == 1 and logged in caplog.text


def test_game_log_scan_prunes_unused_columns(plan):
    assert "ReadSchema: struct<game_date:int,h_league:string>" in plan(
        "baseball_league_spans"
    )


def test_head_and_tail_avoid_global_sort(plan):
    plan_text = plan("game_log_head_tail")
    assert (
        plan_text.count("TakeOrderedAndProject") == 2
        and "rangepartitioning" not in plan_text
    )


def test_small_lookup_joins_avoid_shuffle(plan):
    assert "hashpartitioning" not in plan("soccer_match_master")


@pytest.mark.parametrize(
    "name", ["ab_continuous_test", "ab_repeat_visits", "playlist_track_matches"]
)
def test_windows_partition_by_slice_or_read_slice_aggregates(plan, as_if_large, name):
    nodes = [line.lstrip(" +-:") for line in plan(name).splitlines()]
    window_indices = [i for i, node in enumerate(nodes) if node.startswith("Window")]
    cross_slice_indices = [
        i for i in window_indices if not SLICE_WINDOW_PATTERN.search(nodes[i])
    ]
    assert window_indices
    for i in cross_slice_indices:
        passthrough_operators = ("Window", "Project", "Sort", "Exchange")
        source = next(
            node for node in nodes[i:] if not node.startswith(passthrough_operators)
        )
        assert source.startswith("HashAggregate(keys=[_slice")


def test_extract_date_filters_are_pushed_down(spark, sample_dir):
    source = read_table(spark, sample_dir, "service_requests")
    day = date(2024, 3, 5)
    plan_text = plan_of(extract_window(source, day, day))
    assert "GreaterThanOrEqual(closed_date,2024-03-04T00:00:00.000)" in plan_text
    assert "LessThanOrEqual(closed_date,2024-03-05T00:00:00.000)" in plan_text


def test_conversation_filter_is_pushed_down(spark, sample_dir):
    messages = read_table(spark, sample_dir, "text_messages")
    assert "EqualTo(handle_id,2)" in plan_of(filter_by_conversation(messages, 2))
