import math
from statistics import fmean

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.plans.soccer import duckdb_sql, prediction, queries, standings, trends
from tallyhouse.plans.soccer.names import Names
from tallyhouse.sources import schemas
from tallyhouse.sources.files import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_df,
    name_of,
    collect_sorted_rows,
)

EXPECTED = {
    queries.soccer_league_tables: duckdb_sql.LEAGUE_TABLES,
    queries.soccer_standings_by_stage: duckdb_sql.TABLES_BY_STAGE,
    queries.soccer_match_master: duckdb_sql.MATCH_MASTER,
    queries.soccer_team_season_means: duckdb_sql.SEASON_MEANS,
    queries.soccer_big_six_trends: duckdb_sql.LEADER_TRENDS,
    queries.soccer_points_regression: duckdb_sql.POINTS_REGRESSION,
    queries.soccer_points_residuals: duckdb_sql.POINTS_RESIDUALS,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


@pytest.fixture
def small_league(spark):
    """A league with two teams that play each other home and away, plus one away-only team."""
    teams = [(10, "team", "Reds"), (20, "team", "Blues"), (30, "team", "Guests")]
    names_df = make_df(spark, schemas.SOCCER_NAMES, [(1, "league", "First", 9), *teams])
    results = [(10, 20, 2, 0), (20, 10, 1, 1), (20, 30, 0, 5)]
    matches = [
        (n, 9, 1, "2020/2021", n, None, *result) for n, result in enumerate(results)
    ]
    return make_df(spark, schemas.SOCCER_MATCHES, matches), Names.from_stacked(names_df)


def test_league_tables_optionally_include_away_only_teams(small_league):
    columns = ("position", "team", "played", "points")
    default_df = standings.build_league_tables(*small_league).select(*columns)
    assert_rows(default_df, [(1, "Reds", 2, 4), (2, "Blues", 3, 1)])
    all_teams_df = standings.build_league_tables(
        *small_league, include_away_only=True
    ).select(*columns)
    assert_rows(
        all_teams_df, [(1, "Reds", 2, 4), (2, "Guests", 1, 3), (3, "Blues", 3, 1)]
    )


def test_explicit_teams_override_default_leaders(small_league):
    trends_df = trends.compute_leader_trends(
        standings.build_league_tables(*small_league), teams=["Blues"]
    )
    assert_rows(trends_df.select("team", "team_rank", "points"), [("Blues", 1, 1)])


def test_holdout_log_loss_is_comparable_to_odds_baseline(spark, sample_dir):
    predictions = collect_sorted_rows(
        queries.soccer_match_prediction(spark, sample_dir)
    )
    outcome_probs = [probs["HDA".index(outcome)] for _, outcome, *probs in predictions]
    metrics = queries.soccer_prediction_log_loss(spark, sample_dir).first()
    assert metrics.matches == len(predictions) >= 200
    assert metrics.model_log_loss == pytest.approx(-fmean(map(math.log, outcome_probs)))
    assert metrics.model_log_loss <= metrics.odds_log_loss + 0.02


def test_probabilities_sum_to_one_without_target_leakage(spark, rough_dir):
    columns = ("match_id", "p_home", "p_draw", "p_away")
    predictions = collect_sorted_rows(
        queries.soccer_match_prediction(spark, rough_dir), *columns
    )
    assert predictions
    for _, *probs in predictions:
        assert min(probs) > 0 and sum(probs) == pytest.approx(1)

    home_goals = col("home_team_goal")
    is_holdout = col("match_id").isin([row[0] for row in predictions])
    matches_df = read_table(spark, rough_dir, "soccer_matches")
    perturbed_df = matches_df.withColumn(
        "home_team_goal", when(is_holdout, 99).otherwise(home_goals)
    )
    assert_rows(
        prediction.predict_last_season(perturbed_df).select(*columns), predictions
    )
