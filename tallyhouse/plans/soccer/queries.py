"""Soccer queries over the ``soccer_matches`` and ``soccer_names`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.soccer import prediction, standings, trends
from tallyhouse.plans.soccer.names import Names, with_names
from tallyhouse.reporting import report
from tallyhouse.scratch import materialize_if_large
from tallyhouse.sources.files import read_table


def soccer_league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final standings for every league and season."""
    return standings.build_league_tables(
        _matches(spark, data_dir), _read_name_lookups(spark, data_dir)
    )


def soccer_standings_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative league standings after each stage."""
    return standings.build_tables_by_stage(
        _matches(spark, data_dir), _read_name_lookups(spark, data_dir)
    )


def soccer_match_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match with its league and country names."""
    matches = _matches(spark, data_dir).drop("odds_home", "odds_draw", "odds_away")
    return with_names(matches, _read_name_lookups(spark, data_dir))


def soccer_team_season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's average points and goals per season in each league."""
    return trends.compute_season_means(_load_standings(spark, data_dir))


def soccer_big_six_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points and goals by season for each league's top six teams."""
    return trends.compute_leader_trends(_load_standings(spark, data_dir))


def soccer_points_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress season points separately on goals for and goals against, per league."""
    return trends.fit_points_regression(_load_standings(spark, data_dir))


def soccer_regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regression intervals, F-statistics, information criteria and residual diagnostics."""
    return trends.summarize_regression(_load_standings(spark, data_dir))


def soccer_points_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's residuals: actual points minus the points predicted from its goals."""
    return trends.compute_points_residuals(_load_standings(spark, data_dir))


def soccer_match_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for each match of the last season."""
    predictions = materialize_if_large(
        prediction.predict_last_season(_matches(spark, data_dir))
    )
    report("log loss", prediction.log_loss(predictions))
    return predictions.select("match_id", "outcome", "p_home", "p_draw", "p_away")


def soccer_prediction_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log loss of the match predictions and of the betting odds baseline."""
    return prediction.log_loss(
        prediction.predict_last_season(_matches(spark, data_dir))
    )


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "soccer_matches")


def _read_name_lookups(spark: SparkSession, data_dir: str) -> Names:
    return Names.from_stacked(read_table(spark, data_dir, "soccer_names"))


def _load_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = standings.aggregate_team_totals(_matches(spark, data_dir))
    return standings.build_standings(totals, _read_name_lookups(spark, data_dir))
