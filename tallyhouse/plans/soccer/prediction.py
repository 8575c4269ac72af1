"""Predict match outcomes by calibrating betting odds against the results of past seasons.

Each outcome is split into two binary targets: draw, and home win given no draw. A single logistic
regression models both. It uses the bookmakers' implied log odds as an offset and fits an intercept
and a slope correction per target. The corrections are regularized toward zero, so with little
training data the predictions stay close to the implied probabilities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.values import is_finite
from tallyhouse.operators.logistic import LogisticModel, fit_logistic, probability
from tallyhouse.operators.reshape import stack

_ODDS_COLUMNS = ("odds_home", "odds_draw", "odds_away")

# Log odds of each target's positive class, as implied by the betting odds.
_IMPLIED_LOG_ODDS = {
    "draw": "-ln(odds_draw) - ln(1 / odds_home + 1 / odds_away)",
    "host": "ln(odds_away) - ln(odds_home)",
}

# L2 regularization strength: a prior standard deviation of 1 / sqrt(100) = 0.1 per correction.
_RIDGE_PENALTY = 100.0
# Clip the log odds so that extreme betting odds never give an outcome zero probability.
_MAX_LOG_ODDS = 10


def predict_last_season(matches: DataFrame) -> DataFrame:
    """Train on all earlier seasons and predict outcome probabilities for the last one's matches."""
    valid_matches = matches.dropna(
        subset=["season", "home_team_goal", "away_team_goal"]
    )
    for odds in map(col, _ODDS_COLUMNS):
        valid_matches = valid_matches.where(is_finite(odds) & (odds > 1))
    labeled = valid_matches.selectExpr(
        "match_id",
        "season",
        *_ODDS_COLUMNS,
        "CASE WHEN home_team_goal > away_team_goal THEN 'H'"
        " WHEN home_team_goal = away_team_goal THEN 'D' ELSE 'A' END AS outcome",
    )
    (last_season,) = labeled.agg(F.max("season")).first()

    model = _fit_corrections(labeled.where(col("season") != last_season))
    scored = labeled.where(col("season") == last_season)
    for target in _IMPLIED_LOG_ODDS:
        implied_log_odds = expr(_clipped_log_odds_sql(target))
        features = scored.withColumns(
            {"question": lit(target), "implied": implied_log_odds}
        )
        scored = features.withColumn(
            target, probability(col("implied") + model.log_odds())
        )
    return scored.selectExpr(
        "match_id",
        "outcome",
        "(1 - draw) * host AS p_home",
        "draw AS p_draw",
        "(1 - draw) * (1 - host) AS p_away",
        *_ODDS_COLUMNS,
    )


def log_loss(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean log loss of the model and of the betting odds."""

    def outcome_value_sql(prefix: str) -> str:
        return f"decode(outcome, 'H', {prefix}_home, 'D', {prefix}_draw, {prefix}_away)"

    implied_probability_sum = "1 / odds_home + 1 / odds_draw + 1 / odds_away"
    return predictions.selectExpr(
        "count(*) AS matches",
        f"avg(-ln({outcome_value_sql('p')})) AS model_log_loss",
        f"avg(ln({outcome_value_sql('odds')}) + ln({implied_probability_sum})) AS odds_log_loss",
    )


def _fit_corrections(training_matches: DataFrame) -> LogisticModel:
    labels = {"draw": "int(outcome = 'D')", "host": "decode(outcome, 'H', 1, 'A', 0)"}
    projections = (
        # Rounding lets the fit aggregate any number of matches into a few thousand groups.
        {
            "question": f"'{target}'",
            "implied": f"round({_clipped_log_odds_sql(target)}, 2)",
            "yes": label,
        }
        for target, label in labels.items()
    )
    features: dict[str, Column] = {}
    for target in labels:
        is_target = (col("question") == target).cast("double")
        features[f"{target}_bias"] = is_target
        features[f"{target}_confidence"] = is_target * col("implied")
    return fit_logistic(
        stack(training_matches, [], projections),
        "yes",
        features,
        col("implied"),
        _RIDGE_PENALTY,
    )


def _clipped_log_odds_sql(target: str) -> str:
    return f"least(greatest({_IMPLIED_LOG_ODDS[target]}, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})"
