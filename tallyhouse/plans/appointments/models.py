"""Explanatory and predictive logistic regression models for appointment no-shows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, to_date

from tallyhouse.functions.values import indicator, recode
from tallyhouse.operators.evaluation import area_under_roc
from tallyhouse.operators.logistic import fit_logistic, probability

FLAGS = ("scholarship", "hypertension", "diabetes", "alcoholism", "sms_received")

# Appointments on or after this date are held out from training and scored.
SCORING_START_DATE = date(2023, 6, 1)


def fit_factor_effects(clean_df: DataFrame) -> DataFrame:
    """Fit on complete cases and return the regression table of each factor's adjusted effect."""
    features_df = clean_df.select(
        "no_show",
        lit(1).alias("intercept"),
        recode(col("gender"), {"M": 1, "F": 0}).alias("male"),
        col("is_handicapped").cast("int"),
        "days_between",
        "age",
        *FLAGS,
    )
    terms = {name: col(name) for name in features_df.drop("no_show").columns}
    return fit_logistic(features_df, "no_show", terms).summary(clean_df.sparkSession)


def predict_no_shows(
    clean_df: DataFrame, cutoff_date: date = SCORING_START_DATE
) -> DataFrame:
    """Train on appointments before ``cutoff_date`` and predict a ``probability`` for the rest."""
    is_holdout = to_date("appointment_day") >= cutoff_date
    model = fit_logistic(
        clean_df.where(~is_holdout), "no_show", _predictors(), ridge=1.0
    )
    no_show_prob = probability(model.log_odds()).alias("probability")
    return clean_df.where(is_holdout).select(
        "appointment_id", "days_between", "no_show", no_show_prob
    )


def evaluate_predictions(predictions_df: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the model and of a baseline that uses only waiting time."""
    evaluation_df = predictions_df.where("days_between IS NOT NULL")
    return area_under_roc(evaluation_df, "no_show", ["probability", "days_between"])


def _predictors() -> dict[str, Column]:
    """Return non-null, bounded features so missing values and outliers cannot distort a score."""
    wait_days = col("days_between")
    return {
        "intercept": lit(1),
        "wait_unknown": indicator(wait_days.isNull()),
        "same_day": indicator(wait_days <= 0),
        "log_wait": expr("log1p(least(greatest(days_between, 0), 200))"),
        "age": expr("(least(greatest(coalesce(age, 40), 0), 100) - 40) / 40"),
        **{flag: indicator(col(flag) > 0) for flag in FLAGS},
    }
