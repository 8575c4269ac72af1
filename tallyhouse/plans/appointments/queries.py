"""Queries that run the appointment analyses on the ``appointments`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import frequency, profile
from tallyhouse.operators.constraints import require_unique
from tallyhouse.plans.appointments import cleaning, models, rates
from tallyhouse.reporting import report
from tallyhouse.scratch import materialize
from tallyhouse.sources.files import read_table


def appointments_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed export with derived columns, one row per appointment."""
    return require_unique(_read_clean_appointments(spark, data_dir), ["appointment_id"])


def appointments_export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids and unmapped or missing outcomes in the raw export."""
    return cleaning.summarize_export_quality(_read_appointments(spark, data_dir))


def appointments_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and distinct count of each raw column."""
    return profile.column_profile(_read_appointments(spark, data_dir))


def appointments_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and quartiles of each numeric column."""
    return profile.describe(_read_appointments(spark, data_dir))


def appointments_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency tables for three raw and two derived columns."""
    df = cleaning.with_derived_columns(_read_appointments(spark, data_dir))
    columns = ["gender", "neighborhood", "no_show", "generation", "scheduled_hour"]
    return frequency.value_counts(df, columns)


def appointments_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-bin histograms of age and waiting time."""
    df = cleaning.with_derived_columns(_read_appointments(spark, data_dir))
    bins_df = frequency.histograms(df, ["age", "days_between"])
    return bins_df.withColumnRenamed("column_name", "measure")


def noshow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return no-show rates by gender, age group, SMS reminder, and health and welfare flags."""
    return rates.no_show_report(_read_appointments(spark, data_dir))


def noshow_by_waiting_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return no-show counts and rates by waiting time from booking to appointment."""
    return rates.no_show_rates_by_waiting_time(
        _read_clean_appointments(spark, data_dir)
    )


def noshow_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's effect on no-shows, controlling for the other factors."""
    return models.fit_factor_effects(_read_clean_appointments(spark, data_dir)).drop(
        "log_likelihood"
    )


def noshow_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the no-show probability of each holdout appointment."""
    predictions_df = materialize(
        models.predict_no_shows(_read_clean_appointments(spark, data_dir))
    )
    report("area under the ROC curve", models.evaluate_predictions(predictions_df))
    return predictions_df.selectExpr(
        "appointment_id", "no_show AS label", "probability"
    )


def noshow_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC AUC of the holdout predictions and of the waiting time baseline."""
    return models.evaluate_predictions(
        models.predict_no_shows(_read_clean_appointments(spark, data_dir))
    )


def _read_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "appointments")


def _read_clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_appointments(_read_appointments(spark, data_dir))
