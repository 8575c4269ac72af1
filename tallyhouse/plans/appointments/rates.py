"""No-show rates grouped by individual factors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.frequency import rates_by_factor
from tallyhouse.plans.appointments.cleaning import (
    audit_appointments,
    quality_aggregates,
)
from tallyhouse.reporting import reported
from tallyhouse.scratch import materialize

FACTORS = (
    "gender",
    "generation",
    "sms_received",
    "scholarship",
    "hypertension",
    "diabetes",
    "alcoholism",
    "is_handicapped",
)


def no_show_report(raw_df: DataFrame) -> DataFrame:
    """Clean the raw export, compute no-show rates for all factors and log data quality metrics."""
    with reported(
        "export", audit_appointments(raw_df), *quality_aggregates()
    ) as clean_df:
        return materialize(no_show_rates_by_factor(clean_df))


def no_show_rates_by_factor(
    clean_df: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Return the no-show rate for each factor level, among appointments with a known outcome."""
    renames = {"n": "appointments", "hits": "no_shows", "rate": "no_show_rate"}
    return rates_by_factor(clean_df, "no_show", factors).withColumnsRenamed(renames)


def no_show_rates_by_waiting_time(clean_df: DataFrame) -> DataFrame:
    """Return no-show counts and rates by waiting time from booking to appointment."""
    return (
        no_show_rates_by_factor(clean_df, ["days_between_group"])
        .where("known > 0")
        .selectExpr(
            "level AS days_between_group",
            "known AS appointments",
            "no_shows",
            "no_show_rate",
        )
    )
