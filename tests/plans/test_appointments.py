import numpy as np
import pytest
from pyspark.sql.functions import col, to_date, when

from tallyhouse.plans.appointments import duckdb_sql, models, queries
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    name_of,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
)

EXPECTED = {
    queries.appointments_clean: duckdb_sql.CLEAN_APPOINTMENTS,
    queries.appointments_export_quality: duckdb_sql.EXPORT_QUALITY,
    queries.appointments_column_profile: duckdb_sql.COLUMN_PROFILE,
    queries.appointments_describe: duckdb_sql.NUMERIC_SUMMARIES,
    queries.appointments_value_counts: duckdb_sql.VALUE_COUNTS,
    queries.appointments_histograms: duckdb_sql.HISTOGRAMS,
    queries.noshow_report: duckdb_sql.RATES_BY_FACTOR,
    queries.noshow_by_waiting_time: duckdb_sql.RATES_BY_WAITING_TIME,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


def test_logit_coefficients_solve_likelihood_equations(spark, sample_dir):
    fit = {row.term: row for row in queries.noshow_logit(spark, sample_dir).collect()}
    _, rows = run_sql(
        sample_dir,
        f"""SELECT no_show, {", ".join(fit)} FROM (
            SELECT *, 1 AS intercept, CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS male
            FROM ({duckdb_sql.CLEAN_APPOINTMENTS}))""",
    )
    complete_cases = np.array([row for row in rows if None not in row], float)
    y, x = complete_cases[:, 0], complete_cases[:, 1:]
    probabilities = 1 / (1 + np.exp(-x @ [row.coef for row in fit.values()]))
    covariance = np.linalg.inv(x.T * probabilities * (1 - probabilities) @ x)

    assert len(fit) == 10 and {row.n for row in fit.values()} == {len(y)}
    assert covariance @ x.T @ (y - probabilities) == pytest.approx(0, abs=1e-9)
    assert [row.std_error for row in fit.values()] == pytest.approx(
        np.sqrt(np.diag(covariance))
    )


def test_holdout_auc_is_comparable_to_waiting_time_baseline(spark, sample_dir):
    scored = models.predict_no_shows(queries.appointments_clean(spark, sample_dir))
    complete_cases = collect_sorted_rows(
        scored.dropna(), "no_show", "probability", "days_between"
    )
    labels, probabilities, wait_days = zip(*complete_cases)
    model_auc = pairwise_auc(labels, probabilities)
    baseline_auc = pairwise_auc(labels, wait_days)
    assert model_auc >= baseline_auc - 0.02 > 0.5
    assert_rows(
        queries.noshow_prediction_quality(spark, sample_dir),
        [
            ("probability", len(labels), model_auc),
            ("days_between", len(labels), baseline_auc),
        ],
    )


def test_all_holdout_appointments_are_scored_without_label_leakage(spark, rough_dir):
    predictions = collect_sorted_rows(
        queries.noshow_prediction(spark, rough_dir), "appointment_id", "probability"
    )
    clean_df = queries.appointments_clean(spark, rough_dir)
    is_holdout = to_date("appointment_day") >= models.SCORING_START_DATE
    assert len(predictions) == clean_df.where(is_holdout).count() > 0
    assert all(0 < probability < 1 for _, probability in predictions)

    relabeled = clean_df.withColumn(
        "no_show", when(is_holdout, 1).otherwise(col("no_show"))
    )
    rescored = models.predict_no_shows(relabeled)
    assert_rows(rescored.select("appointment_id", "probability"), predictions)
