import logging

import pytest
from pyspark.sql.functions import col, count, raise_error

from tallyhouse.reporting import report, reported
from tallyhouse.scratch import materialize


def test_report_is_not_computed_when_info_logging_is_disabled(spark, caplog):
    with caplog.at_level(logging.WARNING, "tallyhouse"):
        report("unread", spark.range(1).select(raise_error("computed")))


@pytest.mark.parametrize("kept", ["id < 3", "id < 0", "false"])
def test_reports_observed_metrics_and_handles_empty_results(spark, caplog, kept):
    with caplog.at_level(logging.INFO, "tallyhouse"):
        with reported("input", spark.range(10), count("*").alias("n")) as observed_df:
            materialize(
                observed_df.where(kept).groupBy(col("id") % 2).count().select("count")
            )
    assert (
        "input: {'n': 10}" in caplog.text
        or kept != "id < 3"
        and "no rows left" in caplog.text
    )
