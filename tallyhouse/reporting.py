"""Log job metrics, such as rejected row counts, at INFO level."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger(__name__)


def report(title: str, summary_df: DataFrame) -> None:
    """Collect and log a small, bounded summary. No Spark job runs if INFO logging is disabled."""
    if log.isEnabledFor(logging.INFO):
        for row in summary_df.collect():
            log.info("%s: %s", title, row.asDict())


@contextmanager
def reported(title: str, df: DataFrame, *metrics: Column) -> Iterator[DataFrame]:
    """Log named aggregate metrics observed during the first action, without an extra pass.

    The ``with`` block must run an action on the yielded DataFrame.
    """
    if not log.isEnabledFor(logging.INFO):
        yield df
        return
    observation = Observation()
    yield df.observe(observation, *metrics)
    # Spark drops the observed metrics when it prunes an empty branch of the query plan.
    metrics_dropped = observation._jo.getRow().size() == 0
    log.info("%s: %s", title, "no rows left" if metrics_dropped else observation.get)
