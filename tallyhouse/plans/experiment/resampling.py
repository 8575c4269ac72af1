"""Simulation-based inference for the A/B test: a null distribution and a bootstrap.

Each user falls in one cell of a 2x2 contingency table (arm by outcome), and the rate difference
depends only on the cell counts. A resample of any size is therefore a single random draw of four
counts, and the visits are scanned once regardless of the number of resamples. Draws are generated
in separately seeded blocks, so a given seed reproduces the same draws on any cluster.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from tallyhouse.operators.frequency import histograms
from tallyhouse.plans.experiment.significance import ARM_COUNTS, arm_count_aggregates

DEFAULT_SEED = 20240501

_DRAWS_PER_BLOCK = 100_000
_OBSERVED_DIFF = "converted_treatment / n_treatment - converted_control / n_control"

# Takes an RNG, the number of draws and the observed counts; returns the counts for each draw.
_Sampler = Callable[[np.random.Generator, int, int, int, int, int], tuple]


def sample_null_distribution(
    clean_df: DataFrame, num_draws: int = 10_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Simulate rate differences using the observed arm sizes and the pooled rate for both arms."""

    def sample(
        rng, size, n_control, n_treatment, converted_control, converted_treatment
    ):
        pooled_rate = (converted_control + converted_treatment) / (
            n_control + n_treatment
        )
        conversions = (
            rng.binomial(n, pooled_rate, size) for n in (n_control, n_treatment)
        )
        return n_control, n_treatment, *conversions

    return _sample_rate_differences(clean_df, sample, num_draws, seed)


def null_summary(draws: DataFrame) -> DataFrame:
    """Summarize the null draws in one row; the p-value is the share above the observed diff."""
    summary = draws.groupBy(*ARM_COUNTS).agg(
        expr("int(count(*)) AS draws"),
        expr("avg(diff) AS null_mean"),
        expr("stddev_samp(diff) AS null_sd"),
        expr("avg(int(above_observed)) AS p_value"),
    )
    return summary.selectExpr(
        "n_control",
        "n_treatment",
        f"{_OBSERVED_DIFF} AS observed_diff",
        "(converted_control + converted_treatment) / (n_control + n_treatment) AS pooled_rate",
        "draws",
        "null_mean",
        "null_sd",
        "p_value",
    )


def null_histogram(draws: DataFrame, bins: int = 10) -> DataFrame:
    """Return a histogram of the null distribution."""
    return histograms(draws, ["diff"], bins).drop("column_name")


def bootstrap_interval(
    clean_df: DataFrame, num_resamples: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bootstrap users to estimate the standard error and 95% CI of the rate difference."""

    def sample(
        rng, size, n_control, n_treatment, converted_control, converted_treatment
    ):
        num_users = n_control + n_treatment
        converted = np.array([converted_control, converted_treatment])
        cell_counts = np.concatenate([converted, [n_control, n_treatment] - converted])
        successes, failures = rng.multinomial(
            num_users, cell_counts / num_users, size
        ).T.reshape(2, 2, size)
        return *(successes + failures), *successes

    return (
        _sample_rate_differences(clean_df, sample, num_resamples, seed)
        .groupBy(expr(f"{_OBSERVED_DIFF} AS observed_diff"))
        .agg(
            expr("int(count(*)) AS resamples"),
            expr("stddev_samp(diff) AS std_error"),
            expr("percentile(diff, 0.025) AS ci_low"),
            expr("percentile(diff, 0.975) AS ci_high"),
        )
    )


def _sample_rate_differences(
    clean_df: DataFrame, sampler: _Sampler, num_draws: int, seed: int
) -> DataFrame:
    """Return each draw's ``diff`` with the observed counts, or no rows if either arm is empty."""
    column_names = [*ARM_COUNTS, *(f"drawn_{name}" for name in ARM_COUNTS)]

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *observed, start in map(dict.values, batch.to_pylist()):
                size = min(_DRAWS_PER_BLOCK, num_draws - start)
                sampled = sampler(np.random.default_rng([seed, start]), size, *observed)
                columns = [
                    np.full(size, counts, np.int64) for counts in (*observed, *sampled)
                ]
                yield pa.record_batch(columns, names=column_names)

    block_starts = range(0, num_draws, _DRAWS_PER_BLOCK)
    blocks = (
        clean_df.agg(*arm_count_aggregates())
        .where("n_control > 0 AND n_treatment > 0")
        .withColumn("start", explode(lit(list(block_starts))))
        .repartition(len(block_starts), "start")
    )
    return blocks.mapInArrow(
        sample_blocks, ", ".join(f"{name} bigint" for name in column_names)
    ).selectExpr(
        *ARM_COUNTS,
        f"{_rate_difference_sql('drawn_')} AS diff",
        f"diff > {_rate_difference_sql('')} AS above_observed",
    )


def _rate_difference_sql(prefix: str) -> str:
    """Express the rate difference as one fraction so equal differences compare equal as floats."""
    n_control, n_treatment, control, treatment = (
        f"double({prefix}{name})" for name in ARM_COUNTS
    )
    numerator = f"{treatment} * {n_control} - {control} * {n_treatment}"
    return f"try_divide({numerator}, {n_control} * {n_treatment})"
