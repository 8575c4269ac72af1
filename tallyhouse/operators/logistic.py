"""Logistic regression with standard errors, by Newton's method over Spark aggregates.

Rows are pre-aggregated by feature values, so the input is read once and a model with a few
indicators reduces to a few rows. Each Newton step is then one aggregation over the grouped rows,
and only its sums are collected to the driver. Unlike Spark ML's estimators, the fit reports when
the likelihood has no unique finite maximum instead of returning the last iterate. It does so only
when it detects collinear terms or a direction that separates the classes.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, exp, expr, lit

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.functions.statistics import (
    AlternativeHypothesis,
    chi_squared_p_value,
    zero_small_p_value,
)
from tallyhouse.scratch import materialize

# Ten iterations are usually enough; a row with an extreme value needs about thirty more.
_MAX_STEPS = 1000
# Newton's method converges quadratically, so a change this small in the log odds means convergence.
_STEP_TOLERANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-9
_WELL_CONDITIONED_THRESHOLD = 1e-8
_SINGULARITY_THRESHOLD = 1e-13


class ConvergenceError(RuntimeError):
    """The solver hit its iteration limit without finding a maximum or proving that none exists."""


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model fitted to ``n`` rows, of which ``hits`` have a positive label.

    The estimates are None if the likelihood has no unique finite maximum.
    """

    terms: Mapping[str, Column]
    n: int
    hits: int
    has_intercept: bool
    coefficients: tuple[float, ...] | None = None
    std_errors: tuple[float, ...] | None = None
    log_likelihood: float | None = None

    def log_odds(self) -> Column:
        """Return the fitted log odds of each row. The caller must add any offset."""
        coef_term_pairs = zip(self.coefficients, self.terms.values(), strict=True)
        return sum(coefficient * term for coefficient, term in coef_term_pairs)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the regression table: one row per term, with its Wald test and odds ratio."""
        nulls = [None] * len(self.terms)
        estimates = zip(
            self.terms, self.coefficients or nulls, self.std_errors or nulls
        )
        rows = [
            {"term": term, "coef": coef, "std_error": error}
            for term, coef, error in estimates
        ]
        z = col("coef") / col("std_error")
        return create_literal_df(
            spark, rows, "term string, coef double, std_error double"
        ).withColumns(
            {
                "z": z,
                "p_value": zero_small_p_value(
                    AlternativeHypothesis.TWO_SIDED.p_value(z)
                ),
                "odds_ratio": exp("coef"),
                "n": lit(self.n).cast("bigint"),
                "log_likelihood": lit(self.log_likelihood).cast("double"),
            }
        )

    def intervals(self, spark: SparkSession, level: float = 0.05) -> DataFrame:
        """Return two-sided Wald confidence intervals for each coefficient and its odds ratio."""
        margin = AlternativeHypothesis.TWO_SIDED.critical_z(level) * col("std_error")
        low = col("coef") - margin
        high = col("coef") + margin
        return self.summary(spark).select(
            "term",
            "coef",
            low.alias("coef_low"),
            high.alias("coef_high"),
            "odds_ratio",
            exp(low).alias("odds_ratio_low"),
            exp(high).alias("odds_ratio_high"),
        )

    def goodness_of_fit(self, spark: SparkSession) -> DataFrame:
        """Return one row comparing the fitted model with the null model.

        The null model is intercept-only or, without an intercept, has all coefficients zero. The
        row contains McFadden's pseudo R-squared, the likelihood-ratio test and the AIC.
        """
        class_counts = (self.hits, self.n - self.hits)
        intercept_only_ll = sum(k * math.log(k / self.n) for k in class_counts if k)
        row = {
            "n": self.n,
            "terms": len(self.terms),
            "log_likelihood": self.log_likelihood,
            "null_log_likelihood": (
                intercept_only_ll if self.has_intercept else -self.n * math.log(2)
            ),
        }
        schema = (
            "n bigint, terms int, log_likelihood double, null_log_likelihood double"
        )
        lr_statistic = expr("2 * (log_likelihood - null_log_likelihood)")
        dof = col("terms") - int(self.has_intercept)
        return create_literal_df(spark, [row], schema).withColumns(
            {
                "pseudo_r_squared": expr(
                    "1 - try_divide(log_likelihood, null_log_likelihood)"
                ),
                "p_value": zero_small_p_value(chi_squared_p_value(lr_statistic, dof)),
                "aic": expr("2 * (terms - log_likelihood)"),
            }
        )


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def fit_logistic(
    df: DataFrame,
    label: str,
    terms: Mapping[str, Column],
    offset: Column | None = None,
    ridge: float = 0.0,
) -> LogisticModel:
    """Fit a logistic regression of a 0/1 label on ``terms``, dropping rows with nulls.

    Pass a constant term to include an intercept. ``offset`` is added to the log odds with a fixed
    coefficient of 1. A positive ``ridge`` (L2 penalty) shrinks all coefficients toward 0, which
    also guarantees that a solution exists. Raises ``ConvergenceError`` if the solver reaches its
    iteration limit.
    """
    features = [
        term.cast("double").alias(f"x{i}") for i, term in enumerate(terms.values())
    ]
    grouped = materialize(
        df.groupBy(*features, (lit(0.0) if offset is None else offset).alias("start"))
        .agg(
            count_if(col(label) == 1).alias("hits"),
            count_if(col(label) == 0).alias("misses"),
        )
        .dropna()
    )
    size = len(terms)
    n, positives, has_intercept, *scales = grouped.selectExpr(
        "sum(hits + misses)",
        "sum(hits)",
        " OR ".join(f"min(x{i}) = max(x{i}) AND min(x{i}) != 0" for i in range(size)),
        *(f"exp(avg(ln(abs(x{i}))))" for i in range(size)),
    ).first()
    model = LogisticModel(terms, n or 0, positives or 0, bool(has_intercept))

    # L1 norm of the features, each scaled by its geometric mean, which is robust to outliers.
    l1_norm = " + ".join(
        f"abs(x{i}) / double('{scale or 1}')" for i, scale in enumerate(scales)
    )
    grouped = grouped.where("hits + misses > 0").withColumn(
        "length", expr(f"nullif({l1_norm}, 0)")
    )
    if (optimum := _maximize_likelihood(grouped, size, ridge)) is None:
        return model
    return replace(
        model,
        coefficients=tuple(optimum.beta.tolist()),
        std_errors=tuple(
            np.sqrt(np.diag(_damped_inverse(optimum.information))).tolist()
        ),
        log_likelihood=optimum.objective,
    )


class _SolverState(NamedTuple):
    """The penalized log likelihood and its first two derivatives at the coefficients ``beta``.

    The flags describe the step that produced this state. ``step_was_last`` means every change in
    log odds was within the convergence tolerance. ``step_separates`` means the step moved no
    prediction away from its label, so it could be repeated indefinitely.
    """

    beta: np.ndarray
    objective: float
    gradient: np.ndarray
    information: np.ndarray
    step_was_last: bool
    step_separates: bool


def _maximize_likelihood(
    grouped: DataFrame, size: int, ridge: float
) -> _SolverState | None:
    """Return the solver state at the maximum, or None if there is no unique finite maximum."""
    state = _evaluate_likelihood(grouped, np.zeros(size), np.zeros(size), ridge)
    if (
        _min_scaled_eigenvalue(state.information) < _WELL_CONDITIONED_THRESHOLD
        and not ridge
    ):
        # One extreme row can cause ill-conditioning. With normalized rows, only collinearity can.
        products = grouped.selectExpr(
            *_weighted_product_exprs("1 / length / length", size)
        ).first()
        if (
            _min_scaled_eigenvalue(_to_symmetric_matrix(products, size))
            < _SINGULARITY_THRESHOLD
        ):
            return None

    damping = 1.0
    for _ in range(_MAX_STEPS):
        step = damping * _damped_inverse(state.information) @ state.gradient
        candidate = _evaluate_likelihood(grouped, state.beta + step, step, ridge)
        if candidate.step_separates and not ridge:
            return None
        if candidate.step_was_last and damping == 1:
            return candidate
        if candidate.objective >= state.objective - _ROUNDING_TOLERANCE * abs(
            state.objective
        ):
            state, damping = candidate, 1.0
        else:
            damping /= 4
    raise ConvergenceError(f"the fit has not settled after {_MAX_STEPS} steps")


def _evaluate_likelihood(
    grouped: DataFrame, beta: np.ndarray, step: np.ndarray, ridge: float
) -> _SolverState:
    def dot_product_sql(weights: np.ndarray) -> str:
        return " + ".join(
            f"{weight!r}D * x{i}" for i, weight in enumerate(weights.tolist())
        )

    size = len(beta)
    scored = grouped.selectExpr(
        "*",
        f"start + {dot_product_sql(beta)} AS eta",
        f"{dot_product_sql(step)} AS moved",
    )
    # Compute both probabilities directly, because 1 - p loses precision when p is close to 1.
    scored = scored.selectExpr(
        "*",
        "1 / (1 + exp(-eta)) AS p",
        "1 / (1 + exp(eta)) AS q",
        "hits + misses AS trials",
    )
    margin_decrease = "greatest(if(hits > 0, -moved, 0), if(misses > 0, moved, 0))"
    converged, separates, log_likelihood, *sums = scored.selectExpr(
        f"every(abs(moved) <= {_STEP_TOLERANCE} * (1 + abs(eta))) IS NOT FALSE",
        f"max({margin_decrease} / length) < {_ROUNDING_TOLERANCE} * max(abs(moved) / length)",
        "sum(hits * least(eta, 0) - misses * greatest(eta, 0) - trials * log1p(exp(-abs(eta))))",
        *(f"coalesce(sum((hits * q - misses * p) * x{i}), 0)" for i in range(size)),
        *_weighted_product_exprs("trials * p * q", size),
    ).first()
    return _SolverState(
        beta,
        float((log_likelihood or 0) - ridge * beta @ beta / 2),
        np.array(sums[:size]) - ridge * beta,
        _to_symmetric_matrix(sums[size:], size) + ridge * np.eye(size),
        converged,
        bool(separates),
    )


def _weighted_product_exprs(weight: str, size: int) -> list[str]:
    """Build SQL aggregates for the upper triangle of the terms' weighted Gram matrix."""
    pairs = zip(*np.triu_indices(size), strict=True)
    return [f"coalesce(sum({weight} * x{i} * x{j}), 0)" for i, j in pairs]


def _to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    upper_indices = np.triu_indices(size)
    matrix[upper_indices] = matrix.T[upper_indices] = upper_triangle
    return matrix


def _min_scaled_eigenvalue(matrix: np.ndarray) -> float:
    """Return the smallest eigenvalue after scaling, a unit-independent distance from singularity."""
    scale = np.sqrt(np.diag(matrix))
    if not (np.isfinite(matrix).all() and scale.all()):
        return 0.0
    return np.linalg.eigvalsh(matrix / np.outer(scale, scale))[0]


def _damped_inverse(information: np.ndarray) -> np.ndarray:
    """Invert the information matrix, damping directions whose curvature is below rounding error."""
    scale = np.sqrt(np.maximum(np.diag(information), np.finfo(float).tiny))
    eigenvalues, eigenvectors = np.linalg.eigh(information / np.outer(scale, scale))
    eigenvectors /= scale[:, None]
    return (
        eigenvectors
        / np.maximum(eigenvalues, 10 * np.finfo(float).eps)
        @ eigenvectors.T
    )
