"""Distribution functions and the two-proportion z-test as Column expressions.

Spark SQL has no built-in error, incomplete beta or incomplete gamma function, but it ships with
Apache Commons Math, which ``reflect`` calls inside the JVM at full precision.
"""

import math
from enum import StrEnum
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    reflect,
    sequence,
    sqrt,
    try_divide,
    when,
)

MIN_REPORTED_P_VALUE = 1e-9


class AlternativeHypothesis(StrEnum):
    """Alternative hypothesis for the first rate relative to the second."""

    SMALLER = "smaller"
    LARGER = "larger"
    TWO_SIDED = "two-sided"

    @property
    def tails(self) -> int:
        """Number of tails in the rejection region."""
        return 2 if self is AlternativeHypothesis.TWO_SIDED else 1

    def evidence(self, z: Column) -> Column:
        """Adjust the sign of ``z`` so that larger values support this alternative."""
        if self is AlternativeHypothesis.TWO_SIDED:
            return F.abs(z)
        return -z if self is AlternativeHypothesis.SMALLER else z

    def p_value(self, z: Column) -> Column:
        """Return the standard normal p-value of ``z`` for this alternative."""
        return self.tails * normal_cdf(-self.evidence(z))

    def critical_z(self, alpha: float) -> float:
        """Return the critical z value at significance level ``alpha``."""
        return NormalDist().inv_cdf(1 - alpha / self.tails)


def normal_cdf(z: Column) -> Column:
    """Evaluate the standard normal CDF at ``z``."""
    return _special_function("Erf", "erfc", -z / math.sqrt(2)) / 2


def student_t_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value for a Student's t statistic."""
    x = degrees_of_freedom / (degrees_of_freedom + t * t)
    return _special_function(
        "Beta", "regularizedBeta", x, degrees_of_freedom / 2, lit(0.5)
    )


def student_t_critical(degrees_of_freedom: Column, alpha: float = 0.05) -> Column:
    """Find the two-sided critical t value at significance level ``alpha`` by bisection."""
    # The tails are heaviest at one degree of freedom, which gives a closed-form upper bound.
    upper_bound = 1 / math.tan(math.pi * alpha / 2)

    def bisect_step(lower_bound: Column, iteration: Column) -> Column:
        midpoint = lower_bound + upper_bound / F.pow(lit(2.0), iteration)
        is_too_low = student_t_p_value(midpoint, degrees_of_freedom) > alpha
        return when(is_too_low, midpoint).otherwise(lower_bound)

    critical_value = aggregate(sequence(lit(1), lit(55)), lit(0.0), bisect_step)
    return when(degrees_of_freedom > 0, critical_value)


def chi_squared_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper-tail chi-squared p-value; null unless ``degrees_of_freedom`` is positive."""
    upper_tail = _special_function(
        "Gamma", "regularizedGammaQ", degrees_of_freedom / 2, statistic / 2
    )
    return when(
        degrees_of_freedom > 0,
        when(statistic > 0, upper_tail).when(statistic <= 0, 1.0),
    )


def zero_small_p_value(p_value: Column) -> Column:
    """Report p-values below ``MIN_REPORTED_P_VALUE`` as 0, as regression tables do."""
    return when(p_value < MIN_REPORTED_P_VALUE, 0.0).otherwise(p_value)


def two_proportion_z(
    successes_a: Column, n_a: Column, successes_b: Column, n_b: Column
) -> Column:
    """Return the pooled z statistic for rate A minus rate B.

    The result is null if either group is empty or the variance is zero.
    """
    pooled_rate = try_divide(successes_a + successes_b, n_a + n_b)
    variance = pooled_rate * (1 - pooled_rate)
    std_error = sqrt(try_divide(variance, n_a) + try_divide(variance, n_b))
    return try_divide(
        try_divide(successes_a, n_a) - try_divide(successes_b, n_b), std_error
    )


def _special_function(
    class_name: str, method_name: str, x: Column, *parameters: Column
) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return when(
        x.isNotNull(),
        reflect(java_class, lit(method_name), x, *parameters).cast("double"),
    )
