"""Simple linear regression (OLS) for any number of groups in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    try_divide,
    var_pop,
    when,
)

from tallyhouse.functions.statistics import (
    zero_small_p_value,
    student_t_critical,
    student_t_p_value,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize_if_large

# An unexplained variance fraction below this is rounding error, so the fit is treated as exact.
_EXACT_FIT_TOLERANCE = 1e-13
# Summary statistics with an absolute value below this are reported as 0.
_ZERO_TOLERANCE = 1e-9

_SUMMARY_COLUMNS = {
    "intercept_std_error": "intercept_std_error",
    "intercept_p_value": "intercept_p_value",
    "intercept_low": "intercept - critical_t * intercept_std_error",
    "intercept_high": "intercept + critical_t * intercept_std_error",
    "slope_low": "slope - critical_t * slope_std_error",
    "slope_high": "slope + critical_t * slope_std_error",
    "adj_r_squared": "if(slope_std_error = 0, 1, 1 - try_divide((1 - r_squared) * (n - 1), n - 2))",
    "f_statistic": "t * t",
    "log_likelihood": "log_likelihood",
    "aic": "4 - 2 * log_likelihood",
    "bic": "2 * ln(n) - 2 * log_likelihood",
    "skew": "skew",
    "kurtosis": "kurtosis",
    "jarque_bera": "n / 6 * (skew * skew + pow(kurtosis - 3, 2) / 4)",
    "durbin_watson": "squared_steps / (n * m2)",
}


def fit_linear_regressions(
    df: DataFrame, by: Sequence[str], y: str, x: str
) -> DataFrame:
    """Fit ``y = intercept + slope * x`` per group and t-test the slope against 0.

    For groups with fewer than three points or a constant x or y, all statistics but ``n`` are null.
    An exact fit has a standard error of 0 and a null t-statistic and p-value.
    """
    is_fittable = (count("*") >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    moments = (
        df.dropna(subset=[x, y])
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
            when(is_fittable, var_pop(x)).alias("var_x"),
            when(is_fittable, var_pop(y)).alias("var_y"),
            covar_pop(x, y).alias("covariance"),
        )
    )
    unexplained_fraction = (
        f"if(1 - r_squared < {_EXACT_FIT_TOLERANCE}, 0, 1 - r_squared)"
    )
    fits = moments.selectExpr(
        "*",
        "covariance / var_x AS slope",
        "mean_y - slope * mean_x AS intercept",
        "covariance / sqrt(var_x * var_y) AS correlation",
        "correlation * correlation AS r_squared",
        f"sqrt(try_divide({unexplained_fraction} * var_y / var_x, n - 2)) AS slope_std_error",
        "try_divide(slope, slope_std_error) AS t",
    )
    p_value = zero_small_p_value(student_t_p_value(col("t"), col("n") - 2)).alias(
        "p_value"
    )
    return fits.select(
        *by,
        "n",
        "slope",
        "intercept",
        "slope_std_error",
        "t",
        p_value,
        "correlation",
        "r_squared",
    )


def summarize_linear_regressions(
    df: DataFrame,
    by: Sequence[str],
    y: str,
    x: str,
    index_col: str,
    alpha: float = 0.05,
) -> DataFrame:
    """Compute diagnostics for each ``fit_linear_regressions`` fit with non-null group keys.

    Includes the intercept's t-test, both confidence intervals, adjusted R squared, the F-statistic,
    information criteria, and residual distribution statistics. ``index_col`` must number each
    group's rows consecutively, and sets the order for the Durbin-Watson statistic. An exact fit has
    zero-width intervals and null residual-based statistics.
    """
    points = materialize_if_large(df.dropna(subset=[x, y]).select(*by, x, y, index_col))
    fits = fit_linear_regressions(points, by, y, x).drop("p_value", "correlation")
    residual = expr(f"if(slope_std_error > 0, {y} - intercept - slope * {x}, NULL)")
    # Emit each residual at its own index and negated at the next, so sums give first differences.
    stack_sql = f"stack(2, {index_col}, {x}, e, e, {index_col} + 1, NULL, NULL, -e) AS (at, x, e, d)"
    stacked = (
        lookup_join(points, fits, by)
        .withColumn("e", residual)
        .selectExpr(*fits.columns, stack_sql)
    )
    residual_diffs = stacked.groupBy(*fits.columns, "at").agg(
        *map(
            expr, ("max(x) AS x", "max(e) AS e", "if(count(d) = 2, sum(d), 0) AS step")
        )
    )
    moments = residual_diffs.groupBy(*fits.columns).agg(
        expr("slope_std_error * sqrt(avg(pow(x, 2))) AS intercept_std_error"),
        expr("avg(e * e) AS m2"),
        expr("avg(pow(e, 3)) / pow(avg(e * e), 1.5) AS skew"),
        expr("avg(pow(e, 4)) / pow(avg(e * e), 2) AS kurtosis"),
        expr("-n / 2 * (ln(2 * pi() * avg(e * e)) + 1) AS log_likelihood"),
        expr("sum(step * step) AS squared_steps"),
    )
    dof = col("n") - 2
    intercept_t = try_divide("intercept", "intercept_std_error")
    t_test_cols = {
        "critical_t": student_t_critical(dof, alpha),
        "intercept_p_value": student_t_p_value(intercept_t, dof),
    }
    summary_exprs = (
        f"if(abs({sql}) < {_ZERO_TOLERANCE}, 0, {sql}) AS {name}"
        for name, sql in _SUMMARY_COLUMNS.items()
    )
    return moments.withColumns(t_test_cols).selectExpr(*by, "n", *summary_exprs)
