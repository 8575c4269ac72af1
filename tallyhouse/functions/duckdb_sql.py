"""Distribution functions in DuckDB SQL, used to compute expected query results.

DuckDB has no built-in equivalents. Both functions integrate the density numerically, which keeps
them independent of the Spark implementations.
"""


def _simpson_integral_sql(integrand: str, steps: int = 2000) -> str:
    """Build SQL that integrates an expression in ``u`` from 0 to 1 using Simpson's rule."""
    weight = f"CASE WHEN place IN (1, {steps + 1}) THEN 1 WHEN place % 2 = 0 THEN 4 ELSE 2 END"
    points = f"list_transform(range({steps + 1}), lambda i: i / {steps})"
    terms = f"list_transform({points}, lambda u, place: {weight} * ({integrand}))"
    return f"(list_sum({terms}) / {3 * steps})"


def normal_cdf_sql(z: str) -> str:
    """Build SQL for the standard normal CDF at ``z``."""
    density = f"exp(-(({z}) * u) * (({z}) * u) / 2) / sqrt(2 * pi())"
    return f"(0.5 + ({z}) * {_simpson_integral_sql(density)})"


def student_t_p_value_sql(t: str, dof: str) -> str:
    """Build SQL for the two-sided Student's t p-value, substituting ``atan(t / sqrt(dof))``."""

    def integrate(angle: str) -> str:
        integrand = f"pow(abs(cos({angle} * u)), ({dof}) - 1)"
        return f"({angle} * {_simpson_integral_sql(integrand)})"

    return (
        f"(1 - {integrate(f'atan(abs({t}) / sqrt({dof}))')} / {integrate('pi() / 2')})"
    )
