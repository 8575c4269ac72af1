"""Independent DuckDB SQL reference implementations of the experiment queries, used by the tests.

The logistic models are saturated (one free parameter per cell of their indicators), so their
coefficients are signed sums of the cells' log odds and need no iterative fitting.
"""

from collections.abc import Mapping

from tallyhouse.functions.duckdb_sql import normal_cdf_sql

_PAGE_MATCHES_GROUP = """coalesce(
    test_group = 'control' AND landing_page = 'old_page'
    OR test_group = 'treatment' AND landing_page = 'new_page', false)"""

_BASE_CTES = f"""
    WITH usable AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS visit_no
        FROM ab_visits WHERE user_id IS NOT NULL AND converted IN (0, 1) AND {_PAGE_MATCHES_GROUP}),
    clean AS (SELECT * FROM usable WHERE visit_no = 1),
    pairs AS (SELECT * FROM clean JOIN ab_countries USING (user_id))
"""

_POOLED_RATE = (
    "((converted_control + converted_treatment) / nullif(n_control + n_treatment, 0))"
)
_RATE_CONTROL = "converted_control / nullif(n_control, 0)"
_RATE_TREATMENT = "converted_treatment / nullif(n_treatment, 0)"
_Z_STATISTIC = f"""({_RATE_CONTROL} - {_RATE_TREATMENT}) / nullif(sqrt(
    {_POOLED_RATE} * (1 - {_POOLED_RATE}) * (1 / nullif(n_control, 0) + 1 / nullif(n_treatment, 0))), 0)"""


def _arm_counts(window: str = "") -> str:
    # Sum 0/1 flags, because a filtered count over a large window is very slow in DuckDB.
    conditions = {
        "n_control": "test_group = 'control'",
        "n_treatment": "test_group = 'treatment'",
        "converted_control": "test_group = 'control' AND converted = 1",
        "converted_treatment": "test_group = 'treatment' AND converted = 1",
    }
    return ", ".join(
        f"coalesce(sum(({condition})::INT) {window}, 0)::BIGINT AS {name}"
        for name, condition in conditions.items()
    )


def _saturated_logit(
    table: str, cell_expr: str, contrasts: Mapping[str, Mapping[str, int]]
) -> str:
    signs = ", ".join(
        f"('{term}', '{cell}', {sign})"
        for term in contrasts
        for cell, sign in contrasts[term].items()
    )
    return f"""{_BASE_CTES},
        cells AS (
            SELECT {cell_expr} AS cell, nullif(sum(converted), 0)::DOUBLE AS hits,
                nullif(sum(1 - converted), 0)::DOUBLE AS misses
            FROM {table} GROUP BY 1),
        parts AS (
            SELECT *, bool_and(hits + misses IS NOT NULL) OVER () AS is_finite
            FROM (VALUES {signs}) signs(term, cell, sign) LEFT JOIN cells USING (cell)),
        fit AS (
            SELECT term, sum(sign * ln(hits / misses)) FILTER (is_finite) AS coef,
                sqrt(sum(1 / hits + 1 / misses) FILTER (is_finite)) AS std_error
            FROM parts GROUP BY term),
        tested AS (
            SELECT *, coef / std_error AS z, 2 * {normal_cdf_sql("-abs(coef / std_error)")} AS p
            FROM fit)
        SELECT term, coef, std_error, z, CASE WHEN p < 1e-9 THEN 0 ELSE p END AS p_value,
            exp(coef) AS odds_ratio, (SELECT count(*) FROM {table}) AS n,
            CASE WHEN coef IS NOT NULL THEN (
                SELECT sum(
                    hits * ln(hits / (hits + misses)) + misses * ln(misses / (hits + misses)))
                FROM cells) END AS log_likelihood
        FROM tested
    """


def _without_likelihood(fit_sql: str) -> str:
    return f"SELECT * EXCLUDE (log_likelihood) FROM ({fit_sql})"


CLEAN_VISITS = f"""{_BASE_CTES}
    SELECT user_id, line_no, visited_at, test_group, landing_page, converted FROM clean
"""

DECISION_REPORT = f"""{_BASE_CTES},
    tested AS (SELECT *, {_Z_STATISTIC} AS z FROM (SELECT {_arm_counts()} FROM clean))
    SELECT (SELECT count(*) FROM ab_visits) AS rows_read, * EXCLUDE (z),
        {_POOLED_RATE} AS rate_overall, {_RATE_CONTROL} AS rate_control,
        {_RATE_TREATMENT} AS rate_treatment,
        n_treatment / nullif(n_control + n_treatment, 0) AS new_page_share,
        z, {normal_cdf_sql("z")} AS p_value, 1.6448536269514722::DOUBLE AS critical_z,
        coalesce(z < -critical_z, false) AS adopt_new_page
    FROM tested
"""

ASSIGNMENT_AUDIT = f"""{_BASE_CTES}
    SELECT test_group, landing_page, count(*) AS visits, count(DISTINCT user_id) AS users,
        count(*) FILTER (converted = 1) AS conversions,
        100 * count(*) / (SELECT count(*) FROM ab_visits) AS pct, {_PAGE_MATCHES_GROUP} AS aligned,
        count(*) FILTER (line_no IN (SELECT line_no FROM clean)) AS kept
    FROM ab_visits GROUP BY test_group, landing_page
"""

REPEAT_VISITS = f"""{_BASE_CTES}
    SELECT u.line_no, user_id, u.test_group, u.converted, u.visit_no,
        c.line_no AS first_line_no, u.test_group <> c.test_group AS switched
    FROM usable u JOIN clean c USING (user_id) WHERE u.visit_no > 1
"""

COUNTRY_TESTS = f"""{_BASE_CTES},
    tested AS (
        SELECT *, {_Z_STATISTIC} AS z FROM (
            SELECT country, count(*) AS n, {_arm_counts()}
            FROM pairs WHERE country IS NOT NULL GROUP BY country))
    SELECT country, n, 100 * n / sum(n) OVER () AS pct, n_control, n_treatment,
        {_RATE_CONTROL} AS rate_control, {_RATE_TREATMENT} AS rate_treatment,
        z, 2 * {normal_cdf_sql("-abs(z)")} AS p_value
    FROM tested
"""

LOG_OVERVIEW = f"""
    SELECT count(*) AS visits, count(DISTINCT user_id) AS users,
        count(*) FILTER (converted = 1) / nullif(count(*) FILTER (converted IN (0, 1)), 0)
            AS conversion_rate,
        count(*) FILTER (NOT {_PAGE_MATCHES_GROUP}) AS misaligned,
        count(*) - count(test_group || landing_page || user_id || visited_at || converted)
            AS incomplete
    FROM ab_visits
"""

DAILY_TESTS = f"""{_BASE_CTES},
    days AS (
        SELECT DISTINCT visited_at::DATE AS visit_day, {_arm_counts("OVER (ORDER BY visited_at::DATE)")}
        FROM clean WHERE visited_at IS NOT NULL),
    tested AS (SELECT *, {normal_cdf_sql("z")} AS p_value FROM (SELECT *, {_Z_STATISTIC} AS z FROM days)),
    judged AS (SELECT *, coalesce(p_value < 0.05, false) AS significant FROM tested),
    spells AS (
        SELECT *, count(*) FILTER (NOT significant) OVER (ORDER BY visit_day) AS spell FROM judged)
    SELECT * EXCLUDE (spell),
        (count(*) FILTER (significant) OVER (PARTITION BY spell ORDER BY visit_day))::INT AS streak
    FROM spells
"""

CONTINUOUS_TEST = f"""{_BASE_CTES}
    SELECT *, {_Z_STATISTIC} AS z FROM (
        SELECT row_number() OVER so_far AS observation_no, user_id, {_arm_counts("OVER so_far")}
        FROM clean WHERE visited_at IS NOT NULL WINDOW so_far AS (ORDER BY visited_at, line_no))
"""

DESIGN_MATRIX = f"""{_BASE_CTES},
    levels AS (
        SELECT coalesce(list(DISTINCT country ORDER BY country), []) AS names
        FROM pairs WHERE country IS NOT NULL)
    SELECT user_id, converted, country, 1 AS intercept,
        (test_group = 'control')::INT AS control, (test_group = 'treatment')::INT AS treatment,
        list_transform(names, lambda name: (name IS NOT DISTINCT FROM country)::INT)
            AS country_dummies
    FROM (SELECT *, (SELECT names FROM levels) AS names FROM pairs)
"""

PAGE_EFFECT = _saturated_logit(
    "clean",
    "test_group",
    {"intercept": {"control": 1}, "treatment": {"treatment": 1, "control": -1}},
)

COUNTRY_ODDS = _without_likelihood(
    _saturated_logit("pairs", "country", {"CA": {"CA": 1}, "US": {"US": 1}})
)

PAGE_BY_COUNTRY = _without_likelihood(
    _saturated_logit(
        "pairs",
        "landing_page[:3] || CASE WHEN country IN ('CA', 'US') THEN ' ' || country ELSE '' END",
        {
            "intercept": {"old": 1},
            "treatment": {"new": 1, "old": -1},
            "CA": {"old CA": 1, "old": -1},
            "US": {"old US": 1, "old": -1},
            "treatment_CA": {"new CA": 1, "old CA": -1, "new": -1, "old": 1},
            "treatment_US": {"new US": 1, "old US": -1, "new": -1, "old": 1},
        },
    )
)
