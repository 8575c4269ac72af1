"""Independent DuckDB SQL reference implementations of the market queries, used in tests."""

_MARKETS = "('United States of America', 'India', 'United Kingdom', 'Canada')"
_HAS_SPEND = "isfinite(money_for_learning) AND isfinite(months_programming)"
_PCT = "100 * count(*) / sum(count(*)) OVER ()"
_IS_OUTLIER = "(spend < low_fence - 1e-9 OR spend > high_fence + 1e-9)"


def _with_iqr_fences(relation: str) -> str:
    return f"""
        SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM (
            SELECT *, quantile_cont(spend, 0.25) OVER (PARTITION BY country) AS q1,
                quantile_cont(spend, 0.75) OVER (PARTITION BY country) AS q3
            FROM {relation})
    """


_BASE_CTES = f"""
    WITH RECURSIVE interested AS (SELECT * FROM coder_survey WHERE job_role_interest IS NOT NULL),
    spenders AS (
        SELECT *, country_live AS country,
            CASE WHEN months_programming = 0 THEN 1 ELSE months_programming END AS months,
            money_for_learning / months AS spend
        FROM interested WHERE country_live IS NOT NULL AND {_HAS_SPEND}),
    fenced AS ({_with_iqr_fences("spenders")})
"""

BEST_MARKETS = f"""{_BASE_CTES}
    SELECT *, market_rank <= 2 AS chosen FROM (
        SELECT country, count(*) AS respondents, {_PCT} AS pct, avg(spend) AS mean_spend,
            median(spend) AS median_spend, avg(spend) >= 59 AS covers_price,
            (row_number() OVER (ORDER BY avg(spend) DESC, country))::INT AS market_rank
        FROM spenders WHERE country IN {_MARKETS} GROUP BY country)
"""

FILTER_FUNNEL = f"""{_BASE_CTES},
    steps(step, kept_if, kept) AS (
        SELECT 0, NULL, count(*) FROM coder_survey
        UNION ALL SELECT 1, 'has_interest', count(*) FROM interested
        UNION ALL SELECT 2, 'has_spend', count(*) FROM interested WHERE {_HAS_SPEND}
        UNION ALL SELECT 3, 'has_country', count(*) FROM spenders
        UNION ALL SELECT 4, 'in_market', count(*) FROM spenders WHERE country IN {_MARKETS})
    SELECT step, kept_if, lag(kept) OVER (ORDER BY step) - kept AS removed, kept
    FROM steps QUALIFY step > 0
"""

ROLE_FREQUENCIES = f"""{_BASE_CTES}
    SELECT job_role_interest, count(*) AS n, {_PCT} AS pct,
        row_number() OVER (ORDER BY count(*) DESC, job_role_interest) AS frequency_rank
    FROM interested GROUP BY job_role_interest
"""

INTEREST_COUNTS = f"""{_BASE_CTES}
    SELECT len(string_split(job_role_interest, ','))::INT AS interests, count(*) AS n, {_PCT} AS pct
    FROM interested GROUP BY 1
"""

WEB_OR_MOBILE_SHARE = f"""{_BASE_CTES},
    verdicts AS (
        SELECT unnest(['as_written', 'intended']) AS rule,
            unnest([
                regexp_matches(job_role_interest, 'Web Developer | Mobile Developer'),
                regexp_matches(job_role_interest, 'Web Developer|Mobile Developer')]) AS verdict
        FROM interested)
    SELECT rule, verdict AS interested, count(*) AS n,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY rule) AS pct
    FROM verdicts GROUP BY rule, verdict
"""

COUNTRY_FREQUENCIES = f"""{_BASE_CTES}
    SELECT country_live AS country, count(*) AS n, {_PCT} AS pct,
        count(*) FILTER ({_HAS_SPEND}) AS with_spend,
        (row_number() OVER (ORDER BY count(*) DESC, country_live))::INT AS country_rank
    FROM interested WHERE country_live IS NOT NULL GROUP BY country_live
"""

COUNTRY_MEANS = f"""{_BASE_CTES}
    SELECT country, count(*) AS n, avg(age) AS age, avg(money_for_learning) AS money_for_learning,
        avg(months) AS months_programming, avg(hours_learning) AS hours_learning,
        avg(income) AS income, avg(spend) AS spend
    FROM spenders GROUP BY country
"""

SPEND_BOX_PLOT = f"""{_BASE_CTES}
    SELECT country, count(*) AS n, q1, median(spend) AS median, q3,
        min(spend) FILTER (NOT {_IS_OUTLIER}) AS whisker_low,
        max(spend) FILTER (NOT {_IS_OUTLIER}) AS whisker_high,
        count(*) FILTER ({_IS_OUTLIER}) AS outliers
    FROM fenced
    WHERE regexp_matches(country, 'United States of America|India|United Kingdom|Canada')
    GROUP BY country, q1, q3
"""

SPEND_OUTLIERS = f"""{_BASE_CTES}
    SELECT respondent_id, country, spend,
        CASE WHEN spend < low_fence THEN 'low' ELSE 'high' END AS side,
        CASE WHEN spend < low_fence THEN low_fence ELSE high_fence END AS fence
    FROM fenced WHERE {_IS_OUTLIER}
"""

TRIMMED_SPEND = f"""{_BASE_CTES},
    remaining(country, spend, pass) AS (
        SELECT country, spend, 0 FROM spenders WHERE country IN {_MARKETS}
        UNION ALL
        SELECT country, spend, pass + 1 FROM ({_with_iqr_fences("remaining")})
        QUALIFY NOT {_IS_OUTLIER} AND bool_or({_IS_OUTLIER}) OVER (PARTITION BY country)),
    passes AS (
        SELECT country, pass, count(*) AS n, avg(spend) AS mean, max(spend) AS top
        FROM remaining GROUP BY country, pass)
    SELECT country, max(pass) AS rounds, max(n) AS n_before, min(n) AS n_after,
        arg_min(mean, pass) AS mean_before, arg_max(mean, pass) AS mean_after, min(top) AS max_after
    FROM passes GROUP BY country
"""
