"""Independent DuckDB SQL implementations of the appointment queries, used as test references."""


def _parse_timestamp(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return (
        f"CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} >= '0001'"
        f" THEN try_cast({column}[:19] AS TIMESTAMP) END"
    )


def _unpivot(table: str, columns: str, value_type: str, keep: str = "1 AS one") -> str:
    names = columns.split()
    return f"""(
        SELECT {keep}, unnest({names}) AS column_name,
            unnest([{", ".join(f"{name}::{value_type}" for name in names)}]) AS value
        FROM {table})"""


_BASE_CTES = f"""
    WITH typed AS (
        SELECT * REPLACE (
            {_parse_timestamp("scheduled_day")} AS scheduled_day,
            {_parse_timestamp("appointment_day")} AS appointment_day)
        FROM appointments),
    derived AS (
        SELECT *, hour(scheduled_day)::INT AS scheduled_hour,
            (appointment_day::DATE - scheduled_day::DATE)::INT AS days_between,
            CASE WHEN days_between = 0 THEN 'A: Same Day'
                WHEN days_between BETWEEN 1 AND 3 THEN 'B: 1-3 Days'
                WHEN days_between BETWEEN 4 AND 7 THEN 'C: 4-7 Days'
                WHEN days_between BETWEEN 8 AND 14 THEN 'D: 8-14 Days'
                WHEN days_between BETWEEN 15 AND 30 THEN 'E: 14-30 Days'
                WHEN days_between BETWEEN 31 AND 200 THEN 'F: 31+ Days' END AS days_between_group,
            CASE WHEN age >= 90 THEN 9 ELSE trunc(age / 10)::INT END AS generation,
            handicap > 0 AS is_handicapped
        FROM typed),
    clean AS (
        SELECT DISTINCT appointment_id, * EXCLUDE (appointment_id) REPLACE (
            CASE no_show WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS no_show)
        FROM derived)
"""

_FACTORS = """
    gender generation sms_received scholarship hypertension diabetes alcoholism is_handicapped
"""
_NUMERIC_COLUMNS = """
    patient_id appointment_id age scholarship hypertension diabetes alcoholism handicap sms_received
"""
_COLUMNS = """
    patient_id appointment_id gender scheduled_day appointment_day age neighborhood scholarship
    hypertension diabetes alcoholism handicap sms_received no_show
"""

CLEAN_APPOINTMENTS = f"{_BASE_CTES} SELECT * FROM clean"

EXPORT_QUALITY = """
    SELECT count(*) AS rows_read, count(DISTINCT appointment_id) AS appointments,
        count(DISTINCT appointment_id) FILTER (copies > 1) AS repeated_ids,
        count(DISTINCT appointment_id) FILTER (no_show NOT IN ('Yes', 'No')) AS unmapped_no_show,
        count(DISTINCT appointment_id) FILTER (no_show IS NULL) AS missing_no_show
    FROM (SELECT *, count(*) OVER (PARTITION BY appointment_id) AS copies FROM appointments)
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS position,
        CASE typeof(any_value({name})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE 'bigint' END AS data_type,
        count(*) AS n_rows, count({name}) AS non_null, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_values
    FROM appointments
    """ for position, name in enumerate(_COLUMNS.split(), start=1))

NUMERIC_SUMMARIES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM appointments)
    """ for name in _NUMERIC_COLUMNS.split())

VALUE_COUNTS = f"""{_BASE_CTES}
    SELECT column_name, value AS level, count(*) AS n,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct
    FROM {_unpivot("derived", "gender neighborhood no_show generation scheduled_hour", "VARCHAR")}
    WHERE value IS NOT NULL GROUP BY column_name, value
"""

HISTOGRAMS = f"""{_BASE_CTES},
    known AS (SELECT * FROM {_unpivot("derived", "age days_between", "BIGINT")} WHERE value NOT NULL),
    bins AS (
        SELECT column_name, min(value) AS bottom, max(value) - min(value) AS span,
            unnest(range(10))::INT AS bin
        FROM known GROUP BY column_name)
    SELECT column_name AS measure, bin,
        CASE WHEN span = 0 THEN bottom - 0.5 + bin / 10 ELSE bottom + span * bin / 10 END AS low,
        low + greatest(span, 1) / 10 AS high,
        count(*) FILTER (
            bin = CASE WHEN span = 0 THEN 5 ELSE least(9, (value - bottom) * 10 // span) END) AS n
    FROM bins JOIN known USING (column_name) GROUP BY column_name, bin, bottom, span
"""

RATES_BY_FACTOR = f"""{_BASE_CTES}
    SELECT column_name AS factor, value AS level, count(*) AS appointments, count(no_show) AS known,
        count(*) FILTER (no_show = 1) AS no_shows, avg(no_show) AS no_show_rate
    FROM {_unpivot("clean", _FACTORS, "VARCHAR", keep="no_show")}
    WHERE value IS NOT NULL GROUP BY column_name, value
"""

RATES_BY_WAITING_TIME = f"""{_BASE_CTES}
    SELECT days_between_group, count(*) AS appointments, sum(no_show)::BIGINT AS no_shows,
        avg(no_show) AS no_show_rate
    FROM clean WHERE days_between_group IS NOT NULL AND no_show IS NOT NULL GROUP BY 1
"""
