"""Independent DuckDB SQL implementations of the warehouse queries, used as test references."""


def _parse_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"
    return (
        f"CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} >= '0001'"
        f" THEN try_cast({column} AS TIMESTAMP) END"
    )


_ORDER_BY_LATEST = "ORDER BY landed_at DESC, record_no DESC"

TYPED_RECORDS = f"""
    SELECT * REPLACE (
            {_parse_timestamp_sql("created_date")} AS created_date,
            {_parse_timestamp_sql("closed_date")} AS closed_date,
            {_parse_timestamp_sql("resolution_action_updated_date")} AS resolution_action_updated_date),
        CASE WHEN regexp_full_match(bbl, '[0-9]{{10}}') THEN try_cast(bbl AS BIGINT) END AS bbl_id,
        landed_at::DATE = (SELECT max(landed_at)::DATE FROM service_requests) AS in_batch
    FROM service_requests
"""

_COMMON_CTES = f"""
    WITH records AS ({TYPED_RECORDS}),
    requests AS (
        SELECT *, CASE WHEN closed_date >= created_date
            THEN date_diff('millisecond', created_date, closed_date) / 3600000 END AS hours
        FROM records QUALIFY row_number() OVER (PARTITION BY unique_id {_ORDER_BY_LATEST}) = 1),
    lots AS (
        SELECT * FROM records WHERE bbl_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY bbl_id {_ORDER_BY_LATEST}) = 1),
    mentions AS (
        SELECT landed_at, record_no, in_batch,
            unnest(['complaint_type', 'agency', 'status', 'submission_channel']) AS dimension,
            unnest([complaint_type, agency, status, open_data_channel_type]) AS member,
            unnest([descriptor, agency_name, NULL, NULL]) AS detail
        FROM records),
    members AS (
        SELECT dimension, member,
            row_number() OVER (
                PARTITION BY dimension ORDER BY min(row(landed_at, record_no))) AS member_id,
            first(detail {_ORDER_BY_LATEST}) AS detail,
            CASE WHEN bool_and(in_batch) THEN 'inserted'
                WHEN bool_or(in_batch) AND dimension IN ('complaint_type', 'agency') THEN 'updated'
                ELSE 'kept' END AS action
        FROM mentions WHERE member <> 'Unknown' GROUP BY dimension, member
        UNION ALL
        SELECT unnest(['complaint_type', 'agency', 'status', 'submission_channel']),
            'Unknown', -1, NULL, 'kept')
"""

_LOCATION_COLUMNS = """
    bbl_id, incident_address, city, borough, community_board, incident_zip, latitude, longitude
"""

LANDED_EXTRACTS = f"""{_COMMON_CTES}
    SELECT run_date, unique_id, record_no, closed_date, status
    FROM (SELECT *, unnest([closed_date::DATE, closed_date::DATE + 1]) AS run_date FROM records)
    WHERE closed_date BETWEEN (run_date - 1)::TIMESTAMP AND run_date::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY run_date, unique_id {_ORDER_BY_LATEST}) = 1
"""

LATEST_LANDING = f"""{_COMMON_CTES}
    SELECT unique_id, landed_at, record_no,
        count(DISTINCT record_no) OVER (PARTITION BY unique_id) AS versions,
        status, complaint_type, closed_date
    FROM records WHERE landed_at = (SELECT max(landed_at) FROM records)
    QUALIFY row_number() OVER (PARTITION BY unique_id {_ORDER_BY_LATEST}) = 1
"""

MEMBERS = f"{_COMMON_CTES} SELECT * EXCLUDE (action) FROM members"

MERGED_MEMBERS = f"{_COMMON_CTES} SELECT * FROM members"

LOCATIONS = f"""{_COMMON_CTES}
    SELECT {_LOCATION_COLUMNS} FROM lots
    UNION ALL BY NAME SELECT -1 AS bbl_id, 'Unknown' AS incident_address
"""

MERGED_LOCATIONS = f"""{_COMMON_CTES},
    stored AS (
        SELECT bbl_id, true AS was_stored, first(incident_address {_ORDER_BY_LATEST}) AS stored_address
        FROM records WHERE NOT in_batch GROUP BY bbl_id)
    SELECT {_LOCATION_COLUMNS},
        CASE WHEN NOT in_batch THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END
            AS action,
        CASE WHEN in_batch THEN stored_address END AS previous_address
    FROM lots LEFT JOIN stored USING (bbl_id)
    UNION ALL BY NAME SELECT -1 AS bbl_id, 'Unknown' AS incident_address, 'kept' AS action
"""

FACT_KEYS = f"""{_COMMON_CTES},
    stored AS (SELECT * FROM members WHERE action <> 'inserted'),
    keyed AS (
        SELECT unique_id AS service_request_id,
            coalesce(c.member_id, -1) AS complaint_type_id,
            coalesce(a.member_id, -1) AS agency_id,
            coalesce(s.member_id, -1) AS status_id,
            coalesce(o.member_id, -1) AS submission_channel_id,
            CASE WHEN bbl_id IN (SELECT bbl_id FROM records WHERE NOT in_batch)
                THEN bbl_id ELSE -1 END AS bbl_id
        FROM requests
        LEFT JOIN stored c ON c.dimension = 'complaint_type' AND c.member = complaint_type
        LEFT JOIN stored a ON a.dimension = 'agency' AND a.member = agency
        LEFT JOIN stored s ON s.dimension = 'status' AND s.member = status
        LEFT JOIN stored o
            ON o.dimension = 'submission_channel' AND o.member = open_data_channel_type)
    SELECT *, (complaint_type_id = -1)::INT + (agency_id = -1)::INT + (status_id = -1)::INT
        + (submission_channel_id = -1)::INT + (bbl_id = -1)::INT AS unknown_keys
    FROM keyed
"""

FACT_CHANGES = f"""{_COMMON_CTES},
    sides AS (
        SELECT unique_id, in_batch, coalesce(status, 'Unknown') AS status, closed_date FROM records
        QUALIFY row_number() OVER (PARTITION BY unique_id, in_batch {_ORDER_BY_LATEST}) = 1)
    SELECT b.unique_id AS service_request_id,
        CASE WHEN s.unique_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
        s.status AS old_status, b.status AS new_status,
        s.closed_date AS old_closed_date, b.closed_date AS new_closed_date,
        s.status IS DISTINCT FROM b.status OR s.closed_date IS DISTINCT FROM b.closed_date
            AS changed
    FROM sides b LEFT JOIN (SELECT * FROM sides WHERE NOT in_batch) s ON s.unique_id = b.unique_id
    WHERE b.in_batch
"""

LOAD_AUDIT = """
    WITH dated AS (
        SELECT *, landed_at::DATE AS load_date,
            min(landed_at::DATE) OVER (PARTITION BY unique_id) AS first_date
        FROM service_requests),
    calendar AS (
        SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
            AS load_date
        FROM dated),
    days AS (
        SELECT load_date, count(record_no) AS rows_landed, count(DISTINCT record_no) AS records,
            count(DISTINCT landed_at) AS landings,
            count(DISTINCT unique_id) FILTER (load_date = first_date) AS inserted,
            count(DISTINCT unique_id) FILTER (load_date > first_date) AS updated
        FROM calendar LEFT JOIN dated USING (load_date) GROUP BY load_date)
    SELECT *, (sum(inserted) OVER (ORDER BY load_date))::BIGINT AS fact_rows,
        rows_landed = 0 AS skipped
    FROM days
"""

RESOLUTION_TIMES = f"""{_COMMON_CTES}
    SELECT coalesce(r.agency, 'Unknown') AS agency, l.borough,
        date_trunc('month', r.created_date)::DATE AS created_month,
        count(*) AS requests, count(hours) AS resolved,
        avg(hours) AS mean_hours, median(hours) AS median_hours
    FROM requests r LEFT JOIN lots l USING (bbl_id) GROUP BY 1, 2, 3
"""

HOURS_BY_COMPLAINT_TYPE = f"""{_COMMON_CTES}
    SELECT coalesce(complaint_type, 'Unknown') AS complaint_type,
        list(hours ORDER BY hours) AS hours
    FROM requests WHERE hours IS NOT NULL GROUP BY 1
"""

TOP_LOCATIONS = f"""{_COMMON_CTES},
    counts AS (
        SELECT coalesce(complaint_type, 'Unknown') AS complaint_type, bbl_id, count(*) AS requests
        FROM requests WHERE bbl_id IS NOT NULL GROUP BY 1, 2)
    SELECT c.complaint_type, bbl_id, incident_address, requests,
        requests / sum(requests) OVER (PARTITION BY c.complaint_type) AS share,
        (row_number() OVER (PARTITION BY c.complaint_type ORDER BY requests DESC, bbl_id))::INT
            AS lot_rank
    FROM counts c JOIN lots USING (bbl_id) QUALIFY lot_rank <= 10
"""

EXACT_DISTINCT_COUNTS = f"""{_COMMON_CTES}
    SELECT agency, landed_month, count(*) AS rows_landed,
        count(DISTINCT unique_id) AS requests, count(DISTINCT bbl_id) AS lots
    FROM (
        SELECT coalesce(agency, 'Unknown') AS agency, unique_id, bbl_id,
            date_trunc('month', landed_at)::DATE AS landed_month
        FROM records)
    GROUP BY ROLLUP (agency, landed_month)
"""

BACKLOG = f"""{_COMMON_CTES},
    spans AS (
        SELECT coalesce(r.agency, 'Unknown') AS agency, lots.borough,
            r.created_date::DATE AS created, r.closed_date::DATE AS ended
        FROM requests r LEFT JOIN lots USING (bbl_id)
        WHERE r.created_date IS NOT NULL AND (r.created_date > r.closed_date) IS NOT TRUE),
    days AS (SELECT DISTINCT agency, borough, unnest([created, ended]) AS day FROM spans),
    seen AS (
        SELECT d.*, created, ended,
            CASE WHEN ended IS NULL OR ended > day THEN day - created END AS age
        FROM days d JOIN spans s
            ON s.agency = d.agency AND s.borough IS NOT DISTINCT FROM d.borough AND created <= day)
    SELECT agency, borough, day, count(*) FILTER (created = day) AS opened,
        count(*) FILTER (ended = day) AS closed, count(age) AS backlog,
        avg(age) AS mean_age_days, max(age)::INT AS max_age_days
    FROM seen GROUP BY ALL
"""
