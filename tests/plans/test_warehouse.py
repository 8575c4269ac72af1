import math

import pytest

from tallyhouse.plans.warehouse import duckdb_sql, queries
from tests.helpers import assert_matches_sql, name_of, collect_sorted_rows, run_sql

EXPECTED = {
    queries.requests_extract_and_land: duckdb_sql.LANDED_EXTRACTS,
    queries.requests_latest_landing: duckdb_sql.LATEST_LANDING,
    queries.dim_members_build: duckdb_sql.MEMBERS,
    queries.dim_members_upsert: duckdb_sql.MERGED_MEMBERS,
    queries.dim_location_build: duckdb_sql.LOCATIONS,
    queries.dim_location_upsert: duckdb_sql.MERGED_LOCATIONS,
    queries.fact_key_lookup: duckdb_sql.FACT_KEYS,
    queries.fact_upsert_changes: duckdb_sql.FACT_CHANGES,
    queries.warehouse_load_audit: duckdb_sql.LOAD_AUDIT,
    queries.requests_resolution_report: duckdb_sql.RESOLUTION_TIMES,
    queries.requests_top_locations: duckdb_sql.TOP_LOCATIONS,
    queries.warehouse_backlog_report: duckdb_sql.BACKLOG,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sorted_hours = dict(run_sql(data_dir, duckdb_sql.HOURS_BY_COMPLAINT_TYPE)[1])
    approx_rows = collect_sorted_rows(
        queries.requests_resolution_quantiles_approx(spark, data_dir)
    )
    assert [row[0] for row in approx_rows] == sorted(sorted_hours)
    for complaint_type, n, *estimates in approx_rows:
        hours = sorted_hours[complaint_type]
        assert n == len(hours)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_bound = hours[max(math.floor((q - 0.005) * n) - 1, 0)]
            upper_bound = hours[min(math.ceil((q + 0.005) * n), n - 1)]
            assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(data_dir, duckdb_sql.EXACT_DISTINCT_COUNTS)
    approx_rows = collect_sorted_rows(
        queries.requests_distinct_counts_approx(spark, data_dir)
    )
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
