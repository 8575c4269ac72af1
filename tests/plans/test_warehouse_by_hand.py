"""Test the warehouse jobs on four synthetic requests against hand-computed results."""

from datetime import date, datetime

import pytest

from tallyhouse.plans.warehouse import load, queries, reports
from tallyhouse.plans.warehouse.dimensions import DIMENSIONS
from tallyhouse.plans.warehouse.records import parse_dates
from tallyhouse.sources import schemas
from tests.helpers import assert_rows, make_df, name_of


def march(day):
    return date(2024, 3, day)


def noon(day):
    return datetime(2024, 3, day, 12)


def make_record(
    record_no,
    landed_day,
    unique_id,
    created_day,
    closed_day,
    status,
    bbl,
    address,
    agency_name,
):
    return {
        "record_no": record_no,
        "landed_at": noon(landed_day),
        "unique_id": unique_id,
        "created_date": f"{march(created_day)}T12:00:00.000",
        "closed_date": closed_day and f"{march(closed_day)}T12:00:00.000",
        "status": status,
        "agency": "PARK",
        "agency_name": agency_name,
        "bbl": f"{bbl:010}",
        "incident_address": address,
        "borough": "North",
    }


def make_location_row(bbl_id, address, borough="North"):
    return bbl_id, address, None, borough, None, None, None, None


RECORDS = [
    make_record(1, 7, "a", 1, None, "Open", 1, "Old St", "Parks"),
    make_record(2, 7, "b", 2, 3, "Closed", 1, "Old St", "Parks"),
    make_record(3, 9, "a", 1, 4, "Closed", 1, "Old St", "Parks"),
    *[make_record(4, 9, "a", 1, 5, "Closed", 1, "New St", "Parks")] * 2,
    make_record(5, 9, "c", 3, None, "Waiting", 2, "Side St", "Parks"),
    make_record(6, 9, "d", 6, 2, None, 1, "New St", "Parks Dept"),
]
MEMBERS = [
    *((dimension.name, "Unknown", -1, None, "kept") for dimension in DIMENSIONS),
    ("agency", "PARK", 1, "Parks Dept", "updated"),
    ("status", "Open", 1, None, "kept"),
    ("status", "Closed", 2, None, "kept"),
    ("status", "Waiting", 3, None, "inserted"),
]
LOTS = [
    (*make_location_row(-1, "Unknown", None), "kept", None),
    (*make_location_row(1, "New St"), "updated", "Old St"),
    (*make_location_row(2, "Side St"), "inserted", None),
]
EXPECTED = {
    queries.requests_extract_and_land: [
        (march(3), "d", 6, noon(2), None),
        (march(4), "b", 2, noon(3), "Closed"),
        (march(5), "a", 3, noon(4), "Closed"),
        (march(6), "a", 4, noon(5), "Closed"),
    ],
    queries.requests_latest_landing: [
        ("a", noon(9), 4, 2, "Closed", None, noon(5)),
        ("c", noon(9), 5, 1, "Waiting", None, None),
        ("d", noon(9), 6, 1, None, None, noon(2)),
    ],
    queries.dim_members_build: [member[:-1] for member in MEMBERS],
    queries.dim_members_upsert: MEMBERS,
    queries.dim_location_build: [row[:-2] for row in LOTS],
    queries.dim_location_upsert: LOTS,
    queries.fact_key_lookup: [
        ("a", -1, 1, 2, -1, 1, 2),
        ("b", -1, 1, 2, -1, 1, 2),
        ("c", -1, 1, -1, -1, -1, 4),
        ("d", -1, 1, -1, -1, 1, 3),
    ],
    queries.fact_upsert_changes: [
        ("a", "updated", "Open", "Closed", None, noon(5), True),
        ("c", "inserted", None, "Waiting", None, None, True),
        ("d", "inserted", None, "Unknown", None, noon(2), True),
    ],
    queries.warehouse_load_audit: [
        (march(7), 2, 2, 1, 2, 0, 2, False),
        (march(8), 0, 0, 0, 0, 0, 2, True),
        (march(9), 5, 4, 1, 2, 1, 4, False),
    ],
    queries.requests_resolution_report: [("PARK", "North", march(1), 4, 2, 60, 60)],
    queries.requests_top_locations: [
        ("Unknown", 1, "New St", 3, 0.75, 1),
        ("Unknown", 2, "Side St", 1, 0.25, 2),
    ],
    queries.warehouse_backlog_report: [
        ("PARK", "North", march(1), 1, 0, 1, 0, 0),
        ("PARK", "North", march(2), 1, 0, 2, 0.5, 1),
        ("PARK", "North", march(3), 1, 1, 2, 1, 2),
        ("PARK", "North", march(5), 0, 1, 1, 2, 2),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("requests")
    records_df = make_df(spark, schemas.SERVICE_REQUESTS, RECORDS)
    records_df.write.parquet(f"{path}/service_requests.parquet")
    return str(path)


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_returns_expected_rows(spark, folder, query):
    assert_rows(query(spark, folder), EXPECTED[query])


def test_reports_on_star_schema_merged_in_two_batches(spark, store):
    for batch in (RECORDS[:2], RECORDS[2:]):
        with store.transaction():
            load.merge_star(
                store, parse_dates(make_df(spark, schemas.SERVICE_REQUESTS, batch))
            )
    report_inputs = load.read_requests(store), load.read_locations(store)
    assert_rows(
        reports.resolution_times(*report_inputs),
        EXPECTED[queries.requests_resolution_report],
    )
    assert_rows(
        reports.top_locations(*report_inputs), EXPECTED[queries.requests_top_locations]
    )
    assert_rows(
        reports.backlog(*report_inputs), EXPECTED[queries.warehouse_backlog_report]
    )
