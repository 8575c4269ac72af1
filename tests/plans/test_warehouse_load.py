"""Test the warehouse loads on small batches of synthetic service requests."""

import gzip
import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.warehouse import ingest, load, raw
from tallyhouse.plans.warehouse.dimensions import union_dimensions
from tallyhouse.plans.warehouse.extract import (
    extract_and_land,
    get_request_landing_zone,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.landing import LandingZone
from tests.helpers import (
    assert_rows,
    fail,
    make_df,
    plan_of,
    collect_sorted_rows,
    shuffled_scans,
    written_plans,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))
LOT_BBL = "3000010007"


def make_record(record_no, run_date, unique_id, **fields):
    landed_at = datetime(run_date.year, run_date.month, run_date.day, 2)
    version_fields = {"record_no": record_no, "landed_at": landed_at}
    return {"run_date": run_date, "unique_id": unique_id, **version_fields, **fields}


RECORDS = [
    make_record(
        1,
        MONDAY,
        "a",
        agency="PARK",
        agency_name="Parks",
        status="Open",
        bbl=LOT_BBL,
        city="Old",
    ),
    make_record(
        2, MONDAY, "b", agency="FIRE", status="Open", bbl="12", closed_date="soon"
    ),
    make_record(3, MONDAY, "c", agency="Unknown", agency_name="ignored"),
    make_record(
        4, TUESDAY, "a", agency="PARK", status="Closed", bbl=LOT_BBL, city="Older"
    ),
    make_record(
        5,
        TUESDAY,
        "a",
        agency="PARK",
        agency_name="Parks Dept",
        bbl=LOT_BBL,
        city="New",
    ),
    make_record(
        5,
        TUESDAY,
        "a",
        agency="PARK",
        agency_name="Parks Dept",
        bbl=LOT_BBL,
        city="New",
    ),
    make_record(6, TUESDAY, "d", agency="AIR", status="Closed"),
]
FINAL_REQUESTS = [
    ("a", "PARK", "Parks Dept", "Unknown", int(LOT_BBL)),
    ("b", "FIRE", None, "Open", -1),
    ("c", "Unknown", None, "Unknown", -1),
    ("d", "AIR", None, "Closed", -1),
]


def make_landed_df(spark, records):
    return make_df(spark, f"run_date date, {schemas.SERVICE_REQUESTS}", records)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    zone = get_request_landing_zone(spark, str(tmp_path_factory.mktemp("landing")))
    zone.write(make_landed_df(spark, RECORDS))
    return zone


def assert_fully_loaded(store):
    requests_df = load.read_requests(store, "agency_name")
    columns = ("service_request_id", "agency", "agency_name", "status", "bbl_id")
    assert_rows(requests_df.select(*columns), FINAL_REQUESTS)
    locations_df = store.read("prod.dim_location").select(
        "bbl_id", "incident_address", "city"
    )
    assert_rows(locations_df, [(-1, "Unknown", None), (int(LOT_BBL), None, "New")])


def collect_production_tables(store):
    return {
        name: collect_sorted_rows(store.read(name))
        for name in store.names()
        if name.startswith("prod.")
    }


def test_daily_load_preserves_surrogate_keys_and_is_idempotent(
    store, landing, either_size
):
    load.full_load(store, landing, until=MONDAY)
    assert load.daily_load(store, landing, TUESDAY)
    assert_fully_loaded(store)
    agencies_df = store.read("prod.dim_agency").select("agency_id", "agency")
    assert_rows(agencies_df, [(-1, "Unknown"), (1, "PARK"), (2, "FIRE"), (3, "AIR")])

    snapshot = collect_production_tables(store)
    load.daily_load(store, landing, TUESDAY)
    assert collect_production_tables(store) == snapshot and len(snapshot) == 6


def test_backfill_preserves_newer_data_and_surrogate_keys(store, landing):
    def collect_member_ids():
        members_df = union_dimensions(load.read_members(store))
        return set(collect_sorted_rows(members_df, "dimension", "member", "member_id"))

    load.daily_load(store, landing, TUESDAY)
    initial_ids = collect_member_ids()
    load.daily_load(store, landing, MONDAY)
    assert_fully_loaded(store)
    assert initial_ids < collect_member_ids()


def test_full_load_overwrites_existing_data(store, landing):
    load.daily_load(store, landing, TUESDAY)
    load.full_load(store, landing, until=MONDAY)
    assert_rows(store.read("prod.dim_status"), [(-1, "Unknown"), (1, "Open")])


def test_failed_load_rolls_back_and_can_be_retried(store, landing, monkeypatch):
    load.full_load(store, landing, until=MONDAY)
    snapshot = collect_production_tables(store)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(load, "check_star", fail)
        load.daily_load(store, landing, TUESDAY)
    assert collect_production_tables(store) == snapshot

    load.daily_load(store, landing, TUESDAY)
    assert_fully_loaded(store)


def test_daily_load_skips_date_without_landed_data(store, landing):
    assert not load.daily_load(store, landing, WEDNESDAY)
    assert store.names() == []


def test_daily_loads_and_reads_do_not_shuffle_bucketed_tables(
    store, landing, as_if_large
):
    load.full_load(store, landing, until=MONDAY)
    for run_date in (TUESDAY, MONDAY):
        bucketed_paths = store.folder.glob("*/*-buckets-*")
        with written_plans() as plans:
            load.daily_load(store, landing, run_date)
        plans += map(
            plan_of,
            [store.read("prod.fact_service_request"), load.read_locations(store)],
        )
        scans = shuffled_scans(plans, bucketed_paths)
        assert len(scans) >= 2 * len(bucketed_paths) and not any(scans)


def test_request_closed_at_midnight_is_extracted_twice(spark, tmp_path):
    closed_dates = {
        "before": "2024-03-03T23:59:59.999",
        "opening": "2024-03-04T00:00:00.000",
        "midnight": "2024-03-05T00:00:00.000",
        "after": "2024-03-06T00:00:00.001",
        "malformed": "2024-03-04T12:00",
    }
    records = [
        make_record(1, MONDAY, unique_id, closed_date=ts)
        for unique_id, ts in closed_dates.items()
    ]
    source_df = make_landed_df(spark, records).drop("run_date")
    zone = get_request_landing_zone(spark, str(tmp_path / "landing"))

    assert not extract_and_land(source_df, zone, date(2024, 1, 1), date(2024, 1, 2))
    assert not (tmp_path / "landing").exists()
    assert extract_and_land(source_df, zone, TUESDAY, WEDNESDAY)
    assert_rows(
        zone.read().select("run_date", "unique_id"),
        [(TUESDAY, "opening"), (TUESDAY, "midnight"), (WEDNESDAY, "midnight")],
    )


def test_raw_load_rejects_invalid_records_and_overwrites_table(store, tmp_path):
    record = {
        "record_no": 1,
        "unique_id": "a",
        "created_date": "2024-02-30T00:00:00.000",
    }
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "one.json").write_text(json.dumps([record, record, {"record_no": 2}]))
    (folder / "two.json").write_text('[{"record_no": 3, "unique_id": "b"}, {"rec')

    for _ in range(2):
        raw_df = raw.load_json_arrays(store, str(folder))
    assert_rows(
        raw_df.select("unique_id", "created_date", "bad_dates"), [("a", None, 1)]
    )
    rejected_df = store.read(raw.REJECTED_TABLE).select("record_no", "reason")
    assert_rows(rejected_df, [(2, "no unique_id"), (None, "does not parse")])


def test_records_without_record_no_are_not_deduplicated(store, tmp_path):
    records = [
        {"unique_id": "a", "latitude": "40.7"},
        {"unique_id": "a", "latitude": 41},
        {},
        {},
    ]
    (tmp_path / "one.json").write_text(json.dumps(records))
    raw_df = raw.load_json_arrays(store, str(tmp_path / "one.json"))
    assert_rows(raw_df.select("latitude"), [(40.7,), (41.0,)])
    assert store.read(raw.REJECTED_TABLE).count() == 2


def test_loads_initial_extracts_and_merges_incremental_extracts(spark, store, tmp_path):
    def write_extracts(folder, files):
        for name, content in files.items():
            (tmp_path / folder / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / folder / name).write_text(content.replace("'", '"'))
        return str(tmp_path / folder)

    def collect_requests():
        requests_df = load.read_requests(store, "hour(landed_at) AS hour", "record_no")
        return collect_sorted_rows(
            requests_df, "service_request_id", "status", "hour", "record_no"
        )

    zone = get_request_landing_zone(spark, str(tmp_path / "landing"))
    initial_files = {
        "20240304T020000/1.json": "[{'unique_id': 'a', 'status': 'Open'}, {}, {'unique_id': 'b'}]",
        "20240304T020000/2.json": "[{'unique_id': 'x'}, {'uniq",
        "20240304T020000/3.json": "[{'unique_id': 'c', 'latitude': 'north'}, {'unique_id': 'a'}]",
        "undated.json": "[{'unique_id': 'd'}]",
    }
    assert ingest.load_extracts(store, zone, write_extracts("night", initial_files))
    assert collect_requests() == [("a", "Unknown", 2, 5), ("b", "Unknown", 2, 3)]
    reasons = [
        "bad latitude",
        "does not parse",
        "no landing time in the path",
        "no unique_id",
    ]
    assert_rows(store.read(raw.REJECTED_TABLE).select("reason"), zip(reasons))

    assert not ingest.load_extracts(
        store, zone, write_extracts("quiet", {"0.json": "[]"}), merge=True
    )
    incremental_dir = write_extracts(
        "later", {"20240304T060000.json": "[{'unique_id': 'b', 'status': 'Done'}]"}
    )
    for merge in (True, False):
        assert ingest.load_extracts(store, zone, incremental_dir, merge)
        assert collect_requests() == [("a", "Unknown", 2, 5), ("b", "Done", 6, 1)]
    assert zone.read().count() == 4


def test_extracts_land_compressed_without_shuffle(spark, store, tmp_path):
    extract_path = tmp_path / "20240304T020000.json.gz"
    extract_path.write_bytes(gzip.compress(b'[{"unique_id": "a"}, {"unique_id": "b"}]'))
    with written_plans() as plans:
        ingest.load_extracts(
            store,
            get_request_landing_zone(spark, f"{tmp_path}/landing"),
            str(extract_path),
        )
    assert not any("REBALANCE" in plan for plan in plans)
    (landed_path,) = tmp_path.glob("landing/year=2024/month=3/day=4/*/part-*.json.gz")
    lines = gzip.decompress(landed_path.read_bytes()).splitlines()
    assert sorted(json.loads(line)["unique_id"] for line in lines) == ["a", "b"]


def test_daily_load_merges_uncompressed_then_compressed_partitions(
    spark, store, tmp_path
):
    root = tmp_path / "landing"
    LandingZone(spark, str(root), schemas.SERVICE_REQUESTS).write(
        make_landed_df(spark, RECORDS[:3])
    )
    zone = get_request_landing_zone(spark, str(root))
    zone.write(make_landed_df(spark, RECORDS[3:]))
    assert [path.suffix for path in sorted(root.rglob("part-*"))] == [".json", ".gz"]
    for run_date in (MONDAY, TUESDAY):
        assert load.daily_load(store, zone, run_date)
    assert_fully_loaded(store)


def test_full_load_reads_partition_split_across_compressed_files(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.landing.RECORDS_PER_FILE", 2)
    zone = get_request_landing_zone(spark, str(tmp_path / "landing"))
    zone.write(make_landed_df(spark, RECORDS))
    files = tmp_path.glob("landing/year=2024/month=3/day=5/*/part-*")
    assert [len(gzip.decompress(path.read_bytes()).splitlines()) for path in files] == [
        2,
        2,
    ]
    load.full_load(store, zone)
    assert_fully_loaded(store)


def test_deduplication_prefers_first_file_and_preserves_order_of_unique_records(
    store, tmp_path
):
    folder = tmp_path / "files"
    folder.mkdir()
    for name, record_nos in {"first": [9, 4, 7, 1], "retry": [1]}.items():
        records = [
            {"record_no": n, "unique_id": "a", "status": name} for n in record_nos
        ]
        (folder / f"{name}.json").write_text(json.dumps(records))
    raw_df = raw.load_json_arrays(store, str(folder))
    assert_rows(
        raw_df.select("record_no", "status"), [(n, "first") for n in (1, 4, 7, 9)]
    )
    assert [row.record_no for row in raw_df.where("record_no > 1").collect()] == [
        9,
        4,
        7,
    ]


def test_raw_load_splits_valid_and_rejected_records_without_sort(spark, store):
    schema = f"{schemas.SERVICE_REQUESTS}, source_file string, problem string"
    for ids, expected_writes in ((["a", None], 3), (["a", "b"], 1), ([None], 1)):
        records = [
            {"record_no": n, "unique_id": unique_id} for n, unique_id in enumerate(ids)
        ]
        with written_plans() as plans, store.transaction():
            raw_df = raw.load_raw(store, make_df(spark, schema, records))
        assert_rows(raw_df.select("unique_id"), zip(filter(None, ids)))
        expected_rejects = [
            (n, "no unique_id") for n, unique_id in enumerate(ids) if not unique_id
        ]
        assert_rows(
            store.read(raw.REJECTED_TABLE).select("record_no", "reason"),
            expected_rejects,
        )
        assert len(plans) == expected_writes and not store.folder.glob("*/*/target=*")


def test_full_load_compresses_large_tables_with_zstd(store, landing, tmp_path):
    load.full_load(store, landing)
    assert_fully_loaded(store)
    for table in (load.FACT_TABLE, load.LOCATION_TABLE):
        footers = map(
            pq.read_metadata, tmp_path.glob(f"store/staging.{table}/*/part-*")
        )
        row_groups = [footer.row_group(0) for footer in footers if footer.num_rows]
        assert {row_group.column(0).compression for row_group in row_groups} == {"ZSTD"}
