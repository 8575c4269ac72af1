"""These tests use synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
import random
import tracemalloc

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import duckdb_sql, queries, warc
from tallyhouse.llm.warc_format import gzip_member, serialize_record, scan_entries
from tests.helpers import assert_rows, make_df, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [random.Random(n).randbytes(n * 40) for n in range(6)]


def record(block):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2024-01-01",
    }
    return serialize_record(headers, block)


def read_entries(data, limit=1 << 20):
    return list(scan_entries(pa.BufferReader(data), limit))


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.booleans(),
    st.integers(0, 5),
    st.integers(0, 400),
    st.integers(1, 60),
    st.binary(),
)
def test_corruption_does_not_affect_other_records(
    compress, corrupt_index, start, num_deleted, inserted_bytes
):
    records = [
        gzip_member(record(block)) if compress else record(block) for block in BLOCKS
    ]
    start %= len(records[corrupt_index])
    records[corrupt_index] = (
        records[corrupt_index][:start]
        + inserted_bytes
        + records[corrupt_index][start + num_deleted :]
    )
    entries = read_entries(b"".join(records))

    recovered = [entry.block for entry in entries if not entry.damage]
    assert recovered in (BLOCKS, BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :])
    end_offsets = [entry.offset + entry.length for entry in entries]
    assert [0, *end_offsets] == [
        *(entry.offset for entry in entries),
        sum(map(len, records)),
    ]


@pytest.mark.parametrize(
    "broken, damage",
    [
        (b"noise" * 5000, "no version line"),
        (record(b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (record(b"abc").replace(b"Length: 3", b"Length: 2"), "wrong content length"),
        (record(b"abc").replace(b"Length: 3", b"Length: 99999"), "truncated record"),
        (record(b"abc").replace(b"Length: 3", b"Length: -3"), "malformed header"),
        (record(b"abc").replace(b"WARC-Date", b"WARC-Day"), "mandatory field missing"),
        (record(b"abc")[:25], "malformed header"),
        (record(bytes(2000)), "oversized record"),
        (gzip_member(record(bytes(2000))), "oversized record"),
        (gzip_member(record(b"abc"))[:-8] + bytes(8), "corrupt gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_entry_reports_byte_range_and_reason(broken, damage):
    valid_record = record(b"good")
    before, corrupt_entry, after = read_entries(
        valid_record + broken + valid_record, limit=1000
    )
    assert (before.block, after.block) == (b"good", b"good")
    assert corrupt_entry[:3] == (len(valid_record), len(broken), damage)


def test_markers_inside_valid_record_are_treated_as_payload():
    payload = record(b"inner") + gzip_member(record(b"inner"))
    assert [entry.block for entry in read_entries(record(payload))] == [payload]


def test_reads_multiple_records_from_one_gzip_member():
    member = gzip.compress(b"".join(map(record, BLOCKS)))
    assert [entry.block for entry in read_entries(member)] == BLOCKS


def test_gzip_member_exceeding_record_limit_is_read_in_bounded_memory():
    block = b"filler " * 9000
    valid_records = record(block) * 300
    member = gzip_member(
        valid_records + record(block).replace(b"filler", b"broken", 1) + valid_records
    )
    file = pa.BufferReader(member + record(block))

    tracemalloc.start()
    actual = [
        entry.damage or entry.block == block for entry in scan_entries(file, 1 << 16)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [*[True] * 300, "wrong block digest", *[True] * 301]
    assert peak_bytes < 1.5 * len(valid_records)


@pytest.mark.parametrize("stream_from_bytes", [0, 1 << 30])
def test_read_warc_recovers_records_and_quarantines_corrupt_ranges(
    spark, tmp_path, stream_from_bytes
):
    members = [gzip_member(record(block)) for block in BLOCKS]
    corrupt_archive = members[1] + members[2][:30] + members[3] + members[4][:9]
    (tmp_path / "a b.warc.gz").write_bytes(corrupt_archive)
    (tmp_path / "empty.warc").touch()
    entries = warc.read_warc(spark, str(tmp_path), stream_from_bytes=stream_from_bytes)

    assert collect_sorted_rows(
        entries.where("damage IS NULL"), "offset", "payload"
    ) == [
        (0, BLOCKS[1]),
        (len(members[1]) + 30, BLOCKS[3]),
    ]
    corrupt_ranges = collect_sorted_rows(
        warc.quarantined_gaps(entries), "offset", "length"
    )
    assert corrupt_ranges == [
        (len(members[1]), 30),
        (len(members[1]) + 30 + len(members[3]), 9),
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_written_files_are_standard_and_round_trip(spark, tmp_path, compress):
    html_with_markers = "é\0\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (1, "http://a.example/x y\r\n", html_with_markers),
        (2, None, None),
        (3, "u", "z" * (17 << 20)),
    ]
    path = tmp_path / "archive"
    warc.write_warc(
        with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows)),
        str(path),
        compress=compress,
    )

    assert collect_sorted_rows(
        warc.read_warc(spark, str(path)), "page_id", "url", "payload"
    ) == [
        (1, "http://a.example/x%20y%0D%0A", html_with_markers.encode()),
        (2, "about:blank", b""),
        (3, "u", rows[2][2].encode()),
    ]
    data = b"".join(
        file.read_bytes() for file in path.glob("*.warc.gz" if compress else "*.warc")
    )
    assert (gzip.decompress(data) if compress else data).count(
        b"WARC-Type: response\r\n"
    ) == 3


def test_duplicate_payloads_become_revisit_records_referencing_max_id(
    spark, tmp_path, either_size
):
    large_html, small_html = "é" * 500, "x" * 999
    expected = [
        (None, large_html, "revisit", 9),
        (1, large_html, "revisit", 9),
        (1, large_html, "revisit", 9),
        (2, small_html, "response", None),
        (3, small_html, "response", None),
        (4, "", "response", None),
        (5, large_html + "!", "response", None),
        (9, large_html, "response", None),
        (9, large_html, "response", None),
    ]
    pages = [
        (page_id, "http://a.example/", html or None) for page_id, html, _, _ in expected
    ]
    make_df(spark, PAGE_SCHEMA, pages).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted_rows(queries.warc_round_trip(spark, str(tmp_path))) == [
        (page_id, len(html.encode()), hashlib.sha1(html.encode()).hexdigest(), *rest)
        for page_id, html, *rest in expected
    ]


def test_query_matches_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
        expected = connection.sql(duckdb_sql.ARCHIVED_PAGES).fetchall()
    assert_rows(queries.warc_round_trip(spark, sample_dir), expected)
