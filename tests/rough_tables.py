"""Generate a dirty copy of the sample tables that still satisfies their key constraints.

All values are synthetic test data, and many are intentionally malformed.
"""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import SCHEMAS_BY_TABLE

# Non-nullable columns that identify a row.
IDENTIFIER_COLUMNS = """
    record_no landed_at unique_id line_no respondent_id patient_id appointment_id code_file
    match_id entity_id kind message_id doc_id fetch_no account_id fetched_at uri
""".split()
TABLES_ALLOWING_DUPLICATES = (
    "service_requests ab_countries coder_survey appointments track_catalog".split()
)
# To simulate data skew, a third of each table's rows get the same value in these columns.
HOT_KEY_COLUMNS = (
    "bbl unique_id user_id handle_id account_id franch_id hp_umpire_id".split()
)

WHITESPACE_CASES = ["", " ", " padded ", "two\nlines", "cr\r\nlf\r", "tab\t"]
TEXT_EDGE_CASES = [*WHITESPACE_CASES, "Unknown", 'a,"b"\\', "Éß😀", "0"]
EDGE_CASES_BY_TYPE = {
    pa.string(): TEXT_EDGE_CASES,
    pa.int32(): [0, -1, -15, 2, 201, 2**31 - 1, -(2**31)],
    pa.int64(): [0, -1, 2**63 - 1, -(2**63)],
    pa.float64(): [0.0, -0.0, -3.5, 1.0, 1e12, math.nan, math.inf, -math.inf],
    pa.timestamp("us"): [datetime(1969, 12, 31, 23, 59), datetime(2024, 3, 10, 2, 30)],
}

REQUEST_TIMES = [
    *("2024-03-10T02:30:00.000", "2024-03-11T00:00:00.000", "2024-03-11T00:00:00.001"),
    *("2024-01-01T24:00:00.000", "2024-01-01T23:59:60.000", "2023-02-29T10:00:00.000"),
    *(
        "2024-01-01T10:00:00.000\n",
        "2024-01-01 10:00:00.000",
        "2024-01-01T10:00:00.000Z",
    ),
    *("2024-1-01T10:00:00.000", "0000-01-01T00:00:00.000", "1582-10-10T00:00:00.000"),
]
APPOINTMENT_TIMES = [
    "2023-03-12T02:30:00Z",
    "2023-06-31T00:00:00Z",
    "2023-06-02T00:00:00+01:00",
]
LINE_SCORES = ["x", "(100)(07)x", "(1234)", "01\n", "0X", "()", "1" * 3000]
VIDEO_ITEM_JSON = (
    '{"id": "v", "snippet": {"title": "T"}, "video": {"track": " A ", "artist": ""}}'
)
EDGE_CASES_BY_COLUMN = {
    "created_date": REQUEST_TIMES,
    "closed_date": REQUEST_TIMES,
    "bbl": [
        "0000000007",
        "123456789",
        "12345678901",
        "1234567890\n",
        "-123456789",
        "١" * 10,
    ],
    "scheduled_day": APPOINTMENT_TIMES,
    "appointment_day": APPOINTMENT_TIMES,
    "game_date": [20010229, 20001301, 2001011, 100000101, 15821010, -19990101],
    "h_line_score": LINE_SCORES,
    "v_line_score": LINE_SCORES,
    "h_name": ["SAME"],
    "v_name": ["SAME"],
    "country_live": ["British Indian Ocean Territory", "india"],
    "response": [
        f'{{"items": [null, {{}}, {VIDEO_ITEM_JSON}, {{"snippet": null, "video": {{"track": null}}}}]}}',
        f' {{"items": [{VIDEO_ITEM_JSON}]}}\n',
        f'{{"items": [{VIDEO_ITEM_JSON}]',
        f'{{"items": [{VIDEO_ITEM_JSON}], "more": {{"cut": ',
        f'{{"items": [{VIDEO_ITEM_JSON}]}} trailing',
        f'{{"items": [{VIDEO_ITEM_JSON}]}}}}',
        f'{{"items": [{VIDEO_ITEM_JSON}]}}, {{}}',
        f'[{{"items": [{VIDEO_ITEM_JSON}]}}]',
        f'{{"Items": [{VIDEO_ITEM_JSON}]}}',
        "{'items': [{'id': 'v'}]}",
        '{"items": null}',
        "null",
    ],
}


def write_dirty_copy(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Copy each input table in random row order, adding nulls, edge cases, skew and duplicates."""
    rng = random.Random(seed)
    for name in SCHEMAS_BY_TABLE:
        table = pq.read_table(source_dir / f"{name}.parquet")
        # Duplicates must stay identical, so deduplicate before mutating rows and add new ones after.
        rows = list({repr(row): row for row in table.to_pylist()}.values())
        if name == "liked_video_pages":
            rows += [
                {**row, "fetch_no": -1 - index} for index, row in enumerate(rows * 3)
            ]
        for field in table.schema:
            _inject_edge_cases(rows, field, rng)
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _inject_edge_cases(rows: list[dict], field: pa.Field, rng: random.Random) -> None:
    if field.name in HOT_KEY_COLUMNS:
        hot_key = next(row[field.name] for row in rows if row[field.name] is not None)
        for row in rng.sample(rows, len(rows) // 3):
            row[field.name] = hot_key
    if field.name not in IDENTIFIER_COLUMNS:
        nulls = [None] * (len(rows) // 40)
        type_edge_cases = rng.choices(EDGE_CASES_BY_TYPE[field.type], k=len(rows) // 25)
        for value in (
            nulls + type_edge_cases + 2 * EDGE_CASES_BY_COLUMN.get(field.name, [])
        ):
            rng.choice(rows)[field.name] = value
