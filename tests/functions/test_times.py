from datetime import date, datetime

from pyspark.sql.functions import array, lit

from tallyhouse.functions import times
from tests.helpers import assert_column_mapping, session_settings


def test_parse_millisecond_time_requires_exact_format_and_valid_date(spark):
    # The malformed timestamps are synthetic.
    expected = {
        "2024-02-29T14:22:10.123": datetime(2024, 2, 29, 14, 22, 10, 123_000),
        "2023-02-29T14:22:10.123": None,
        "2024-02-29T24:00:00.000": None,
        "2024-02-29 14:22:10.123": None,
        "2024-02-29T14:22:10": None,
        "2024-02-29T14:22:10.123\n": None,
        " 2024-02-29T14:22:10.123": None,
        "": None,
        None: None,
    }
    assert_column_mapping(spark, times.parse_millisecond_time, "string", expected)


def test_zulu_times_are_not_shifted_in_dst_gap(spark):
    expected = {
        "2023-03-12T02:30:00Z": datetime(2023, 3, 12, 2, 30),
        "2023-03-12T02:30:00+01:00": None,
        "2023-03-12T02:30:00": None,
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_column_mapping(spark, times.parse_zulu_time, "string", expected)


def test_date_from_digits_parses_yyyymmdd(spark):
    expected = {
        20000229: date(2000, 2, 29),
        19000229: None,
        2000011: None,
        -20000101: None,
    }
    assert_column_mapping(spark, times.date_from_digits, "int", expected)


def test_date_from_nanos_rounds_down_before_epoch(spark):
    nanos_per_day = 86_400 * 10**9
    expected = {
        -nanos_per_day: date(2000, 12, 31),
        -1: date(2000, 12, 31),
        0: date(2001, 1, 1),
        9000 * nanos_per_day - 1: date(2025, 8, 22),
        9000 * nanos_per_day: date(2025, 8, 23),
    }
    assert_column_mapping(
        spark,
        lambda nanos: times.date_from_nanos(nanos, "2001-01-01"),
        "bigint",
        expected,
    )


def test_time_differences_use_calendar_days_and_elapsed_hours(spark):
    start = lit("2024-03-09 23:30:00").cast("timestamp_ntz")

    def compute_days_and_hours(end):
        return array(times.days_between(start, end), times.hours_between(start, end))

    expected = {
        datetime(2024, 3, 10, 0, 15): [1, 0.75],
        datetime(2024, 3, 9, 0, 0): [0, -23.5],
    }
    assert_column_mapping(spark, compute_days_and_hours, "timestamp_ntz", expected)
