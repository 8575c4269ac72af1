from datetime import date, datetime

import pytest

from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.landing import LandingZone
from tests.helpers import assert_rows, fail, make_df, written_plans

SCHEMA = "note string, seen timestamp_ntz"
SEPTEMBER = date(2024, 9, 30)
OCTOBER = date(2024, 10, 1)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path), SCHEMA)


def make_records(spark, *rows):
    return make_df(spark, f"run_date date, {SCHEMA}", rows)


def test_records_round_trip_through_date_partitions(spark, landing, tmp_path):
    row = (SEPTEMBER, ' "two"\nlines ', datetime(2024, 9, 29, 1, 2, 3, 456_789))
    landing.write(make_records(spark, row))
    assert list(tmp_path.glob("year=2024/month=9/day=30/*/*.json"))
    assert_rows(landing.read().select("run_date", "note", "seen"), [row])


def test_rerun_overwrites_only_affected_partitions(spark, landing):
    landing.write(
        make_records(spark, (SEPTEMBER, "stays"), (OCTOBER, "old"), (OCTOBER, "older"))
    )
    landing.write(make_records(spark, (OCTOBER, "new")))
    assert_rows(landing.read().select("note"), [("stays",), ("new",)])
    assert_rows(landing.read(first=OCTOBER).select("note"), [("new",)])
    assert_rows(landing.read(last=SEPTEMBER).select("note"), [("stays",)])
    obsolete_df = spark.read.json(landing.obsolete_paths())
    assert_rows(obsolete_df.select("note"), [("old",), ("older",)])


def test_rerun_clears_covered_partitions_without_new_records(spark, landing):
    landing.write(
        make_records(spark, (SEPTEMBER, "moves"), (date(2024, 10, 2), "outside"))
    )
    landing.write(
        make_records(spark, (OCTOBER, "moved")), covering=(SEPTEMBER, OCTOBER)
    )
    assert_rows(landing.read().select("note"), [("moved",), ("outside",)])
    landing.clear(date.min, OCTOBER)
    assert_rows(landing.read().select("note"), [("outside",)])
    assert len(landing.obsolete_paths()) == 2


def test_read_ignores_uncommitted_writes(spark, landing, monkeypatch):
    landing.write(make_records(spark, (OCTOBER, "complete")))
    monkeypatch.setattr(Folder, "create_text", fail)
    with pytest.raises(RuntimeError):
        landing.write(make_records(spark, (OCTOBER, "cut off"), (SEPTEMBER, "cut off")))
    assert_rows(landing.read().select("note"), [("complete",)])


def test_empty_landing_zone_returns_no_rows(landing):
    assert_rows(landing.read().select("note", "problem"), [])


def make_interleaved_records(spark, num_rows):
    """Return a DataFrame with two run dates interleaved in each of its four partitions."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        f"date_add(DATE'{SEPTEMBER}', int(id % 2)) AS run_date", "string(id) AS note"
    )


@pytest.mark.parametrize(("size", "shuffles", "files"), [(16_000, 0, 8), (400, 1, 2)])
def test_records_are_shuffled_only_to_avoid_small_files(
    spark, landing, tmp_path, size, shuffles, files
):
    with written_plans() as plans:
        landing.write(make_interleaved_records(spark, size))
    assert [plan.count("Exchange") for plan in plans] == [shuffles]
    assert len(list(tmp_path.rglob("part-*"))) == files
    for offset, day in enumerate((SEPTEMBER, OCTOBER)):
        assert_rows(
            landing.read(day, day).select("note"), zip(map(str, range(offset, size, 2)))
        )


def test_write_skips_row_count_for_expensive_plans(spark, landing, monkeypatch):
    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.collect", fail)
    landing.write(make_interleaved_records(spark, 10).distinct())
    assert landing.read().count() == 10
