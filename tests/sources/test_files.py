"""Test file readers and the catalog on synthetic data, some of it intentionally corrupt."""

import math
import os

import pytest
from pyspark.sql.functions import col, substring_index

from tallyhouse.sources import catalog, files, schemas
from tests.helpers import assert_rows, make_df, session_settings

SCHEMA = "id int, note string"


@pytest.mark.parametrize("table", schemas.SCHEMAS_BY_TABLE)
def test_declared_schema_matches_parquet_schema(spark, sample_dir, table):
    df = files.read_table(spark, sample_dir, table)
    assert df.dtypes == spark.read.parquet(f"{sample_dir}/{table}.parquet").dtypes


def test_malformed_json_line_raises(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"id": 1}\n{"id": ')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        files.read_input(spark, str(tmp_path), SCHEMA, "json").collect()


def test_line_numbers_are_consecutive_across_splits_and_files(spark, tmp_path):
    (tmp_path / "a.json").write_text("".join(f'{{"id": {n}}}\n' for n in range(1, 10)))
    (tmp_path / "b.json").write_text(
        "".join(f'{{"id": {n}}}\n' for n in range(10, 400))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_df = files.read_numbered(
            spark, str(tmp_path), "line_no bigint, id int", "json"
        )
    assert_rows(numbered_df, [(n, n) for n in range(1, 400)])


def test_flags_invalid_values_per_record_and_malformed_json_per_file(spark, tmp_path):
    (tmp_path / "good.json").write_text('[\n {"id": 1, "extra": 0},\n {"note": "x"}\n]')
    (tmp_path / "empty.json").write_text("[]")
    (tmp_path / "cut.json").write_text('[{"id": 2}, {"id": ')
    (tmp_path / "mixed.json").write_text(
        '[{"id": "3"}, {"id": "four"}, 5, {"id": 6, "note": 7}]'
    )
    df = files.read_json_arrays(spark, str(tmp_path), SCHEMA)
    assert_rows(
        df.withColumn("source_file", substring_index("source_file", "/", -1)),
        [
            (1, None, "good.json", None, 1),
            (None, "x", "good.json", None, 2),
            (None, None, "cut.json", "does not parse", None),
            (3, None, "mixed.json", None, 1),
            (None, None, "mixed.json", "bad id", 2),
            (None, None, "mixed.json", "not an object", 3),
            (6, "7", "mixed.json", None, 4),
        ],
    )


def test_parses_json_array_containing_infinity(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"x": "-Infinity"}, {"x": 1.5}]')
    df = files.read_json_arrays(spark, str(tmp_path), "x double")
    assert_rows(df.select("x"), [(-math.inf,), (1.5,)])


def test_newest_only_reads_all_files_with_latest_mtime(spark, tmp_path):
    for index, mtime in enumerate([2000, 1000, 2000]):
        path = tmp_path / f"{index}.json"
        path.write_text(f'[{{"id": {index}}}]')
        os.utime(path, (mtime, mtime))
    latest_df = files.read_json_arrays(spark, str(tmp_path), SCHEMA, newest_only=True)
    assert_rows(latest_df.select("id"), [(0,), (2,)])


def test_save_table_supports_overwrite_and_append(spark, tmp_path):
    def save(df, **options):
        return catalog.save_table(df, "notes", str(tmp_path), **options)

    initial_df = save(make_df(spark, SCHEMA, [(1, "a")]))
    assert_rows(save(initial_df.withColumn("id", col("id") + 1)), [(2, "a")])
    assert_rows(
        save(make_df(spark, "note string", [("b",)]), append=True),
        [(2, "a"), (None, "b")],
    )
    assert "notes" in catalog.list_tables(spark)


def test_save_table_accepts_relative_path(spark, tmp_path):
    saved_df = catalog.save_table(
        spark.range(2), "numbers", os.path.relpath(tmp_path / "my tables")
    )
    assert_rows(saved_df, [(0,), (1,)])


def test_save_table_does_not_overwrite_managed_table(spark, tmp_path):
    spark.range(2).write.saveAsTable("managed_numbers")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.save_table(spark.range(1), "managed_numbers", str(tmp_path))
    assert spark.table("managed_numbers").count() == 2
