"""Test the CSV reader. All file contents are synthetic, and some are intentionally corrupt."""

import gzip

import pytest

from tallyhouse.sources.csv_files import HeaderError, read_csv
from tallyhouse.sources.files import read_numbered
from tests.helpers import (
    assert_rows,
    largest_partition_share,
    plan_of,
    session_settings,
)

SCHEMA = "id int, note string"


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_preserves_special_characters_and_whitespace(spark, tmp_path, line_end):
    lines = ["id,note", '1,"a, ""b""\r\nc\nd\r"', "2, 007 ", "3,", '4,""', "5,back\\"]
    (tmp_path / "a.csv").write_bytes(line_end.join(lines).encode())
    assert_rows(
        read_csv(spark, str(tmp_path), SCHEMA),
        [(1, 'a, "b"\r\nc\nd\r'), (2, " 007 "), (3, None), (4, None), (5, "back\\")],
    )


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "plain [1] 50%.csv").write_text("\ufeffid,note\n1,a\n")
    (tmp_path / "swapped.csv.gz").write_bytes(
        gzip.compress(b'note,"x\ny",id\r\nb,?,2\r\n')
    )
    (tmp_path / "short.csv").write_text("Note,id\nc,3")
    (tmp_path / "empty.csv").touch()
    df = read_csv(spark, str(tmp_path), SCHEMA, required=["id"])
    assert_rows(df, [(1, "a"), (2, "b"), (3, None)])


@pytest.mark.parametrize(
    "header, reason", [("id,Note", "lacks note"), ("id,note,id", "id twice")]
)
def test_invalid_header_raises(spark, tmp_path, header, reason):
    (tmp_path / "a.csv").write_text(header)
    with pytest.raises(HeaderError, match=f"a.csv .*{reason}"):
        read_csv(spark, str(tmp_path), SCHEMA)


@pytest.mark.parametrize("line", ["one,x,y", "1,x", "1,x,y,z"])
def test_malformed_record_raises_unless_corrupt_record_column_is_requested(
    spark, tmp_path, line
):
    (tmp_path / "a.csv").write_text(f"id,note,other\n{line}\n2,x,y\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()
    permissive_df = read_csv(spark, str(tmp_path), SCHEMA, extra=["unreadable"])
    assert [row.unreadable for row in permissive_df.collect()] == [line, None]


@pytest.mark.parametrize("note, shuffled", [("a, b", False), ("a\nb", True)])
def test_large_file_is_split_across_partitions_and_numbered_in_order(
    spark, tmp_path, note, shuffled
):
    lines = ["id,note", *(f'{n},"{note}"' for n in range(1, 2001))]
    (tmp_path / "a b+c.csv").write_bytes("\r\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        df = read_csv(spark, str(tmp_path), SCHEMA)
        assert ("Exchange" in plan_of(df)) == shuffled and largest_partition_share(
            df
        ) < 0.3
        numbered_df = read_numbered(
            spark, str(tmp_path), f"line_no bigint, {SCHEMA}", "csv"
        )
    assert_rows(numbered_df, [(n, n, note) for n in range(1, 2001)])
