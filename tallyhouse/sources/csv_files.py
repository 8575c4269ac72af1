"""CSV reader that maps columns to the schema by header name.

Spark matches CSV columns by position, so headers are read up front during file listing and each
distinct layout gets its own scan.
"""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.functions.sql_text import quoted
from tallyhouse.sizing import max_shuffle_tasks, max_split_bytes
from tallyhouse.sources.filesystem import FileHead, read_file_heads, literal_path

# RFC 4180: embedded quotes are doubled, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Row position columns for any file format. Sorting by them, in this order, restores file order.
FILE_ORDER = {
    "source_file": "_metadata.file_path",
    "block_start": "_metadata.file_block_start",
    "place_in_block": "monotonically_increasing_id()",
}

_ORIGIN_SCHEMA = (
    "source_file string, block_start bigint, place_in_block bigint, unreadable string"
)
_FIRST_RECORD_PATTERN = re.compile(
    rb'(?:\xef\xbb\xbf)?[\r\n]*+(?:"[^"]*+"|[^"\r\n])++(?:\r?\n|\r(?=.))'
)


class HeaderError(ValueError):
    """Raised when a file's header does not match the expected schema."""


class _Layout(NamedTuple):
    """A file's column names (``None`` if not in the schema), line separator and splittability."""

    columns: tuple[str | None, ...]
    line_end: str
    splittable: bool


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str,
    required: Collection[str] | None = None,
    by_position: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Read UTF-8 CSV files with any mix of layouts into ``schema``. Empty strings become null.

    Columns are matched by exact header name unless ``by_position`` is set. Columns not in the
    schema are ignored and missing ones are null. Raises ``HeaderError`` if a header omits a
    ``required`` column (all are required by default) or duplicates a schema column.

    ``extra`` adds ``FILE_ORDER`` columns or ``unreadable``, which holds the raw text of a record
    that does not match its header or types. Without that column, a malformed record fails the read.

    Large files are split across tasks unless they are compressed or contain quoted line breaks.
    Those files are parsed by a single task and then immediately repartitioned.
    """
    target_schema = StructType.fromDDL(schema)
    required = target_schema.names if required is None else required
    files = [
        file
        for file in read_file_heads(spark, paths, _FIRST_RECORD_PATTERN)
        if file.head.strip()
    ]
    large_paths = {file.path for file in files if file.size > max_split_bytes(spark)}
    splittable_paths = {
        file.path for file in files if not file.compressed
    } & large_paths
    splittable_paths -= _find_multiline_files(spark, splittable_paths)

    paths_by_layout = defaultdict(list)
    for file in files:
        columns = (
            target_schema.names
            if by_position
            else _match_header(file, target_schema.names, required)
        )
        line_sep = re.search(rb"(\r\n|\r|)\n?\Z", file.head)[1].decode() or "\n"
        paths_by_layout[
            _Layout(tuple(columns), line_sep, file.path in splittable_paths)
        ].append(file.path)

    output_columns = list(map(quoted, (*target_schema.names, *extra)))
    dfs = []
    for layout, layout_paths in paths_by_layout.items():
        df = _scan(
            spark, layout_paths, target_schema, layout, "unreadable" in extra
        ).selectExpr(*output_columns)
        is_skewed = not layout.splittable and large_paths.intersection(layout_paths)
        dfs.append(df.repartition(max_shuffle_tasks(df)) if is_skewed else df)
    if not dfs:
        return create_literal_df(spark, [], f"{schema}, {_ORIGIN_SCHEMA}").selectExpr(
            *output_columns
        )
    return reduce(DataFrame.union, dfs)


def _match_header(
    file: FileHead, schema_columns: Sequence[str], required: Collection[str]
) -> list[str | None]:
    text = file.head.decode("utf-8-sig", errors="replace")
    header = next(filter(None, csv.reader(io.StringIO(text, newline=""))), [])
    if duplicates := [name for name in schema_columns if header.count(name) > 1]:
        raise HeaderError(f"{file.path} names {', '.join(duplicates)} twice")
    if missing := [name for name in required if name not in header]:
        raise HeaderError(f"{file.path} lacks {', '.join(missing)}")
    return [name if name in schema_columns else None for name in header]


def _find_multiline_files(spark: SparkSession, paths: Collection[str]) -> set[str]:
    """Return the files that contain a line with unbalanced quotes, using a distributed scan."""
    if not paths:
        return set()
    lines_df = spark.read.text(list(map(literal_path, paths)))
    unbalanced_df = lines_df.where(
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    paths_df = unbalanced_df.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    ).distinct()
    return {path for (path,) in paths_df.collect()}


def _scan(
    spark: SparkSession,
    paths: Sequence[str],
    target_schema: StructType,
    layout: _Layout,
    permissive: bool,
) -> DataFrame:
    file_fields = [
        target_schema[name] if name else StructField(f"_ignored_{index}", StringType())
        for index, name in enumerate(layout.columns)
    ]
    df = spark.read.options(**CSV_DIALECT, columnPruning=False).csv(
        list(map(literal_path, paths)),
        StructType([*file_fields, StructField("_corrupt_record", StringType())]),
        mode="PERMISSIVE" if permissive else "FAILFAST",
        multiLine=not layout.splittable,
        # Without an explicit line separator, Spark normalizes a quoted CRLF to LF.
        lineSep=layout.line_end,
    )
    missing_column_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in target_schema
        if field.name not in layout.columns
    )
    position_exprs = (f"{expr} AS {name}" for name, expr in FILE_ORDER.items())
    return df.selectExpr(
        "*", *missing_column_exprs, *position_exprs, "_corrupt_record AS unreadable"
    )
