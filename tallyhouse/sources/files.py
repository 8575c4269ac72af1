"""Readers for Parquet, CSV and JSON files with explicit schemas.

Malformed records are never silently nulled: they either fail the read or are flagged in the
``problem`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    isnull,
    posexplode_outer,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.json_text import split_json_array
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.sources import schemas
from tallyhouse.sources.csv_files import FILE_ORDER, read_csv

# Spark's text formats truncate timestamps to milliseconds by default.
TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Metadata columns added by the JSON readers. ``problem`` is null for valid records.
ORIGIN_SCHEMA = "source_file string, problem string"

_PARSE_ERROR_MESSAGE = "does not parse"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_input(
    spark: SparkSession, path: str, schema: str, file_format: str, **csv_kwargs
) -> DataFrame:
    """Read a job's input in any file format. ``csv_kwargs`` are passed to ``read_csv``."""
    if file_format == "csv":
        return read_csv(spark, path, schema, **csv_kwargs)
    return spark.read.load(path, file_format, schema, mode="FAILFAST")


def read_numbered(
    spark: SparkSession, path: str, schema: str, file_format: str, **csv_kwargs
) -> DataFrame:
    """Read files like ``read_input``, generating the ``line_no`` column that they lack.

    Rows are numbered from 1, ordered by file name and then by position within the file.
    """
    target_schema = StructType.fromDDL(schema)
    file_schema = StructType(
        [field for field in target_schema if field.name != "line_no"]
    )
    if file_format == "csv":
        df = read_csv(
            spark, path, file_schema.toDDL(), extra=list(FILE_ORDER), **csv_kwargs
        )
    else:
        position_columns = {name: F.expr(expr) for name, expr in FILE_ORDER.items()}
        df = read_input(spark, path, file_schema.toDDL(), file_format).withColumns(
            position_columns
        )
    numbered_df = with_row_number(df, [], list(FILE_ORDER), "line_no")
    return numbered_df.select("line_no", *file_schema.names)


def read_json_lines(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read JSON Lines files, adding the ``source_file`` and ``problem`` columns."""
    return _with_source_metadata(
        spark.read.schema(_with_corrupt_column(schema)).json(list(paths))
    )


def stream_json_lines(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream JSON Lines files from a directory, with the same columns as ``read_json_lines``."""
    read_schema = _with_corrupt_column(schema)
    stream_df = stream_files(
        spark, input_dir, read_schema, "json", files_per_batch, "PERMISSIVE"
    )
    return _with_source_metadata(stream_df)


def stream_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of every non-empty file that arrives in a directory."""
    return stream_files(
        spark, input_dir, _BINARY_FILE_SCHEMA, "binaryFile", files_per_batch
    ).select("path")


def stream_files(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Stream files from a directory recursively, reading each file once regardless of its age."""
    reader = spark.readStream.schema(schema).format(file_format)
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader.options(recursiveFileLookup="true", maxFileAge="36500d", mode=mode)
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(input_dir)


def read_json_arrays(
    spark: SparkSession, path: str, schema: str, newest_only: bool = False
) -> DataFrame:
    """Recursively read files under ``path`` that each contain one JSON array of objects.

    Returns the same columns as ``read_json_lines`` plus ``place``, the 1-based position in the
    file. An unparseable file yields a single row. Values may be encoded as strings, and a failed
    cast only flags the object that contains it. Arrays are not splittable, so each file must fit
    in one task. With ``newest_only``, only the files with the latest modification time are read.
    """
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    if newest_only:
        listing_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        (latest_mtime,) = listing_df.selectExpr(
            "unix_micros(max(modificationTime))"
        ).first()
        raw_df = raw_df.where(
            unix_micros("_metadata.file_modification_time") == latest_mtime
        )

    target_schema = StructType.fromDDL(schema)
    string_schema = _with_corrupt_column(
        ", ".join(f"{name} string" for name in target_schema.names)
    )
    arrays_df = raw_df.select(
        "_metadata.file_path", split_json_array(col("value")).alias("items")
    )
    objects_df = (
        arrays_df.withColumn("unparsed", isnull("items"))
        .select(
            "file_path", "unparsed", posexplode_outer("items").alias("index", "item")
        )
        .where("unparsed OR index IS NOT NULL")
        .withColumn("given", from_json("item", string_schema))
    )
    cast_exprs = {
        field.name: f"try_cast(given.{field.name} AS {field.dataType.simpleString()})"
        for field in target_schema
    }
    return objects_df.withColumn("problem", _json_object_error(cast_exprs)).selectExpr(
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        "file_path AS source_file",
        "problem",
        "index + 1L AS place",
    )


def _json_object_error(cast_exprs: dict[str, str]) -> Column:
    cast_error_clauses = " ".join(
        f"WHEN given.{name} != '' AND {expr} IS NULL THEN 'bad {name}'"
        for name, expr in cast_exprs.items()
    )
    return F.expr(
        f"CASE WHEN unparsed THEN '{_PARSE_ERROR_MESSAGE}'"
        " WHEN given IS NULL OR given._corrupt_record IS NOT NULL THEN 'not an object'"
        f" {cast_error_clauses} END"
    )


def _with_corrupt_column(schema: str) -> str:
    return f"{schema}, _corrupt_record string"


def _with_source_metadata(df: DataFrame) -> DataFrame:
    parse_error = when(isnotnull("_corrupt_record"), _PARSE_ERROR_MESSAGE)
    metadata_columns = {
        "source_file": col("_metadata.file_path"),
        "problem": parse_error,
    }
    return df.withColumns(metadata_columns).drop("_corrupt_record")
