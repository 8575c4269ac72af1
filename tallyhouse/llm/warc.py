"""WARC sink and source, with recovery of valid records from corrupt files."""

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    md5,
    regexp_replace,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import chunks
from tallyhouse.llm.warc_format import (
    END_OF_HEADER,
    END_OF_RECORD,
    Entry,
    gzip_member,
    format_sha1_digest,
    serialize_record,
    scan_entries,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import keep_first
from tallyhouse.sizing import repartition_for_parallelism
from tallyhouse.sources.filesystem import Folder

log = logging.getLogger(__name__)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_PAGES_PER_BATCH = 500
_BYTES_PER_BATCH = 4 << 20
_ENTRY_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("damage", pa.string()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the largest ``page_id``
    are written as responses, and the rest as revisit records. A null id sorts lowest, a null
    ``html`` is treated as empty, and a null ``url`` becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. Other columns are ignored.

    Each task writes one file through Spark's commit protocol, so a lost executor leaves no partial
    files. With ``compress``, each record is a separate gzip member.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    # Spark's text sink writes bytes unchanged and appends a separator to each row. Strip each
    # record's trailing bytes and let the separator restore them.
    separator = b"\0" if compress else END_OF_RECORD

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(len(batch), _PAGES_PER_BATCH):
                records = (
                    _record(warc_date, **page) for page in batch[chunk].to_pylist()
                )
                encoded = (
                    map(_zero_terminated_gzip_member, records) if compress else records
                )
                yield pa.record_batch(
                    {"row": [data.removesuffix(separator) for data in encoded]}
                )

    df = _plan_records(pages, min_revisit_bytes).mapInArrow(
        serialize_batches, "row binary"
    )
    df.select(col("row").cast("string")).write.text(path, "none", separator.decode())
    folder = Folder(pages.sparkSession, path)
    for name in folder.glob("part-*.txt"):
        folder.rename(
            name, name.removesuffix(".txt") + (".warc.gz" if compress else ".warc")
        )


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 256 << 20,
    stream_from_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the WARC files in ``path``, returning one row per valid record or quarantined gap.

    Every row has ``file``, ``offset`` and ``length``. Gaps (skipped byte ranges) have the failure
    reason in ``damage`` and are also logged by the task. Records have ``record_type``,
    ``record_id``, ``refers_to``, ``url``, ``page_id``, all header ``fields``, and ``payload``, the
    content block without HTTP headers. Uncompressed and gzip records may be mixed. Empty files
    produce no rows.

    Each file is read by a single task. Spark loads small files whole, while files of at least
    ``stream_from_bytes`` are streamed through Arrow filesystems to keep memory usage bounded.
    """

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_archive(uri, content) as file:
                    yield from _entry_batches(uri, scan_entries(file, max_record_bytes))

    files = spark.read.format("binaryFile").load(path)
    small_files = files.where(col("length") < stream_from_bytes).select(
        "path", "content"
    )
    large_files = files.where(col("length") >= stream_from_bytes).select(
        "path", lit(None)
    )
    entries = small_files.union(large_files).mapInArrow(
        scan_files, from_arrow_schema(_ENTRY_SCHEMA)
    )
    fields = col("fields")
    return entries.withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to": fields["warc-refers-to"],
            "url": fields["warc-target-uri"],
            "page_id": fields["warc-page-id"].try_cast("bigint"),
        }
    )


def quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that ``read_warc`` rejected, each with its first validation error."""
    return entries.where("damage IS NOT NULL").select(
        "file", "offset", "length", "damage"
    )


def with_originals(entries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the valid records, joining each revisit to the response it refers to.

    The response's ``columns`` are added as the struct ``original``, which is null for other record
    types and when the response is missing. ``entries`` is read twice, so materialize it first.
    """
    records = entries.where("damage IS NULL")
    referenced_ids = records.select("refers_to").dropna().distinct()
    response_cols = col("record_id").alias("refers_to"), struct(*columns).alias(
        "original"
    )
    responses = records.where("record_type = 'response'").select(
        *response_cols, "file", "offset"
    )
    referenced = lookup_join(responses, referenced_ids, ["refers_to"], "left_semi")
    originals = keep_first(referenced, ["refers_to"], ["file", "offset"]).drop(
        "file", "offset"
    )
    return lookup_join(records, originals, ["refers_to"])


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the arguments for ``_record``, shuffling only digests to find duplicate payloads."""
    url = coalesce("url", lit("about:blank")).alias("url")
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    df = pages.select("page_id", url, payload).withColumn("digest", sha1("payload"))
    df = df.withColumn(
        "record_id", _deterministic_uuid(concat_ws(" ", "digest", "page_id", "url"))
    )
    duplicates = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "record_id")).alias("stored"), count("*").alias("n")
        )
        .where("n > 1")
        .drop("n")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("stored.page_id"))
    refers_to = when(is_revisit, col("stored.record_id")).alias("refers_to")
    return lookup_join(repartition_for_parallelism(df), duplicates, ["digest"]).select(
        *df.columns, refers_to
    )


def _deterministic_uuid(name: Column) -> Column:
    """Build a name-based UUID so that retried tasks write the same ids."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _record(
    warc_date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    record_id: str,
    refers_to: str | None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Page-ID": page_id,
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "WARC-Refers-To": refers_to,
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + END_OF_HEADER
    return serialize_record(fields, http_header if refers_to else http_header + payload)


def _zero_terminated_gzip_member(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    A member ends with the most significant byte of its uncompressed size, so records of 16 MiB or
    more need a trailing empty member.
    """
    member = gzip_member(record)
    return member if member.endswith(b"\0") else member + gzip_member(b"")


def _open_archive(uri: str, content: pa.BinaryScalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    filesystem, path = fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(uri, safe=":/@"))
    )
    return filesystem.open_input_file(path)


def _entry_batches(uri: str, entries: Iterable[Entry]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for offset, length, error, fields, block in entries:
        if error:
            log.warning(
                "quarantined %d bytes from %d of %s: %s", length, offset, uri, error
            )
        if fields.get("content-type", "").lower().startswith("application/http"):
            block = block.partition(END_OF_HEADER)[2]
        rows.append((uri, offset, length, error, fields, None if error else block))
        batch_bytes += max(len(block), 1000)
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_SCHEMA)
