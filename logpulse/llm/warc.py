"""WARC I/O: a streaming, validating reader for `.warc.gz` files, and a writer that deduplicates payloads.

Archives are distributed across tasks, and each is streamed through Arrow's file systems (local or mounted directories,
HDFS, S3 and others), so a task's memory usage depends on the largest record and not on the size of an archive.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from logpulse.filesystem import list_names, resolve
from logpulse.llm.frames import join_lookup, temp_column_name
from logpulse.llm.text import sanitize_text
from logpulse.llm.warc_format import (
    MAX_RECORD_BYTES,
    encode_record,
    labelled_digest,
    read_records,
)
from logpulse.operators.joins import Lookup

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES, _BATCH_RECORDS = 4 * 2**20, 2048
_HEADERS = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": _HEADERS,
        "http_headers": _HEADERS,
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of `pages` (page_id, url, html) to a new or empty `output_dir` and return the count.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest id is a response and
    the others are revisits of it. A null html is an empty payload and a null url an empty target; spaces and control
    characters in a url are percent-encoded. A page with a null id is always a response, and duplicate rows each get
    a record. Empty input produces an empty directory.

    Each task writes one archive to a hidden temporary file and renames it on completion, so a task retry neither
    leaves a partial archive nor duplicates records.
    """
    spark = pages.sparkSession
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    file_system, path = resolve(spark, output_dir)
    file_system.mkdirs(path)
    location = file_system.makeQualified(path).toString()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        members = (_encode_capture(date, *capture) for capture in captures)
        yield pa.record_batch(
            {
                "records": [
                    _write_archive(location, TaskContext.get().partitionId(), members)
                ]
            }
        )

    record_counts = _build_captures(pages, min_revisit_bytes).mapInArrow(
        write_archive, "records bigint"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the `.warc.gz` files at or below `path` into one row per record, verifying lengths and digests.

    The columns are `archive` and `offset`, where the record's gzip member starts; the maps `headers` and
    `http_headers`; `payload`; `problem`; and, taken from the headers, `record_type`, `record_id`, `url`, `refers_to`,
    `payload_digest` and `payload_bytes`. For a revisit, the last two describe the referenced payload.

    A corrupt record, or one above `max_record_bytes`, fails the job. If `strict` is false, it becomes a row with the
    error in `problem` instead, and subsequent records are still read.
    """

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["path"].to_pylist():
                yield from _read_archive(archive, strict, max_record_bytes)

    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    records = listing.select("path").mapInArrow(
        read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )
    headers = col("headers")
    content_length = col("http_headers")["content-length"].try_cast("bigint")
    return records.withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "url": nullif(headers["warc-target-uri"], lit("")),
            "refers_to": headers["warc-refers-to"],
            "payload_digest": headers["warc-payload-digest"],
            "payload_bytes": when(
                headers["warc-type"] == REVISIT, content_length
            ).otherwise(octet_length("payload")),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's `payload` from the record it refers to, or with null if that record is not in `records`."""
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    original_ids = revisits.select(col("refers_to").alias("record_id")).distinct()
    originals = (
        non_revisits.select("record_id", "payload")
        .join(original_ids, "record_id")
        .dropDuplicates(["record_id"])
    )
    original_col = temp_column_name()
    resolved = join_lookup(
        revisits, originals, {"record_id": col("refers_to")}, original_col
    )
    return non_revisits.unionByName(
        resolved.withColumn("payload", col(original_col)["payload"]).drop(original_col)
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by `write_warc`, or return null for any other record id."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return (page_id, url, sha1, size, original, payload). A revisit has its `original`'s id and an empty payload."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        unhex(F.sha1(payload)).alias("sha1"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    duplicate_payloads = (
        hashed.where(col("size") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), F.count("page_id").alias("pages"))
        .where(col("pages") > 1)
    )
    is_revisit = col("page_id") < col("original")
    joined = Lookup(duplicate_payloads.drop("pages")).attach(hashed, ["sha1"])
    return joined.select(
        "page_id",
        "url",
        "sha1",
        "size",
        when(is_revisit, col("original")).alias("original"),
        when(is_revisit, b"").otherwise(col("payload")).alias("payload"),
    )


def _encode_capture(
    date: str,
    page_id: int | None,
    url: str,
    sha1: bytes,
    size: int,
    original_id: int | None,
    payload: bytes,
) -> bytes:
    headers = {
        "WARC-Type": RESPONSE if original_id is None else REVISIT,
        "WARC-Record-ID": _record_id(page_id, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": labelled_digest(sha1),
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, sha1),
        }
    return encode_record(headers, _HTTP_HEADER_TEMPLATE % size + payload)


def _record_id(page_id: int | None, sha1: bytes) -> str:
    return (
        f"<{uuid.uuid4().urn}>"
        if page_id is None
        else f"<urn:page:{page_id}:{sha1.hex()}>"
    )


def _write_archive(output_dir: str, partition_id: int, members: Iterator[bytes]) -> int:
    """Write a partition's gzip members to one archive and return their count. An empty partition writes no file."""
    first = next(members, None)
    if first is None:
        return 0
    file_system, path = _resolve_location(output_dir)
    temp_path = f"{path}/.{uuid.uuid4().hex}.open"
    count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as archive:
        for member in chain([first], members):
            archive.write(member)
            count += 1
    file_system.move(temp_path, f"{path}/pages-{partition_id:06d}.warc.gz")
    return count


def _read_archive(
    archive: str, strict: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_location(archive)
    rows, buffered_bytes = [], 0
    with file_system.open_input_file(path) as stream:
        for record in read_records(stream, max_record_bytes):
            if strict and record.problem:
                raise ValueError(f"{archive} at byte {record.offset}: {record.problem}")
            rows.append({"archive": archive, **record._asdict()})
            buffered_bytes += len(record.payload or b"")
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop path string, which is a URI without percent-encoding."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
    )
