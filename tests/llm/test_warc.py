"""Test lossless WARC round trips and corrupt archive handling. All pages are synthetic."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from logpulse.llm import warc_format
from logpulse.llm.warc import extract_page_id, read_warc, resolve_revisits, write_warc
from logpulse.llm.warc_format import encode_record, read_records
from tests.comparison import assert_same_rows, sorted_rows
from tests.llm.corpora import random_prose, with_clashing_columns
from tests.samples import create_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"sound")


def modified_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def test_round_trip_preserves_pages(spark, tmp_path):
    warc_like_text = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    long_text = random_prose(random.Random(13), 100_000)
    rows = [
        (1, "http://a.example/雨", warc_like_text),
        (2, None, long_text),
        (3, "x", "\x00é"),
        (-4, "x", long_text),
        (5, "y", None),
    ]
    rows += [(None, "z", warc_like_text), rows[2], (6, "y", "")]
    folder = f"{tmp_path}/with space and %41"
    assert write_warc(
        with_clashing_columns(create_df(spark, PAGE_SCHEMA, rows)).repartition(3),
        folder,
    ) == len(rows)
    records = resolve_revisits(read_warc(spark, folder)).select(
        extract_page_id("record_id"), "url", "payload"
    )
    assert_same_rows(
        records, [(page_id, url, (html or "").encode()) for page_id, url, html in rows]
    )


def test_duplicate_payloads_meeting_min_size_become_revisits_of_max_id(spark, tmp_path):
    rows = [
        (1, "u", "ééé"),
        (3, "u", "ééé"),
        (2, "u", "ééé"),
        (None, "u", "ééé"),
        (4, "u", "tiny"),
        (5, "u", "tiny"),
    ]
    write_warc(create_df(spark, PAGE_SCHEMA, rows), str(tmp_path), min_revisit_bytes=6)
    columns = [
        extract_page_id("record_id"),
        "record_type",
        extract_page_id("refers_to"),
        "payload_bytes",
        "payload",
    ]
    assert sorted_rows(read_warc(spark, str(tmp_path)).select(*columns)) == [
        (None, "response", None, 6, "ééé".encode()),
        (1, "revisit", 3, 6, b""),
        (2, "revisit", 3, 6, b""),
        (3, "response", None, 6, "ééé".encode()),
        (4, "response", None, 4, b"tiny"),
        (5, "response", None, 4, b"tiny"),
    ]
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, PAGE_SCHEMA, rows), str(tmp_path))


def test_record_offsets_point_to_gzip_members_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    rows = [
        (page_id, "a b\r\nWARC-Type: revisit", f"page {page_id}")
        for page_id in range(5)
    ]
    write_warc(create_df(spark, PAGE_SCHEMA, rows).coalesce(1), str(tmp_path))
    [archive] = tmp_path.iterdir()
    records = sorted_rows(
        read_warc(spark, str(archive)).select("offset", "record_type", "url", "payload")
    )
    for (start, record_type, url, payload), end in zip(
        records, [*[record[0] for record in records[1:]], None], strict=True
    ):
        content = gzip.decompress(archive.read_bytes()[start:end])
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
            payload + b"\r\n\r\n"
        )
        assert (record_type, url) == ("response", "a%20b%0D%0AWARC-Type:%20revisit")


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(create_df(spark, PAGE_SCHEMA, []), f"{tmp_path}/new") == 0
    assert read_warc(spark, f"{tmp_path}/new").isEmpty()


@pytest.mark.parametrize("chunk_bytes", [1, 7, 2**16])
@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (modified_record(b"sound", b"wound"), "block digest does not match"),
        (modified_record(b"sha1:", b"crc9:"), "unknown algorithm"),
        (modified_record(b"Content-Length: 5", b"Content-Length: 4"), "Content-Length"),
        (modified_record(b"Content-Length: 5", b"Content-Length: x"), "Content-Length"),
        (modified_record(b"WARC/1.1", b"HTTP/1.1"), "not a WARC record"),
        (gzip.compress(gzip.decompress(VALID_RECORD * 2)), "Content-Length"),
        (
            encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"x"),
            "payload digest does not match",
        ),
        (encode_record({}, bytes(5_000)), "larger than"),
        (VALID_RECORD[:-6] + b"\xff" * 6, "unreadable gzip"),
        (VALID_RECORD[:40], "unreadable gzip"),
        (b"noise \x1f\x8b\x08\xff more noise", "unreadable gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corruption_is_reported_once_and_reading_continues(
    monkeypatch, chunk_bytes, damaged, problem
):
    monkeypatch.setattr(warc_format, "_CHUNK_BYTES", chunk_bytes)
    before, corrupt, after = read_records(
        io.BytesIO(VALID_RECORD + damaged + VALID_RECORD), max_record_bytes=4_000
    )
    assert (before.payload, before.problem, after.payload, after.problem) == (
        b"sound",
        None,
        b"sound",
        None,
    )
    assert problem in corrupt.problem and (corrupt.offset, after.offset) == (
        len(VALID_RECORD),
        len(VALID_RECORD + damaged),
    )


def test_validates_records_from_third_party_writers():
    block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody"
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'body').hexdigest()}\r\nContent-Length: 0{len(block)}\r\n\r\n"
    )
    [record] = read_records(
        io.BytesIO(gzip.compress(header.encode() + block + b"\r\n\r\n"))
    )
    assert (record.problem, record.payload, record.http_headers) == (
        None,
        b"body",
        {"server": "x"},
    )
    assert record.headers["content-type"] == "application/http; msgtype=response"


def test_truncated_archive_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-9])
    with pytest.raises(PythonException, match="ends inside"):
        read_warc(spark, str(tmp_path)).collect()
    records = read_warc(spark, str(tmp_path), strict=False)
    assert sorted_rows(records.selectExpr("payload", "problem IS NULL")) == [
        (None, False),
        (b"sound", True),
    ]
