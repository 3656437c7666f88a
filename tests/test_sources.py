"""Tests for text file sources, Kafka options and starting offsets on restart."""

import json

import pytest

from logpulse.operators.offsets import start_positions, unread_messages
from logpulse.sources.feeds import (
    archive_feed,
    from_kafka_records,
    kafka_options,
    kafka_starting_offsets,
)
from logpulse.sources.text_files import read_log_folder, read_range_file
from logpulse.streaming.ingest import MessageArchive
from tests.comparison import sorted_rows
from tests.samples import at, deliver, create_df, message

MESSAGES = [message(offset, 0, "line") for offset in (10, 11, 13)]
COMMITS = [
    (1, "steady", "access", 0, "consumed", 14, at(0)),
    (2, "steady", "access", 0, "processed", 10, at(0)),
    (3, "expired", "access", 0, "consumed", 2, at(0)),
    (4, "fresh", "access", 0, "processed", 11, at(0)),
]


def get_start_positions(spark, default_start):
    return start_positions(
        create_df(spark, "offset_commits", COMMITS),
        create_df(spark, "log_messages", MESSAGES),
        default_start,
    )


def test_read_range_file_preserves_line_order_across_partitions(spark, tmp_path):
    lines = ["" if number % 7 == 0 else f"{number} 东岭" for number in range(2_000)]
    (tmp_path / "ranges.txt").write_text("\r\n".join(lines), encoding="utf-8-sig")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    assert sorted_rows(read_range_file(session, f"{tmp_path}/ranges.txt")) == list(
        enumerate(lines, start=1)
    )


def test_read_log_folder_extracts_host_and_file_name_from_path(spark, tmp_path):
    for host, content in {"web-1": b"a\n\nb\xff\n", "web 2": b"c\rd"}.items():
        (tmp_path / host).mkdir()
        (tmp_path / host / "access+1.log").write_bytes(content)
    assert sorted_rows(read_log_folder(spark, str(tmp_path))) == [
        ("web 2", "access+1.log", 1, "c\rd"),
        ("web-1", "access+1.log", 1, "a"),
        ("web-1", "access+1.log", 2, ""),
        ("web-1", "access+1.log", 3, "b�"),
    ]


def test_converts_kafka_records_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        create_df(spark, schema, [(b"web-1", b"line", "access", 0, 10, at(0))])
    )
    assert sorted_rows(messages_df) == MESSAGES[:1]
    assert messages_df.dtypes == create_df(spark, "log_messages", []).dtypes


def test_kafka_options_set_rate_limit_and_tolerate_expired_offsets():
    assert kafka_options("broker.example:9092", ["a", "b"], "latest", 500, None) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }


@pytest.mark.parametrize(("start", "offset"), [("earliest", 10), ("latest", 14)])
def test_default_start_applies_only_to_groups_without_consumed_offsets(
    spark, start, offset
):
    assert sorted_rows(
        get_start_positions(spark, start).drop("topic", "partition_id")
    ) == [
        ("expired", "consumed", 10, True),
        ("fresh", start, offset, False),
        ("steady", "processed", 11, False),
    ]


def test_consumer_group_resumes_from_its_start_position(spark, tmp_path):
    positions_df = get_start_positions(spark, "earliest")
    assert json.loads(kafka_starting_offsets(positions_df, "steady")) == {
        "access": {"0": 11}
    }
    deliver(tmp_path / "inbox", MESSAGES)
    feed = unread_messages(
        archive_feed(spark, f"{tmp_path}/inbox"), positions_df, "steady"
    )
    assert (
        sorted_rows(MessageArchive(spark, str(tmp_path)).catch_up(feed).messages.read())
        == MESSAGES[1:]
    )
