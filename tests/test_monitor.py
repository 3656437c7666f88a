"""Streaming monitor tests using a few minutes of traffic around midnight, small enough to verify by hand."""

import queue
from collections import Counter
from datetime import timedelta

import pytest
from logpulse.operators.parsing import parse_messages
from logpulse.operators.ranges import load_ip_ranges
from logpulse.operators.windows import window_counts
from logpulse.plans import live
from logpulse.sources.feeds import archive_feed
from logpulse.streaming import drill
from logpulse.streaming.ingest import MessageArchive, MessageVolume
from tests.comparison import sorted_rows
from tests.estimates import assert_count_is_close
from tests.samples import at, deliver, log_line, message

REQUESTS = [
    (-120, "10.0.0.0", "GET /a", 200, "d1", 0.1),
    (-110, "10.0.0.0", "GET /a", 399, "d1", 0.2),
    (-100, "10.0.0.0", "POST /b", 400, "d2", 0.3),
    (-90, "10.0.0.255", "GET /c", 404, "d2", 0.4),
    (-80, "10.0.0.255", "PUT /TARGET", 500, "d3", 1.0),
    (-61, "10.0.1.1", "HEAD /h", 200, "d9", 9.0),
    (-60, "10.0.1.1", "GET /a", 502, "d1", 0.5),
    (-30, "192.0.2.1", "GET /a", 200, "", "-"),
    (60, "10.0.2.1", "GET /a", 200, "d1", 0.7),
]
MESSAGES = [
    message(offset, request[0], log_line(*request))
    for offset, request in enumerate(REQUESTS)
]
RANGES = [
    "167772160 167772415 中国 - 东岭",
    "167772160 167772671 Avel - *",
    "167772672 167772927 中国 - *",
]


def make_feed(spark, base_dir, *batches):
    for messages in batches:
        deliver(base_dir / "inbox", messages)
    return archive_feed(spark, str(base_dir / "inbox"), max_files_per_batch=1)


def test_archive_ingestion_is_idempotent(spark, tmp_path):
    archive = MessageArchive(spark, str(tmp_path)).catch_up(
        make_feed(spark, tmp_path, MESSAGES, MESSAGES)
    )
    assert sorted_rows(archive.messages.read()) == MESSAGES


def test_drops_messages_beyond_max_lateness(spark, tmp_path):
    job = MessageVolume(spark, str(tmp_path), seconds=3_600, max_lateness="10 minutes")
    query = job.start(
        make_feed(spark, tmp_path, [message(0, 0, "a"), message(1, 7_200, "b")]),
        "0 seconds",
    )
    try:
        query.processAllAvailable()
        deliver(tmp_path / "inbox", [message(2, 1, "too late"), message(3, 7_201, "c")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(job.windows.read().select("time", "messages")) == [
        (at(0), 1),
        (at(3_600), 0),
        (at(7_200), 2),
    ]


def test_stateful_job_does_not_modify_caller_session_config(spark, tmp_path):
    conf_key = "spark.sql.shuffle.partitions"
    conf_values = []

    class MessageVolumeSpy(MessageVolume):
        def prepare(self, messages_df):
            conf_values.append(
                (spark.conf.get(conf_key), messages_df.sparkSession.conf.get(conf_key))
            )
            return super().prepare(messages_df)

    MessageVolumeSpy(spark, str(tmp_path)).catch_up(
        make_feed(spark, tmp_path, MESSAGES)
    )
    assert (
        conf_values == [("8", "4")]
        and len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 4
    )


def test_watermarked_counts_emit_each_closed_window_once(spark, tmp_path):
    counts_df = window_counts(
        parse_messages(make_feed(spark, tmp_path, MESSAGES)),
        ["ip"],
        watermark="90 seconds",
    )
    writer = counts_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    ).trigger(availableNow=True)
    writer.start(f"{tmp_path}/counts").awaitTermination()
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/counts")) == [
        (at(-120), "10.0.0.0", 3),
        (at(-120), "10.0.0.255", 2),
    ]


@pytest.fixture(scope="module")
def unbroken_run(spark, odd_data):
    return live.traffic_monitor_stream(spark, odd_data)


def test_two_batch_feed_splits_directory_without_copying(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(drill, "new_folder", None)
    make_feed(spark, tmp_path, MESSAGES[:3], MESSAGES[3:6], MESSAGES[6:])
    feed = drill.two_batch_feed(spark, f"{tmp_path}/inbox")
    assert (
        MessageArchive(spark, str(tmp_path))
        .catch_up(feed, max_batches=1)
        .messages.read()
        .count()
        == 6
    )
    assert (
        sorted_rows(MessageArchive(spark, str(tmp_path)).catch_up(feed).messages.read())
        == MESSAGES
    )


def test_restart_recovery_matches_uninterrupted_run(spark, unbroken_run, odd_data):
    daily_totals = {}
    for (
        ts,
        requests,
        errors,
        visitors,
        slowest,
        _,
        cumulative_visitors,
        abnormal,
        _,
        geolocated,
    ) in sorted_rows(unbroken_run):
        totals = daily_totals.setdefault((ts + timedelta(hours=8)).date(), Counter())
        totals.update(
            dict(
                enumerate(
                    [
                        1,
                        requests,
                        errors,
                        visitors,
                        slowest is not None,
                        abnormal,
                        geolocated,
                    ]
                )
            )
        )
        totals["visitors"] = cumulative_visitors
    recovered_rows = sorted_rows(live.monitor_restart_recovery(spark, odd_data))
    assert [row[0] for row in recovered_rows] == list(daily_totals)
    for day, *exact_counts, visitors in recovered_rows:
        assert exact_counts == [daily_totals[day][i] for i in range(len(exact_counts))]
        assert_count_is_close(visitors, daily_totals[day]["visitors"])
