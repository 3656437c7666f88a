"""Long-term maintenance of the monitor's reports: backfills between runs, checkpoint loss, history and retention."""

import json
from dataclasses import replace
from datetime import UTC
from importlib import resources
from pathlib import Path

import pytest
from pyspark.sql.functions import collect_list, sort_array, unix_seconds

from logpulse.functions.clock import HOUR, MINUTE
from logpulse.operators.geolocation import RangeIndex
from logpulse.operators.offsets import consumer_lag
from logpulse.operators.ranges import load_ip_ranges
from logpulse.plans import live
from logpulse.settings import parse_settings
from logpulse.sources.feeds import archive_feed
from tests.comparison import assert_same_rows, sorted_rows, sql_rows
from tests.estimates import assert_count_is_close
from tests.samples import at, deliver, create_df

AUDIT_SETTINGS = parse_settings(
    (resources.files("logpulse") / "conf" / "audit.properties").read_text()
)


@pytest.fixture(scope="module")
def index(spark):
    return RangeIndex(load_ip_ranges(create_df(spark, "ip_range_lines", [])))


def catch_up(job, base_dir, messages):
    deliver(base_dir / "inbox", messages)
    return job.catch_up(archive_feed(job.spark, f"{base_dir}/inbox"))


def data_files(base_dir: Path) -> set[Path]:
    return {file for file in base_dir.rglob("*.parquet") if "inbox" not in file.parts}


class RecordingReceiver:
    """A receiver that records the minute timestamps of the latest delivery, grouped by job."""

    def deliver(self, payloads):
        self.by_job = dict(
            sorted_rows(
                payloads.groupBy("job").agg(
                    sort_array(collect_list(unix_seconds("time")))
                )
            )
        )

    def since_midnight(self) -> dict[str, list[int]]:
        midnight = at(0).replace(tzinfo=UTC).timestamp()
        return {
            job: [(ts - midnight) // MINUTE for ts in timestamps]
            for job, timestamps in self.by_job.items()
        }


def test_merged_reports_prefer_files_over_messages_per_host_and_minute(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    merged_requests_sql = """(SELECT time, ip, status, device_id, latency FROM file_requests UNION ALL
                  SELECT log_minute, ip, status, device_id, latency FROM requests r
                  WHERE NOT EXISTS (FROM file_requests f WHERE f.host = r.host AND f.time = r.log_minute))"""
    expected = sql_rows(
        data_dir,
        "requests, file_requests",
        f"""SELECT time, pv, errors, uv, percentile_of(xs, 0.99), percentile_of(xs, 0.5), abnormal, pv AS located,
                   sum(new) OVER (PARTITION BY (time + INTERVAL 8 HOUR)::DATE ORDER BY time)::BIGINT
            FROM (SELECT time, count(*) AS pv, count(*) FILTER (status >= 400) AS errors,
                         count(DISTINCT device_id) AS uv, list_sort(list(latency) FILTER (latency IS NOT NULL)) AS xs,
                         count(DISTINCT ip) FILTER (frequency > 50) AS abnormal,
                         count(DISTINCT device_id) FILTER (time = arrival) AS new
                  FROM (SELECT *, count(*) OVER (PARTITION BY time, ip) AS frequency,
                               min(time) OVER (PARTITION BY device_id, (time + INTERVAL 8 HOUR)::DATE) AS arrival
                        FROM {merged_requests_sql})
                  GROUP BY time)""",
    )
    merged = live.monitor_backfill_merge(spark, data_dir).toArrow()
    assert_same_rows(merged.drop_columns("uv_day"), [row[:-1] for row in expected])
    for (_, estimate), row in zip(
        sorted_rows(merged.select(["time", "uv_day"])), expected
    ):
        assert_count_is_close(estimate, row[-1])
