"""Sessionization of each device's requests by inactivity gap."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, lit, timestamp_seconds

from logpulse.functions.clock import HOUR, seconds_between, window_start
from logpulse.functions.requests import is_error, is_identified
from logpulse.operators.joins import join_salted
from logpulse.operators.journeys import SESSION_GAP
from logpulse.operators.ordering import sessionize_intervals
from logpulse.operators.parsing import LogFormat, parse_messages
from logpulse.periods import Period, covering_periods
from logpulse.session import cached
from logpulse.sinks.tables import WriteId, Table
from logpulse.streaming.job import StreamJob

_SESSION = ["device_id", "first_ts", "last_ts"]


class VisitorSessions(StreamJob):
    """Maintains event-time sessions per device. A late request can extend a session or merge two sessions.

    The table stores one row per session and IP, so distinct IPs can still be counted after sessions merge and row
    size stays bounded. Spark's built-in session windows would require a watermark, which drops late requests.
    Sessions are partitioned by end hour, and each batch reads only the partitions that it could affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_gap: int = SESSION_GAP,
        log_format: LogFormat = LogFormat(),
    ):
        super().__init__(spark, output_dir)
        self._max_gap = max_gap
        self._log_format = log_format
        schema = "device_id string, first_ts timestamp, last_ts timestamp, ip string, requests bigint, errors bigint"
        partition_options = {"time_column": "last_ts", "partition_seconds": HOUR}
        self._parts = Table(
            spark,
            f"{output_dir}/session_addresses",
            schema,
            [*_SESSION, "ip"],
            **partition_options,
        )
        self._longest = Table(spark, f"{output_dir}/longest_session", "seconds bigint")

    def prepare(self, messages: DataFrame) -> DataFrame:
        requests = parse_messages(messages, self._log_format)
        return requests.filter(is_identified("device_id")).select(
            "device_id", "ip", "ts", "status"
        )

    def update(self, batch_df: DataFrame, write_id: WriteId) -> None:
        with cached(self._fragments(batch_df)) as new_df:
            candidates_df = self._within_reach(covering_periods(new_df, "first_ts"))
            with (
                cached(
                    candidates_df.join(
                        new_df.select("device_id").distinct(), "device_id", "left_semi"
                    )
                ) as existing_df,
                cached(self._merge(existing_df.unionByName(new_df))) as merged_df,
            ):
                durations = merged_df.select(
                    ceil(seconds_between("first_ts", "last_ts")).alias("seconds")
                )
                self._longest.replace(
                    self._longest.read()
                    .union(durations)
                    .agg(F.max("seconds").alias("seconds")),
                    write_id,
                )
                self._parts.upsert(merged_df, write_id, instead_of=existing_df)

    def sessions(self) -> DataFrame:
        """Return all sessions, including open ones, as (device_id, first_ts, last_ts, requests, errors, ips)."""
        agg_exprs = [
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            count("*").alias("ips"),
        ]
        return self._parts.read().groupBy(*_SESSION).agg(*agg_exprs)

    def _fragments(self, requests: DataFrame) -> DataFrame:
        """Pre-aggregate partial sessions per time bucket. A bucket spans only `max_gap`, so no sort is needed."""
        return (
            requests.groupBy(
                "device_id", "ip", window_start("ts", self._max_gap).alias("slot")
            )
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count("*").alias("requests"),
                count_if(is_error()).alias("errors"),
            )
            .drop("slot")
        )

    def _within_reach(self, start_periods: Sequence[Period]) -> DataFrame:
        """Return stored sessions that could merge with a partial session starting within `start_periods`."""
        search_periods = [
            period.widened(before=self._max_gap, after=2 * self._max_gap)
            for period in start_periods
        ]
        max_duration = self._longest.read().agg(F.max("seconds")).first()[0] or 0
        overlap_conditions = [
            (col("last_ts") >= timestamp_seconds(lit(first)))
            & (col("first_ts") <= timestamp_seconds(lit(last)))
            for first, last in search_periods
        ]
        candidates_df = self._parts.read(
            [period.widened(after=max_duration) for period in search_periods]
        )
        return candidates_df.filter(reduce(or_, overlap_conditions, lit(False)))

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        session_bounds = sessionize_intervals(
            partial_sessions, ["device_id"], self._max_gap
        )
        bucketed_df = partial_sessions.withColumn(
            "slot", window_start("first_ts", self._max_gap)
        ).drop("first_ts", "last_ts")
        return (
            join_salted(bucketed_df, session_bounds, ["device_id", "slot"])
            .groupBy(*_SESSION, "ip")
            .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
        )
