"""Persistent watchlist of IP addresses that exceeded the per-minute rate limit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from logpulse.operators.parsing import parse_messages
from logpulse.operators.traffic import sum_requests_where
from logpulse.operators.windows import window_counts
from logpulse.periods import covering_periods
from logpulse.session import cached
from logpulse.settings import ReportSettings
from logpulse.sinks.tables import WriteId, AppendOnlyTable, Table
from logpulse.streaming.job import StreamJob

WATCHLIST_SCHEMA = (
    "ip string, offences bigint, first_time timestamp, last_time timestamp, offending_requests bigint, "
    "peak_frequency bigint, peak_time timestamp"
)


class Watchlist(StreamJob):
    """Maintains one row in `entries` per offending IP. An offence is an arrival minute over the rate limit."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        settings: ReportSettings = ReportSettings(),
    ):
        super().__init__(spark, base_dir)
        self._settings = settings
        schema = "time timestamp, ip string, requests bigint, batch string"
        self._tally = AppendOnlyTable(spark, f"{base_dir}/tallies/ip", schema, "time")
        self.entries = Table(spark, f"{base_dir}/watchlist", WATCHLIST_SCHEMA, ["ip"])

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages, self._settings.log_format).select(
            "received_at", "ip"
        )

    def update(self, batch_df: DataFrame, write_id: WriteId) -> None:
        with cached(window_counts(batch_df, ["ip"], "received_at")) as counts:
            periods = covering_periods(counts, "time")
            if not periods:
                return
            self._tally.append(
                counts.withColumn("batch", lit(str(write_id))), write_id, periods
            )
        deltas = (
            self._offence_changes(self._tally.read(periods), write_id)
            .groupBy("ip")
            .agg(*_merge_aggregates())
        )
        self.entries.accumulate(deltas, _merge_aggregates(), write_id)

    def _offence_changes(self, counts: DataFrame, write_id: WriteId) -> DataFrame:
        """Return this batch's delta for each offence. A minute already over the limit adds only its new requests."""
        frequency = col("frequency")
        added = col("added")
        in_batch = col("batch") == str(write_id)
        already_flagged = frequency - added > self._settings.threshold
        return (
            counts.groupBy("time", "ip")
            .agg(
                F.sum("requests").alias("frequency"),
                sum_requests_where(in_batch).alias("added"),
            )
            .filter((frequency > self._settings.threshold) & (added > 0))
            .withColumns(
                {
                    "offences": when(already_flagged, 0).otherwise(1),
                    "offending_requests": when(already_flagged, added).otherwise(
                        frequency
                    ),
                    "peak_frequency": frequency,
                    **dict.fromkeys(
                        ("first_time", "last_time", "peak_time"), col("time")
                    ),
                }
            )
        )


def _merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge an IP's records into a single row."""
    return [
        F.sum("offences").alias("offences"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("offending_requests").alias("offending_requests"),
        F.max("peak_frequency").alias("peak_frequency"),
        min_by("peak_time", struct(-col("peak_frequency"), "peak_time")).alias(
            "peak_time"
        ),
    ]
