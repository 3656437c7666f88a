"""Streaming jobs over raw messages: offset tracking, archiving, volume metrics and inactive host detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead

from logpulse.functions.clock import MINUTE, seconds_between
from logpulse.functions.requests import source_host
from logpulse.operators.offsets import partition_offsets
from logpulse.operators.ordering import sessionize_intervals
from logpulse.operators.traffic import message_volume
from logpulse.operators.windows import fill_idle_windows
from logpulse.periods import Period, covering_periods, windows_in, add_gap_periods
from logpulse.sinks.tables import WriteId, AppendOnlyTable, Table
from logpulse.sources.datasets import MESSAGE_KEY, MESSAGE_SCHEMA, PARTITION_KEY
from logpulse.streaming.job import StreamJob, WindowedStreamJob


class OffsetLedger(StreamJob):
    """Tracks the highest processed offset of each partition in `entries`. Offsets never decrease."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "topic string, partition_id bigint, processed_offset bigint, resume_offset bigint"
        self.entries = Table(spark, f"{output_dir}/offsets", schema)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*MESSAGE_KEY)

    def update(self, batch_df: DataFrame, write_id: WriteId) -> None:
        self.advance(batch_df, write_id)

    def advance(
        self, messages: DataFrame, write_id: WriteId, span: Period | None = None
    ) -> None:
        """Commit the offsets of `messages`, along with the time `span` that they cover."""
        max_offsets = [
            F.max(name).alias(name) for name in ("processed_offset", "resume_offset")
        ]
        combined_df = self.entries.read().unionByName(partition_offsets(messages))
        self.entries.replace(
            combined_df.groupBy(*PARTITION_KEY).agg(*max_offsets), write_id, span
        )


class MessageArchive(StreamJob):
    """Archives each message to `messages` exactly once, no matter how late a duplicate arrives.

    Duplicates share the same `received_at`, so each batch is deduplicated only against archived keys for the minutes
    it covers, and no set of IDs has to be held in memory.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.messages = AppendOnlyTable(
            spark, f"{output_dir}/archive", MESSAGE_SCHEMA, "received_at"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*self.messages.schema.names)

    def update(self, batch_df: DataFrame, write_id: WriteId) -> None:
        periods = covering_periods(batch_df, "received_at")
        if periods:
            new_messages = batch_df.distinct().join(
                self.messages.read(periods), MESSAGE_KEY, "left_anti"
            )
            self.messages.append(new_messages, write_id, periods)


class MessageVolume(WindowedStreamJob):
    """Tracks the count and size of raw messages per window in `windows`, zero-filling idle windows."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        seconds: int = 30,
        max_lateness: str | None = None,
    ):
        super().__init__(spark, output_dir, max_lateness)
        self._seconds = seconds
        schema = "time timestamp, messages bigint, null_payloads bigint, payload_bytes bigint"
        self.windows = Table(
            spark, f"{output_dir}/message_volume", schema, ["time"], time_column="time"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return message_volume(messages, self._seconds)

    def update(self, batch_df: DataFrame, write_id: WriteId) -> None:
        periods = add_gap_periods(
            covering_periods(batch_df, "time"), self.windows.span(), self._seconds
        )
        all_windows = windows_in(self.spark, periods, self._seconds)
        missing_windows = all_windows.join(
            self.windows.read(periods), "time", "left_anti"
        )
        windows_to_upsert = missing_windows.union(batch_df.select("time")).distinct()
        self.windows.upsert(fill_idle_windows(batch_df, windows_to_upsert), write_id)


class SilentHosts(StreamJob):
    """Detects gaps longer than `max_gap` seconds in each web host's messages.

    State is stored as one row per activity interval, so a late message can still shorten or split a gap.
    """

    def __init__(self, spark: SparkSession, output_dir: str, max_gap: int = 5 * MINUTE):
        super().__init__(spark, output_dir)
        self._max_gap = max_gap
        schema = (
            "host string, first_ts timestamp, last_ts timestamp, heard_again timestamp"
        )
        self._spells = Table(spark, f"{output_dir}/host_activity", schema)

    def prepare(self, messages: DataFrame) -> DataFrame:
        received_at = col("received_at")
        return messages.select(
            source_host().alias("host"),
            received_at.alias("first_ts"),
            received_at.alias("last_ts"),
        )

    def update(self, batch_df: DataFrame, write_id: WriteId) -> None:
        intervals = sessionize_intervals(
            self._spells.read().drop("heard_again").unionByName(batch_df),
            ["host"],
            self._max_gap,
        )
        next_start = lead("first_ts").over(
            Window.partitionBy("host").orderBy("first_ts")
        )
        self._spells.replace(
            intervals.drop("slot").distinct().withColumn("heard_again", next_start),
            write_id,
        )

    def silences(self) -> DataFrame:
        """Return (host, last_heard, heard_again, silent_seconds). Open gaps are measured to the stream's latest message."""
        intervals = self._spells.read()
        latest_ts = intervals.agg(F.max("last_ts")).scalar()
        return intervals.select(
            "host",
            col("last_ts").alias("last_heard"),
            "heard_again",
            seconds_between("last_ts", coalesce("heard_again", latest_ts)).alias(
                "silent_seconds"
            ),
        ).filter(col("silent_seconds") > self._max_gap)
