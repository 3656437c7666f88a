"""Base classes for streaming jobs, providing an output directory, checkpointing and idempotent batch replay."""

import math
from abc import ABC, abstractmethod
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logpulse.filesystem import list_names
from logpulse.session import cached, clone_with_settings
from logpulse.sinks.tables import WriteId

# Keep this low: every state store partition writes files in every batch, and a batch updates only a few windows.
STATE_PARTITIONS = 4


class StreamJob(ABC):
    """A streaming job that merges each micro-batch of messages into tables under `output_dir`.

    Spark commits a batch only after `update` returns, and replays an uncommitted batch on restart.
    Every write carries the batch's write ID, so a replay completes the first attempt without duplicating writes.
    """

    _output_mode = "append"

    def __init__(
        self, spark: SparkSession, output_dir: str, checkpoint: str | None = None
    ):
        self.spark = spark
        self.folder = output_dir
        self._checkpoint = checkpoint or f"{output_dir}/checkpoint"
        self._batches_left = math.inf

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before each micro-batch is written."""

    @abstractmethod
    def update(self, batch_df: DataFrame, write_id: WriteId) -> None:
        """Apply one micro-batch of prepared rows to the job's tables."""

    def has_checkpoint(self) -> bool:
        """Return whether an earlier run has checkpointed source offsets."""
        return bool(list_names(self.spark, f"{self._checkpoint}/offsets"))

    def start(
        self, messages: DataFrame, trigger_interval: str = "60 seconds"
    ) -> StreamingQuery:
        """Start the query from the last checkpoint, running a micro-batch every `trigger_interval`."""
        self._batches_left = math.inf
        return self._launch(messages, processingTime=trigger_interval)

    def catch_up(self, messages: DataFrame, max_batches: float = math.inf) -> Self:
        """Process all data available since the last checkpoint, up to `max_batches` micro-batches, then stop."""
        self._batches_left = max_batches
        try:
            self._launch(messages, availableNow=True).awaitTermination()
        except StreamingQueryException:
            if self._batches_left >= 0:
                raise
        return self

    def _launch(self, messages: DataFrame, **trigger_options) -> StreamingQuery:
        writer = (
            self.prepare(messages)
            .writeStream.outputMode(self._output_mode)
            .trigger(**trigger_options)
        )
        return (
            writer.option("checkpointLocation", self._checkpoint)
            .foreachBatch(self._take)
            .start()
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._batches_left -= 1
        if self._batches_left < 0:
            raise InterruptedError("this batch is left for the next run")
        # Batch IDs restart from 0 with a new checkpoint, so the write ID also includes the query ID.
        self._apply(
            batch_df,
            WriteId(
                self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            ),
        )

    def _apply(self, batch_df: DataFrame, write_id: WriteId) -> None:
        self.update(batch_df, write_id)


class WindowedStreamJob(StreamJob):
    """A job that aggregates `received_at` windows in Spark's state store and passes changed windows to `update`.

    State is one small row per window, regardless of traffic. There is no watermark by default. Setting
    `max_lateness`, such as '2 hours', evicts older windows from the state and drops late messages for them.
    """

    _output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, max_lateness: str | None = None
    ):
        super().__init__(spark, output_dir)
        self._max_lateness = max_lateness

    def _launch(self, messages: DataFrame, **trigger_options) -> StreamingQuery:
        if self._max_lateness:
            messages = messages.withWatermark("received_at", self._max_lateness)
        return super()._launch(
            clone_with_settings(
                messages, {"spark.sql.shuffle.partitions": STATE_PARTITIONS}
            ),
            **trigger_options,
        )

    def _apply(self, batch_df: DataFrame, write_id: WriteId) -> None:
        with cached(batch_df) as windows:
            # The state store commits only if the batch is fully consumed, even on a replay with nothing left to write.
            if windows.count():
                super()._apply(windows, write_id)
