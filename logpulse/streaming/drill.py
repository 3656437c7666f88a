"""A recovery drill that uses real messages and storage to show that the monitor recovers from a mid-stream failure."""

import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from logpulse.periods import Period
from logpulse.sinks.tables import WriteId
from logpulse.sources.datasets import MESSAGE_KEY, MESSAGE_SCHEMA
from logpulse.sources.feeds import archive_feed
from logpulse.streaming.monitor import TrafficMonitor
from logpulse.workspace import new_folder


class _InterruptedMonitor(TrafficMonitor):
    """Fails after writing its first batch, before progress is committed to the offset ledger or Spark's checkpoint."""

    interrupted = False

    def _record_progress(
        self, inspected_df: DataFrame, span: Period | None, write_id: WriteId
    ) -> None:
        self.interrupted = True
        raise InterruptedError("planned stop of the recovery drill")


def two_batch_feed(spark: SparkSession, path: str) -> DataFrame:
    """Stream the messages at `path` in two micro-batches, so that a job can be interrupted between them.

    A micro-batch reads whole files, so a single input file is first split in two. Multiple files are read in place.
    """
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    num_files = len(messages.inputFiles())
    if num_files == 1:
        path = new_folder(spark, "halves")
        messages.repartitionByRange(2, xxhash64(*MESSAGE_KEY)).write.parquet(path)
    return archive_feed(spark, path, max_files_per_batch=math.ceil(num_files / 2))


def recovery_drill(messages: DataFrame, output_dir: str, **options) -> TrafficMonitor:
    """Interrupt a monitor configured with `options` in its first batch, restart it and return it once caught up.

    `output_dir` must be a new directory.
    """
    first_run = _InterruptedMonitor(messages.sparkSession, output_dir, **options)
    try:
        first_run.catch_up(messages)
    except StreamingQueryException:
        if not first_run.interrupted:
            raise
    return TrafficMonitor(messages.sparkSession, output_dir, **options).catch_up(
        messages
    )
