"""Streaming sources of log messages. Each has the columns of `MESSAGE_SCHEMA` and a configurable rate limit."""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part

from logpulse.filesystem import is_file
from logpulse.sources.datasets import MESSAGE_SCHEMA, dataset_path

# Default rate limits, so that a job starting on a large backlog does not read it all in one micro-batch.
BYTES_PER_BATCH = 32 * 2**30
MESSAGES_PER_BATCH = 50_000_000


def kafka_feed(
    spark: SparkSession,
    brokers: str,
    topics: Sequence[str],
    starting_offsets: str = "earliest",
    max_messages_per_batch: int = MESSAGES_PER_BATCH,
    min_partitions: int | None = None,
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Stream all partitions of `topics`. Requires Spark's Kafka connector on the classpath.

    `starting_offsets` applies only to the first run: 'earliest', 'latest' or the connector's offsets JSON. Unless
    `fail_on_data_loss` is set, offsets that the broker no longer retains do not fail the query; it continues from
    the available offsets.
    """
    options = kafka_options(
        brokers,
        topics,
        starting_offsets,
        max_messages_per_batch,
        min_partitions,
        fail_on_data_loss,
    )
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def kafka_options(
    brokers: str,
    topics: Sequence[str],
    starting_offsets: str,
    max_messages_per_batch: int,
    min_partitions: int | None,
    fail_on_data_loss: bool = False,
) -> dict[str, str]:
    """Build the Kafka connector options for `kafka_feed`."""
    return _non_null_options(
        {
            "kafka.bootstrap.servers": brokers,
            "subscribe": ",".join(topics),
            "startingOffsets": starting_offsets,
            "failOnDataLoss": str(fail_on_data_loss).lower(),
            "maxOffsetsPerTrigger": max_messages_per_batch,
            "minPartitions": min_partitions,
        }
    )


def kafka_starting_offsets(positions: DataFrame, consumer_group: str) -> str | None:
    """Return a consumer group's `start_positions` as `starting_offsets` for `kafka_feed`, or None if it has none.

    The result is a JSON string with one offset per partition. The connector rejects it if any partition is missing.
    """
    offsets = defaultdict(dict)
    for row in positions.filter(col("consumer_group") == consumer_group).collect():
        offsets[row.topic][str(row.partition_id)] = row.start_offset
    return json.dumps(offsets, sort_keys=True) if offsets else None


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to `MESSAGE_SCHEMA`."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("received_at"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
    )


def archive_feed(
    spark: SparkSession,
    path: str,
    max_files_per_batch: int | None = None,
    max_bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream messages from a Parquet file or directory. The file limit, if set, overrides the byte limit."""
    if is_file(spark, path):
        # The file stream source accepts a single file only as a glob pattern.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    rate_limits = _rate_limit_options(max_files_per_batch, max_bytes_per_batch)
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**rate_limits).parquet(path)


def dataset_feed(
    spark: SparkSession, data_dir: str, max_bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the `log_messages` dataset from `data_dir`."""
    return archive_feed(
        spark,
        dataset_path(data_dir, "log_messages"),
        max_bytes_per_batch=max_bytes_per_batch,
    )


def log_file_feed(
    spark: SparkSession, log_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files laid out as LOG_DIR/HOST/FILE.

    `received_at` is the file's modification time. Lines have no offset, so the offset ledger does not track them.
    """
    reader = spark.readStream.options(
        **_rate_limit_options(max_files_per_batch, BYTES_PER_BATCH)
    )
    return reader.text(log_dir, lineSep="\n", recursiveFileLookup=True).select(
        lit("files").alias("topic"),
        lit(0).cast("bigint").alias("partition_id"),
        lit(None).cast("bigint").alias("msg_offset"),
        col("_metadata.file_modification_time").alias("received_at"),
        split_part("_metadata.file_path", lit("/"), lit(-2))
        .cast("binary")
        .alias("msg_key"),
        col("value").cast("binary").alias("payload"),
    )


def with_heartbeat(messages: DataFrame) -> DataFrame:
    """Add one heartbeat row per second, with the current time as `received_at` and all other columns null.

    An idle source triggers no micro-batches. Heartbeats let the monitor report idle minutes as they pass instead of
    waiting for traffic to resume.
    """
    heartbeats = (
        messages.sparkSession.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
    )
    return messages.unionByName(
        heartbeats.select(col("timestamp").alias("received_at")),
        allowMissingColumns=True,
    )


def is_heartbeat() -> Column:
    return col("topic").isNull()


def _rate_limit_options(max_files: int | None, max_bytes: int) -> dict[str, str]:
    return (
        {"maxFilesPerTrigger": str(max_files)}
        if max_files
        else {"maxBytesPerTrigger": str(max_bytes)}
    )


def _non_null_options(options: dict[str, object]) -> dict[str, str]:
    return {name: str(value) for name, value in options.items() if value is not None}
