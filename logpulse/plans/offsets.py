"""Plans that audit the broker's partitions and their consumers."""

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import offsets
from logpulse.plans import inputs


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest stored offset and the next offset to read for each partition."""
    return offsets.partition_offsets(inputs.messages(spark, data_dir))


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resume offset and backlog for each consumer group and partition."""
    messages_df = inputs.messages(spark, data_dir)
    return offsets.with_backlog(
        offsets.start_positions(inputs.commits(spark, data_dir), messages_df),
        messages_df,
    )


def unread_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that the 'monitor' consumer group will receive on restart."""
    messages_df = inputs.messages(spark, data_dir)
    start_offsets_df = offsets.start_positions(
        inputs.commits(spark, data_dir), messages_df
    )
    return offsets.unread_messages(messages_df, start_offsets_df, "monitor")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current lag for each consumer group and partition."""
    return offsets.consumer_lag(
        inputs.commits(spark, data_dir), inputs.messages(spark, data_dir)
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's lag at every commit, in messages and in seconds."""
    return offsets.consumer_lag_history(
        inputs.commits(spark, data_dir), inputs.messages(spark, data_dir)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the stored messages."""
    return offsets.offset_gaps(inputs.messages(spark, data_dir))


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restarts that rewound a consumer's offset, and the messages each may have double counted."""
    return offsets.offset_rewinds(
        inputs.commits(spark, data_dir), inputs.messages(spark, data_dir)
    )
