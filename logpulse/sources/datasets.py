"""Stored datasets and their declared schemas. Each is stored as NAME.parquet in a data directory."""

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = "topic string, partition_id bigint, msg_offset bigint, received_at timestamp, msg_key binary, payload binary"
SCHEMAS = {
    "log_messages": MESSAGE_SCHEMA,
    "incident_messages": MESSAGE_SCHEMA,
    "log_files": "host string, file_name string, line_no bigint, line string",
    "offset_commits": (
        "commit_id bigint, consumer_group string, topic string, partition_id bigint, kind string, "
        "committed_offset bigint, committed_at timestamp"
    ),
    "request_history": (
        "request_id bigint, ts timestamp, ip string, method string, path string, status int, device_id string, "
        "latency double"
    ),
    "api_requests": "request_id bigint, ts timestamp, method string, path string",
    "ip_verdicts": "verdict_id bigint, ip string, abusive boolean, reviewed_at timestamp",
    "ip_range_lines": "line_no bigint, line string",
    "ip_range_lines_next": "line_no bigint, line string",
}

PARTITION_KEY = ["topic", "partition_id"]
MESSAGE_KEY = [*PARTITION_KEY, "msg_offset"]


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))
