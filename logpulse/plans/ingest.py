"""Plans that parse messages and log files into requests and audit log delivery."""

from pyspark.sql import DataFrame, SparkSession

from logpulse.jobs.ingest import load_requests, quarantine, reconcile, run_handler
from logpulse.operators import parsing, shipping
from logpulse.operators.handlers import AGENT_PAIRS_TYPE, agent_pairs_handler
from logpulse.plans import inputs
from logpulse.sources.datasets import MESSAGE_KEY
from logpulse.workspace import new_folder


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each non-null message payload to text."""
    return parsing.decode_payload(inputs.messages(spark, data_dir)).select(
        *MESSAGE_KEY, "line"
    )


def filter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collected log lines that contain GET or POST."""
    return parsing.filter_requests(inputs.log_files(spark, data_dir))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the broker's messages into a typed request table."""
    return load_requests(
        inputs.messages(spark, data_dir), new_folder(spark, "requests")
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine skipped, rejected and partially parsed messages, recording the reason for each."""
    quarantined = quarantine(
        inputs.messages(spark, data_dir), new_folder(spark, "quarantine")
    )
    return quarantined.select(*MESSAGE_KEY, "reason", "field_count", "counted")


def handle_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's user agent with a Python handler and record any failures."""
    results = run_handler(
        inputs.messages(spark, data_dir),
        consumer="monitor",
        failures_path=new_folder(spark, "handler_failures"),
        handler=agent_pairs_handler(),
        result_type=AGENT_PAIRS_TYPE,
    )
    return results.select(*MESSAGE_KEY, "msg_key", "consumer", "payload.*")


def union_log_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the broker topics and collected files into one feed, tagging each line with its source."""
    return shipping.union_logs(
        shipping.broker_lines(inputs.messages(spark, data_dir)),
        shipping.file_lines(inputs.log_files(spark, data_dir)),
    )


def arrival_delay_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delay per host, to help choose the allowed delay and detect clock skew."""
    return shipping.arrival_delay_by_host(inputs.message_requests(spark, data_dir))


def arrival_versus_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-minute request counts by arrival time and by log time."""
    return shipping.arrival_versus_log_time(inputs.message_requests(spark, data_dir))


def file_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines lost or duplicated between the hosts' files and the broker, and store the lost lines for replay."""
    files = inputs.log_files(spark, data_dir)
    messages = inputs.messages(spark, data_dir)
    return reconcile(files, messages, new_folder(spark, "lost_lines"))
