"""Ingest stored messages into tables of parsed requests, invalid messages, lost lines and handler failures."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from logpulse.operators.handlers import (
    Handler,
    filter_failures,
    filter_successes,
    map_payload,
)
from logpulse.operators.parsing import LogFormat, validate_messages, parse_messages
from logpulse.operators.shipping import (
    compare_lines,
    lost_lines,
    reconciliation_by_hour,
)
from logpulse.sinks.tables import publish
from logpulse.sources.datasets import MESSAGE_KEY
from logpulse.workspace import materialize

REQUEST_COLUMNS = ["ts", "ip", "method", "path", "status", "device_id", "latency"]


def load_requests(
    messages: DataFrame, path: str, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Overwrite the table at `path` with the typed requests parsed from `messages`, and return it."""
    return publish(
        parse_messages(messages, log_format).select(
            *MESSAGE_KEY, "received_at", *REQUEST_COLUMNS
        ),
        path,
    )


def quarantine(
    messages: DataFrame, path: str, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Overwrite the table at `path` with the full invalid messages and their failure reasons, and return it."""
    invalid = validate_messages(messages, log_format).filter(col("reason").isNotNull())
    return publish(
        invalid.select(*messages.columns, "reason", "field_count", "counted"), path
    )


def reconcile(
    files: DataFrame,
    messages: DataFrame,
    lost_path: str,
    log_format: LogFormat = LogFormat(),
) -> DataFrame:
    """Overwrite the table at `lost_path` with the lines that never reached the broker, and return hourly counts."""
    comparison = materialize(compare_lines(files, messages, log_format))
    publish(lost_lines(files, comparison), lost_path)
    return reconciliation_by_hour(comparison)


def run_handler(
    messages: DataFrame,
    consumer: str,
    failures_path: str,
    handler: Handler | None = None,
    result_type: str = "binary",
    setup: Callable[[], None] | None = None,
) -> DataFrame:
    """Run `map_payload` once, write failures to a table and return the successful rows with a `consumer` column."""
    results = materialize(map_payload(messages, handler, result_type, setup))
    publish(filter_failures(results), failures_path)
    return filter_successes(results).withColumn("consumer", lit(consumer))
