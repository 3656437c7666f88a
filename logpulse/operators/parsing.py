"""Parse message payloads and log lines into typed request records."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    lit,
    split,
    substring_index,
    try_to_timestamp,
    when,
)

from logpulse.functions.text import (
    matches_pattern,
    null_if_empty,
    strip,
    to_finite_double,
    to_integer,
    utf8,
)
from logpulse.operators.columns import with_column_once

# The web server's local time format, e.g. 09/Mar/2024:07:05:00 +0800.
TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
_TIME_REGEX = r"\d\d/[A-Za-z]{3}/(?!0000)\d{4}:\d\d:\d\d:\d\d [+-]\d{4}"


@dataclass(frozen=True)
class LogFormat:
    """Field layout of a log line. Positions are zero-based."""

    ip: int = 0
    time: int = 1
    request: int = 2
    status: int = 4
    device: int = 7
    agent: int = 10
    latency: int = 12
    backend: int = 13
    delimiter: str = "^^A"
    methods: tuple[str, ...] = ("GET", "POST")

    @property
    def min_fields(self) -> int:
        """Minimum number of fields in a request line. The user agent and backend times are optional."""
        return 1 + max(
            self.ip, self.time, self.request, self.status, self.device, self.latency
        )


def decode_payload(messages: DataFrame) -> DataFrame:
    """Drop messages with a null payload and decode the remaining payloads into `line`."""
    return messages.filter(col("payload").isNotNull()).withColumn(
        "line", utf8(col("payload"))
    )


def filter_requests(
    lines: DataFrame, methods: Sequence[str] = LogFormat.methods
) -> DataFrame:
    """Keep lines that contain any of `methods` as a substring. This filter is cheap, so it runs before splitting."""
    return lines.filter(_contains_any(col("line"), methods))


def parse_lines(lines: DataFrame, log_format: LogFormat = LogFormat()) -> DataFrame:
    """Filter to request lines and parse their fields into typed columns.

    A request line has an HTTP method, enough fields and a valid timestamp. The added columns are ts, ip, method,
    path, status, device_id, latency, agent and backend_times. An unparseable status or latency becomes null, and
    the row is kept. Spark prunes any columns that are not used downstream.
    """
    return _parse_candidates(filter_requests(lines, log_format.methods), log_format)


def parse_messages(
    messages: DataFrame, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Parse broker messages like `parse_lines`, decoding only the payloads that contain an HTTP method."""
    candidates = messages.filter(
        _contains_any(col("payload").cast("string"), log_format.methods)
    )
    return _parse_candidates(decode_payload(candidates), log_format)


def validate_lines(lines: DataFrame, log_format: LogFormat = LogFormat()) -> DataFrame:
    """Parse like `parse_lines`, but keep every row and report its first validation failure.

    Adds `field_count`, `counted` (whether the row is a request) and `reason`, which is null for a valid line.
    """
    has_method = _contains_any(col("line"), log_format.methods)
    reason = (
        when(col("line").isNull(), "null_payload")
        .when(~has_method, "no_method")
        .when(col("field_count") < log_format.min_fields, "too_few_fields")
        .when(col("ts").isNull(), "bad_time")
        .when(col("status").isNull(), "bad_status")
        .when(col("latency").isNull(), "bad_latency")
    )
    parsed = _split_fields(lines, log_format).withColumns(
        {
            **_request_values(log_format),
            "field_count": array_size("fields"),
            "counted": col("ts").isNotNull() & has_method,
        }
    )
    return with_column_once(parsed, "reason", reason).drop("fields")


def validate_messages(
    messages: DataFrame, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Apply `validate_lines` to broker messages, including those with a null payload."""
    return validate_lines(messages.withColumn("line", utf8(col("payload"))), log_format)


def _contains_any(text: Column, methods: Sequence[str]) -> Column:
    return reduce(or_, [text.contains(method) for method in methods])


def _parse_candidates(candidates: DataFrame, log_format: LogFormat) -> DataFrame:
    requests = _split_fields(candidates, log_format).filter(col("ts").isNotNull())
    return requests.withColumns(_request_values(log_format)).drop("fields")


def _split_fields(lines: DataFrame, log_format: LogFormat) -> DataFrame:
    """Split each line into `fields` and parse `ts`, which is null for too few fields or an invalid timestamp."""
    with_fields = with_column_once(
        lines, "fields", split("line", rf"\Q{log_format.delimiter}\E")
    )
    raw_time = get("fields", log_format.time)
    is_parseable = matches_pattern(raw_time, _TIME_REGEX) & (
        array_size("fields") >= log_format.min_fields
    )
    return with_column_once(
        with_fields,
        "ts",
        try_to_timestamp(when(is_parseable, strip(raw_time)), lit(TIME_PATTERN)),
    )


def _request_values(log_format: LogFormat) -> dict[str, Column]:
    get_field = partial(get, "fields")
    request = strip(get_field(log_format.request))
    return {
        "ip": strip(get_field(log_format.ip)),
        "method": null_if_empty(substring_index(request, " ", 1)),
        "path": get(split(request, " +", 3), 1),
        "status": to_integer(get_field(log_format.status)),
        "device_id": strip(get_field(log_format.device)),
        "latency": to_finite_double(get_field(log_format.latency)),
        "agent": strip(get_field(log_format.agent)),
        "backend_times": strip(get_field(log_format.backend)),
    }
