"""Request, error, visitor and latency metrics per window.

The reports take request counts from `window_counts`, grouped by status, device_id or latency. The input may have
multiple rows per window and key, for example when a stream has appended several partial counts.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    when,
    window,
)

from logpulse.functions.requests import FIRST_ERROR_STATUS, is_error
from logpulse.operators.percentiles import (
    STANDARD_FRACTIONS,
    fractions_by_column_name,
    percentiles,
)

# HTTP error codes that get a dedicated column in the summary.
SUMMARY_CODES = (400, 404, 405, 408, 499, 502, 503)


def sum_requests_where(condition: Column) -> Column:
    """Sum the `requests` column over the rows that match `condition`."""
    return F.sum(when(condition, col("requests")).otherwise(0))


def error_requests(
    requests: DataFrame, min_status: int = FIRST_ERROR_STATUS
) -> DataFrame:
    """Filter to requests with a status of at least `min_status`."""
    return requests.filter(col("status") >= min_status)


def page_views(counts: DataFrame) -> DataFrame:
    """Return total requests per window as (time, pv). Accepts any `window_counts` output."""
    return counts.groupBy("time").agg(F.sum("requests").alias("pv"))


def error_count(status_counts: DataFrame) -> DataFrame:
    """Count failed requests per window as (time, errors). Windows without failures get 0."""
    return status_counts.groupBy("time").agg(
        sum_requests_where(is_error()).alias("errors")
    )


def errors_by_status(status_counts: DataFrame) -> DataFrame:
    """Return (time, status, errors, requests, share) per window and error code. `requests` is the window total."""
    return (
        status_counts.groupBy("time", "status")
        .agg(F.sum("requests").alias("errors"))
        .withColumn("requests", F.sum("errors").over(Window.partitionBy("time")))
        .filter(is_error())
        .withColumn("share", col("errors") / col("requests"))
    )


def unique_visitors(device_counts: DataFrame) -> DataFrame:
    """Return exact distinct device counts per window as (time, uv). '-' and the empty ID count as one visitor each."""
    return device_counts.groupBy("time").agg(count_distinct("device_id").alias("uv"))


def status_counters(codes: Sequence[int] = SUMMARY_CODES) -> dict[str, Column]:
    """Return the summary's aggregate expressions over status counts, keyed by output column name."""
    return {
        "pv_minute": F.sum("requests"),
        "errs_minute": sum_requests_where(is_error()),
        **{f"errs_{code}": sum_requests_where(col("status") == code) for code in codes},
    }


def request_summary(
    status_counts: DataFrame,
    device_counts: DataFrame,
    codes: Sequence[int] = SUMMARY_CODES,
) -> DataFrame:
    """Summarize each window as (time, pv_minute, errs_minute, errs_NNN..., uv_minute).

    Errors whose status is not in `codes` have no dedicated column but are included in `errs_minute`.
    """
    counters = status_counts.groupBy("time").agg(
        *[expr.alias(name) for name, expr in status_counters(codes).items()]
    )
    return counters.join(
        unique_visitors(device_counts).withColumnRenamed("uv", "uv_minute"), "time"
    )


def latency_percentiles(
    latency_counts: DataFrame, fractions: Iterable[float] = STANDARD_FRACTIONS
) -> DataFrame:
    """Compute exact percentiles as (time, pen99th, ...) for each window that has latency data."""
    quantiles = fractions_by_column_name(fractions)
    return percentiles(
        latency_counts, ["time"], "latency", quantiles, weight="requests"
    ).select("time", *quantiles)


def message_volume(messages: DataFrame, seconds: int) -> DataFrame:
    """Measure raw message volume per arrival-time window, before parsing.

    Returns (time, messages, null_payloads, payload_bytes). Supports streaming DataFrames.
    """
    return (
        messages.groupBy(window("received_at", f"{seconds} seconds"))
        .agg(
            count("*").alias("messages"),
            count_if(col("payload").isNull()).alias("null_payloads"),
            coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
        )
        .select(
            col("window.start").alias("time"),
            "messages",
            "null_payloads",
            "payload_bytes",
        )
    )
