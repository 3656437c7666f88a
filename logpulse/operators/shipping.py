"""Log shipping from the web hosts to the broker: feed unions, arrival delays and reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    sha2,
    stack,
    unhex,
    when,
)

from logpulse.functions.clock import (
    MINUTE,
    truncate_to_hour,
    truncate_to_minute,
    seconds_between,
)
from logpulse.functions.requests import source_host
from logpulse.functions.text import strip, utf8
from logpulse.operators.columns import with_column_once
from logpulse.operators.joins import Lookup, union_all
from logpulse.operators.parsing import LogFormat, decode_payload, validate_lines
from logpulse.operators.percentiles import percentiles
from logpulse.operators.traffic import sum_requests_where
from logpulse.sources.datasets import MESSAGE_KEY
from logpulse.workspace import materialize

ALLOWED_DELAY = 2 * MINUTE


def arrival_delay() -> Column:
    """Return the seconds from log time to broker arrival. Can be negative if the host's clock is ahead."""
    return seconds_between("ts", "received_at")


def broker_lines(messages: DataFrame) -> DataFrame:
    """Convert messages that have a payload to the common feed schema for `union_logs`."""
    return decode_payload(messages).select(
        lit("broker").alias("feed"),
        concat_ws("/", "topic", "partition_id").alias("source"),
        col("msg_offset").alias("position"),
        utf8(col("msg_key")).alias("host"),
        "line",
    )


def file_lines(lines: DataFrame) -> DataFrame:
    """Convert collected log file lines to the common feed schema for `union_logs`."""
    return lines.select(
        lit("file").alias("feed"),
        col("file_name").alias("source"),
        col("line_no").alias("position"),
        "host",
        "line",
    )


def union_logs(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union feeds without deduplicating. They must have the same columns and be all batch or all streaming."""
    return union_all([first, *others])


def arrival_delay_by_host(
    requests: DataFrame, allowed_delay: int = ALLOWED_DELAY
) -> DataFrame:
    """Return each host's early and late request counts and its median, p99 and maximum arrival delay."""
    delay = col("delay")
    delay_counts = materialize(
        requests.groupBy(
            source_host().alias("host"), arrival_delay().alias("delay")
        ).agg(count("*").alias("requests"))
    )
    totals = delay_counts.groupBy("host").agg(
        F.sum("requests").alias("requests"),
        sum_requests_where(delay < 0).alias("early"),
        sum_requests_where(delay > allowed_delay).alias("late"),
    )
    fractions = {"delay_p50": 0.5, "delay_p99": 0.99, "delay_max": 1.0}
    return totals.join(
        percentiles(delay_counts, ["host"], "delay", fractions, "requests").drop(
            "observations"
        ),
        "host",
    )


def arrival_versus_log_time(requests: DataFrame) -> DataFrame:
    """Compare per-minute request counts by arrival time and by log time.

    A request that is logged in one minute and arrives in another counts as `moved_out` of its log minute and
    `moved_in` to its arrival minute.
    """
    is_arrival = col("is_arrival")
    minutes_differ = col("moved")
    return (
        requests.groupBy(
            truncate_to_minute("received_at").alias("arrival"),
            truncate_to_minute("ts").alias("logged"),
        )
        .agg(count("*").alias("requests"))
        .select(
            "requests",
            (col("arrival") != col("logged")).alias("moved"),
            stack(lit(2), "arrival", lit(True), "logged", lit(False)).alias(
                "time", "is_arrival"
            ),
        )
        .groupBy("time")
        .agg(
            sum_requests_where(is_arrival).alias("by_arrival"),
            sum_requests_where(~is_arrival).alias("by_log_time"),
            sum_requests_where(is_arrival & minutes_differ).alias("moved_in"),
            sum_requests_where(~is_arrival & minutes_differ).alias("moved_out"),
        )
    )


def compare_lines(
    files: DataFrame, messages: DataFrame, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Reconcile log files with broker messages for each host that has files.

    Returns (host, hour, digest, file_lines, stream_lines, lost, extra) per host and distinct line. Lines are shuffled
    and compared by their SHA-256 `digest`. `hour` comes from the log time and is null if the line is not a request.
    Redelivered messages are deduplicated, while a line resent under a new offset counts as extra.
    """

    def hash_lines(lines: DataFrame, in_file: bool, *keys: str) -> DataFrame:
        hour = when(col("counted"), truncate_to_hour("ts"))
        validated = validate_lines(_with_digest(lines), log_format)
        return validated.select(
            *keys, "host", hour.alias("hour"), "digest", lit(in_file).alias("in_file")
        )

    hosts = Lookup(files.select("host").distinct().withColumn("has_files", lit(True)))
    with_host = messages.filter(col("payload").isNotNull()).withColumn(
        "host", utf8(col("msg_key"))
    )
    shipped = hash_lines(
        decode_payload(hosts.attach(with_host, ["host"]).filter("has_files")),
        False,
        *MESSAGE_KEY
    )
    count_diff = col("file_lines") - col("stream_lines")
    return (
        hash_lines(files, True)
        .unionByName(shipped.distinct().drop(*MESSAGE_KEY))
        .groupBy("host", "hour", "digest")
        .agg(
            count_if("in_file").alias("file_lines"),
            count_if(~col("in_file")).alias("stream_lines"),
        )
        .withColumns(
            {
                "lost": greatest(count_diff, lit(0)),
                "extra": greatest(-count_diff, lit(0)),
            }
        )
    )


def lost_lines(files: DataFrame, comparison: DataFrame) -> DataFrame:
    """Return (host, line, lost) for the log file lines that `compare_lines` found missing from the broker."""
    lost_lookup = Lookup(
        comparison.filter(col("lost") > 0).select("host", "digest", "lost")
    )
    joined = lost_lookup.attach(
        _with_digest(files.select("host", "line")), ["host", "digest"]
    )
    return (
        joined.filter(col("lost").isNotNull()).select("host", "line", "lost").distinct()
    )


def reconciliation_by_hour(comparison: DataFrame) -> DataFrame:
    """Sum the `compare_lines` counts by host and hour."""
    totals = [
        F.sum(name).alias(name)
        for name in ("file_lines", "stream_lines", "lost", "extra")
    ]
    return comparison.groupBy("host", "hour").agg(*totals)


def _with_digest(lines: DataFrame) -> DataFrame:
    return with_column_once(lines, "line", strip(col("line"))).withColumn(
        "digest", unhex(sha2("line", 256))
    )
