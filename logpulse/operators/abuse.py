"""Detect IP addresses and networks with abnormally high request rates.

Requests are first counted per IP and minute, so partial aggregation reduces skew from gateways before the first
shuffle. An IP is abnormal in a window if its request count is strictly greater than `threshold`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    unix_seconds,
    when,
)

from logpulse.functions.addresses import format_network
from logpulse.functions.clock import (
    MINUTE,
    SERVICE_ZONE,
    to_local_date,
    truncate_to_minute,
    plus_seconds,
)
from logpulse.functions.requests import is_error
from logpulse.operators.geolocation import RangeIndex, encode_ips
from logpulse.operators.joins import Lookup
from logpulse.operators.traffic import sum_requests_where
from logpulse.operators.windows import window_counts
from logpulse.workspace import materialize

REQUEST_LIMIT = 50


def requests_by_ip(ip_counts: DataFrame) -> DataFrame:
    """Aggregate per-IP request counts into (time, ip, frequency)."""
    return ip_counts.groupBy("time", "ip").agg(F.sum("requests").alias("frequency"))


def abnormal_ips(ip_counts: DataFrame, threshold: int = REQUEST_LIMIT) -> DataFrame:
    """Return (time, ip, frequency) for IPs that exceed `threshold` in a window."""
    return requests_by_ip(ip_counts).filter(col("frequency") > threshold)


def abnormal_ip_count(
    ip_counts: DataFrame, threshold: int = REQUEST_LIMIT
) -> DataFrame:
    """Count abnormal IPs in each window with traffic. Return (time, abnormal_ips), including zero counts."""
    abnormal_count = count_if(col("frequency") > threshold).alias("abnormal_ips")
    return requests_by_ip(ip_counts).groupBy("time").agg(abnormal_count)


def current_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest verdict for each IP as (ip, verdict_id, abusive), even if it is undecided."""
    return verdicts.groupBy("ip").agg(
        F.max("verdict_id").alias("verdict_id"),
        max_by("abusive", "verdict_id").alias("abusive"),
    )


def abnormal_episodes(requests: DataFrame, threshold: int = REQUEST_LIMIT) -> DataFrame:
    """Return one row per run of consecutive minutes in which an IP is abnormal."""
    abnormal_minutes = (
        requests.groupBy("ip", truncate_to_minute("ts").alias("time"))
        .agg(count("*").alias("frequency"), count_if(is_error()).alias("errors"))
        .filter(col("frequency") > threshold)
    )
    # Gaps and islands: the minute minus its row number is constant within a run, so it serves as the group key.
    row_number = (
        F.row_number().over(Window.partitionBy("ip").orderBy("time")).cast("long")
    )
    return (
        abnormal_minutes.withColumn("run", unix_seconds("time") - row_number * MINUTE)
        .groupBy("ip", "run")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("minutes"),
            F.sum("frequency").alias("requests"),
            F.sum("errors").alias("errors"),
            F.max("frequency").alias("peak_frequency"),
        )
        .drop("run")
    )


def sliding_rate_offenders(
    requests: DataFrame, threshold: int = REQUEST_LIMIT, zone: str = SERVICE_ZONE
) -> DataFrame:
    """Return one row per day and IP that exceeds `threshold` in any sliding 60-second window."""
    is_over_limit = col("rate") > threshold
    return (
        _sliding_rates(requests)
        .groupBy("ip", "minute")
        .agg(
            sum_requests_where(is_over_limit).alias("over_limit"),
            F.min(when(is_over_limit, col("ts"))).alias("first_ts"),
            F.max("rate").alias("peak_rate"),
            F.sum("requests").alias("requests"),
        )
        .groupBy(to_local_date("minute", zone).alias("day"), "ip")
        .agg(
            F.sum("over_limit").alias("over_limit"),
            F.min("first_ts").alias("first_ts"),
            F.max("peak_rate").alias("peak_rate"),
            F.max("requests").alias("peak_minute"),
        )
        .filter(col("over_limit") > 0)
    )


def _sliding_rates(requests: DataFrame) -> DataFrame:
    """Return (ip, minute, ts, requests, rate), where `rate` counts the IP's requests in the 60 seconds up to `ts`.

    A request leaves the sliding window after 60 seconds, always in the next minute. The rate is therefore the current
    minute's cumulative requests plus its remaining expirations, so each minute can be computed independently.
    """
    zero = lit(0).cast("long")
    arrival_and_expiry = stack(
        lit(2), "ts", "count", zero, plus_seconds("ts", MINUTE), zero, "count"
    )
    running_window = Window.partitionBy("ip", "minute").orderBy("ts")
    minute_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rate = F.sum("expiring").over(minute_window) + F.sum(
        col("requests") - col("expiring")
    ).over(running_window)
    return (
        requests.groupBy("ip", "ts")
        .count()
        .select("ip", arrival_and_expiry.alias("ts", "requests", "expiring"))
        .withColumn("minute", truncate_to_minute("ts"))
        .withColumn("rate", rate)
        .filter(col("requests") > 0)
    )


def abnormal_networks(
    ip_counts: DataFrame, threshold: int = REQUEST_LIMIT
) -> DataFrame:
    """Return the /24 networks that exceed `threshold` in a window. `spread` is true if no single IP exceeds it."""
    return (
        encode_ips(ip_counts)
        .filter(col("ip_num").isNotNull())
        .groupBy("time", "ip_num")
        .agg(F.sum("requests").alias("requests"))
        .groupBy("time", col("ip_num").bitwiseAND(~255).alias("network"))
        .agg(
            F.sum("requests").alias("frequency"),
            count("*").alias("addresses"),
            F.max("requests").alias("top_frequency"),
        )
        .filter(col("frequency") > threshold)
        .withColumns(
            {
                "network": format_network(col("network")),
                "spread": col("top_frequency") <= threshold,
            }
        )
    )


def abnormal_profiles(
    requests: DataFrame,
    index: RangeIndex,
    verdicts: DataFrame,
    threshold: int = REQUEST_LIMIT,
) -> DataFrame:
    """Summarize all traffic from each IP that was ever abnormal, with its location and latest verdict."""
    abnormal_ip_lookup = Lookup(
        abnormal_ips(window_counts(requests, ["ip"]), threshold)
        .groupBy("ip")
        .agg(count("*").alias("abnormal_minutes"))
    )
    flagged_requests = abnormal_ip_lookup.attach(
        requests.select("ip", "ts", "status", "device_id", "path"), ["ip"]
    ).filter(col("abnormal_minutes").isNotNull())
    totals = flagged_requests.groupBy("ip", "abnormal_minutes").agg(
        count("*").alias("requests"),
        count_if(is_error()).alias("errors"),
        count_distinct("device_id").alias("devices"),
    )
    path_stats = (
        flagged_requests.filter(col("path").isNotNull())
        .groupBy("ip", "path")
        .count()
        .groupBy("ip")
        .agg(
            count("*").alias("paths"),
            min_by("path", struct(-col("count"), "path")).alias("top_path"),
        )
    )
    profiles = index.with_location(
        totals.join(path_stats, "ip", "left").fillna({"paths": 0})
    )
    return profiles.join(current_verdicts(verdicts).drop("verdict_id"), "ip", "left")


def traffic_without_abnormal_ips(
    requests: DataFrame, threshold: int = REQUEST_LIMIT
) -> DataFrame:
    """Return (time, removed, pv_minute, errs_minute, uv_minute), excluding IPs that are abnormal in that minute."""
    client_counts = materialize(
        requests.groupBy(truncate_to_minute("ts").alias("time"), "ip", "device_id").agg(
            count("*").alias("requests"), count_if(is_error()).alias("errors")
        )
    )
    is_normal = col("frequency").isNull()
    return (
        Lookup(abnormal_ips(client_counts, threshold))
        .attach(client_counts, ["time", "ip"])
        .groupBy("time")
        .agg(
            sum_requests_where(~is_normal).alias("removed"),
            sum_requests_where(is_normal).alias("pv_minute"),
            F.sum(when(is_normal, col("errors")).otherwise(0)).alias("errs_minute"),
            count_distinct(when(is_normal, col("device_id"))).alias("uv_minute"),
        )
    )
