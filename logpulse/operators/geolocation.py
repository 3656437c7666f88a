"""Geolocate requests by IP address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    shiftright,
)

from logpulse.functions.addresses import ip_number, format_network
from logpulse.operators.columns import with_column_once
from logpulse.operators.joins import BROADCAST_BYTES, Lookup
from logpulse.operators.ranges import resolve_range_overlaps
from logpulse.session import run_in_background

UNKNOWN_LOCATION = "unknown"

_BUCKET_BITS = 14


def encode_ips(df: DataFrame, ip_column: str = "ip") -> DataFrame:
    """Add `ip_num`, the IP address as an integer, or null if the address is not IPv4."""
    return with_column_once(df, "ip_num", ip_number(col(ip_column)))


class RangeIndex:
    """A lookup index of IP ranges. Build it once and reuse it across tables or batches.

    Ranges are split into disjoint intervals to prevent join fan-out, and bucketed by the high bits of their addresses
    so that lookups use a hash join. If the index fits within `broadcast_bytes`, the input DataFrame is not shuffled.
    The index is built in the background, so a job can do other work until its first lookup.
    """

    def __init__(self, ranges: DataFrame, broadcast_bytes: int = BROADCAST_BYTES):
        self._pieces = run_in_background(
            ranges.sparkSession, lambda: Lookup(_bucket_ranges(ranges), broadcast_bytes)
        )

    def geolocate(self, df: DataFrame, ip_column: str = "ip") -> DataFrame:
        """Add `ip_num` and the matching range's `range_line_no`, `location` and `is_foreign` (null if unmatched)."""
        ip_num = col("ip_num")
        join_condition = (
            shiftright(ip_num, _BUCKET_BITS) == col("ip_bucket")
        ) & ip_num.between(col("ip_begin"), col("ip_end"))
        geolocated = self._pieces.result().attach(
            encode_ips(df, ip_column), ["ip_num"], join_condition
        )
        return geolocated.drop("ip_bucket", "ip_begin", "ip_end")

    def with_location(self, df: DataFrame, name: str = "location") -> DataFrame:
        """Add only the location of `ip` as column `name`, defaulting to 'unknown' if unmatched."""
        return self.geolocate(df).select(
            *df.columns, coalesce("location", lit(UNKNOWN_LOCATION)).alias(name)
        )


def traffic_by_location(ip_counts: DataFrame, index: RangeIndex) -> DataFrame:
    """Aggregate per-IP counts into (time, location, requests, distinct_ips), looking up each IP once per window."""
    return (
        index.with_location(ip_counts)
        .groupBy("time", "location")
        .agg(
            F.sum("requests").alias("requests"),
            count_distinct("ip").alias("distinct_ips"),
        )
    )


def unlocated_networks(requests: DataFrame, index: RangeIndex) -> DataFrame:
    """Summarize traffic from IPv4 addresses that match no range, grouped by /24 network."""
    return (
        index.geolocate(requests.select("ip", "ts"))
        .filter(col("ip_num").isNotNull() & col("range_line_no").isNull())
        .groupBy(format_network(col("ip_num")).alias("network"))
        .agg(
            count("*").alias("requests"),
            count_distinct("ip_num").alias("addresses"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def _bucket_ranges(ranges: DataFrame) -> DataFrame:
    buckets = sequence(
        shiftright("ip_begin", _BUCKET_BITS), shiftright("ip_end", _BUCKET_BITS)
    )
    disjoint_ranges = resolve_range_overlaps(ranges).withColumnRenamed(
        "line_no", "range_line_no"
    )
    return disjoint_ranges.withColumn("ip_bucket", explode(buckets))
