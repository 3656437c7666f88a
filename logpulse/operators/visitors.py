"""Exact daily and multi-day visitor counts. Visitors are identified by device ID, not IP address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from logpulse.functions.clock import MINUTE, SERVICE_ZONE, DAYS_PER_WEEK, to_local_date
from logpulse.functions.requests import is_identified
from logpulse.operators.windows import (
    fill_idle_windows,
    window_counts,
    windows_of_active_days,
)
from logpulse.workspace import materialize


def running_visitors(
    device_counts: DataFrame, windows: DataFrame, zone: str = SERVICE_ZONE
) -> DataFrame:
    """Return (day, time, uv_minute, uv) for each `time` in `windows`, which must cover all of `device_counts`.

    `uv_minute` counts the window's unique visitors and `uv` is the cumulative count for the day. A visitor contributes
    to `uv` only in their first window of the day, so it is a running sum and no set of IDs is held in memory.
    """
    return _cumulative_visitors(
        _visitor_counts_by_window(device_counts, zone), windows, zone
    )


def running_visitors_for_full_days(
    requests: DataFrame, zone: str = SERVICE_ZONE
) -> DataFrame:
    """Compute `running_visitors` for every minute of every day that has a request."""
    visitor_counts = materialize(
        _visitor_counts_by_window(window_counts(requests, ["device_id"]), zone)
    )
    return _cumulative_visitors(
        visitor_counts,
        windows_of_active_days(visitor_counts, "time", MINUTE, zone),
        zone,
    )


def active_visitors(requests: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Return (day, visitors, new_visitors, returning_visitors, visitors_7d) for each day with a request."""
    by_device = Window.partitionBy("device_id").orderBy("day")
    # A visit counts towards `visitors_7d` for a week, or until the device's next visit, to avoid double counting.
    days_counted = least(
        datediff(lead("day").over(by_device), "day"), lit(DAYS_PER_WEEK)
    )
    is_visit_day = col("days_later") == 0
    return (
        _visit_days(requests, zone)
        .select(
            "day",
            lag("day").over(by_device).isNull().alias("is_new"),
            days_counted.alias("days_counted"),
        )
        .groupBy("day", "is_new", "days_counted")
        .agg(count("*").alias("devices"))
        .withColumn("days_later", explode(sequence(lit(0), col("days_counted") - 1)))
        .groupBy(date_add("day", "days_later").alias("day"))
        .agg(
            *[
                F.sum(when(condition, col("devices")).otherwise(0)).alias(name)
                for name, condition in {
                    "visitors": is_visit_day,
                    "new_visitors": is_visit_day & col("is_new"),
                    "returning_visitors": is_visit_day & ~col("is_new"),
                }.items()
            ],
            F.sum("devices").alias("visitors_7d"),
        )
        .filter(col("visitors") > 0)
    )


def visitor_retention(requests: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Compute cohort retention: how many devices first seen on `cohort_day` are active `days_later`."""
    return (
        _visit_days(requests.filter(is_identified("device_id")), zone)
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("device_id")))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_later"))
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )


def _visitor_counts_by_window(device_counts: DataFrame, zone: str) -> DataFrame:
    """Count unique visitors per window as (time, uv_minute, new). `new` counts those not seen earlier that day."""
    first_seen = F.min("time").over(
        Window.partitionBy("device_id", to_local_date("time", zone))
    )
    return (
        device_counts.select("time", "device_id")
        .distinct()
        .withColumn("is_new", col("time") == first_seen)
        .groupBy("time")
        .agg(count("*").alias("uv_minute"), count_if("is_new").alias("new"))
    )


def _cumulative_visitors(
    visitor_counts: DataFrame, windows: DataFrame, zone: str
) -> DataFrame:
    running_window = Window.partitionBy("day").orderBy("time")
    return (
        fill_idle_windows(visitor_counts, windows)
        .withColumn("day", to_local_date("time", zone))
        .select(
            "day", "time", "uv_minute", F.sum("new").over(running_window).alias("uv")
        )
    )


def _visit_days(requests: DataFrame, zone: str) -> DataFrame:
    """Deduplicate to one row per device and day, which limits skew from high-traffic devices."""
    return requests.select(
        "device_id", to_local_date("ts", zone).alias("day")
    ).distinct()
