"""Compact visitor and latency sketches that can be merged without rescanning the requests."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_add,
    exp,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from logpulse.functions.clock import SERVICE_ZONE, DAYS_PER_WEEK, to_local_date
from logpulse.functions.text import null_if_not_finite
from logpulse.operators.percentiles import STANDARD_FRACTIONS, fractions_by_column_name

VISITOR_SKETCH_SCHEMA = "time timestamp, sketch binary"
LATENCY_SKETCH_SCHEMA = "time timestamp, sketch map<double, bigint>"

# 2^15 registers take 32 KB and have a standard error of 0.57%, so a 3% tolerance is five standard errors.
VISITOR_PRECISION = 15
# Latencies share a bucket only if they are within this factor of each other.
LATENCY_BUCKET_GROWTH = 1.009


def visitor_sketches(
    requests: DataFrame,
    window: Column,
    precision: int = VISITOR_PRECISION,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Build a HyperLogLog sketch of device IDs per `window` and `keys`.

    Returns (time, keys..., sketch). `window` is a time bucket expression such as `truncate_to_minute("ts")`.
    """
    # Hash first, because the sketch would otherwise skip the empty ID, which also counts as a visitor.
    sketch = hll_sketch_agg(xxhash64("device_id"), precision)
    return requests.groupBy(window.alias("time"), *keys).agg(sketch.alias("sketch"))


def running_daily_visitors(
    sketches: DataFrame, windows: DataFrame, zone: str = SERVICE_ZONE
) -> DataFrame:
    """Estimate cumulative unique visitors from local midnight through each window in `windows`.

    Returns (time, uv). Idle windows carry the previous estimate forward, and the estimate is 0 until the day's first
    request.
    """
    target_windows = windows.select(
        "time", to_local_date("time", zone).alias("day"), lit(True).alias("wanted")
    )
    target_sketches = sketches.withColumn("day", to_local_date("time", zone)).join(
        target_windows, "day", "left_semi"
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("day").orderBy("time")
    )
    return (
        target_windows.unionByName(target_sketches, allowMissingColumns=True)
        .withColumn("so_far", cumulative_sketch)
        .filter("wanted")
        .select("time", hll_sketch_estimate("so_far").alias("uv"))
    )


def visitor_rollup(sketches: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Roll up hourly visitor sketches into (day, hours, visitors, visitors_7d, visitors_to_date)."""
    daily_sketches = sketches.groupBy(to_local_date("time", zone).alias("day")).agg(
        count_distinct("time").alias("hours"), hll_union_agg("sketch").alias("sketch")
    )
    # An unpartitioned window is safe here because there is only one fixed-size row per calendar day.
    day_window = Window.orderBy(unix_date("day"))
    merged_sketch = hll_union_agg("sketch")
    return daily_sketches.select(
        "day",
        "hours",
        hll_sketch_estimate("sketch").alias("visitors"),
        hll_sketch_estimate(
            merged_sketch.over(day_window.rangeBetween(1 - DAYS_PER_WEEK, 0))
        ).alias("visitors_7d"),
        hll_sketch_estimate(merged_sketch.over(day_window)).alias("visitors_to_date"),
    )


def latency_sketches(requests: DataFrame, window: Column) -> DataFrame:
    """Build a logarithmic histogram of each window's finite, non-negative latencies, as (time, sketch).

    A sketch maps a bucket's lower bound to its count. It needs about 260 buckets per power of ten regardless of
    traffic volume, and its percentiles have a relative error below 1% (Masson, Rim and Lee, "DDSketch", 2019).
    """
    bucket_width = math.log(LATENCY_BUCKET_GROWTH)
    # log(0) is null, so the coalesce puts zero latencies in their own bucket.
    lower_bound = coalesce(
        exp(floor(log("latency") / bucket_width) * bucket_width), lit(0.0)
    )
    return (
        requests.filter(null_if_not_finite(col("latency")) >= 0)
        .groupBy(window.alias("time"), lower_bound.alias("bound"))
        .count()
        .groupBy("time")
        .agg(
            map_from_entries(sort_array(collect_list(struct("bound", "count")))).alias(
                "sketch"
            )
        )
    )


def latency_rollup(
    sketches: DataFrame,
    spans: Iterable[int] = (1, DAYS_PER_WEEK),
    fractions: Iterable[float] = STANDARD_FRACTIONS,
    zone: str = SERVICE_ZONE,
) -> DataFrame:
    """Estimate latency percentiles over trailing windows whose lengths in days are given by `spans`.

    Returns (day, span_days, latencies, pen99th, ...) for each day that has a sketch. Each window ends on `day`.
    """
    daily_buckets = (
        sketches.select(
            to_local_date("time", zone).alias("day"),
            explode("sketch").alias("bound", "count"),
        )
        .groupBy("day", "bound")
        .agg(F.sum("count").alias("count"))
    )
    running_window = Window.partitionBy("day", "span_days").orderBy("bound")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def percentile(fraction: float) -> Column:
        return F.min(when(col("through") >= col("latencies") * fraction, col("bound")))

    return (
        daily_buckets.withColumn("span_days", explode(lit(list(spans))))
        .withColumn("days_later", explode(sequence(lit(0), col("span_days") - 1)))
        .withColumn("day", date_add("day", "days_later"))
        .withColumns(
            {
                "through": F.sum("count").over(running_window),
                "latencies": F.sum("count").over(full_window),
            }
        )
        .groupBy("day", "span_days", "latencies")
        .agg(
            (F.min("days_later") == 0).alias("day_has_latencies"),
            *[
                percentile(fraction).alias(name)
                for name, fraction in fractions_by_column_name(fractions).items()
            ],
        )
        .filter("day_has_latencies")
        .drop("day_has_latencies")
    )
