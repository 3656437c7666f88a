"""Traffic, error, visitor and latency metrics by period, route, location, app version and host."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    grouping,
    inline,
    isnotnull,
    lit,
    split,
    struct,
    transform,
    trunc,
    try_divide,
    unix_date,
    when,
)

from logpulse.functions.clock import (
    SERVICE_ZONE,
    DAYS_PER_WEEK,
    to_local_date,
    day_start,
    truncate_to_hour,
    truncate_to_week,
)
from logpulse.functions.requests import (
    extract_user_agent_value,
    is_error,
    is_server_error,
    fill_missing,
    route_of,
)
from logpulse.functions.text import null_if_not_finite, to_finite_double
from logpulse.operators.columns import with_column_once
from logpulse.operators.geolocation import RangeIndex
from logpulse.operators.joins import join_groups
from logpulse.operators.percentiles import (
    STANDARD_FRACTIONS,
    fractions_by_column_name,
    percentiles,
)
from logpulse.workspace import materialize


def traffic_rollups(requests: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Compute exact request, error and visitor counts and latency percentiles per hour, day, week and month.

    Requests are pre-aggregated by hour once, so only the hourly counts are exploded across the four grains.
    """
    keys = ["grain", "period_start"]
    hourly_requests = requests.withColumn("hour", truncate_to_hour("ts", zone))
    device_counts = hourly_requests.groupBy("hour", "device_id").agg(
        _count_requests(), _count_errors()
    )
    totals = (
        _explode_grains(device_counts, zone)
        .groupBy(*keys)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            _count_visitors(),
        )
    )
    latency_counts = _explode_grains(
        hourly_requests.groupBy("hour", "latency").agg(_count_requests()), zone
    )
    return _with_latency_percentiles(
        totals, latency_counts, keys, STANDARD_FRACTIONS, weight="requests"
    )


def route_health(requests: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Aggregate requests, client and server errors, visitors and latency by day, method and route."""
    keys = ["day", "method", "route"]
    df = requests.withColumns(
        {
            "day": to_local_date("ts", zone),
            "method": fill_missing("method"),
            "route": route_of("path"),
        }
    )
    totals = df.groupBy(*keys).agg(
        _count_requests(),
        count_if(is_error() & ~is_server_error()).alias("client_errors"),
        count_if(is_server_error()).alias("server_errors"),
        _count_visitors(),
    )
    return _with_latency_percentiles(totals, df, keys, (0.99, 0.5))


def location_health(
    requests: DataFrame, index: RangeIndex, zone: str = SERVICE_ZONE
) -> DataFrame:
    """Aggregate requests, errors, distinct IPs, visitors, daily traffic share and latency by day and location."""
    keys = ["day", "location"]
    # Aggregate by device and by latency in one pass, then geolocate each aggregated row instead of each request.
    counts = materialize(
        index.with_location(
            requests.withColumn("day", to_local_date("ts", zone))
            .groupingSets(
                [["day", "ip", "device_id"], ["day", "ip", "latency"]],
                "day",
                "ip",
                "device_id",
                "latency",
            )
            .agg(
                _count_requests(),
                _count_errors(),
                (grouping("device_id") == 0).alias("by_device"),
            )
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("requests", "errors")]
    totals = (
        counts.filter("by_device")
        .groupBy(*keys)
        .agg(*sum_exprs, count_distinct("ip").alias("ips"), _count_visitors())
        .withColumn(
            "share", col("requests") / F.sum("requests").over(Window.partitionBy("day"))
        )
    )
    return _with_latency_percentiles(
        totals, counts.filter(~col("by_device")), keys, (0.95,), weight="requests"
    )


def app_version_health(requests: DataFrame) -> DataFrame:
    """Aggregate requests, errors, visitors, visitors affected by errors, and latency by OS and app version."""
    keys = ["os", "app_version"]
    # Aggregate by device and by latency in one pass and materialize the result, so log lines are parsed only once.
    counts = materialize(
        requests.withColumns(
            {
                "os": extract_user_agent_value("os"),
                "app_version": extract_user_agent_value("appversion"),
            }
        )
        .groupingSets(
            [[*keys, "device_id"], [*keys, "latency"]], *keys, "device_id", "latency"
        )
        .agg(
            _count_requests(),
            _count_errors(),
            (grouping("device_id") == 0).alias("by_device"),
        )
    )
    totals = (
        counts.filter("by_device")
        .groupBy(*keys)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            count("*").alias("visitors"),
            count_if(col("errors") > 0).alias("affected_visitors"),
        )
    )
    return _with_latency_percentiles(
        totals, counts.filter(~col("by_device")), keys, (0.95,), weight="requests"
    )


def slowest_requests(
    requests: DataFrame, top_n: int = 3, zone: str = SERVICE_ZONE
) -> DataFrame:
    """Return the `top_n` slowest requests per day and route. Spark applies the limit in each task before shuffling.

    Duplicate requests share a dense rank, so only the top-ranked rows need to be deduplicated.
    """
    rank_window = Window.partitionBy("day", "route").orderBy(
        desc("latency"), "request_id"
    )
    return (
        requests.filter(null_if_not_finite(col("latency")).isNotNull())
        .select(
            to_local_date("ts", zone).alias("day"),
            route_of("path").alias("route"),
            "request_id",
            "status",
            "latency",
        )
        .select(
            "day",
            "route",
            dense_rank().over(rank_window).alias("rank"),
            "request_id",
            "status",
            "latency",
        )
        .filter(col("rank") <= top_n)
        .distinct()
    )


def latency_week_over_week(requests: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Compare each route's weekly p95 latency with the previous week's."""
    df = requests.select(
        route_of("path").alias("route"),
        truncate_to_week(to_local_date("ts", zone)).alias("week"),
        "latency",
    )
    prev_week_window = (
        Window.partitionBy("route")
        .orderBy(unix_date("week"))
        .rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    return (
        percentiles(df, ["route", "week"], "latency", fractions_by_column_name([0.95]))
        .withColumnRenamed("observations", "latencies")
        .withColumn("previous_pen95th", F.max("pen95th").over(prev_week_window))
        .withColumn("ratio", try_divide("pen95th", "previous_pen95th"))
    )


def backend_time_breakdown(requests: DataFrame) -> DataFrame:
    """Compute the backend share of latency and the number of requests with backend retries, per host and hour."""
    attempt_durations = F.filter(
        transform(split("backend_times", ","), to_finite_double), isnotnull
    )
    has_timings = col("latency").isNotNull() & (array_size("attempts") >= 1)

    def sum_if_timed(seconds: Column) -> Column:
        return F.sum(when(has_timings, seconds).otherwise(0.0))

    return (
        with_column_once(
            requests.select("host", "ts", "latency", "backend_times"),
            "attempts",
            attempt_durations,
        )
        .groupBy("host", truncate_to_hour("ts").alias("hour"))
        .agg(
            _count_requests(),
            count_if(array_size("attempts") >= 2).alias("retried"),
            count_if(has_timings).alias("timed"),
            sum_if_timed(col("latency")).alias("latency_seconds"),
            sum_if_timed(aggregate("attempts", lit(0.0), lambda acc, x: acc + x)).alias(
                "backend_seconds"
            ),
        )
        .withColumn("backend_share", try_divide("backend_seconds", "latency_seconds"))
    )


def _count_requests() -> Column:
    return count("*").alias("requests")


def _count_errors() -> Column:
    return count_if(is_error()).alias("errors")


def _count_visitors() -> Column:
    return count_distinct("device_id").alias("visitors")


def _with_latency_percentiles(
    totals: DataFrame,
    latencies: DataFrame,
    keys: Sequence[str],
    fractions: Iterable[float],
    weight: str | None = None,
) -> DataFrame:
    """Left-join the percentiles of `latencies` onto `totals`. Groups without latency values get nulls."""
    percentiles_df = percentiles(
        latencies, keys, "latency", fractions_by_column_name(fractions), weight
    )
    return join_groups(totals, percentiles_df.drop("observations"), keys, "left")


def _explode_grains(hourly_counts: DataFrame, zone: str) -> DataFrame:
    period_starts = {
        "hour": col("hour"),
        "day": day_start("day", zone),
        "week": day_start(truncate_to_week("day"), zone),
        "month": day_start(trunc("day", "month"), zone),
    }
    grains = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return hourly_counts.withColumn("day", to_local_date("hour", zone)).select(
        "*", inline(array(*grains))
    )
