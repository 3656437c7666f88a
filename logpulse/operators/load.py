"""Hourly load reports: traffic against a baseline, peak concurrency and top IP addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    desc,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from logpulse.functions.clock import (
    HOUR,
    SERVICE_ZONE,
    DAYS_PER_WEEK,
    day_start,
    truncate_to_hour,
    seconds_between,
)
from logpulse.functions.text import null_if_not_finite
from logpulse.operators.ordering import SUM, running_totals
from logpulse.operators.windows import (
    fill_idle_windows,
    hourly_counts,
    window_counts,
    windows_of_active_days,
)
from logpulse.workspace import materialize

MIN_BASELINE_DAYS = 3
ANOMALY_FACTOR = 2

# Exceeds the supported date range, but can be subtracted from any log timestamp without overflow.
_MAX_IN_FLIGHT_SECONDS = 1e12


def traffic_against_baseline(
    requests: DataFrame, zone: str = SERVICE_ZONE
) -> DataFrame:
    """Compare each active day's hourly request counts with the median for the same hour over the previous week.

    `state` is 'high', 'low' or 'normal', or null if fewer than three days of that week had traffic.
    """
    counts = materialize(hourly_counts(requests, zone))
    filled_counts = fill_idle_windows(
        counts, windows_of_active_days(counts, "time", HOUR, zone)
    )
    time_of_day = seconds_between(day_start("day", zone), "time")
    baseline_window = (
        Window.partitionBy(time_of_day)
        .orderBy(unix_date("day"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    num_days = array_size("earlier")
    median = (
        get("earlier", shiftright(num_days - 1, 1))
        + get("earlier", shiftright(num_days, 1))
    ) / 2
    baseline = col("baseline")
    state = (
        when(col("requests") > baseline * ANOMALY_FACTOR, "high")
        .when(col("requests") < baseline / ANOMALY_FACTOR, "low")
        .when(baseline.isNotNull(), "normal")
    )
    return (
        filled_counts.withColumn(
            "earlier", sort_array(collect_list("requests").over(baseline_window))
        )
        .select(
            col("time").alias("hour"),
            "requests",
            when(num_days >= MIN_BASELINE_DAYS, median).alias("baseline"),
        )
        .withColumn("state", state)
    )


def peak_concurrency(requests: DataFrame) -> DataFrame:
    """Return the peak per-second concurrency and its timestamp for each hour in which a request ends.

    A request is in flight during the second it ends and the preceding floor(latency) seconds. A sweep line sums +1
    at each request's start and -1 after its end, so the cost does not depend on request duration.
    """
    end = unix_seconds("ts")
    duration = floor(
        least(
            greatest(null_if_not_finite(col("latency")), lit(0.0)),
            lit(_MAX_IN_FLIGHT_SECONDS),
        )
    )
    intervals = (
        requests.select("request_id", (end - duration).alias("start"), end.alias("end"))
        .distinct()
        .groupBy("start", "end")
        .count()
    )
    count = col("count")
    zero = lit(0).cast("long")
    events = [
        (col("start"), count, zero),
        (col("end"), zero, count),
        (col("end") + 1, -count, zero),
        # Include the hour's first second, since requests that started earlier can put the peak there.
        (col("end") - pmod("end", lit(HOUR)), zero, zero),
    ]
    event_structs = [
        struct(
            timestamp_seconds(second).alias("second"),
            delta.alias("in_flight"),
            completed.alias("ending"),
        )
        for second, delta, completed in events
    ]
    per_second = (
        intervals.select(inline(array(*event_structs)))
        .groupBy("second")
        .agg(F.sum("in_flight").alias("in_flight"), F.sum("ending").alias("ending"))
    )
    return (
        running_totals(per_second, [], ["second"], {"in_flight": SUM})
        .groupBy(truncate_to_hour("second").alias("hour"))
        .agg(
            F.sum("ending").alias("requests"),
            F.max("in_flight").alias("peak_in_flight"),
            min_by("second", struct(-col("in_flight"), "second")).alias("peak_at"),
            F.max("ending").alias("peak_per_second"),
        )
        .filter(col("requests") > 0)
    )


def top_ips_hourly(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's top IPs by request count. Spark applies the limit per task before shuffling by hour."""
    rank_window = Window.partitionBy("time").orderBy(desc("requests"), "ip")
    totals = window_counts(requests, seconds=HOUR).withColumnRenamed(
        "requests", "total"
    )
    return (
        window_counts(requests, ["ip"], seconds=HOUR)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .join(totals, "time")
        .withColumn("share", col("requests") / col("total"))
        .select(col("time").alias("hour"), "rank", "ip", "requests", "share")
    )
