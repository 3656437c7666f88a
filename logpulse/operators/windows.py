"""Tumbling time windows. The `time` column holds each window's start timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    grouping,
    lit,
    when,
    window,
)

from logpulse.functions.clock import (
    MINUTE,
    SERVICE_ZONE,
    to_local_date,
    truncate_to_hour,
    window_start,
    day_window_starts,
)
from logpulse.workspace import materialize


def window_counts(
    requests: DataFrame,
    keys: Sequence[str] = (),
    time_column: str = "ts",
    seconds: int = MINUTE,
    watermark: str | None = None,
) -> DataFrame:
    """Count requests per window and `keys`, returning (time, keys..., requests).

    The per-window reports are computed from these counts. They are additive, so counts from separate batches
    can be unioned. On a stream, `watermark` (such as '2 minutes') closes a window after that delay.
    """
    if watermark:
        requests = requests.withWatermark(time_column, watermark)
    if requests.isStreaming:
        counts = requests.groupBy(
            window(time_column, f"{seconds} seconds"), *keys
        ).count()
        return counts.select(
            col("window.start").alias("time"), *keys, col("count").alias("requests")
        )
    return requests.groupBy(
        window_start(time_column, seconds).alias("time"), *keys
    ).agg(count("*").alias("requests"))


def hourly_counts(requests: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Return (time, requests) per hour, aligned to `zone` so that no hour crosses a local day boundary."""
    return requests.groupBy(truncate_to_hour("ts", zone).alias("time")).agg(
        count("*").alias("requests")
    )


def materialize_window_counts(
    requests: DataFrame,
    columns: Sequence[str],
    time_column: str = "ts",
    seconds: int = MINUTE,
    keys: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Compute `window_counts` by `keys` and each of `columns` in a single pass, and materialize them for reuse."""
    dimension = coalesce(*[when(grouping(column) == 0, column) for column in columns])
    counts = materialize(
        requests.withColumn("time", window_start(time_column, seconds))
        .groupingSets(
            [["time", *keys, column] for column in columns], "time", *keys, *columns
        )
        .agg(count("*").alias("requests"), dimension.alias("dimension"))
    )
    return {
        name: counts.filter(col("dimension") == name).select(
            "time", *keys, name, "requests"
        )
        for name in columns
    }


def fill_idle_windows(report: DataFrame, windows: DataFrame) -> DataFrame:
    """Return a row of counts for each `time` in `windows`, zero-filling those missing from `report`."""
    counts = [
        coalesce(name, lit(0)).alias(name) for name in report.columns if name != "time"
    ]
    return windows.join(report, "time", "left").select(*windows.columns, *counts)


def windows_of_active_days(
    df: DataFrame, time_column: str, seconds: int, zone: str = SERVICE_ZONE
) -> DataFrame:
    """Generate a (day, time) row for every window of every local day that appears in `df`."""
    days = df.select(to_local_date(time_column, zone).alias("day")).distinct()
    return days.withColumn("time", explode(day_window_starts("day", seconds, zone)))
