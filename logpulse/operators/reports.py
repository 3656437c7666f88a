"""The monitor's five per-minute reports, shared by the streaming job, the backfill and the database load."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from logpulse.operators.abuse import abnormal_ips
from logpulse.operators.geolocation import RangeIndex, traffic_by_location
from logpulse.operators.percentiles import fractions_by_column_name
from logpulse.operators.sketches import running_daily_visitors
from logpulse.operators.traffic import (
    SUMMARY_CODES,
    latency_percentiles,
    request_summary,
)
from logpulse.operators.windows import fill_idle_windows
from logpulse.settings import ReportSettings

# Grouping columns for the per-minute request counts, mapped to their data types.
COUNTED_COLUMNS = {
    "status": "int",
    "device_id": "string",
    "ip": "string",
    "latency": "double",
}
# Input name for the per-minute visitor sketches, the only input that does not hold request counts.
SKETCHES = "sketches"


class Report(NamedTuple):
    key: tuple[str, ...]
    inputs: tuple[str, ...]


REPORTS = {
    "requests_minute": Report(key=("time",), inputs=("status", "device_id")),
    "latency": Report(key=("time",), inputs=("latency",)),
    "uv_day": Report(key=("time",), inputs=(SKETCHES,)),
    "abnormal_ip": Report(key=("time", "ip"), inputs=("ip",)),
    "uv_province": Report(key=("time", "province"), inputs=("ip",)),
}


def available_reports(range_index: RangeIndex | None) -> list[str]:
    """Return the report names, omitting `uv_province` when there is no IP range index."""
    return [name for name in REPORTS if range_index or name != "uv_province"]


def report_schemas(fractions: Iterable[float]) -> dict[str, str]:
    counters = [
        "pv_minute",
        "errs_minute",
        *[f"errs_{code}" for code in SUMMARY_CODES],
        "uv_minute",
    ]
    return {
        "requests_minute": "time timestamp, "
        + ", ".join(f"{name} bigint" for name in counters),
        "latency": "time timestamp, "
        + ", ".join(f"{name} double" for name in fractions_by_column_name(fractions)),
        "uv_day": "time timestamp, uv bigint",
        "abnormal_ip": "time timestamp, ip string, frequency bigint",
        "uv_province": "time timestamp, province string, uv bigint",
    }


def build_report(
    name: str,
    inputs: Mapping[str, DataFrame],
    minutes: DataFrame,
    settings: ReportSettings,
    range_index: RangeIndex | None,
) -> DataFrame:
    """Build the named report. `requests_minute` and `uv_day` have a row for each of `minutes`, even idle ones."""
    match name:
        case "requests_minute":
            return fill_idle_windows(
                request_summary(inputs["status"], inputs["device_id"]), minutes
            )
        case "latency":
            return latency_percentiles(inputs["latency"], settings.fractions)
        case "uv_day":
            return running_daily_visitors(inputs[SKETCHES], minutes, settings.zone)
        case "abnormal_ip":
            return abnormal_ips(inputs["ip"], settings.threshold)
        case "uv_province":
            # Despite its name, this table's `uv` column counts requests, not unique visitors.
            traffic = traffic_by_location(inputs["ip"], range_index)
            return traffic.select(
                "time", col("location").alias("province"), col("requests").alias("uv")
            )
    raise ValueError(f"unknown report {name!r}")


def minute_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Join the five reports on `time`, returning one row per minute in `requests_minute`.

    Adds the percentiles, `uv_day`, and the counts `abnormal_ips`, `locations` and `location_requests`.
    """
    abnormal_ip_counts = (
        reports["abnormal_ip"].groupBy("time").agg(count("*").alias("abnormal_ips"))
    )
    location_totals = (
        reports["uv_province"]
        .groupBy("time")
        .agg(count("*").alias("locations"), F.sum("uv").alias("location_requests"))
    )
    return (
        reports["requests_minute"]
        .join(reports["latency"], "time", "left")
        .join(reports["uv_day"].withColumnRenamed("uv", "uv_day"), "time", "left")
        .join(abnormal_ip_counts, "time", "left")
        .join(location_totals, "time", "left")
        .fillna(0, ["abnormal_ips", "locations", "location_requests"])
    )


def archive_schema(fractions: Iterable[float]) -> str:
    """Return the output schema of `roll_up_minutes` as a DDL string."""
    counters = ["minutes", "requests", "errors", "abnormal_rows", "peak_pv", "peak_uv"]
    return f"time timestamp, {', '.join(f'{name} bigint' for name in counters)}, peak_{_highest_percentile_column(fractions)} double"


def roll_up_minutes(
    reports: Mapping[str, DataFrame], window: Column, fractions: Iterable[float]
) -> DataFrame:
    """Aggregate the per-minute reports into totals and peaks per `window`, excluding minutes with no requests."""
    percentile_column = _highest_percentile_column(fractions)
    return (
        minute_overview(reports)
        .filter(col("pv_minute") > 0)
        .groupBy(window.alias("time"))
        .agg(
            count("*").alias("minutes"),
            F.sum("pv_minute").alias("requests"),
            F.sum("errs_minute").alias("errors"),
            F.sum("abnormal_ips").alias("abnormal_rows"),
            F.max("pv_minute").alias("peak_pv"),
            F.max("uv_minute").alias("peak_uv"),
            F.max(percentile_column).alias(f"peak_{percentile_column}"),
        )
    )


def _highest_percentile_column(fractions: Iterable[float]) -> str:
    [name] = fractions_by_column_name([max(fractions)])
    return name
