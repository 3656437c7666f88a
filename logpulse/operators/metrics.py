"""Convert reports to time-series points and serialize them as JSON payloads for the monitoring receiver."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    unix_seconds,
)

from logpulse.operators.joins import union_all
from logpulse.operators.traffic import errors_by_status
from logpulse.operators.windows import fill_idle_windows

# Schema of a single point in a JSON payload.
POINT_SCHEMA = (
    "struct<endpoint: string, metric: string, timestamp: bigint, step: int, value: double, "
    "counterType: string, tags: string>"
)

# Mappings from report columns to metric names in the monitoring system.
SUMMARY_METRICS = {
    "pv_minute": "pv_min",
    "errs_minute": "errcounts",
    "uv_minute": "uv_Min",
}
VISITOR_METRICS = {"uv": "uvTotal"}
ABNORMAL_METRICS = {"abnormal_ips": "abnormalIPCounts"}
ERROR_CODE_PREFIX = "errs"


@dataclass(frozen=True)
class PointLabels:
    """Labels shared by all points from one monitor."""

    endpoint: str = "ngxmaster"
    step: int = 60
    counter_type: str = "GAUGE"
    tags: str = "_Minute"


def metric_points(report: DataFrame, job: str, metrics: Mapping[str, str]) -> DataFrame:
    """Unpivot a report into (time, job, metric, value) points. `metrics` maps column names to metric names."""
    value_cols = [
        col(column).cast("double").alias(metric) for column, metric in metrics.items()
    ]
    wide = report.select("time", lit(job).alias("job"), *value_cols)
    return wide.unpivot(["time", "job"], list(metrics.values()), "metric", "value")


def report_points(
    reports: Mapping[str, DataFrame],
    status_counts: DataFrame | None,
    minutes: DataFrame,
) -> DataFrame | None:
    """Return the metric points for the given reports, or None for `uv_province` alone, which produces no points.

    `status_counts` is required with `requests_minute` and adds a point per observed error code. `minutes` lists the
    minutes the reports cover; each gets an abnormal IP count, even if it is zero.
    """
    points = []
    if "requests_minute" in reports:
        error_points = errors_by_status(status_counts).select(
            "time",
            lit("requests").alias("job"),
            concat(lit(ERROR_CODE_PREFIX), col("status").cast("string")).alias(
                "metric"
            ),
            col("errors").cast("double").alias("value"),
        )
        points += [
            metric_points(reports["requests_minute"], "requests", SUMMARY_METRICS),
            error_points,
        ]
    if "latency" in reports:
        latency_metrics = {
            name: name for name in reports["latency"].columns if name != "time"
        }
        points.append(metric_points(reports["latency"], "latency", latency_metrics))
    if "uv_day" in reports:
        points.append(metric_points(reports["uv_day"], "visitors", VISITOR_METRICS))
    if "abnormal_ip" in reports:
        counts = (
            reports["abnormal_ip"].groupBy("time").agg(count("*").alias("abnormal_ips"))
        )
        points.append(
            metric_points(
                fill_idle_windows(counts, minutes), "abnormal", ABNORMAL_METRICS
            )
        )
    return union_all(points) if points else None


def metric_payloads(
    points: DataFrame, labels: PointLabels = PointLabels()
) -> DataFrame:
    """Build a JSON array per minute and job, with one object per metric: (time, job, points, value_sum, body)."""
    point = struct(
        lit(labels.endpoint).alias("endpoint"),
        "metric",
        unix_seconds("time").alias("timestamp"),
        lit(labels.step).alias("step"),
        "value",
        lit(labels.counter_type).alias("counterType"),
        lit(labels.tags).alias("tags"),
    )
    return points.groupBy("time", "job").agg(
        count("*").cast("int").alias("points"),
        F.sum("value").alias("value_sum"),
        to_json(sort_array(collect_list(point))).alias("body"),
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each JSON `body` into one row per point, keeping the other columns."""
    points = payloads.select("*", inline(from_json("body", f"array<{POINT_SCHEMA}>")))
    return points.drop("body").withColumnRenamed("counterType", "counter_type")
