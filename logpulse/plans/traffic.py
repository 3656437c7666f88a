"""Batch plans that count requests and errors in stored data and backfill the resulting reports and metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from logpulse.functions.clock import MINUTE
from logpulse.jobs.backfill import (
    backfill_from_requests,
    backfill_reports,
    payloads_by_log_time,
    points_by_log_time,
    reports_by_arrival,
)
from logpulse.jobs.expiry import expire_reports, report_history
from logpulse.learning.forecast import backtest_last_week, forecast_error
from logpulse.operators import health, load, traffic, windows
from logpulse.operators.joins import union_all
from logpulse.operators.reports import minute_overview
from logpulse.plans import inputs
from logpulse.session import run_concurrently
from logpulse.sinks.database import ReportDatabase, session_connection
from logpulse.sinks.tables import publish
from logpulse.workspace import materialize, new_folder


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by status code per minute of event time."""
    return windows.window_counts(inputs.message_requests(spark, data_dir), ["status"])


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per minute of event time."""
    return traffic.page_views(
        windows.window_counts(inputs.message_requests(spark, data_dir))
    )


def error_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests per minute of event time."""
    return traffic.error_count(window_counts(spark, data_dir))


def request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, errors by status code and exact unique visitors per minute of event time from raw messages."""
    count_dfs = windows.materialize_window_counts(
        inputs.message_requests(spark, data_dir), ["status", "device_id"]
    )
    return traffic.request_summary(count_dfs["status"], count_dfs["device_id"])


def fill_idle_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests for every minute of each day with data, zero-filling gaps so that outages are visible."""
    counts_df = materialize(windows.window_counts(inputs.history(spark, data_dir)))
    return windows.fill_idle_windows(
        counts_df, windows.windows_of_active_days(counts_df, "time", MINUTE)
    )


def message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and size of stored messages per minute of arrival time."""
    return traffic.message_volume(inputs.messages(spark, data_dir), MINUTE)


def error_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed requests for troubleshooting."""
    return traffic.error_requests(inputs.history(spark, data_dir))


def errors_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per minute and status code, including codes that have no column in the request summary."""
    return traffic.errors_by_status(
        windows.window_counts(inputs.history(spark, data_dir), ["status"])
    )


def traffic_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, errors, exact unique visitors and exact latency percentiles by hour, day, week and month."""
    return health.traffic_rollups(inputs.history(spark, data_dir))


def traffic_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly traffic, including outages, with the baseline for that time of day."""
    return load.traffic_against_baseline(inputs.history(spark, data_dir))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week of data from the preceding weeks, and write the backtest and its error metrics."""
    output_dir = new_folder(spark, "forecast")
    backtest_df = publish(
        backtest_last_week(inputs.history(spark, data_dir)), f"{output_dir}/hours"
    )
    publish(forecast_error(backtest_df), f"{output_dir}/error")
    return backtest_df


def log_file_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five reports by event time from the log files and return a per-minute overview."""
    lines_df = inputs.log_files(spark, data_dir)
    index = inputs.range_index(spark, data_dir)
    tables = backfill_reports(lines_df, new_folder(spark, "backfill"), index)
    return minute_overview(tables.read()).select(
        "time",
        "pv_minute",
        "errs_minute",
        "uv_minute",
        "pen99th",
        "pen50th",
        "abnormal_ips",
        "locations",
    )


def report_history_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill reports from request history, downsample rows before the last week to hourly, and return both grains."""
    history_df = inputs.history(spark, data_dir)
    index = inputs.range_index(spark, data_dir)
    tables = backfill_from_requests(
        history_df, new_folder(spark, "report_history"), index
    )
    expire_reports(tables)
    return report_history(tables)


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metric points from the log files, one row per point."""
    return points_by_log_time(inputs.log_files(spark, data_dir))


def metric_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build metric payloads from the log files and write them to an outbox."""
    return publish(
        payloads_by_log_time(inputs.log_files(spark, data_dir)),
        new_folder(spark, "outbox"),
    )


def report_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five reports into a database twice to simulate a replay, then aggregate the stored rows per minute."""
    database = ReportDatabase(spark, *session_connection(spark))
    lazy_dfs = reports_by_arrival(
        inputs.messages(spark, data_dir), inputs.range_index(spark, data_dir)
    )
    reports = dict(
        zip(
            lazy_dfs,
            run_concurrently(
                spark, [partial(materialize, df) for df in lazy_dfs.values()]
            ),
        )
    )
    database.load(reports)
    database.load(reports)
    metric_by_report = {
        "requests_minute": col("pv_minute"),
        "latency": col("pen99th"),
        "uv_day": lit(None).cast("double"),
        "abnormal_ip": col("frequency"),
        "uv_province": col("uv"),
    }
    loaded_dfs = [
        database.read(name).select(
            lit(name).alias("report"), "time", metric.cast("double").alias("value")
        )
        for name, metric in metric_by_report.items()
    ]
    per_minute = union_all(loaded_dfs).groupBy("report", "time")
    return per_minute.agg(count("*").alias("row_count"), F.sum("value").alias("total"))
