"""Streaming plans that read the stored messages, run a job to completion and return its output."""

from dataclasses import replace
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, octet_length

from logpulse import cli
from logpulse.functions.clock import to_local_date
from logpulse.jobs.backfill import backfill_reports
from logpulse.operators.percentiles import fractions_by_column_name
from logpulse.operators.reports import minute_overview
from logpulse.plans import inputs
from logpulse.settings import parse_settings, read_settings
from logpulse.sinks.database import session_connection
from logpulse.sinks.receivers import FolderReceiver
from logpulse.sinks.report_tables import ReportTables
from logpulse.sources.datasets import MESSAGE_KEY, dataset_path
from logpulse.sources.feeds import dataset_feed
from logpulse.streaming.alerts import ErrorRateAlerts
from logpulse.streaming.assembly import configured_monitor, monitor_feed
from logpulse.streaming.counters import LogTimeCounters
from logpulse.streaming.drill import two_batch_feed, recovery_drill
from logpulse.streaming.ingest import (
    MessageArchive,
    MessageVolume,
    OffsetLedger,
    SilentHosts,
)
from logpulse.streaming.monitor import LogTimeMonitor, TrafficMonitor
from logpulse.streaming.sessions import VisitorSessions
from logpulse.streaming.summaries import ApproximateLatency, HeavyHitters
from logpulse.streaming.watchlist import Watchlist
from logpulse.workspace import new_folder


def traffic_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitor and return a per-minute overview of its five reports."""
    monitor = _run_monitor(spark, data_dir, index=inputs.range_index(spark, data_dir))
    return minute_overview(monitor.tables.read()).select(
        "time",
        "pv_minute",
        "errs_minute",
        "uv_minute",
        "pen99th",
        "pen50th",
        "uv_day",
        "abnormal_ips",
        "locations",
        "location_requests",
    )


def request_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, errors by status code and exact unique visitors per minute of arrival time."""
    return _single_report(spark, data_dir, "requests_minute")


def latency_percentiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per minute of arrival time."""
    return _single_report(spark, data_dir, "latency")


def daily_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative daily unique visitors for every minute, resetting at local midnight."""
    return _single_report(spark, data_dir, "uv_day")


def abnormal_ips_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IP addresses that exceed the request limit in each minute."""
    return _single_report(spark, data_dir, "abnormal_ip")


def location_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per minute of arrival time, grouped by domestic province or foreign country."""
    return _single_report(
        spark, data_dir, "uv_province", index=inputs.range_index(spark, data_dir)
    )


def metric_push_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push the exact per-minute reports as JSON metric points and read them back from the receiver."""
    monitor = _run_monitor(
        spark, data_dir, reports=["requests_minute", "latency", "abnormal_ip"]
    )
    return monitor.receiver.points()


def log_time_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on event time, excluding log lines that are more than two minutes late or early."""
    monitor = _run_monitor(spark, data_dir, LogTimeMonitor)
    return (
        minute_overview(monitor.tables.read())
        .filter(col("pv_minute") > 0)
        .select(
            "time",
            "pv_minute",
            "errs_minute",
            "uv_minute",
            "abnormal_ips",
            "pen99th",
            "pen50th",
        )
    )


def configured_monitor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor through the CLI with the bundled backend monitoring settings."""
    output_dir = new_folder(spark, "backend_watch")
    messages_path = dataset_path(data_dir, "log_messages")
    with resources.as_file(
        resources.files("logpulse") / "conf" / "backend_watch.properties"
    ) as settings_path:
        cli.main(
            [
                "monitor",
                str(settings_path),
                "--messages",
                messages_path,
                "--output",
                output_dir,
                "--once",
            ],
            spark,
        )
        fractions = read_settings(settings_path).reports.fractions
    percentile_cols = [
        col(name).alias(f"percentile_{i}")
        for i, name in enumerate(fractions_by_column_name(fractions), 1)
    ]
    overview_df = minute_overview(ReportTables(spark, output_dir, fractions).read())
    return overview_df.select("time", "pv_minute", "abnormal_ips", *percentile_cols)


def monitor_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the monitor mid-stream, then aggregate its reports by day."""
    output_dir = new_folder(spark, "recovery_drill")
    receiver = FolderReceiver(spark, f"{output_dir}/metrics")
    index = inputs.range_index(spark, data_dir)
    feed = two_batch_feed(spark, dataset_path(data_dir, "log_messages"))
    monitor = recovery_drill(feed, output_dir, index=index, receiver=receiver)
    return (
        minute_overview(monitor.tables.read())
        .groupBy(to_local_date("time").alias("day"))
        .agg(
            count("*").alias("minutes"),
            F.sum("pv_minute").alias("requests"),
            F.sum("errs_minute").alias("errors"),
            F.sum("uv_minute").alias("visitor_minutes"),
            count("pen50th").alias("latency_rows"),
            F.sum("abnormal_ips").alias("abnormal_rows"),
            F.sum("location_requests").alias("location_requests"),
            max_by("uv_day", "time").alias("visitors"),
        )
    )


def monitor_resume_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the audit group's monitor without a checkpoint, load its backlog into a database and commit offsets."""
    output_dir = new_folder(spark, "audit")
    url, properties = session_connection(spark)
    bundled_settings = parse_settings(
        (resources.files("logpulse") / "conf" / "audit.properties").read_text("utf-8")
    )
    settings = replace(bundled_settings, jdbc_url=url, jdbc_properties=properties)
    monitor = configured_monitor(
        spark, output_dir, settings, index=inputs.range_index(spark, data_dir)
    )
    monitor.group.adopt(inputs.commits(spark, data_dir))
    monitor.catch_up(
        monitor_feed(monitor, settings, dataset_path(data_dir, "log_messages"))
    )
    return monitor.group.report()


def monitor_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an event-time monitor mid-stream, backfill its reports from the log files, then run it to completion."""
    output_dir = new_folder(spark, "merged")
    options = {
        "index": inputs.range_index(spark, data_dir),
        "receiver": FolderReceiver(spark, f"{output_dir}/metrics"),
    }
    feed = two_batch_feed(spark, dataset_path(data_dir, "log_messages"))
    LogTimeMonitor(spark, output_dir, allowed_delay=None, **options).catch_up(
        feed, max_batches=1
    )
    backfill_reports(inputs.log_files(spark, data_dir), output_dir, **options)
    monitor = LogTimeMonitor(spark, output_dir, allowed_delay=None, **options).catch_up(
        feed
    )
    exact_cols = [
        "time",
        "pv_minute",
        "errs_minute",
        "uv_minute",
        "pen99th",
        "pen50th",
        "abnormal_ips",
    ]
    return minute_overview(monitor.tables.read()).select(
        *exact_cols, "uv_day", "location_requests"
    )


def offset_commit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the processed offsets of every partition after each micro-batch."""
    return (
        OffsetLedger(spark, new_folder(spark, "ledger"))
        .catch_up(dataset_feed(spark, data_dir))
        .entries.read()
    )


def message_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw messages in 30-second windows as a liveness check for the feed."""
    return (
        MessageVolume(spark, new_folder(spark, "volume"))
        .catch_up(dataset_feed(spark, data_dir))
        .windows.read()
    )


def dedupe_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive the messages, then return the metadata of each archived message."""
    archive = MessageArchive(spark, new_folder(spark, "archive")).catch_up(
        dataset_feed(spark, data_dir)
    )
    return archive.messages.read().select(
        *MESSAGE_KEY, "received_at", octet_length("payload").alias("payload_bytes")
    )


def silent_hosts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the web hosts whose log shipping stalls or stops."""
    return (
        SilentHosts(spark, new_folder(spark, "silent_hosts"))
        .catch_up(dataset_feed(spark, data_dir))
        .silences()
    )


def late_counter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-minute request and error counts by event time, including late-arriving log lines."""
    return (
        LogTimeCounters(spark, new_folder(spark, "counters"))
        .catch_up(dataset_feed(spark, data_dir))
        .counters.read()
    )


def error_rate_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear alerts based on the server error rate over the last five minutes."""
    return (
        ErrorRateAlerts(spark, new_folder(spark, "alerts"))
        .catch_up(dataset_feed(spark, data_dir))
        .windows()
    )


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's requests with a 30-minute inactivity timeout."""
    return (
        VisitorSessions(spark, new_folder(spark, "sessions"))
        .catch_up(dataset_feed(spark, data_dir))
        .sessions()
    )


def abnormal_ip_watchlist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a watchlist of IP addresses that exceeded the per-minute limit, with their violation history."""
    return (
        Watchlist(spark, new_folder(spark, "watchlist"))
        .catch_up(dataset_feed(spark, data_dir))
        .entries.read()
    )


def approx_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-minute latency percentiles from compact sketches."""
    job = ApproximateLatency(spark, new_folder(spark, "approximate_latency"))
    return job.catch_up(dataset_feed(spark, data_dir)).minutes.read()


def heavy_hitters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the IP addresses, devices and paths with more than 0.5% of requests, using bounded memory."""
    return (
        HeavyHitters(spark, new_folder(spark, "heavy_hitters"))
        .catch_up(dataset_feed(spark, data_dir))
        .above(0.005)
    )


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    monitor_cls: type[TrafficMonitor] = TrafficMonitor,
    **options,
) -> TrafficMonitor:
    output_dir = new_folder(spark, "monitor")
    monitor = monitor_cls(
        spark,
        output_dir,
        receiver=FolderReceiver(spark, f"{output_dir}/metrics"),
        **options,
    )
    return monitor.catch_up(dataset_feed(spark, data_dir))


def _single_report(
    spark: SparkSession, data_dir: str, report_name: str, **options
) -> DataFrame:
    return (
        _run_monitor(spark, data_dir, reports=[report_name], **options)
        .tables[report_name]
        .read()
    )
