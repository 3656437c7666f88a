"""Command-line interface for running the monitor, other streaming jobs, backfills, report expiry and batch jobs."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logpulse.functions.clock import DAYS_PER_WEEK
from logpulse.jobs.backfill import backfill_reports
from logpulse.jobs.expiry import expire_reports
from logpulse.operators.geolocation import RangeIndex
from logpulse.operators.ranges import load_ip_ranges
from logpulse.plans import all_plans
from logpulse.session import build_session
from logpulse.settings import Settings, SettingsError, read_settings
from logpulse.sinks.report_tables import ReportTables
from logpulse.sources.feeds import log_file_feed, with_heartbeat
from logpulse.sources.text_files import read_log_folder, read_range_file
from logpulse.streaming import assembly
from logpulse.streaming.catalog import STREAM_JOBS
from logpulse.streaming.job import StreamJob
from logpulse.streaming.monitor import LogTimeMonitor, TrafficMonitor


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Exit with a usage message before starting Spark if the arguments or settings are invalid."""
    parser = _parser()
    options = parser.parse_args(argv)
    if error := _validate_options(options):
        parser.error(error)
    options.command(spark or build_session(), options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logpulse", description="Access-log monitoring on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    monitor = subparsers.add_parser(
        "monitor", help="keep the per-minute reports from a feed"
    )
    _add_job_arguments(monitor, with_ranges=True)
    _add_feed_arguments(monitor)
    monitor.add_argument(
        "--by-log-time",
        action="store_true",
        help="count by log time instead of by arrival",
    )
    monitor.add_argument(
        "--heartbeat", action="store_true", help="report idle minutes as they pass"
    )
    monitor.add_argument(
        "--checkpoint",
        help="keep the checkpoint in this folder instead of OUTPUT/checkpoint",
    )
    monitor.set_defaults(command=_run_monitor)

    stream = subparsers.add_parser(
        "stream", help="run one of the other streaming jobs over a feed"
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    _add_job_arguments(stream, with_ranges=False)
    _add_feed_arguments(stream)
    stream.set_defaults(command=_run_stream)

    backfill = subparsers.add_parser(
        "backfill", help="rebuild reports from collected log files"
    )
    _add_job_arguments(backfill, with_ranges=True)
    backfill.add_argument(
        "--log-files", required=True, help="text files laid out as FOLDER/HOST/FILE"
    )
    backfill.add_argument(
        "--push", action="store_true", help="also deliver the monitoring points"
    )
    backfill.set_defaults(command=_run_backfill)

    expire = subparsers.add_parser(
        "expire", help="fold old minutes into hours, and print the folders that can go"
    )
    _add_job_arguments(expire, with_ranges=False)
    expire.add_argument(
        "--keep-days",
        type=int,
        default=DAYS_PER_WEEK,
        help="how many days keep their minutes",
    )
    expire.add_argument(
        "--today",
        type=date.fromisoformat,
        required=True,
        help="the last of them, as YYYY-MM-DD",
    )
    expire.set_defaults(command=_run_expire)

    run = subparsers.add_parser(
        "run",
        help="run a ready-made plan over a data folder",
        epilog="plans:\n"
        + "\n".join(f"  {name}: {plan.__doc__}" for name, plan in all_plans().items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument(
        "plan", choices=all_plans(), metavar="PLAN", help="one of the plans below"
    )
    run.add_argument(
        "data_dir", help="the folder that holds the datasets as NAME.parquet"
    )
    run.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    run.set_defaults(command=_run_batch_job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, with_ranges: bool) -> None:
    parser.add_argument("settings", type=_settings, help="a key = value settings file")
    parser.add_argument(
        "--output",
        required=True,
        help="shared folder for this job's tables and checkpoint",
    )
    if with_ranges:
        parser.add_argument("--ranges", help="the address-range text file")


def _add_feed_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--messages",
        help="read this Parquet file or folder of messages instead of the broker",
    )
    source_group.add_argument(
        "--log-files",
        help="read text files arriving as FOLDER/HOST/FILE instead of the broker",
    )
    parser.add_argument(
        "--once", action="store_true", help="catch up with the feed and stop"
    )


def _validate_options(options: argparse.Namespace) -> str | None:
    if "ranges" in options and options.settings.by_location and not options.ranges:
        return "aggregateProvinceFlag = true needs --ranges"
    if "heartbeat" in options and options.heartbeat and options.once:
        return "--heartbeat needs a monitor that keeps running, not --once"
    if "messages" in options:
        has_broker = options.settings.brokers and options.settings.topics
        if not (options.messages or options.log_files or has_broker):
            return "give --messages or --log-files, or set brokers and topics"
    return None


def _settings(path: str) -> Settings:
    try:
        return read_settings(path)
    except SettingsError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    monitor_cls = LogTimeMonitor if options.by_log_time else TrafficMonitor
    monitor = assembly.configured_monitor(
        spark,
        options.output,
        options.settings,
        monitor_cls,
        index=_index(spark, options),
        checkpoint=options.checkpoint,
    )
    if options.log_files:
        feed = log_file_feed(
            spark, options.log_files, options.settings.max_files_per_batch
        )
    else:
        feed = assembly.monitor_feed(monitor, options.settings, options.messages)
    _consume_feed(
        monitor, with_heartbeat(feed) if options.heartbeat else feed, options.once
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.log_files:
        feed = log_file_feed(
            spark, options.log_files, options.settings.max_files_per_batch
        )
    else:
        feed = assembly.message_feed(spark, options.settings, options.messages)
    _consume_feed(
        STREAM_JOBS[options.job](spark, options.output, options.settings.reports),
        feed,
        options.once,
    )


def _consume_feed(job: StreamJob, feed: DataFrame, once: bool) -> None:
    if once:
        job.catch_up(feed)
    else:
        job.start(feed).awaitTermination()


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = options.settings
    output_dir = options.output
    receiver = (
        assembly.configured_receiver(spark, output_dir, settings)
        if options.push
        else None
    )
    lines = read_log_folder(spark, options.log_files)
    database = assembly.configured_database(spark, settings)
    backfill_reports(
        lines, output_dir, _index(spark, options), settings.reports, database, receiver
    )


def _run_expire(spark: SparkSession, options: argparse.Namespace) -> None:
    report_settings = options.settings.reports
    tables = ReportTables(spark, options.output, report_settings.fractions)
    for path in expire_reports(
        tables, options.keep_days, options.today, report_settings.zone
    ):
        print(path)


def _run_batch_job(spark: SparkSession, options: argparse.Namespace) -> None:
    result = all_plans()[options.plan](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _index(spark: SparkSession, options: argparse.Namespace) -> RangeIndex | None:
    if not options.settings.by_location:
        return None
    return RangeIndex(load_ip_ranges(read_range_file(spark, options.ranges)))
