"""Retention for per-minute reports: expired rows are rolled up into an hourly archive and deleted."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lit, unix_seconds

from logpulse.functions.clock import (
    HOUR,
    SERVICE_ZONE,
    DAYS_PER_WEEK,
    to_local_date,
    day_start,
    truncate_to_hour,
)
from logpulse.operators.reports import REPORTS, roll_up_minutes
from logpulse.periods import Period
from logpulse.session import run_concurrently
from logpulse.sinks.report_tables import ReportTables


def expire_reports(
    tables: ReportTables,
    retention_days: int = DAYS_PER_WEEK,
    today: date | None = None,
    zone: str = SERVICE_ZONE,
) -> list[str]:
    """Archive and delete per-minute rows older than the `retention_days` days ending on `today`.

    `today` defaults to the date of the latest request. The archive is written first, atomically and only for hours it
    does not cover yet, so retrying an interrupted run never loses or duplicates data, and archived hours are final.
    Storage written by this `tables` instance is freed. Returns obsolete directories from earlier runs, for their owner
    to delete.
    """
    if retention_days < 1:
        raise ValueError("at least one day must be kept")
    summary = tables["requests_minute"]
    last_day = coalesce(lit(today).cast("date"), F.max(to_local_date("time", zone)))
    cutoff_expr = unix_seconds(day_start(date_sub(last_day, retention_days - 1), zone))
    cutoff = summary.read().filter(col("pv_minute") > 0).agg(cutoff_expr).first()[0]
    stored_span = summary.span()
    if cutoff is None or not stored_span or stored_span.first >= cutoff:
        return []

    expired_span = Period(stored_span.first - HOUR, cutoff - 1)
    archived_span = tables.archive.span()
    if not archived_span or archived_span.last < expired_span.last:
        to_archive = [
            (
                Period(archived_span.last + 1, expired_span.last)
                if archived_span
                else expired_span
            )
        ]
        tables.archive.replace_during(
            to_archive,
            roll_up_minutes(
                tables.read(to_archive),
                truncate_to_hour("time", zone),
                tables.fractions,
            ),
        )

    minute_tables = [
        *[tables[name] for name in REPORTS],
        tables.sketches,
        tables.backfilled,
    ]
    run_concurrently(
        summary.spark,
        [partial(table.replace_during, [expired_span]) for table in minute_tables],
    )
    obsolete_dirs = [path for table in minute_tables for path in table.free_storage()]
    return obsolete_dirs + [
        path for tally in tables.tallies.values() for path in tally.free_storage(cutoff)
    ]


def report_history(tables: ReportTables) -> DataFrame:
    """Union the hourly archive with the retained per-minute rows, labeling each row with its `grain`."""
    hours = tables.archive.read()
    minutes = roll_up_minutes(tables.read(), col("time"), tables.fractions)
    return hours.select(lit("hour").alias("grain"), "*").union(
        minutes.select(lit("minute"), "*")
    )
