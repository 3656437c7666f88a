"""Registry of streaming jobs other than the monitor, keyed by CLI name."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from logpulse.settings import ReportSettings
from logpulse.streaming.alerts import ErrorRateAlerts
from logpulse.streaming.counters import LogTimeCounters
from logpulse.streaming.ingest import (
    MessageArchive,
    MessageVolume,
    OffsetLedger,
    SilentHosts,
)
from logpulse.streaming.job import StreamJob
from logpulse.streaming.sessions import VisitorSessions
from logpulse.streaming.summaries import ApproximateLatency, HeavyHitters
from logpulse.streaming.watchlist import Watchlist

JobFactory = Callable[[SparkSession, str, ReportSettings], StreamJob]


def _message_job_factory(job_class: type[StreamJob]) -> JobFactory:
    return lambda spark, folder, settings: job_class(spark, folder)


def _request_job_factory(job_class: type[StreamJob]) -> JobFactory:
    return lambda spark, folder, settings: job_class(
        spark, folder, log_format=settings.log_format
    )


def _approximate_latency(
    spark: SparkSession, folder: str, settings: ReportSettings
) -> StreamJob:
    return ApproximateLatency(
        spark, folder, settings.fractions, log_format=settings.log_format
    )


STREAM_JOBS: dict[str, JobFactory] = {
    "alerts": _request_job_factory(ErrorRateAlerts),
    "approximate-latency": _approximate_latency,
    "archive": _message_job_factory(MessageArchive),
    "counters": _request_job_factory(LogTimeCounters),
    "heavy-hitters": _request_job_factory(HeavyHitters),
    "ledger": _message_job_factory(OffsetLedger),
    "sessions": _request_job_factory(VisitorSessions),
    "silent-hosts": _message_job_factory(SilentHosts),
    "volume": _message_job_factory(MessageVolume),
    "watchlist": Watchlist,
}
