"""Persist hourly sketches so that reports over longer periods do not need to rescan the requests."""

from pyspark.sql import DataFrame

from logpulse.functions.clock import DAY, SERVICE_ZONE, DAYS_PER_WEEK, truncate_to_hour
from logpulse.operators.sketches import (
    LATENCY_SKETCH_SCHEMA,
    VISITOR_SKETCH_SCHEMA,
    latency_sketches,
    visitor_sketches,
)
from logpulse.sinks.tables import Table


def store_visitor_sketches(
    requests: DataFrame, path: str, zone: str = SERVICE_ZONE
) -> DataFrame:
    """Upsert a visitor sketch for each hour in `requests` and return all stored sketches."""
    return _upsert_sketches(
        visitor_sketches(requests, truncate_to_hour("ts", zone)),
        path,
        VISITOR_SKETCH_SCHEMA,
    )


def store_latency_sketches(
    requests: DataFrame, path: str, zone: str = SERVICE_ZONE
) -> DataFrame:
    """Upsert a latency sketch for each hour in `requests` and return all stored sketches."""
    return _upsert_sketches(
        latency_sketches(requests, truncate_to_hour("ts", zone)),
        path,
        LATENCY_SKETCH_SCHEMA,
    )


def _upsert_sketches(sketches: DataFrame, path: str, schema: str) -> DataFrame:
    table = Table(
        sketches.sparkSession,
        path,
        schema,
        ["time"],
        time_column="time",
        partition_seconds=DAYS_PER_WEEK * DAY,
    )
    table.upsert(sketches)
    return table.read()
