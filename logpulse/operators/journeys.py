"""Visitor journey metrics: retries after errors and route transitions. Duplicate requests are counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from logpulse.functions.clock import (
    MINUTE,
    SERVICE_ZONE,
    to_local_date,
    seconds_between,
)
from logpulse.functions.requests import (
    FIRST_ERROR_STATUS,
    is_error,
    is_identified,
    route_of,
)
from logpulse.operators.joins import Lookup
from logpulse.operators.ordering import with_next
from logpulse.workspace import materialize

SESSION_GAP = 30 * MINUTE
EXIT = "(exit)"

_ORDER_COLUMNS = ["ts", "request_id"]


def retries_after_errors(
    requests: DataFrame, max_wait: int = MINUTE, zone: str = SERVICE_ZONE
) -> DataFrame:
    """Count errors, same-device retries within `max_wait` seconds, and successful retries per day and status code."""
    call_keys = ["device_id", "method", "path"]
    calls = (
        requests.filter(
            is_identified("device_id")
            & col("method").isNotNull()
            & col("path").isNotNull()
        )
        .select("request_id", "ts", "status", *call_keys)
        .withColumn("call_hash", xxhash64(*call_keys))
    )
    # Only calls that failed at least once need sorting. A hash collision just lets extra rows through this filter.
    failed_calls = Lookup(
        calls.filter(is_error())
        .select("call_hash", lit(True).alias("failing"))
        .distinct()
    )
    is_retried = _next_within(max_wait)
    return (
        _with_next_request(
            failed_calls.attach(calls, ["call_hash"]).filter("failing"),
            call_keys,
            "status",
        )
        .filter(is_error())
        .groupBy(to_local_date("ts", zone).alias("day"), "status")
        .agg(
            count("*").alias("errors"),
            count_if(is_retried).alias("retried"),
            count_if(is_retried & (col("next.status") < FIRST_ERROR_STATUS)).alias(
                "recovered"
            ),
        )
    )


def route_transitions(requests: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Count transitions between routes. The next route is '(exit)' if no request follows within `max_gap` seconds."""
    route_visits = requests.filter(is_identified("device_id")).withColumn(
        "route", route_of("path")
    )
    transitions = materialize(
        _with_next_request(route_visits, ["device_id"], "route")
        .groupBy(
            "route",
            when(_next_within(max_gap), col("next.route"))
            .otherwise(EXIT)
            .alias("next_route"),
        )
        .agg(count("*").alias("transitions"))
    )
    totals = Lookup(
        transitions.groupBy("route").agg(F.sum("transitions").alias("total"))
    )
    share = col("transitions") / col("total")
    return totals.attach(transitions, ["route"]).select(
        *transitions.columns, share.alias("share")
    )


def _with_next_request(
    requests: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add the `next` request per key and deduplicate. Duplicates are adjacent after sorting; the last one is kept."""
    paired = with_next(
        requests.select(*keys, *_ORDER_COLUMNS, value_column),
        keys,
        _ORDER_COLUMNS,
        [*_ORDER_COLUMNS, value_column],
    )
    return paired.filter(~col("next.request_id").eqNullSafe(col("request_id")))


def _next_within(seconds: int) -> Column:
    return seconds_between("ts", "next.ts") <= seconds
