"""Time intervals that restrict processing to the part of a stored table that a batch can affect."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from logpulse.functions.clock import MINUTE, truncate_to_hour

MAX_PERIODS = 32
_MAX_HOURS = 10_000
_WINDOWS_PER_TASK = 1_000_000


class Period(NamedTuple):
    """A time interval in whole epoch seconds, inclusive at both ends."""

    first: int
    last: int

    def overlaps(self, other: "Period") -> bool:
        return self.first <= other.last and other.first <= self.last

    def within(self, other: "Period") -> "Period | None":
        """Return the intersection with `other`, or None if the periods do not overlap."""
        return (
            Period(max(self.first, other.first), min(self.last, other.last))
            if self.overlaps(other)
            else None
        )

    def widened(self, before: int = 0, after: int = 0) -> "Period":
        return Period(self.first - before, self.last + after)


def covering_periods(df: DataFrame, column: str) -> list[Period]:
    """Return at most `MAX_PERIODS` disjoint periods that cover every timestamp in `column`."""
    seconds = unix_seconds(column)
    hourly_bounds = (
        df.groupBy(truncate_to_hour(column))
        .agg(F.min(seconds).alias("first"), F.max(seconds).alias("last"))
        .dropna()
    )
    rows = hourly_bounds.limit(_MAX_HOURS + 1).collect()
    if len(rows) > _MAX_HOURS:
        rows = hourly_bounds.agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        ).collect()
    return merge_periods(Period(row["first"], row["last"]) for row in rows)


def merge_periods(periods: Iterable[Period]) -> list[Period]:
    """Merge periods within a minute of each other, then merge the closest until at most `MAX_PERIODS` remain."""
    merged: list[Period] = []
    for period in sorted(periods):
        if merged and period.first <= merged[-1].last + MINUTE:
            merged[-1] = bounding_period([merged[-1], period])
        else:
            merged.append(period)
    if len(merged) <= MAX_PERIODS:
        return merged
    widest_gap_indices = sorted(
        range(1, len(merged)),
        key=lambda index: merged[index - 1].last - merged[index].first,
    )
    split_indices = [0, *sorted(widest_gap_indices[: MAX_PERIODS - 1]), len(merged)]
    return [
        bounding_period(merged[start:end])
        for start, end in zip(split_indices, split_indices[1:])
    ]


def bounding_period(periods: Iterable[Period | None]) -> Period | None:
    """Return the shortest period that covers all non-null `periods`, or None if there are none."""
    non_null = [period for period in periods if period]
    return (
        Period(min(p.first for p in non_null), max(p.last for p in non_null))
        if non_null
        else None
    )


def add_gap_periods(
    periods: Sequence[Period], covered: Period | None, seconds: int
) -> list[Period]:
    """Extend a batch's periods with the idle windows that it adds beyond the range `covered` by earlier batches."""
    if not periods:
        return []
    bounds = bounding_period([*periods, covered])
    if covered is None:
        return [bounds]
    gaps = [
        Period(bounds.first, covered.first - seconds),
        Period(covered.last + seconds, bounds.last),
    ]
    return merge_periods([*periods, *[gap for gap in gaps if gap.first <= gap.last]])


def in_periods(column: str, periods: Iterable[Period]) -> Column:
    """Build a filter for timestamps in any of `periods`, in a form that supports predicate pushdown."""
    timestamp = col(column)
    predicates = [
        (timestamp >= timestamp_seconds(lit(first)))
        & (timestamp < timestamp_seconds(lit(last + 1)))
        for first, last in periods
    ]
    return reduce(or_, predicates, lit(False))


def windows_in(
    spark: SparkSession, periods: Sequence[Period], seconds: int = MINUTE
) -> DataFrame:
    """Generate a `time` row per window start in `periods`, which must be disjoint and start on window boundaries."""
    ranges = [
        spark.range(
            first,
            last + 1,
            seconds,
            1 + (last - first) // (seconds * _WINDOWS_PER_TASK),
        )
        for first, last in periods
    ]
    window_starts = (
        reduce(lambda left, right: left.union(right), ranges)
        if ranges
        else spark.range(0)
    )
    return window_starts.select(timestamp_seconds("id").alias("time"))
