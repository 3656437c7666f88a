"""Tests for time periods and calendar arithmetic."""

from datetime import date, datetime

from pyspark.sql.functions import col, timestamp_seconds

from logpulse.functions.clock import HOUR, to_local_date, truncate_to_minute
from logpulse.operators.health import traffic_rollups
from logpulse.operators.load import traffic_against_baseline
from logpulse.operators.windows import windows_of_active_days
from logpulse.periods import (
    MAX_PERIODS,
    Period,
    in_periods,
    merge_periods,
    covering_periods,
    add_gap_periods,
)
from tests.comparison import sorted_rows
from tests.samples import create_df


def test_merges_adjacent_and_nested_periods():
    periods = [Period(600, 660), Period(0, 120), Period(60, 60), Period(180, 240)]
    assert merge_periods(periods) == [Period(0, 240), Period(600, 660)]


def test_merges_closest_periods_when_over_max_periods():
    starts = [i**2 * 120 for i in range(100)]
    merged = merge_periods(Period(start, start) for start in starts)
    unmerged_starts = starts[1 - MAX_PERIODS :]
    assert merged == [
        Period(0, starts[-MAX_PERIODS]),
        *[Period(start, start) for start in unmerged_starts],
    ]


def test_add_gap_periods_covers_new_idle_minutes():
    batch = [Period(0, 0), Period(900, 900), Period(3_000, 3_000)]
    assert add_gap_periods(batch, None, 60) == [Period(0, 3_000)]
    assert add_gap_periods(batch, Period(600, 1_200), 60) == [
        Period(0, 540),
        Period(900, 900),
        Period(1_260, 3_000),
    ]


def test_covering_periods_include_all_rows_with_many_distinct_hours(spark):
    for num_hours in (50, 12_000):
        df = spark.range(num_hours).select(
            timestamp_seconds(col("id") * 2 * HOUR + 0.5).alias("time")
        )
        periods = covering_periods(df, "time")
        assert len(periods) <= MAX_PERIODS
        assert df.filter(in_periods("time", periods)).count() == num_hours


def test_floors_pre_epoch_timestamps_to_minute_and_date(spark):
    df = create_df(
        spark, "ts timestamp", [(datetime(1969, 12, 31, 15, 59, 59, 999_999),)]
    )
    floored_df = df.select(truncate_to_minute("ts"), to_local_date("ts"))
    assert sorted_rows(floored_df) == [
        (datetime(1969, 12, 31, 15, 59), date(1969, 12, 31))
    ]


def test_windows_per_day_reflect_dst_transitions(spark):
    df = create_df(
        spark,
        "ts timestamp",
        [(datetime(2024, 3, 31, 12),), (datetime(2024, 10, 27, 12),)],
    )
    hours_per_day_df = (
        windows_of_active_days(df, "ts", HOUR, "Europe/Berlin").groupBy("day").count()
    )
    assert sorted_rows(hours_per_day_df) == [
        (date(2024, 3, 31), 23),
        (date(2024, 10, 27), 25),
    ]


def test_hourly_windows_align_with_half_hour_utc_offset(spark):
    local_11pm = datetime(2024, 3, 5, 17, 30)
    local_midnight = datetime(2024, 3, 5, 18, 30)
    rows = [
        (minute, datetime(2024, 3, 5, 18, minute), "ip", "GET", "/", 200, "d", 0.1)
        for minute in (29, 30, 31)
    ]
    requests_df = create_df(spark, "request_history", rows)
    expected = [(local_11pm, 1), (local_midnight, 2)]
    hourly_df = (
        traffic_against_baseline(requests_df, "Asia/Kolkata")
        .filter("requests > 0")
        .select("hour", "requests")
    )
    assert sorted_rows(hourly_df) == expected
    rollups_df = (
        traffic_rollups(requests_df, "Asia/Kolkata")
        .filter("grain = 'hour'")
        .select("period_start", "requests")
    )
    assert sorted_rows(rollups_df) == expected
