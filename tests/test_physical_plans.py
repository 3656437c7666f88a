"""Regression tests for performance-critical physical plan properties that are easy to break by accident."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from logpulse.operators.shipping import compare_lines
from logpulse.plans import (
    abuse,
    geography,
    inputs,
    offsets,
    performance,
    traffic,
    visitors,
)
from tests.comparison import physical_plan


def test_error_filter_is_pushed_down(spark, odd_data):
    assert "GreaterThanOrEqual(status,400)" in physical_plan(
        traffic.error_requests(spark, odd_data)
    )


def test_offset_reports_prune_payload_column(spark, odd_data):
    assert "payload" not in physical_plan(offsets.consumer_lag(spark, odd_data))


def test_parses_line_and_timestamp_once_and_prunes_unused_fields(spark, odd_data):
    plan = physical_plan(traffic.error_count(spark, odd_data))
    assert (plan.count("split("), plan.count("gettimestamp(")) == (1, 1)
    assert "as double" not in plan and "Python" not in plan


def test_percentiles_scan_input_once(spark, odd_data):
    report_df = performance.latency_percentiles(spark, odd_data)
    report_df.collect()
    assert (
        physical_plan(report_df).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_rankings_apply_partial_limit_before_shuffle(spark, odd_data):
    for build_ranking, expected_shuffles in (
        (abuse.top_ips_hourly, 1),
        (performance.slowest_requests, 0),
    ):
        _, partial_limit, upstream = physical_plan(
            build_ranking(spark, odd_data)
        ).partition(", Partial")
        assert (
            partial_limit
            and upstream.partition("FileScan")[0].count("Exchange") == expected_shuffles
        )


@pytest.mark.parametrize(
    "plan",
    [
        geography.location_health,
        traffic.fill_idle_windows,
        traffic.traffic_against_baseline,
        visitors.route_transitions,
        visitors.running_daily_visitors,
        visitors.running_daily_visitors_exact,
    ],
)
def test_requests_are_scanned_once_and_shuffled_once(
    plan, spark, odd_data, monkeypatch
):
    physical_plans = []
    write_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        physical_plans.append(physical_plan(writer._df))
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    physical_plans.append(physical_plan(plan(session, odd_data)))
    [scan_plan] = [text for text in physical_plans if "request_history" in text]
    assert scan_plan.count("request_history") == 1
    post_shuffle, _, pre_shuffle = scan_plan.partition("request_history")[0].rpartition(
        "Exchange"
    )
    assert (
        "partial_" in pre_shuffle
        or "functions=[]" in pre_shuffle
        or "Exchange" not in post_shuffle
    )


def test_reconciliation_shuffles_hashes_instead_of_raw_text(spark, odd_data):
    comparison_df = compare_lines(
        inputs.log_files(spark, odd_data), inputs.messages(spark, odd_data)
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]",
        physical_plan(comparison_df, "formatted"),
    )
    assert len(shuffle_inputs) == 2 and not any(
        re.search(r"\b(line|payload)#", columns) for columns in shuffle_inputs
    )
