"""Tests for report delivery. The database runs in-process, so no server is needed."""

import io
import json
import uuid
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from logpulse.operators.metrics import metric_payloads, metric_points
from logpulse.sinks.database import ReportDatabase, in_process_database
from tests.comparison import sorted_rows
from tests.samples import at, create_df

ABNORMAL_SCHEMA = "time timestamp, ip string, frequency bigint"
SUMMARY_SCHEMA = "time timestamp, pv_minute bigint"


def page_view_bodies(spark, count):
    return metric_payloads(
        metric_points(
            create_df(spark, SUMMARY_SCHEMA, [(at(0), count)]),
            "requests",
            {"pv_minute": "pv_min"},
        )
    )


def test_load_preserves_strings_and_assigns_ids(spark):
    database = in_process_database(spark)
    rows = [(at(0), ip, 51) for ip in ("", "1, " * 20_000, "A", "a", "东岭\U0001f600")]
    database.load({"abnormal_ip": create_df(spark, ABNORMAL_SCHEMA, rows)})
    stored_df = database.read("abnormal_ip")
    assert sorted_rows(stored_df.drop("id")) == rows
    assert sorted_rows(stored_df.select("id")) == [(row_id,) for row_id in range(1, 6)]


def test_load_overwrites_covered_minutes_and_deduplicates_staged_rows(spark):
    database = in_process_database(spark)
    database.load(
        {
            "abnormal_ip": create_df(
                spark,
                ABNORMAL_SCHEMA,
                [(at(0), "a", 51), (at(60), "b", 52), (at(120), "c", 53)],
            )
        }
    )
    database.load(
        {
            "requests_minute": create_df(
                spark, SUMMARY_SCHEMA, [(at(0), 1), (at(60), 99)]
            ),
            "abnormal_ip": create_df(spark, ABNORMAL_SCHEMA, [(at(60), "b", 99)] * 2),
        }
    )
    assert sorted_rows(database.read("abnormal_ip").drop("id")) == [
        (at(60), "b", 99),
        (at(120), "c", 53),
    ]


def test_failed_load_raises_and_leaves_database_unchanged(spark):
    database = in_process_database(spark)
    reports = {
        "requests_minute": create_df(spark, SUMMARY_SCHEMA, [(at(0), 1)]),
        "abnormal_ip": create_df(spark, ABNORMAL_SCHEMA, []),
    }
    database.load(reports)
    unknown_column_df = create_df(
        spark, "time timestamp, ip string, other bigint", [(at(0), "a", 1)]
    )
    with pytest.raises(Py4JJavaError):
        database.load(
            {
                "requests_minute": create_df(spark, SUMMARY_SCHEMA, [(at(0), 2)]),
                "abnormal_ip": unknown_column_df,
            }
        )
    assert sorted_rows(database.read("requests_minute")) == [(at(0), 1)]
    assert database.table_names() == {"abnormal_ip", "requests_minute"}


def test_timestamps_round_trip_across_jvm_dst_transitions_and_reads_are_partitioned(
    spark,
):
    time_zone_cls = spark._jvm.java.util.TimeZone
    database = in_process_database(spark)
    dst_gap_ts = datetime(2024, 3, 31, 2, 30)
    dst_overlap_ts = [datetime(2024, 10, 27, hour, 30) for hour in (0, 1)]
    rows = [(ts, 1) for ts in (dst_gap_ts, datetime(2024, 7, 1), *dst_overlap_ts)]
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Europe/Berlin"))
    try:
        for row in rows:
            database.load({"requests_minute": create_df(spark, SUMMARY_SCHEMA, [row])})
        stored_df = database.read("requests_minute")
        assert sorted_rows(stored_df) == rows
    finally:
        time_zone_cls.setDefault(original_zone)
    assert (
        sorted_rows(stored_df) == rows
        and stored_df.select(spark_partition_id()).distinct().count() == 3
    )


def test_loads_configured_jdbc_driver_class(spark):
    with pytest.raises(Py4JJavaError, match="ClassNotFoundException: made.up.Driver"):
        ReportDatabase(
            spark, "jdbc:mysql://database.example/logs", {"driver": "made.up.Driver"}
        ).table_names()
