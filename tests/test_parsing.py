"""Tests for parsing log lines and binary payloads into requests. The malformed lines are synthetic."""

from datetime import datetime

from pyspark.sql.functions import col

from logpulse.functions.addresses import format_ipv4, ip_number
from logpulse.functions.requests import route_of
from logpulse.functions.text import to_finite_double, to_integer, utf8
from logpulse.jobs.ingest import load_requests, quarantine
from logpulse.operators.parsing import (
    LogFormat,
    validate_messages,
    parse_lines,
    parse_messages,
)
from tests.comparison import assert_same_rows, sorted_rows
from tests.samples import at, create_df, log_line, message


def evaluate_cases(spark, column_func, cases, data_type="string") -> dict:
    df = create_df(spark, f"value {data_type}", [(case,) for case in cases])
    return dict(sorted_rows(df.select("value", column_func(col("value")))))


def test_parses_line_into_typed_columns(spark):
    line = log_line(
        ip="10.1.2.3",
        request="POST  /b?x=1 HTTP/1.1",
        status=404,
        time="09/mAr/2024:07:05:00 +0800",
    )
    parsed_df = parse_messages(
        create_df(spark, "log_messages", [message(0, 0, line + "\r\n")])
    )
    assert sorted_rows(
        parsed_df.select(
            "ts",
            "ip",
            "method",
            "path",
            "status",
            "device_id",
            "latency",
            "backend_times",
        )
    ) == [
        (
            datetime(2024, 3, 8, 23, 5),
            "10.1.2.3",
            "POST",
            "/b?x=1",
            404,
            "d1",
            0.1,
            "0.05",
        )
    ]


def test_validation_reports_first_failed_check(spark):
    cases = [
        (None, "null_payload", False),
        ("", "no_method", False),
        (log_line(request="get /a", status="-"), "no_method", False),
        ("GET ^^A x", "too_few_fields", False),
        (log_line(time="30/Feb/2024:00:00:00 +0800", status="-"), "bad_time", False),
        (log_line(status="2OO", latency="-"), "bad_status", True),
        (log_line(latency="NaN"), "bad_latency", True),
        (log_line(request="PUT /TARGET"), None, True),
    ]
    messages_df = create_df(
        spark,
        "log_messages",
        [message(offset, 0, case[0]) for offset, case in enumerate(cases)],
    )
    assert sorted_rows(
        validate_messages(messages_df).select("msg_offset", "reason", "counted")
    ) == [
        (offset, reason, counted) for offset, (_, reason, counted) in enumerate(cases)
    ]


def test_parses_custom_field_order_and_delimiter(spark):
    log_format = LogFormat(
        time=0,
        ip=1,
        request=2,
        status=3,
        device=4,
        latency=5,
        delimiter="|",
        methods=("HEAD",),
    )
    lines = [
        ("01/Mar/2024:00:00:00 +0800|10.0.0.1|HEAD /|204|d|1.5",),
        ("01/Mar/2024:00:00:00 +0800|a|GET /|1|d|1",),
    ]
    parsed_df = parse_lines(create_df(spark, "line string", lines), log_format)
    assert sorted_rows(parsed_df.select("ts", "ip", "status", "latency", "agent")) == [
        (at(0), "10.0.0.1", 204, 1.5, None)
    ]


def test_numeric_parsing_is_strict(spark):
    integers = {
        " +404\t": 404,
        "007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "4.0": None,
        "\x0b4": None,
    }
    assert evaluate_cases(spark, to_integer, integers) == integers
    doubles = {
        " 1.2e-2\r": 0.012,
        ".5": 0.5,
        "5.": 5.0,
        "-0.001": -0.001,
        "1e999": None,
        "1d": None,
        "0,1": None,
    }
    assert evaluate_cases(spark, to_finite_double, doubles) == doubles


def test_invalid_utf8_follows_unicode_replacement_rules(spark):
    payloads = [
        b"a\xffb",
        b"\xe4\xb8",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98",
        b"\xc0\xaf",
        "中".encode(),
    ]
    assert evaluate_cases(spark, utf8, payloads, "binary") == {
        data: data.decode(errors="replace") for data in payloads
    }


def test_converts_ips_to_integers_and_canonical_form(spark):
    cases = {
        "0.0.0.0": 0,
        "10.0.0.255": 167772415,
        "255.255.255.255": 2**32 - 1,
        "256.0.0.1": 1,
        " 1.02 ": 16908288,
    }
    cases |= dict.fromkeys(
        ["::1", "-", "", "1.2.", "1.2.3.4.5", "2147483648", "1.2.3.4\n"]
    )
    assert evaluate_cases(spark, ip_number, cases) == cases
    assert (
        evaluate_cases(spark, lambda ip: ip_number(format_ipv4(ip_number(ip))), cases)
        == cases
    )


def test_routes_mask_only_fully_numeric_segments(spark):
    routes = {
        "/a/12/7?x=1": "/a/{id}/{id}",
        "12/1x/": "{id}/1x/",
        "/v2/٣": "/v2/٣",
        "/1\n": "/1\n",
    }
    routes |= {"?/1": "", None: "-"}
    assert evaluate_cases(spark, route_of, routes) == routes


def test_load_requests_is_idempotent(spark, tmp_path):
    messages_df = create_df(
        spark, "log_messages", [message(0, 0, log_line())] * 2 + [message(1, 0, "junk")]
    )
    first_load = sorted_rows(load_requests(messages_df, str(tmp_path)))
    assert len(first_load) == 2
    assert_same_rows(load_requests(messages_df, str(tmp_path)), first_load)


def test_quarantine_preserves_raw_payload(spark, tmp_path):
    malformed_message = message(1, 0, b"GET \xff")
    quarantined_df = quarantine(
        create_df(
            spark, "log_messages", [message(0, 0, log_line()), malformed_message]
        ),
        str(tmp_path),
    )
    assert sorted_rows(quarantined_df) == [
        (*malformed_message, "too_few_fields", 1, False)
    ]
