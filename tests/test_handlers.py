"""Tests that user-defined handlers are applied to each payload and that their errors do not fail the job."""

from logpulse.jobs.ingest import run_handler
from logpulse.operators.handlers import filter_successes, map_payload
from logpulse.sinks.tables import Table
from tests.comparison import sorted_rows
from tests.samples import create_df, message

MESSAGES = [
    message(offset, 0, payload)
    for offset, payload in enumerate([b"1", b"x", None, b"2", b"3", b"4"])
]


def test_payloads_pass_through_without_handler(spark):
    results_df = map_payload(create_df(spark, "log_messages", MESSAGES))
    assert sorted_rows(filter_successes(results_df)) == [
        row for row in MESSAGES if row[5] is not None
    ]


def test_records_handler_errors_and_return_type_mismatches(spark, tmp_path):
    return_values = {}

    def setup():
        return_values.update({1: 10, 2: "ten", 3: None, 4: 40})

    messages_df = create_df(spark, "log_messages", MESSAGES).coalesce(1)
    success_df = run_handler(
        messages_df,
        "audit",
        str(tmp_path),
        lambda payload: return_values[int(payload)],
        "int",
        setup,
    )
    assert sorted_rows(success_df.select("msg_offset", "payload", "consumer")) == [
        (0, 10, "audit"),
        (4, None, "audit"),
        (5, 40, "audit"),
    ]
    failures = sorted_rows(
        Table(spark, str(tmp_path), "msg_offset bigint, error string").read()
    )
    assert [(offset, error.partition(":")[0]) for offset, error in failures] == [
        (1, "ValueError"),
        (3, "ArrowInvalid"),
    ]
