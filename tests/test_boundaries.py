"""Test plan boundary conditions on small synthetic inputs with hand-computed expected results."""

from datetime import date

import pytest

from logpulse.functions.clock import DAY, HOUR
from logpulse.jobs.ingest import reconcile
from logpulse.plans import abuse, live, offsets, performance, visitors
from logpulse.sinks.tables import Table
from tests.comparison import assert_same_rows, sorted_rows
from tests.samples import at, create_df, log_line, message, write_data_folder

FIRST_DAY = date(2024, 3, 1)


def history(*requests: dict) -> dict:
    """Build the request history dataset in the given order, duplicating requests marked `twice`."""
    defaults = {
        "second": 0,
        "ip": "a",
        "method": "GET",
        "path": "/",
        "status": 200,
        "device": "d",
        "latency": 0.1,
    }
    rows = []
    for request_id, request in enumerate(requests):
        second, *values = (request.get(name, value) for name, value in defaults.items())
        rows += [(request_id, at(second), *values)] * (2 if request.get("twice") else 1)
    return {"request_history": rows}


def make_commits(*entries: tuple) -> list[tuple]:
    return [
        (n, "g", "access", 0, "consumed", offset, at(second))
        for n, (offset, second) in enumerate(entries)
    ]


def make_messages(*message_offsets: int) -> list[tuple]:
    return [message(offset, offset, "line") for offset in message_offsets]


CASES = {
    "exactly 50 requests in 60 seconds are allowed": (
        abuse.sliding_rate_offenders,
        history(
            *[
                {"ip": ip, "second": 30}
                for ip in ("at the limit", "a minute apart", "over")
                for _ in range(25)
            ],
            *[{"ip": "at the limit", "second": 89}] * 25,
            *[{"ip": "a minute apart", "second": 90}] * 26,
            *[{"ip": "over", "second": 89}] * 26,
        ),
        [(FIRST_DAY, "over", 26, at(89), 51, 26)],
    ),
    "a request is in flight across the start of an hour": (
        performance.peak_concurrency,
        history(
            {"second": HOUR - 2},
            {"second": HOUR, "latency": 2.0, "twice": True},
            {"second": HOUR + 1, "latency": 2.999},
            {"second": HOUR + 5, "latency": -3.0},
        ),
        [(at(0), 1, 2, at(HOUR - 2), 1), (at(HOUR), 3, 2, at(HOUR), 1)],
    ),
    "a retry counts for exactly 60 seconds": (
        visitors.retries_after_errors,
        history(
            {"status": 500, "twice": True},
            {"second": 60, "status": 503},
            {"second": 120},
            {"path": "/late", "status": 500},
            {"path": "/late", "second": 60.000001},
            {"path": "/unknown", "status": 404},
            {"path": "/unknown", "status": None},
            {"device": "-", "status": 500},
        ),
        [
            (FIRST_DAY, 404, 1, 1, 0),
            (FIRST_DAY, 500, 2, 1, 0),
            (FIRST_DAY, 503, 1, 1, 1),
        ],
    ),
    "a step follows for exactly 1,800 seconds": (
        visitors.route_transitions,
        history(
            {"path": "/a/1", "twice": True},
            {"path": "/b", "second": 1_800},
            {"path": "/a/2?q", "second": 3_601},
        ),
        [
            ("/a/{id}", "/b", 1, 0.5),
            ("/a/{id}", "(exit)", 1, 0.5),
            ("/b", "(exit)", 1, 1.0),
        ],
    ),
    "a session survives a pause of exactly 1,800 seconds": (
        live.visitor_sessions_stream,
        {
            "log_messages": [
                message(second, second, log_line(second))
                for second in (0, 1_800, 3_601)
            ]
        },
        [("d1", at(0), at(1_800), 2, 0, 1), ("d1", at(3_601), at(3_601), 1, 0, 1)],
    ),
    "a visit counts for exactly seven days": (
        visitors.active_visitors,
        history(
            {"device": "x"},
            {"device": "y", "second": 7 * DAY - 1},
            {"device": "y", "second": 7 * DAY},
        ),
        [
            (FIRST_DAY, 1, 1, 0, 1),
            (date(2024, 3, 7), 1, 1, 0, 2),
            (date(2024, 3, 8), 1, 0, 1, 1),
        ],
    ),
    "a copy takes no place among the slowest": (
        performance.slowest_requests,
        history(
            {"latency": 1.0},
            {"latency": 2.0, "twice": True},
            {"latency": 1.0},
            {},
            {"latency": float("inf")},
        ),
        [
            (FIRST_DAY, "/", 1, 1, 200, 2.0),
            (FIRST_DAY, "/", 2, 0, 200, 1.0),
            (FIRST_DAY, "/", 3, 2, 200, 1.0),
        ],
    ),
    "gaps lie within, between and across words of 64 offsets": (
        offsets.offset_gaps,
        {"log_messages": make_messages(60, 62, 63, 64, 64, 127, 128, 256)},
        [
            ("access", 0, a + 1, b - 1, b - a - 1, at(a), at(b))
            for a, b in [(60, 62), (64, 127), (128, 256)]
        ],
    ),
    "a rewind counts from its new offset up to its old one": (
        offsets.offset_rewinds,
        {
            "log_messages": make_messages(62, 63, 63, 64, 127, 128),
            "offset_commits": make_commits(
                (128, 0), (128, 1), (None, 2), (63, 3), (10, 4)
            ),
        },
        [(3, "g", "access", 0, 128, 63, 3), (4, "g", "access", 0, 63, 10, 1)],
    ),
    "a message is visible from the very instant of its arrival": (
        offsets.consumer_lag_history,
        {
            "log_messages": make_messages(10, 20),
            "offset_commits": make_commits(
                (10, 9), (10, 20), (11, 19.5), (11, 21.5), (30, 22)
            ),
        },
        [
            (0, "g", "access", 0, at(9), None, 0, 0.0),
            (1, "g", "access", 0, at(20), 21, 11, 10.0),
            (2, "g", "access", 0, at(19.5), 11, 0, 0.0),
            (3, "g", "access", 0, at(21.5), 21, 10, 1.5),
            (4, "g", "access", 0, at(22), 21, -9, 0.0),
        ],
    ),
    "exactly 50 requests in a minute are normal": (
        abuse.abnormal_ips,
        {
            "log_messages": [
                message(n, 0, log_line(59 if n < 50 else 60)) for n in range(101)
            ]
        },
        [(at(60), "10.0.0.1", 51)],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_plan_boundary_conditions(case, spark, request, side_by_side, tmp_path_factory):
    def run_case(case):
        plan, datasets, _ = CASES[case]
        return plan(
            spark, write_data_folder(tmp_path_factory.mktemp("limit"), **datasets)
        ).toArrow()

    assert_same_rows(side_by_side(request.node, run_case), CASES[case][2])


def test_reconcile_counts_missing_lines_and_stores_them_for_replay(spark, tmp_path):
    repeated_line = log_line(0)
    redelivered_line = log_line(HOUR)
    lines = [
        repeated_line,
        repeated_line,
        f" {repeated_line}\t",
        redelivered_line,
        "junk",
    ]
    files = create_df(
        spark,
        "log_files",
        [("web-1", "access.log", i, line) for i, line in enumerate(lines)],
    )
    shipped = [
        *[message(0, 0, f"{repeated_line}\r\n")] * 2,
        message(1, 0, redelivered_line),
        message(2, 0, redelivered_line),
    ]
    messages = create_df(
        spark,
        "log_messages",
        [*shipped, message(3, 0, "junk", host=b"web-2"), message(4, 0, None)],
    )
    assert sorted_rows(reconcile(files, messages, str(tmp_path))) == [
        ("web-1", None, 1, 0, 1, 0),
        ("web-1", at(0), 3, 1, 2, 0),
        ("web-1", at(HOUR), 1, 2, 0, 1),
    ]
    missing_df = Table(
        spark, str(tmp_path), "host string, line string, lost bigint"
    ).read()
    assert sorted_rows(missing_df) == [
        ("web-1", repeated_line, 2),
        ("web-1", "junk", 1),
    ]
