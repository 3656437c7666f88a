"""Tests for root cause analysis, using injected incidents and the known incidents in the sample data."""

import random
from collections import defaultdict
from functools import partial

import pytest

from logpulse.learning import incidents
from logpulse.learning.baselines import ATTRIBUTES
from logpulse.learning.incidents import explain_incidents
from logpulse.operators.geolocation import RangeIndex
from logpulse.operators.joins import Lookup
from logpulse.operators.ranges import load_ip_ranges
from logpulse.plans import performance
from logpulse.workspace import materialize
from tests.comparison import sorted_rows
from tests.samples import at, create_df

REQUEST_SCHEMA = "ts timestamp, ip string, path string, msg_key binary, agent string, status int, latency double"


def synthetic_incident_requests(per_minute: int) -> list[tuple]:
    rng = random.Random(10)

    def make_request(request_id):
        minute = request_id // per_minute
        route = rng.choice("abcdefg")
        host = rng.choice("123")
        version = rng.choice("12")
        is_degraded = (minute == 50) or (20 <= minute <= 24 and route in "abcd")
        is_error = (
            10 <= minute <= 12 and (route, version) == ("a", "2")
        ) or rng.random() < (0.4 if is_degraded else 0.005)
        # Host 3 has a higher baseline rate of slow requests, which must not be flagged as an incident.
        is_slow = (30 <= minute <= 31 and host == "1") or rng.random() < (
            0.1 if host == "3" else 0.01
        )
        attributes = (
            f"/{route}/{request_id}",
            f"web-{host}".encode(),
            f"appversion/{version}",
        )
        return (
            at(minute * 60),
            "10.0.0.1",
            *attributes,
            500 if is_error else 200,
            0.95 if is_slow else 0.02,
        )

    return [make_request(request_id) for request_id in range(60 * per_minute)]


@pytest.mark.parametrize("per_minute", [300, 3_000])
def test_detects_injected_root_causes_regardless_of_volume(
    per_minute, spark, request, side_by_side
):
    def find_root_causes(per_minute):
        index = RangeIndex(load_ip_ranges(create_df(spark, "ip_range_lines", [])))
        return explain_incidents(
            create_df(spark, REQUEST_SCHEMA, synthetic_incident_requests(per_minute)),
            index,
        ).toArrow()

    causes = side_by_side(request.node, find_root_causes)
    assert sorted_rows(
        causes.select(["first_minute", "last_minute", "signal", *ATTRIBUTES])
    ) == [
        (at(600), at(720), "server_errors", "/a/{id}", None, None, "2"),
        *[
            (
                at(1_200),
                at(1_440),
                "server_errors",
                f"/{route}/{{id}}",
                None,
                None,
                None,
            )
            for route in "abcd"
        ],
        (at(1_800), at(1_860), "slow_requests", None, "web-1", None, None),
        (at(3_000), at(3_000), "server_errors", None, None, None, None),
    ]
    shares = causes.group_by("first_minute").aggregate([("explained_share", "sum")])[
        "explained_share_sum"
    ]
    assert all(0.85 < share <= 1 + 1e-9 for share in shares.to_pylist())


def test_intervals_above_broadcast_threshold_use_shuffle_join_without_sort_aggregate(
    spark, monkeypatch
):
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(incidents, "materialize", capture_plan)
    monkeypatch.setattr(
        incidents, "Lookup", partial(Lookup, broadcast_bytes=0), raising=False
    )
    requests = [
        (
            at(minute * 60),
            "10.0.0.1",
            route,
            host,
            "",
            500 if route == "/a" and 13 <= minute <= 17 else 200,
            0.02,
        )
        for minute in range(40)
        for route in ("/a", "/b", "/c")
        for host in (b"web-1", b"web-2") * 10
    ]
    causes_df = explain_incidents(
        create_df(spark, REQUEST_SCHEMA, requests),
        RangeIndex(load_ip_ranges(create_df(spark, "ip_range_lines", []))),
    )
    assert sorted_rows(
        causes_df.select(
            "first_minute",
            "last_minute",
            "signal",
            *ATTRIBUTES,
            "requests",
            "bad_requests",
        )
    ) == [(at(780), at(1_020), "server_errors", "/a", None, None, None, 100, 100)]
    assert plans and not any(
        "BroadcastExchange" in plan or "SortAggregate" in plan for plan in plans
    )


def test_detects_two_route_incidents_and_one_outage_in_sample_data(spark, data_root):
    causes_df = performance.incident_root_causes(spark, str(data_root / "sf0.1"))
    sections = defaultdict(list)
    for start, signal, route, *other_attributes in sorted_rows(
        causes_df.select("first_minute", "signal", *ATTRIBUTES)
    ):
        assert not any(other_attributes)
        sections[start.hour, signal].append(route and route.split("/")[2])
    assert len(sections) == 6
    for signal in ("server_errors", "slow_requests"):
        assert set(sections[14, signal]) == {"basket", "checkout", "goods", "parcels"}
        assert sections[15, signal] == [None]
        assert (
            {"feed", "stories", "topics"}
            <= set(sections[16, signal])
            <= {"albums", "feed", "stories", "topics"}
        )
