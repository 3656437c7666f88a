"""Tests for IP range lookups against a reference linear scan of the range file."""

import random

import pytest

from logpulse.operators.geolocation import RangeIndex
from logpulse.operators.joins import BROADCAST_BYTES
from logpulse.operators.ranges import flatten_ranges, load_ip_ranges, shadowed_ranges
from tests.comparison import physical_plan, sorted_rows
from tests.samples import create_df


def make_ranges(spark, ranges):
    lines = [
        (line_no, f"{start} {end} {location} - x")
        for line_no, (start, end, location) in enumerate(ranges, start=1)
    ]
    return load_ip_ranges(create_df(spark, "ip_range_lines", lines))


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_geolocate_uses_first_matching_range(spark, broadcast_bytes):
    rng = random.Random(11)
    starts = [rng.randrange(2**23) for _ in range(80)]
    ranges = [
        (start, start + rng.randrange(-2, 2 ** rng.randrange(1, 22)), "Avel")
        for start in starts
    ]
    ip_nums = [
        bound + delta
        for start, end, _ in ranges
        for bound in (start, end)
        for delta in (-1, 0, 1)
    ]
    ips_df = create_df(
        spark,
        "ip string",
        [(".".join(map(str, ip_num.to_bytes(4))),) for ip_num in ip_nums] + [("-",)],
    )

    def find_first_match(ip_num):
        return next(
            (
                line_no
                for line_no, (start, end, _) in enumerate(ranges, start=1)
                if start <= ip_num <= end
            ),
            None,
        )

    geolocated_df = RangeIndex(make_ranges(spark, ranges), broadcast_bytes).geolocate(
        ips_df
    )
    expected = [
        (None, None),
        *[(ip_num, find_first_match(ip_num)) for ip_num in sorted(ip_nums)],
    ]
    assert sorted_rows(geolocated_df.select("ip_num", "range_line_no")) == expected


def test_geolocate_uses_broadcast_hash_join_without_shuffle(spark):
    ips_df = spark.range(10).selectExpr("CAST(id AS string) AS ip")
    plan = physical_plan(
        RangeIndex(make_ranges(spark, [(0, 9, "Avel")])).geolocate(ips_df)
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_merges_adjacent_ranges_with_same_location(spark):
    ranges = [(10, 19, "Avel"), (20, 29, "Avel"), (30, 30, "avel"), (-5, 2**40, "Rest")]
    assert sorted_rows(flatten_ranges(make_ranges(spark, ranges))) == [
        (0, 9, "Rest"),
        (10, 29, "Avel"),
        (30, 30, "avel"),
        (31, 2**32 - 1, "Rest"),
    ]


def test_resolves_deeply_nested_ranges_without_pairwise_join(spark):
    depth, centre = 20_000, 10**9
    ranges = [
        (centre - level, centre + level, "Avel" if level else "Core")
        for level in range(depth)
    ]
    assert sorted_rows(shadowed_ranges(make_ranges(spark, ranges))) == [
        (level + 1, "Avel", 2 * level + 1, 2 * level - 1, 1, 1)
        for level in range(1, depth)
    ]
