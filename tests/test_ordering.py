"""Tests that block-wise operators match the equivalent window functions and that hot keys are spread across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lead, shiftright, spark_partition_id

from logpulse.operators import ordering
from logpulse.operators.joins import Lookup, join_salted
from logpulse.operators.ordering import (
    MAX,
    MIN,
    SUM,
    running_totals,
    sessionize_intervals,
    totals_as_of,
    with_next,
)
from tests.comparison import assert_same_rows, sorted_rows
from tests.samples import at, create_df

SCHEMA = "key string, position bigint, value bigint"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    return [
        (
            rng.choice(["hot", "hot", "cold", None]),
            position,
            rng.choice([None, *range(-5, 9)]),
        )
        for position in rng.sample(range(-500, 500), 300)
    ]


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 4)


@pytest.fixture
def many_tasks(spark):
    """Return a session with AQE and automatic broadcast joins disabled, so small partitions are not coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("bits", [0, 4, 16])
def test_with_next_matches_lead_across_blocks(many_tasks, rows, bits, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", bits)
    df = create_df(many_tasks, SCHEMA, rows)
    actual_df = with_next(df, ["key"], ["position"], ["position", "value"])
    window = Window.partitionBy("key").orderBy("position")
    expected_df = df.select(
        "*", lead("position").over(window), lead("value").over(window)
    )
    assert_same_rows(
        actual_df.select(*df.columns, "next.*").toDF(*"abcde"), expected_df
    )


@pytest.mark.parametrize("total", [SUM, MIN, MAX], ids=["sum", "min", "max"])
def test_running_totals_match_cumulative_window_across_blocks(many_tasks, rows, total):
    df = create_df(many_tasks, SCHEMA, rows + rows[:50])
    cumulative_window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected_df = df.withColumn(
        "value", total.aggregate("value").over(cumulative_window)
    )
    actual_df = running_totals(df, ["key"], ["position"], {"value": total})
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("cell_bits", [None, 2, 7])
def test_totals_as_of_match_inequality_join(spark, rows, cell_bits):
    probes = [
        (key, position)
        for key in ("hot", "absent", None)
        for position in range(-520, 520, 13)
    ]

    def sum_as_of(key, position):
        values = [
            row[2]
            for row in rows
            if row[0] == key and row[1] <= position and row[2] is not None
        ]
        return sum(values) if values else None

    actual_df = totals_as_of(
        create_df(spark, "key string, position bigint", probes),
        create_df(spark, SCHEMA, rows),
        ["key"],
        "position",
        {"value": SUM},
        cell=shiftright("position", cell_bits) if cell_bits else None,
    )
    assert_same_rows(actual_df, [(*probe, sum_as_of(*probe)) for probe in probes])


def test_sessionize_merges_nested_intervals_and_gaps_equal_to_threshold(spark):
    intervals = [
        ("k", at(start), at(end))
        for start, end in [(0, 100), (20, 21), (110, 110), (120.5, 121)]
    ]
    sessions_df = sessionize_intervals(
        create_df(
            spark, "key string, first_ts timestamp, last_ts timestamp", intervals
        ),
        ["key"],
        10,
    )
    assert sorted_rows(sessions_df.drop("slot").distinct()) == [
        ("k", at(0), at(110)),
        ("k", at(120.5), at(121)),
    ]


def test_lookup_matches_left_join_above_and_below_broadcast_threshold(spark, rows):
    df = create_df(spark, SCHEMA, rows + rows)
    names_df = create_df(
        spark, "key string, name string", [("hot", "x" * 100), ("unused", "y")]
    )
    broadcast_lookup = Lookup(names_df)
    shuffle_lookup = Lookup(names_df, broadcast_bytes=100)
    assert broadcast_lookup.fits_broadcast and not shuffle_lookup.fits_broadcast
    for lookup in (broadcast_lookup, shuffle_lookup):
        assert_same_rows(lookup.attach(df, ["key"]), df.join(names_df, "key", "left"))


def test_salted_join_distributes_hot_key_evenly(many_tasks):
    skewed_df = many_tasks.range(8_000).withColumn("key", floor(col("id") / 8_000))
    joined_df = join_salted(
        skewed_df, many_tasks.range(3).selectExpr("id AS key", "1 AS found"), ["key"]
    )
    partition_sizes = [
        count
        for _, count in sorted_rows(
            joined_df.groupBy(spark_partition_id()).agg(F.sum("found"))
        )
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 2_000
