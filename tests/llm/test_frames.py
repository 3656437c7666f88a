"""Tests for semi and anti joins, duplicate numbering under key skew, and bounded stratified sampling."""

from functools import partial

import pytest
from pyspark.sql.functions import col, when

from logpulse.llm import frames
from logpulse.llm.frames import (
    semi_join,
    anti_join,
    number_duplicates,
    sample_per_class,
)
from logpulse.operators import ordering
from logpulse.operators.joins import Lookup
from tests.comparison import sorted_rows
from tests.samples import create_df


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_semi_and_anti_joins_split_rows_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        frames, "Lookup", partial(Lookup, broadcast_bytes=broadcast_bytes)
    )
    df = create_df(
        spark, "name string, id bigint", [("a", 1), ("a", 1), ("b", 2), ("c", None)]
    )
    keys_df = create_df(spark, "id bigint", [(1,), (1,), (None,), (9,)])
    assert sorted_rows(semi_join(df, keys_df)) == [("a", 1), ("a", 1)]
    assert sorted_rows(anti_join(df, keys_df)) == [("b", 2), ("c", None)]


def test_duplicates_are_numbered_consecutively_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 5)
    key_counts = {-1: 1_000, -2: 2} | dict.fromkeys(range(2_000), 1)
    df = create_df(
        spark,
        "key bigint, row string",
        [(key, None) for key, count in key_counts.items() for _ in range(count)],
    )
    expected = sorted(
        (key, None, number)
        for key, count in key_counts.items()
        for number in range(count)
    )
    assert (
        sorted_rows(number_duplicates(df.repartition(5), col("key"), "number"))
        == expected
    )


def test_sample_is_bounded_keeps_rare_classes_and_is_independent_of_partitioning(spark):
    df = spark.range(20_000).withColumn(
        "kind", when(col("id") < 7, "rare").when(col("id") > 99, "common")
    )
    sample_df = sample_per_class(df, "kind", 200)
    assert sorted_rows(sample_df.groupBy("kind").count()) == [
        ("common", 100),
        ("rare", 7),
    ]
    assert sorted_rows(sample_df) == sorted_rows(
        sample_per_class(df.repartition(3), "kind", 200)
    )
    with pytest.raises(ValueError, match="cannot hold"):
        sample_per_class(df, "id", 200)
