"""DataFrame helpers for bounded sampling, and for joins and row numbering that avoid column name collisions."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from logpulse.operators.joins import Lookup
from logpulse.operators.ordering import SUM, running_totals
from logpulse.workspace import materialize


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Left-join the matching row of `lookup_df` as the struct column `output_col`, which is null if there is no match.

    `on` maps each join key of `lookup_df` to an expression on `df`. The lookup is materialized first so that Spark
    knows its size and adaptive execution can split skewed keys in `df`, which it cannot do next to an aggregation.
    """
    packed = materialize(lookup_df).select(struct("*").alias(output_col))
    return df.join(
        packed, [value == col(output_col)[key] for key, value in on.items()], "left"
    )


def semi_join(df: DataFrame, keys: DataFrame, value: Column | None = None) -> DataFrame:
    """Return the rows whose `value` is in the single column of `keys`. `value` defaults to the column of that name."""
    return _join_keys(df, keys, value, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, value: Column | None = None) -> DataFrame:
    """Return the rows that `semi_join` excludes, including those whose `value` is null."""
    return _join_keys(df, keys, value, "left_anti")


def number_duplicates(df: DataFrame, key: Column, output_col: str) -> DataFrame:
    """Add a new column `output_col` with a zero-based row number per `key`, in arbitrary order. Keys must be non-null.

    Rows with a unique key skip the numbering shuffle. Duplicates are numbered in blocks, so a skewed key, such as
    one shared by a third of the rows, is not processed by a single task.
    """
    duplicate_keys = materialize(
        df.groupBy(key.alias("key")).count().filter(col("count") > 1).select("key")
    )
    zero = lit(0).cast("bigint")
    if duplicate_keys.isEmpty():
        return df.withColumn(output_col, zero)
    duplicates = semi_join(df, duplicate_keys, key).select(
        key.alias("key"), struct("*").alias("row")
    )
    # Materialize the non-deterministic tiebreaker so that task retries cannot change the order.
    with_tiebreaker = materialize(
        duplicates.withColumns({"tie": monotonically_increasing_id(), "number": lit(1)})
    )
    numbered = running_totals(
        with_tiebreaker, ["key"], ["tie"], {"number": SUM}
    ).select("row.*", col("number") - 1)
    return (
        anti_join(df, duplicate_keys, key).withColumn(output_col, zero).union(numbered)
    )


def sample_per_class(df: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Return a stratified sample of at most `max_rows` distinct rows, with an equal quota per non-null `label`.

    Rows are selected by hash, so the sample does not depend on partitioning or row order. Each class is pre-filtered
    to about twice its quota before the shuffle.
    """
    labelled = df.filter(col(label).isNotNull())
    size_col = temp_column_name()
    rank_col = temp_column_name()
    classes = Lookup(labelled.groupBy(label).agg(count("*").alias(size_col)))
    if classes.count > max_rows:
        raise ValueError(
            f"a sample of {max_rows} rows cannot hold {classes.count} values of {label}"
        )
    quota = max_rows // max(classes.count, 1)
    row_hash = xxhash64(*df.columns)
    return (
        classes.attach(labelled, [label])
        .filter(row_hash / 2.0**64 + 0.5 <= 2 * quota / col(size_col))
        .select(*df.columns)
        .distinct()
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(label).orderBy(row_hash))
        )
        .filter(col(rank_col) <= quota)
        .drop(rank_col)
    )


def _join_keys(
    df: DataFrame, keys: DataFrame, value: Column | None, how: str
) -> DataFrame:
    """Join `df` to the distinct `keys`, broadcasting them to avoid a shuffle if their row count is small enough."""
    key_col = temp_column_name()
    lookup = Lookup(keys.distinct())
    lookup_df = (broadcast(lookup.rows) if lookup.fits_broadcast else lookup.rows).toDF(
        key_col
    )
    return df.join(
        lookup_df,
        (col(keys.columns[0]) if value is None else value) == col(key_col),
        how,
    )
