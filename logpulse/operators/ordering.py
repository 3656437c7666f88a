"""Skew-resistant window operations that avoid sorting all rows of a key in one task.

A standard window sends all rows of a key to one task, and in access logs one IP, device or broker partition can
hold a third of the data. These operators instead sort globally, split the rows into equal-sized blocks, process the
blocks in parallel and combine the results using one or two rows per block.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from logpulse.functions.clock import seconds_between, window_start
from logpulse.operators.joins import Lookup, join_groups
from logpulse.workspace import materialize

# A block has at most 2^16 rows.
BLOCK_BITS = 16


class MergeableAggregate(NamedTuple):
    """An aggregate function and a combiner for two partial results, either of which may be null."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `next`, a struct of `value_cols` from the next row with the same key, or null for the key's last row."""
    key_struct = struct(*keys)
    value_struct = struct(*value_cols)
    block_window = Window.partitionBy("_block").orderBy("_row")
    with_lead = _assign_row_blocks(df, [*keys, *order_cols]).withColumn(
        "_following",
        lead(struct(key_struct.alias("key"), value_struct.alias("values"))).over(
            block_window
        ),
    )
    is_block_start = col("_row") == shiftleft("_block", BLOCK_BITS)
    is_block_end = col("_following").isNull()
    interior_rows = with_lead.filter(~is_block_end).withColumn(
        "next", when(col("_following.key") == key_struct, col("_following.values"))
    )
    boundary_rows = (
        with_lead.filter(is_block_start | is_block_end)
        .withColumn(
            "next", lead(value_struct).over(Window.partitionBy(*keys).orderBy("_row"))
        )
        .filter(is_block_end)
    )
    return interior_rows.unionByName(boundary_rows).select(*df.columns, "next")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Replace each column in `aggregates` with its running aggregate per key, including the current row."""
    with_blocks = _assign_row_blocks(df, [*keys, *order_cols])
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*[agg.aggregate(name).alias(name) for name, agg in aggregates.items()])
        .select(
            *keys,
            "_block",
            *[
                agg.aggregate(name).over(prefix_window).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ],
        )
    )
    block_window = (
        Window.partitionBy("_block", *keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = with_blocks.withColumns(
        {
            name: agg.aggregate(name).over(block_window)
            for name, agg in aggregates.items()
        }
    )
    return (
        join_groups(local_totals, prefix_totals, [*keys, "_block"])
        .withColumns(
            {
                name: agg.combine(col(f"_carried_{name}"), col(name))
                for name, agg in aggregates.items()
            }
        )
        .select(*df.columns)
    )


def totals_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Mapping[str, MergeableAggregate],
    cell: Column | None = None,
) -> DataFrame:
    """Add to each probe row the `aggregates` of same-key events at or before its position, or null if there are none.

    This replaces an inequality join with a single sort of both inputs, so no probe-event pairs are produced. When
    events far outnumber probes, pass a `cell` expression that buckets the position, for example by second. Events
    in the same bucket with no probe between them are then pre-aggregated before the shuffle.
    """
    agg_exprs = [agg.aggregate(name).alias(name) for name, agg in aggregates.items()]
    boundaries = (
        None if cell is None else _probe_boundaries(probes, keys, position_col, cell)
    )
    if boundaries and boundaries.fits_broadcast:
        event_totals = _aggregate_between_probes(
            boundaries,
            events.withColumn("_cell", cell),
            [*keys, "_cell"],
            position_col,
            agg_exprs,
        )
    else:
        event_totals = events.groupBy(*keys, position_col).agg(*agg_exprs)
    # The hash sorts probes after events at the same position, and lets tied probes spread across partitions.
    tagged_probes = probes.withColumn("_probe", xxhash64(*probes.columns))
    combined = tagged_probes.unionByName(
        event_totals.select(*keys, position_col, *aggregates), allowMissingColumns=True
    )
    return (
        running_totals(combined, keys, [position_col, "_probe"], aggregates)
        .filter(col("_probe").isNotNull())
        .drop("_probe")
    )


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge each key's intervals (first_ts, last_ts) into sessions with no gap longer than `max_gap` seconds.

    Intervals that start in the same slot of `max_gap` seconds always share a session, so they are pre-aggregated
    before sorting. Returns (keys..., slot, first_ts, last_ts): each non-empty slot with its session bounds.
    """
    slots = intervals.groupBy(
        *keys, window_start("first_ts", max_gap).alias("slot")
    ).agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    previous_max_end = F.max("last_ts").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(*keys, "spell")
    return (
        slots.withColumn(
            "after_gap", seconds_between(previous_max_end, "first_ts") > max_gap
        )
        .withColumn("spell", count_if("after_gap").over(slot_window))
        .withColumns(
            {
                "first_ts": F.min("first_ts").over(session_window),
                "last_ts": F.max("last_ts").over(session_window),
            }
        )
        .select(*slots.columns)
    )


def _assign_row_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a `_row` id that increases in sort order, and its `_block`. The ids are materialized to keep them stable."""
    numbered = materialize(
        df.orderBy(*order_cols).withColumn("_row", monotonically_increasing_id())
    )
    return numbered.withColumn("_block", shiftright("_row", BLOCK_BITS))


def _probe_boundaries(
    probes: DataFrame, keys: Sequence[str], position_col: str, cell: Column
) -> Lookup:
    """Build a lookup of each probe position (`_stop`) and the previous one in its bucket (`_previous_stop`)."""
    previous_position = lag(position_col).over(
        Window.partitionBy(*keys, cell).orderBy(position_col)
    )
    join_keys = [col(key).alias(f"_stop_{key}") for key in (*keys, "_cell")]
    positions = probes.select(*keys, position_col).distinct().withColumn("_cell", cell)
    return Lookup(
        positions.select(
            *join_keys,
            col(position_col).alias("_stop"),
            previous_position.alias("_previous_stop"),
        )
    )


def _aggregate_between_probes(
    boundaries: Lookup,
    events: DataFrame,
    join_keys: Sequence[str],
    position_col: str,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    position = col(position_col)
    in_interval = (position <= col("_stop")) & coalesce(
        position > col("_previous_stop"), lit(True)
    )
    join_condition = reduce(
        and_,
        [col(name).eqNullSafe(col(f"_stop_{name}")) for name in join_keys],
        in_interval,
    )
    grouped_events = boundaries.attach(
        events, [*join_keys, position_col], join_condition
    ).groupBy(*join_keys, "_stop")
    return grouped_events.agg(F.max(position_col).alias(position_col), *agg_exprs)
