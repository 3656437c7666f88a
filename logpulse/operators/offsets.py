"""Consumer offset tracking per broker partition: lag, start positions, rewinds and gaps.

Ledger entries are keyed by consumer group, topic, partition and kind. A 'consumed' value is the next offset to read,
and a 'processed' value is the last offset completed. An entry's current value comes from its highest commit id, and
a null value clears it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    shiftright,
    stack,
    struct,
    unix_seconds,
    when,
)

from logpulse.functions.clock import seconds_between
from logpulse.operators.joins import Lookup
from logpulse.operators.ordering import (
    MAX,
    MIN,
    SUM,
    MergeableAggregate,
    totals_as_of,
    with_next,
)
from logpulse.sources.datasets import MESSAGE_KEY, PARTITION_KEY
from logpulse.workspace import materialize

CONSUMED = "consumed"
PROCESSED = "processed"
STARTING_OFFSETS = ("earliest", "latest")
CONSUMER_PARTITION_KEY = ["consumer_group", *PARTITION_KEY]

_CELL_BITS = 9
_GROUP_BUCKETS = 16


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's highest offset and the next one: (topic, partition_id, processed_offset, resume_offset)."""
    return (
        messages.filter(col("msg_offset").isNotNull())
        .groupBy(*PARTITION_KEY)
        .agg(F.max("msg_offset").alias("processed_offset"))
        .withColumn("resume_offset", col("processed_offset") + 1)
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each consumer group's current lag per partition. Lag is 0 if the log end offset is unknown."""
    current_offsets = (
        commits.filter(col("kind") == CONSUMED)
        .groupBy(*CONSUMER_PARTITION_KEY)
        .agg(max_by("committed_offset", "commit_id").alias("committed_offset"))
    )
    return current_offsets.join(_log_bounds(messages), PARTITION_KEY, "left").select(
        *CONSUMER_PARTITION_KEY, "committed_offset", "log_end", _lag()
    )


def consumer_lag_history(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the lag in messages and seconds at each 'consumed' commit, based on the messages received by then."""
    positions = _consumed_positions(commits)
    with_log_end = totals_as_of(
        positions,
        messages.select(
            *PARTITION_KEY,
            col("received_at").alias("committed_at"),
            (col("msg_offset") + 1).alias("log_end"),
        ),
        PARTITION_KEY,
        "committed_at",
        {"log_end": MAX},
        cell=unix_seconds("committed_at"),
    )
    # The oldest unread message does not depend on commit time; if it arrives after the commit, the time lag is 0.
    oldest_unread = _reverse_totals_as_of(
        _with_descending_key(positions, "committed_offset"),
        _with_descending_key(messages, "msg_offset"),
        {"received_at": MIN},
    ).select("commit_id", "received_at")
    lag_seconds = greatest(seconds_between("received_at", "committed_at"), lit(0.0))
    return with_log_end.join(oldest_unread, "commit_id").select(
        "commit_id",
        *CONSUMER_PARTITION_KEY,
        "committed_at",
        "log_end",
        _lag(),
        lag_seconds.alias("lag_seconds"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between two messages, with the arrival times of both."""
    first_missing = col("last") + 1
    last_missing = col("next.first") - 1
    return (
        with_next(
            _contiguous_offset_ranges(messages),
            PARTITION_KEY,
            ["first"],
            ["first", "first_at"],
        )
        .filter(last_missing > col("last"))
        .select(
            *PARTITION_KEY,
            first_missing.alias("first_missing"),
            last_missing.alias("last_missing"),
            (last_missing - col("last")).alias("missing"),
            col("last_at").alias("before_at"),
            col("next.first_at").alias("after_at"),
        )
    )


def offset_rewinds(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per commit that rewound a consumer, with the number of stored messages it will replay."""
    transitions = with_next(
        _consumed_positions(commits),
        CONSUMER_PARTITION_KEY,
        ["commit_id"],
        ["commit_id", "committed_offset"],
    )
    rewinds = transitions.select(
        "next.commit_id",
        *CONSUMER_PARTITION_KEY,
        col("committed_offset").alias("from_offset"),
        col("next.committed_offset").alias("to_offset"),
    ).filter(col("to_offset") < col("from_offset"))
    # The replay count is a difference of suffix sums: count(offset >= to_offset) - count(offset >= from_offset).
    signed_bounds = stack(lit(2), "to_offset", lit(1), "from_offset", lit(-1)).alias(
        "end", "sign"
    )
    endpoints = (
        materialize(rewinds)
        .select("*", signed_bounds)
        .withColumn("word", _bitmap_index("end"))
    )
    # Count the set bits in the endpoint's bitmap and all later ones, then subtract the bits below the endpoint.
    bitmaps = materialize(
        _offset_bitmaps(messages).select(*PARTITION_KEY, "word", "bits")
    )
    counts = bitmaps.select(*PARTITION_KEY, "word", bit_count("bits").alias("messages"))
    count_below = bit_count(
        col("bits").bitwiseAND(bitwise_not(_shift_to_bit_position("end", -1)))
    )
    suffix_count = col("messages") - coalesce(count_below, lit(0))
    return (
        _reverse_totals_as_of(
            _with_descending_key(endpoints, "word"),
            _with_descending_key(counts, "word"),
            {"messages": SUM},
            merge=False,
        )
        .join(bitmaps, [*PARTITION_KEY, "word"], "left")
        .groupBy(*rewinds.columns)
        .agg(
            coalesce(F.sum(col("sign") * suffix_count), lit(0)).alias(
                "replayed_messages"
            )
        )
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit for each ledger entry."""
    latest = max_by(struct(*commits.columns), "commit_id").alias("latest")
    return (
        commits.groupBy(*CONSUMER_PARTITION_KEY, "kind").agg(latest).select("latest.*")
    )


def get_current_offsets(commits: DataFrame) -> DataFrame:
    """Return the current offsets as (consumer_group, topic, partition_id, consumed, processed)."""
    return commits.groupBy(*CONSUMER_PARTITION_KEY).agg(
        *[
            max_by(
                "committed_offset", when(col("kind") == kind, col("commit_id"))
            ).alias(kind)
            for kind in (CONSUMED, PROCESSED)
        ]
    )


def start_positions(
    commits: DataFrame, messages: DataFrame, start: str = "earliest"
) -> DataFrame:
    """Return each consumer group's restart position per partition: (..., basis, start_offset, was_reset).

    A group resumes after its processed offset, falling back to its consumed offset. Without a consumed offset,
    `start` selects the 'earliest' or 'latest' offset. Out-of-range offsets are clamped to the log bounds.
    """
    consumer_offsets = _cross_join_consumer_groups(_log_bounds(messages), commits).join(
        get_current_offsets(commits), CONSUMER_PARTITION_KEY, "left"
    )
    return _resolve_start_positions(consumer_offsets, start).drop("skipped_offsets")


def group_positions(
    commits: DataFrame, group: str, messages: DataFrame | None, start: str = "earliest"
) -> DataFrame:
    """Return `start_positions` for one new or existing group, counting the `skipped_offsets` no longer in the log.

    Without `messages` the log bounds are unknown, so the ledger's partitions and offsets are used unchanged.
    """
    group_offsets = get_current_offsets(commits.filter(col("consumer_group") == group))
    if messages is None:
        return _resolve_start_positions(
            group_offsets.withColumns(
                dict.fromkeys(("log_start", "log_end"), lit(None))
            ),
            start,
        )
    partitions = _log_bounds(messages).withColumn("consumer_group", lit(group))
    return _resolve_start_positions(
        partitions.join(group_offsets, CONSUMER_PARTITION_KEY, "left"), start
    )


def with_backlog(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the unread `messages` and `payload_bytes` totals to `start_positions`, ignoring duplicate messages."""
    deduplicated = messages.select(
        *MESSAGE_KEY, octet_length("payload").alias("payload_bytes")
    ).distinct()
    events = _with_descending_key(
        deduplicated.withColumn("messages", lit(1)), "msg_offset"
    )
    aggregates = {"messages": SUM, "payload_bytes": SUM}
    return _reverse_totals_as_of(
        _with_descending_key(materialize(positions), "start_offset"), events, aggregates
    ).fillna(0, list(aggregates))


def unread_messages(
    messages: DataFrame, positions: DataFrame, consumer_group: str
) -> DataFrame:
    """Return the messages at or after a group's `start_positions`. `messages` may be batch or streaming."""
    start_offsets = Lookup(
        positions.filter(col("consumer_group") == consumer_group).select(
            *PARTITION_KEY, "start_offset"
        )
    )
    is_unread = col("msg_offset") >= coalesce("start_offset", "msg_offset")
    return (
        start_offsets.attach(messages, PARTITION_KEY)
        .filter(is_unread)
        .select(*messages.columns)
    )


def _resolve_start_positions(consumer_offsets: DataFrame, start: str) -> DataFrame:
    if start not in STARTING_OFFSETS:
        raise ValueError(f"start must be 'earliest' or 'latest', got {start!r}")
    is_new_consumer = col(CONSUMED).isNull()
    has_processed = col(PROCESSED).isNotNull()
    basis = (
        when(is_new_consumer, start).when(has_processed, PROCESSED).otherwise(CONSUMED)
    )
    requested_offset = (
        when(is_new_consumer, col("log_start" if start == "earliest" else "log_end"))
        .when(has_processed, col(PROCESSED) + 1)
        .otherwise(col(CONSUMED))
    )
    start_offset = least(greatest(requested_offset, "log_start"), "log_end")
    return consumer_offsets.select(
        *CONSUMER_PARTITION_KEY,
        basis.alias("basis"),
        start_offset.alias("start_offset"),
        (start_offset != requested_offset).alias("was_reset"),
        (col("log_start") - least(requested_offset, "log_start")).alias(
            "skipped_offsets"
        ),
    )


def _log_bounds(messages: DataFrame) -> DataFrame:
    return messages.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("log_start"),
        (F.max("msg_offset") + 1).alias("log_end"),
    )


def _lag() -> Column:
    return (
        when(col("log_end").isNull(), 0)
        .otherwise(col("log_end") - col("committed_offset"))
        .alias("lag")
    )


def _consumed_positions(commits: DataFrame) -> DataFrame:
    return commits.filter(
        (col("kind") == CONSUMED) & col("committed_offset").isNotNull()
    ).drop("kind")


def _bitmap_index(offset_col: str) -> Column:
    """Return the index of the bitmap containing the offset. Each bitmap covers 64 consecutive offsets."""
    return shiftright(offset_col, 6)


def _shift_to_bit_position(offset_col: str, bits: int) -> Column:
    """Left-shift `bits` to the offset's position within its bitmap."""
    return call_function(
        "shiftleft", lit(bits).cast("long"), col(offset_col).bitwiseAND(63).cast("int")
    )


def _offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Build a presence bitmap (`bits`) per 64 offsets, with the first and last offset present and their arrival times.

    This deduplicates offsets and reduces the row count up to 64-fold before the shuffle.
    """
    return messages.groupBy(
        *PARTITION_KEY, _bitmap_index("msg_offset").alias("word")
    ).agg(
        bit_or(_shift_to_bit_position("msg_offset", 1)).alias("bits"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
        min_by("received_at", "msg_offset").alias("first_at"),
        max_by("received_at", "msg_offset").alias("last_at"),
    )


def _contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return contiguous offset ranges (first, last, first_at, last_at) that together cover all messages.

    A bitmap without gaps becomes a single range. Only bitmaps with gaps are expanded to one range per message.
    """
    columns = [*PARTITION_KEY, "first", "last", "first_at", "last_at"]
    bitmaps = materialize(_offset_bitmaps(messages))
    has_gap = bit_count("bits") <= col("last") - col("first")
    bitmaps_with_gaps = Lookup(
        bitmaps.filter(has_gap).select(*PARTITION_KEY, "word", "bits")
    )
    indexed_messages = messages.select(
        *MESSAGE_KEY, "received_at", _bitmap_index("msg_offset").alias("word")
    )
    single_offset_ranges = (
        bitmaps_with_gaps.attach(indexed_messages, [*PARTITION_KEY, "word"])
        .filter(col("bits").isNotNull())
        .select(
            *PARTITION_KEY, "msg_offset", "msg_offset", "received_at", "received_at"
        )
        .toDF(*columns)
    )
    return (
        bitmaps.filter(~has_gap).select(*columns).union(single_offset_ranges.distinct())
    )


def _with_descending_key(df: DataFrame, order_col: str) -> DataFrame:
    return df.withColumn("backwards", bitwise_not(order_col))


def _reverse_totals_as_of(
    probes: DataFrame,
    events: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    merge: bool = True,
) -> DataFrame:
    """For each probe, aggregate its partition's events at or after it. Both inputs need `_with_descending_key`."""
    cell = shiftright("backwards", _CELL_BITS) if merge else None
    return totals_as_of(
        probes, events, PARTITION_KEY, "backwards", aggregates, cell
    ).drop("backwards")


def _cross_join_consumer_groups(partitions: DataFrame, commits: DataFrame) -> DataFrame:
    """Pair every consumer group with every partition, salting the join by group hash to distribute the rows."""
    groups = commits.select("consumer_group").distinct()
    return groups.withColumn(
        "bucket", pmod(F.hash("consumer_group"), lit(_GROUP_BUCKETS))
    ).join(
        partitions.withColumn(
            "bucket", explode(sequence(lit(0), lit(_GROUP_BUCKETS - 1)))
        ),
        "bucket",
    )
