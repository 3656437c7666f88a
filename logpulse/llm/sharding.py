"""Sharding by proportional stratified interleaving, so that any slice of any shard has the source mix of the corpus.

The rows of each source are ordered by a seeded hash and ranked. Row r of a source of n rows gets the fractional rank
(r + phase) / n, all rows are sorted by that, and the result is split into shards whose sizes differ by at most one.
The phase is randomized per source, so that many small sources do not cluster in the middle. Both rankings use only
keys and run in blocks, so a source with a third of the rows is never sorted by a single task. A row with a unique key
is shuffled once for the write, and once before that if the position lookup table is too large to broadcast.

Text is not used. A null source is treated as a separate source. Rows with the same source and key, including null
keys, get distinct, consecutive positions. With fewer rows than shards, some shards are empty. The result depends on
the seed and not on how the input is partitioned or ordered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col, lit, xxhash64

from logpulse.llm.frames import number_duplicates, temp_column_name
from logpulse.operators.joins import Lookup
from logpulse.operators.ordering import SUM, running_totals
from logpulse.workspace import materialize


def assign_shards(
    df: DataFrame,
    num_shards: int,
    source_col: str = "source",
    key_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add `shard`, from 0 to `num_shards` - 1, and `slot`, the row's contiguous zero-based index within its shard."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    hash_keys = {
        "stratum": xxhash64(lit(seed), source_col),
        "lot": xxhash64(lit(seed), *key_cols),
    }
    key_counts = materialize(
        df.groupBy(*[expr.alias(name) for name, expr in hash_keys.items()]).count()
    )
    stratum_sizes = Lookup(
        key_counts.groupBy("stratum").agg(F.sum("count").alias("size"))
    )
    total_rows = stratum_sizes.rows.agg(F.sum("size")).first()[0] or 1

    ranked = stratum_sizes.attach(
        _with_cumulative_offset(key_counts, ["stratum"], ["lot"]), ["stratum"]
    )
    phase = col("stratum") / 2.0**64 + 0.5
    fractional_ranks = ranked.select(
        *key_counts.columns, ((col("before") + phase) / col("size")).alias("fraction")
    )
    interleaved = _with_cumulative_offset(
        fractional_ranks, [], ["fraction", "stratum", "lot"]
    ).select(*hash_keys, "before")

    stratum_col, key_hash_col, pos_col, dup_index_col = (
        temp_column_name() for _ in range(4)
    )
    positions = Lookup(interleaved.toDF(stratum_col, key_hash_col, pos_col))
    lookup_table = (
        broadcast(positions.rows) if positions.fits_broadcast else positions.rows
    )
    numbered = number_duplicates(df, xxhash64(*hash_keys.values()), dup_index_col)
    join_cond = [
        hash_keys["stratum"] == col(stratum_col),
        hash_keys["lot"] == col(key_hash_col),
    ]
    joined = numbered.join(lookup_table, join_cond, "left").withColumn(
        pos_col, col(pos_col) + col(dup_index_col)
    )
    shard = _integer_divide(col(pos_col) * num_shards, total_rows)
    slot = col(pos_col) - _integer_divide(
        shard * total_rows + num_shards - 1, num_shards
    )
    return joined.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(
        stratum_col, key_hash_col, pos_col, dup_index_col
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new `output_dir`, as `shard=N` partitions with files in slot order."""
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _with_cumulative_offset(
    df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `before`, the sum of `count` over the preceding rows of the group."""
    totals = running_totals(
        df.withColumn("before", col("count")),
        partition_cols,
        order_cols,
        {"before": SUM},
    )
    return totals.withColumn("before", col("before") - col("count"))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
