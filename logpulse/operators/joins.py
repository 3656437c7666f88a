"""Union and join helpers, including broadcast and salted joins for skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from logpulse.workspace import materialize

BROADCAST_BYTES = 64 * 2**20
SALT_BUCKETS = 1024
_BYTES_PER_CELL = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on `keys`. Null keys match each other, as in `groupBy`."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], on: Column | None = None
) -> DataFrame:
    """Left-join `right` onto `left`, salting each join key across up to `SALT_BUCKETS` tasks.

    Only the (key, salt) pairs present in `left` are looked up, so `right` is not replicated for every salt. The
    salt is a hash of the row, so partitioning is stable across task retries. `left` is read twice and must be
    deterministic. If given, `on` replaces the equality condition with a custom condition on `keys`.
    """
    salted_left = left.withColumn(
        "_salt", pmod(xxhash64(*left.columns), lit(SALT_BUCKETS))
    )
    salted_right = (
        salted_left.select(*keys, "_salt")
        .distinct()
        .join(right, list(keys) if on is None else on)
    )
    return salted_left.join(salted_right, [*keys, "_salt"], "left").drop("_salt")


class Lookup:
    """A lookup table of scalar columns, materialized and sized once for joining onto larger DataFrames.

    Uses a broadcast join if its estimated size is at most `broadcast_bytes`, and a salted join otherwise.
    """

    def __init__(self, df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES):
        self.rows = materialize(df)
        length_exprs = [
            F.sum(octet_length(name))
            for name, dtype in df.dtypes
            if dtype in ("string", "binary")
        ]
        self.count, *column_bytes = self.rows.agg(count("*"), *length_exprs).first()
        estimated_bytes = self.count * len(df.columns) * _BYTES_PER_CELL + sum(
            filter(None, column_bytes)
        )
        self.fits_broadcast = estimated_bytes <= broadcast_bytes

    def attach(
        self, df: DataFrame, keys: Sequence[str], on: Column | None = None
    ) -> DataFrame:
        """Left-join the lookup table onto `df` by `keys`, or by the condition `on` over those columns of `df`."""
        if self.fits_broadcast:
            return df.join(
                broadcast(self.rows), list(keys) if on is None else on, "left"
            )
        return join_salted(df, self.rows, keys, on)
