"""Streaming estimates with bounded state: approximate latency percentiles and heavy hitters."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    lit,
    percentile_approx,
    pmod,
    row_number,
    when,
    xxhash64,
)

from logpulse.operators.columns import with_column_once
from logpulse.operators.joins import SALT_BUCKETS
from logpulse.operators.parsing import LogFormat, parse_messages
from logpulse.operators.percentiles import STANDARD_FRACTIONS, fractions_by_column_name
from logpulse.sinks.tables import WriteId, Table
from logpulse.streaming.job import StreamJob, WindowedStreamJob


class ApproximateLatency(WindowedStreamJob):
    """Maintains approximate latency percentiles per arrival minute in the `minutes` table.

    Each window's state is a Greenwald-Khanna summary with a relative rank error of at most 1 / `accuracy`.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        fractions: Iterable[float] = STANDARD_FRACTIONS,
        accuracy: int = 2_000,
        log_format: LogFormat = LogFormat(),
        max_lateness: str | None = None,
    ):
        super().__init__(spark, base_dir, max_lateness)
        self._fractions = fractions_by_column_name(fractions)
        self._accuracy = accuracy
        self._log_format = log_format
        schema = "time timestamp, latencies bigint, " + ", ".join(
            f"{name} double" for name in self._fractions
        )
        self.minutes = Table(
            spark,
            f"{base_dir}/approximate_latency",
            schema,
            ["time"],
            time_column="time",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        estimates = percentile_approx(
            "seconds", [float(p) for p in self._fractions.values()], self._accuracy
        )
        return (
            with_column_once(
                parse_messages(messages, self._log_format), "seconds", col("latency")
            )
            .filter(col("seconds").isNotNull())
            .groupBy(F.window("received_at", "1 minute"))
            .agg(count("*").alias("latencies"), estimates.alias("estimates"))
            .select(
                col("window.start").alias("time"),
                "latencies",
                *[
                    get("estimates", index).alias(name)
                    for index, name in enumerate(self._fractions)
                ],
            )
        )

    def update(self, batch_df: DataFrame, write_id: WriteId) -> None:
        self.minutes.upsert(batch_df, write_id)


class HeavyHitters(StreamJob):
    """Tracks the most frequent values of each request dimension, using at most `counters` counters per dimension.

    The state is a Misra-Gries summary. Each micro-batch's exact counts are merged into it, and all counts are then
    decremented by the largest evicted count (Agarwal et al., "Mergeable Summaries", 2012). Counts are therefore
    never overestimated, and are underestimated by at most total requests / (`counters` + 1).
    """

    # Synthetic dimension with a single item, so its counter is the exact total request count.
    _ALL = "all_requests"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        dimensions: Sequence[str] = ("ip", "device_id", "path"),
        counters: int = 999,
        log_format: LogFormat = LogFormat(),
    ):
        super().__init__(spark, base_dir)
        self._dimensions = dimensions
        self._counters = counters
        self._log_format = log_format
        self.summary = Table(
            spark,
            f"{base_dir}/heavy_hitters",
            "dimension string, item string, requests bigint",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        requests = parse_messages(messages, self._log_format)
        return requests.select(*[col(name).cast("string") for name in self._dimensions])

    def update(self, batch_df: DataFrame, write_id: WriteId) -> None:
        items = (
            batch_df.withColumn(self._ALL, lit(""))
            .unpivot([], [*self._dimensions, self._ALL], "dimension", "item")
            .filter(col("item").isNotNull())
            .withColumn("requests", lit(1))
        )
        top_items = (
            items.unionByName(self.summary.read())
            .groupBy("dimension", "item")
            .agg(F.sum("requests").alias("requests"))
        )
        # Take the top items per salt bucket first, so no single task processes every item of a dimension.
        by_dimension = Window.partitionBy("dimension")
        for window in (
            Window.partitionBy("dimension", pmod(xxhash64("item"), lit(SALT_BUCKETS))),
            by_dimension,
        ):
            rank = row_number().over(window.orderBy(desc("requests"), "item"))
            top_items = top_items.withColumn("rank", rank).filter(
                col("rank") <= self._counters + 1
            )
        decrement = F.max(
            when(col("rank") > self._counters, col("requests")).otherwise(0)
        ).over(by_dimension)
        decremented = top_items.withColumn("requests", col("requests") - decrement)
        self.summary.replace(decremented.filter(col("requests") > 0), write_id)

    def above(self, share: float = 0.005) -> DataFrame:
        """Return (dimension, item, requests) for every item that may account for more than `share` of all requests."""
        if share <= 1 / (self._counters + 1):
            raise ValueError(
                f"{self._counters} counters cannot find all items with a share of {share}"
            )
        summary = self.summary.read()
        total = (
            summary.filter(col("dimension") == self._ALL)
            .agg(F.sum("requests"))
            .scalar()
        )
        return summary.filter(
            (col("dimension") != self._ALL)
            & (col("requests") > total * (share - 1 / (self._counters + 1)))
        )
