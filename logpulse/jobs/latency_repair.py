"""Latency percentiles by event time, published immediately and corrected when late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from logpulse.operators.joins import Lookup
from logpulse.operators.percentiles import STANDARD_FRACTIONS, fractions_by_column_name
from logpulse.operators.reports import report_schemas
from logpulse.operators.shipping import ALLOWED_DELAY, arrival_delay
from logpulse.operators.traffic import latency_percentiles
from logpulse.operators.windows import window_counts
from logpulse.sinks.tables import Table


def latency_counts_by_lateness(
    requests: DataFrame, allowed_delay: int = ALLOWED_DELAY
) -> DataFrame:
    """Count requests by event-time window, latency and late-arrival flag. Return (time, latency, late, requests)."""
    counts = window_counts(
        requests.withColumn("late", arrival_delay() > allowed_delay),
        ["latency", "late"],
    )
    return counts.filter(col("latency").isNotNull())


class LatencyReport:
    """Maintains the latency percentile `table` at `path`. Both methods take `latency_counts_by_lateness` output."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fractions: tuple[float, ...] = STANDARD_FRACTIONS,
    ):
        self._fractions = fractions
        self.table = Table(
            spark,
            path,
            report_schemas(fractions)["latency"],
            ["time"],
            time_column="time",
        )

    def publish(self, counts: DataFrame) -> None:
        """Upsert the percentiles of the requests that arrived on time."""
        self.table.upsert(
            latency_percentiles(counts.filter(~col("late")), self._fractions)
        )

    def repair(self, counts: DataFrame) -> DataFrame:
        """Recompute only the minutes with late requests, using all their requests, and return the changes.

        The result has each affected minute's `action`, `late_requests`, updated percentiles and previous
        percentiles (prefixed with `old_`).
        """
        percentile_cols = list(fractions_by_column_name(self._fractions))
        previous = self.table.read().withColumnsRenamed(
            {name: f"old_{name}" for name in percentile_cols}
        )
        affected_minutes = Lookup(
            counts.filter("late")
            .groupBy("time")
            .agg(F.sum("requests").alias("late_requests"))
        )
        affected_counts = affected_minutes.attach(counts, ["time"]).filter(
            col("late_requests").isNotNull()
        )
        self.table.upsert(latency_percentiles(affected_counts, self._fractions))
        return (
            affected_minutes.rows.join(self.table.read(), "time")
            .join(previous, "time", "left")
            .withColumn(
                "action",
                when(col(f"old_{percentile_cols[0]}").isNull(), "insert").otherwise(
                    "update"
                ),
            )
        )
