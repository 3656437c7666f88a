"""Event-time counters that include late data regardless of its delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from logpulse.functions.clock import truncate_to_minute
from logpulse.operators.parsing import LogFormat, parse_messages
from logpulse.operators.traffic import sum_requests_where, status_counters
from logpulse.sinks.tables import WriteId, Table
from logpulse.streaming.job import StreamJob


class LogTimeCounters(StreamJob):
    """Maintains `counters` per event-time minute: requests, errors and requests received after the minute ended."""

    def __init__(
        self, spark: SparkSession, output_dir: str, log_format: LogFormat = LogFormat()
    ):
        super().__init__(spark, output_dir)
        self._log_format = log_format
        self._totals = {
            **status_counters(),
            "arrived_later": sum_requests_where(
                truncate_to_minute("received_at") > truncate_to_minute("ts")
            ),
        }
        schema = "time timestamp, " + ", ".join(
            f"{name} bigint" for name in self._totals
        )
        self.counters = Table(
            spark, f"{output_dir}/counters", schema, ["time"], time_column="time"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages, self._log_format).select(
            "received_at", "ts", "status"
        )

    def update(self, batch_df: DataFrame, write_id: WriteId) -> None:
        batch_counts = (
            batch_df.withColumn("requests", lit(1))
            .groupBy(truncate_to_minute("ts").alias("time"))
            .agg(*[agg_expr.alias(name) for name, agg_expr in self._totals.items()])
        )
        self.counters.accumulate(
            batch_counts, [F.sum(name).alias(name) for name in self._totals], write_id
        )
