"""Alerting on the server error rate over a sliding window."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, lag, max_by, when, window

from logpulse.functions.clock import HOUR
from logpulse.functions.requests import is_server_error
from logpulse.operators.parsing import LogFormat, parse_messages
from logpulse.periods import Period, covering_periods, bounding_period
from logpulse.sinks.tables import WriteId, Table
from logpulse.streaming.job import WindowedStreamJob

_WINDOW_SCHEMA = "window_end timestamp, requests bigint, server_errors bigint, error_rate double, firing boolean"


class ErrorRateAlerts(WindowedStreamJob):
    """Tracks the error rate of each non-empty window and stores windows that raise or clear the alert in `alerts`.

    The alert fires while the rate is strictly above `max_rate`. Late data can shift or retract an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_rate: float = 0.05,
        window_duration: str = "5 minutes",
        slide_duration: str = "1 minute",
        log_format: LogFormat = LogFormat(),
        max_lateness: str | None = None,
    ):
        super().__init__(spark, output_dir, max_lateness)
        self._max_rate = max_rate
        self._window = window("received_at", window_duration, slide_duration)
        self._log_format = log_format
        table_options = {"key": ["window_end"], "time_column": "window_end"}
        self._rates = Table(
            spark, f"{output_dir}/error_rates", _WINDOW_SCHEMA, **table_options
        )
        self.alerts = Table(
            spark,
            f"{output_dir}/alerts",
            f"{_WINDOW_SCHEMA}, change string",
            **table_options,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            parse_messages(messages, self._log_format)
            .groupBy(self._window)
            .agg(
                count("*").alias("requests"),
                count_if(is_server_error()).alias("server_errors"),
            )
            .select(col("window.end").alias("window_end"), "requests", "server_errors")
            .withColumn("error_rate", col("server_errors") / col("requests"))
            .withColumn("firing", col("error_rate") > self._max_rate)
        )

    def update(self, batch_df: DataFrame, write_id: WriteId) -> None:
        batch_span = bounding_period(covering_periods(batch_df, "window_end"))
        self._rates.upsert(batch_df, write_id)
        table_span = self._rates.span()
        preceding = Period(table_span.first, batch_span.first - 1)
        affected = Period(batch_span.first, table_span.last)
        self.alerts.replace_during(
            [affected],
            _state_transitions(
                self._rates.read([affected]), self._firing_after(preceding)
            ),
        )

    def windows(self) -> DataFrame:
        """Return every window with its error rate, `firing` state and state transition (`change`), if any."""
        return self._rates.read().join(
            self.alerts.read().select("window_end", "change"), "window_end", "left"
        )

    def _firing_after(self, period: Period) -> bool:
        """Return the alert state of the last window in `period`, extending the lookback only as far as needed."""
        end, lookback = period.last, HOUR
        while end >= period.first:
            recent_rates = self._rates.read([Period(end - lookback + 1, end)])
            if (
                firing := recent_rates.agg(max_by("firing", "window_end")).first()[0]
            ) is not None:
                return firing
            end, lookback = end - lookback, 24 * lookback
        return False


def _state_transitions(windows: DataFrame, was_firing: bool) -> DataFrame:
    """Return windows whose alert state differs from the previous window's. There is at most one row per slide."""
    prev_firing = lag("firing", default=was_firing).over(Window.orderBy("window_end"))
    transition = when(
        col("firing") != prev_firing, when(col("firing"), "raised").otherwise("cleared")
    )
    return windows.withColumn("change", transition).filter(col("change").isNotNull())
