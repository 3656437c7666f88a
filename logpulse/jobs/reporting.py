"""Build reports, database rows and metric points from stored per-minute aggregates (tallies).

Exact distinct visitor counts and percentiles are not additive, and a late request may belong to a minute that was
reported long ago. The monitor and the backfill therefore both store per-minute aggregates, and the affected minutes
are recomputed from all of them. Neither job can erase the other's counts, and recomputation is idempotent.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_union_agg, when

from logpulse.functions.clock import MAX_DAY_SECONDS, to_local_date
from logpulse.operators.geolocation import RangeIndex
from logpulse.operators.metrics import metric_payloads, report_points
from logpulse.operators.reports import (
    REPORTS,
    SKETCHES,
    available_reports,
    build_report,
)
from logpulse.periods import Period, merge_periods, windows_in
from logpulse.session import cached, run_concurrently
from logpulse.settings import ReportSettings
from logpulse.sinks.database import ReportDatabase
from logpulse.sinks.receivers import Receiver
from logpulse.sinks.report_tables import ReportTables


class Reporter:
    """Maintains the selected `reports` in `tables` and exports changed minutes to the `database` and the `receiver`.

    Defaults to all five reports, or four without an IP range `index`. `inputs` lists the aggregates they require.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ReportSettings = ReportSettings(),
        reports: Iterable[str] | None = None,
        index: RangeIndex | None = None,
        receiver: Receiver | None = None,
        database: ReportDatabase | None = None,
    ):
        self._reports = list(reports or available_reports(index))
        if unavailable := set(self._reports) - set(available_reports(index)):
            raise ValueError(
                f"unknown reports, or reports that need an index of ranges: {sorted(unavailable)}"
            )
        self._spark = spark
        self._settings = settings
        self._index = index
        self._receiver = receiver
        self._database = database
        self.inputs = list(
            dict.fromkeys(
                input_name
                for name in self._reports
                for input_name in REPORTS[name].inputs
            )
        )
        self.tables = ReportTables(spark, folder, settings.fractions)

    def report(
        self, periods: Sequence[Period], changed_minutes: DataFrame, include_idle: bool
    ) -> None:
        """Recompute the minutes in `periods` and export those listed in the `time` column of `changed_minutes`.

        New rows are created for minutes with no traffic only if `include_idle` is true.
        """
        aggregates = {name: self.tables.tally(name, periods) for name in self.inputs}
        inputs = {name: df.filter("prevails") for name, df in aggregates.items()}
        minutes = (
            windows_in(self._spark, periods)
            if include_idle
            else self._known_minutes(inputs, periods)
        )

        def publish(name: str) -> DataFrame:
            if name == "uv_day":
                return self._publish_daily_visitors(inputs[SKETCHES], periods, minutes)
            self.tables[name].replace_during(
                periods,
                build_report(name, inputs, minutes, self._settings, self._index),
            )
            return self.tables[name].read(periods)

        published = run_concurrently(
            self._spark, [partial(publish, name) for name in self._reports]
        )
        if self._database or self._receiver:
            with cached(
                minutes.join(
                    changed_minutes.select("time").distinct(), "time", "left_semi"
                )
            ) as export_minutes:
                reports = {
                    name: self._affected(name, df, export_minutes)
                    for name, df in zip(self._reports, published)
                }
                self._hand_over(reports, aggregates.get("status"), export_minutes)

    def _known_minutes(
        self, inputs: dict[str, DataFrame], periods: Sequence[Period]
    ) -> DataFrame:
        reported_minutes = self.tables["requests_minute"].read(periods).select("time")
        return inputs[self.inputs[0]].select("time").union(reported_minutes).distinct()

    def _publish_daily_visitors(
        self, sketches: DataFrame, periods: Sequence[Period], minutes: DataFrame
    ) -> DataFrame:
        """Update the running daily visitor count, including later minutes of the day, which depend on earlier ones."""
        sketch_table = self.tables.sketches
        table = self.tables["uv_day"]
        sketch_table.replace_during(
            periods,
            sketches.groupBy("time").agg(hll_union_agg("sketch").alias("sketch")),
        )
        affected_periods = merge_periods(
            period.widened(after=MAX_DAY_SECONDS) for period in periods
        )
        day_sketches = sketch_table.read(
            [period.widened(before=MAX_DAY_SECONDS) for period in affected_periods]
        )
        affected_minutes = minutes.union(
            table.read(affected_periods).select("time")
        ).distinct()
        table.replace_during(
            affected_periods,
            build_report(
                "uv_day",
                {SKETCHES: day_sketches},
                affected_minutes,
                self._settings,
                None,
            ),
        )
        return table.read(affected_periods)

    def _affected(
        self, name: str, report: DataFrame, changed_minutes: DataFrame
    ) -> DataFrame:
        """Filter `report` to `changed_minutes`. For the running count, also include later minutes of the same day."""
        if name != "uv_day":
            return report.join(changed_minutes, "time", "left_semi")
        day = to_local_date("time", self._settings.zone)
        earliest_changes = changed_minutes.groupBy(day.alias("day")).agg(
            F.min("time").alias("since")
        )
        return report.join(
            earliest_changes,
            (day == col("day")) & (col("time") >= col("since")),
            "left_semi",
        )

    def _hand_over(
        self,
        reports: dict[str, DataFrame],
        statuses: DataFrame | None,
        minutes: DataFrame,
    ) -> None:
        if self._database:
            self._database.load(reports)
        if statuses is not None:
            # Emit 0 for error codes seen only in superseded requests, to correct the previously sent metric point.
            effective_count = when(col("prevails"), col("requests")).otherwise(0)
            statuses = statuses.join(minutes, "time", "left_semi").withColumn(
                "requests", effective_count
            )
        if (
            self._receiver
            and (points := report_points(reports, statuses, minutes)) is not None
        ):
            self._receiver.deliver(metric_payloads(points, self._settings.labels))
