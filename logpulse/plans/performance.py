"""Plans that analyze latency and errors by period, route, release and backend, and find incident root causes."""

from pyspark.sql import DataFrame, SparkSession

from logpulse.jobs.hourly_summaries import store_latency_sketches
from logpulse.jobs.latency_repair import LatencyReport, latency_counts_by_lateness
from logpulse.learning.incidents import explain_incidents
from logpulse.learning.route_templates import learn_templates, template_report
from logpulse.operators import health, load, sketches, traffic
from logpulse.operators.percentiles import fractions_by_column_name
from logpulse.operators.windows import window_counts
from logpulse.plans import inputs
from logpulse.workspace import materialize, new_folder


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per minute of event time."""
    return traffic.latency_percentiles(
        window_counts(inputs.message_requests(spark, data_dir), ["latency"])
    )


def late_latency_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish percentiles for on-time requests, recompute minutes with late data, and return old and new values."""
    counts_df = materialize(
        latency_counts_by_lateness(inputs.message_requests(spark, data_dir))
    )
    report = LatencyReport(spark, new_folder(spark, "latency"))
    report.publish(counts_df)
    diff_df = report.repair(counts_df)
    return diff_df.select(
        "time",
        "action",
        "late_requests",
        "old_pen99th",
        "old_pen50th",
        *fractions_by_column_name()
    )


def latency_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly latency sketches and merge them into daily and weekly percentiles."""
    sketches_df = store_latency_sketches(
        inputs.history(spark, data_dir), new_folder(spark, "latency_sketches")
    )
    return sketches.latency_rollup(sketches_df)


def latency_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's latency with the previous week to find regressions."""
    return health.latency_week_over_week(inputs.history(spark, data_dir))


def route_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily traffic, errors, visitors and latency for each route."""
    return health.route_health(inputs.history(spark, data_dir))


def route_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer route templates from raw paths and report the traffic for each template."""
    return template_report(learn_templates(inputs.history(spark, data_dir)))


def api_route_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer route templates for the newer API, whose paths mix static segments with names, slugs and hashes."""
    return template_report(learn_templates(inputs.api_requests(spark, data_dir)))


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three slowest requests per route and day as examples to investigate."""
    return health.slowest_requests(inputs.history(spark, data_dir))


def app_version_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize errors, visitors and latency by operating system and app version to detect bad releases."""
    return health.app_version_health(inputs.message_requests(spark, data_dir))


def backend_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each web host's hourly latency into backend time and overhead, and report backend retries."""
    return health.backend_time_breakdown(inputs.file_requests(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent requests per hour for capacity planning."""
    return load.peak_concurrency(inputs.history(spark, data_dir))


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each spike in server errors or slow requests to routes, hosts, locations and app versions."""
    return explain_incidents(
        inputs.message_requests(spark, data_dir), inputs.range_index(spark, data_dir)
    )


def overlapping_incident_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find root causes in `incident_messages`, where incidents overlap and few minutes are incident-free."""
    return explain_incidents(
        inputs.incident_requests(spark, data_dir), inputs.range_index(spark, data_dir)
    )
