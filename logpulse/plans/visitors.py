"""Plans that analyze visitor counts, retention and navigation paths."""

from pyspark.sql import DataFrame, SparkSession

from logpulse.functions.clock import MINUTE, truncate_to_minute
from logpulse.jobs.hourly_summaries import store_visitor_sketches
from logpulse.jobs.visitor_registry import VisitorRegistry
from logpulse.operators import journeys, sketches, traffic, visitors
from logpulse.operators.windows import window_counts, windows_of_active_days
from logpulse.plans import inputs
from logpulse.workspace import materialize, new_folder


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact unique visitor count per minute of event time."""
    return traffic.unique_visitors(
        window_counts(inputs.message_requests(spark, data_dir), ["device_id"])
    )


def running_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative daily unique visitors for every minute of each day with data."""
    sketches_df = materialize(
        sketches.visitor_sketches(
            inputs.history(spark, data_dir), truncate_to_minute("ts")
        )
    )
    return sketches.running_daily_visitors(
        sketches_df, windows_of_active_days(sketches_df, "time", MINUTE)
    )


def running_daily_visitors_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact cumulative daily unique visitors for every minute of each day with data."""
    return visitors.running_visitors_for_full_days(inputs.history(spark, data_dir))


def active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, new, returning and seven-day active visitors."""
    return visitors.active_visitors(inputs.history(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new visitors."""
    return visitors.visitor_retention(inputs.history(spark, data_dir))


def visitor_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly visitor sketches and merge them into daily, weekly and all-time estimates."""
    sketches_df = store_visitor_sketches(
        inputs.history(spark, data_dir), new_folder(spark, "visitor_sketches")
    )
    return sketches.visitor_rollup(sketches_df)


def visitor_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visitor registry from request history, merge in the broker's traffic and return the changes."""
    registry = VisitorRegistry(spark, new_folder(spark, "visitor_registry"))
    registry.merge(inputs.history(spark, data_dir), "request_history")
    registry.merge(inputs.message_requests(spark, data_dir), "log_messages")
    return registry.changes_by("log_messages")


def route_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visitor transitions and exits from each route."""
    return journeys.route_transitions(inputs.history(spark, data_dir))


def retries_after_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often clients retry after each error code and how often the retry succeeds."""
    return journeys.retries_after_errors(inputs.history(spark, data_dir))
