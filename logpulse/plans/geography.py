"""Plans for processing the IP range file and geolocating traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logpulse.jobs.location_report import LocationReport
from logpulse.operators import geolocation, health, ranges
from logpulse.operators.windows import window_counts
from logpulse.plans import inputs
from logpulse.sinks.tables import publish
from logpulse.workspace import new_folder


def load_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid IP ranges with their dotted-decimal bounds and locations."""
    decoded = ranges.decode_ips(
        inputs.ranges(spark, data_dir), {"ip_begin": "begin_text", "ip_end": "end_text"}
    )
    return decoded.select(
        "line_no",
        "ip_begin",
        "ip_end",
        "begin_text",
        "end_text",
        "country",
        "province",
        "location",
        "is_foreign",
    )


def flatten_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten overlapping IP ranges into a table of disjoint ranges that gives the same lookup results."""
    return publish(
        ranges.flatten_ranges(inputs.ranges(spark, data_dir)),
        new_folder(spark, "flat_ranges"),
    )


def shadowed_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP ranges overridden by earlier lines in the file, and report whether that changes the location."""
    return ranges.shadowed_ranges(inputs.ranges(spark, data_dir))


def encode_client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical request with its IP in numeric and canonical dotted-decimal form."""
    encoded = geolocation.encode_ips(
        inputs.history(spark, data_dir).select("request_id", "ip")
    )
    return ranges.decode_ips(encoded, {"ip_num": "ip_text"})


def geolocate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each historical request using the first range in the file that contains its IP."""
    located = inputs.range_index(spark, data_dir).geolocate(
        inputs.history(spark, data_dir).select("request_id", "ip")
    )
    return located.select(
        "request_id",
        "ip",
        col("range_line_no").alias("line_no"),
        "location",
        "is_foreign",
    )


def traffic_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and IPs per location and minute of log time."""
    ip_counts = window_counts(inputs.message_requests(spark, data_dir), ["ip"])
    return geolocation.traffic_by_location(
        ip_counts, inputs.range_index(spark, data_dir)
    )


def unlocated_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client networks missing from the IP range file, to guide updates to it."""
    return geolocation.unlocated_networks(
        inputs.history(spark, data_dir), inputs.range_index(spark, data_dir)
    )


def location_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily visitors, errors and latency by province or country."""
    return health.location_health(
        inputs.history(spark, data_dir), inputs.range_index(spark, data_dir)
    )


def location_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily traffic by location, restate it with the next version of the range file and return the changes."""
    old = inputs.range_index(spark, data_dir)
    new = inputs.range_index(spark, data_dir, "ip_range_lines_next")
    report = LocationReport(spark, new_folder(spark, "location_report"))
    report.build(inputs.history(spark, data_dir), old)
    return report.restate(old, new)
