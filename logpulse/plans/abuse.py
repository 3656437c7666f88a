"""Plans that detect, profile and link abusive IP addresses."""

from pyspark.sql import DataFrame, SparkSession

from logpulse.learning.abuse_scores import score_addresses, evaluate_scores
from logpulse.learning.segments import behaviour_segments
from logpulse.operators import abuse, links, load
from logpulse.operators.windows import window_counts
from logpulse.plans import inputs
from logpulse.sinks.tables import publish
from logpulse.workspace import new_folder


def requests_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per IP and minute of log time."""
    return abuse.requests_by_ip(_ip_counts(spark, data_dir))


def abnormal_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that exceed the rate limit in a minute of log time."""
    return abuse.abnormal_ips(_ip_counts(spark, data_dir))


def abnormal_ip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IPs that exceed the rate limit in each minute of log time."""
    return abuse.abnormal_ip_count(_ip_counts(spark, data_dir))


def abnormal_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks whose combined traffic exceeds the rate limit, even if no single IP does."""
    return abuse.abnormal_networks(_ip_counts(spark, data_dir))


def abnormal_ip_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each IP's consecutive abnormal minutes into episodes, producing one record per attack."""
    return abuse.abnormal_episodes(inputs.message_requests(spark, data_dir))


def sliding_rate_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs over the rate limit in any sliding 60-second window, including bursts across minute boundaries."""
    return abuse.sliding_rate_offenders(inputs.history(spark, data_dir))


def abnormal_ip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each IP that exceeded the rate limit, to distinguish shared gateways from scanners and scrapers."""
    return abuse.abnormal_profiles(
        inputs.history(spark, data_dir),
        inputs.range_index(spark, data_dir),
        inputs.verdicts(spark, data_dir),
    )


def traffic_without_abnormal_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute summary, excluding abnormal IP traffic."""
    return abuse.traffic_without_abnormal_ips(inputs.message_requests(spark, data_dir))


def top_ips_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest addresses of every hour."""
    return load.top_ips_hourly(inputs.history(spark, data_dir))


def ip_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of IPs connected by shared devices."""
    return links.ip_device_clusters(inputs.history(spark, data_dir))


def abuse_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-device hops from an IP to the nearest IP labelled abusive."""
    return links.abuse_link_distance(
        inputs.history(spark, data_dir), inputs.verdicts(spark, data_dir)
    )


def abusive_ip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every IP for abuse, and publish the scores and their evaluation metrics on held-out verdicts."""
    output_dir = new_folder(spark, "abuse_scores")
    scores = score_addresses(
        inputs.history(spark, data_dir), inputs.verdicts(spark, data_dir)
    )
    published_scores = publish(scores, f"{output_dir}/scores")
    publish(evaluate_scores(published_scores), f"{output_dir}/quality")
    return published_scores


def client_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IPs into eight behavioural segments."""
    return behaviour_segments(inputs.history(spark, data_dir))


def _ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_counts(inputs.message_requests(spark, data_dir), ["ip"])
