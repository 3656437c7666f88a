"""Link IP addresses through shared devices to detect actors that rotate through many IPs.

Two IPs are linked if the same device used both. IP pairs are never enumerated, because a single device may have
used millions of IPs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, row_number, substr

from logpulse.functions.requests import is_identified
from logpulse.operators.abuse import current_verdicts
from logpulse.operators.components import connected_components
from logpulse.operators.graph import nearest_sources
from logpulse.operators.joins import Lookup
from logpulse.workspace import materialize

# An IP with more devices than this is treated as a shared gateway, which does not identify a single actor.
MAX_DEVICES_PER_ADDRESS = 50

_ADDRESS, _DEVICE = "a", "d"


def device_links(
    requests: DataFrame, max_devices: int = MAX_DEVICES_PER_ADDRESS
) -> DataFrame:
    """Return the distinct (ip, device_id) pairs of identified clients, excluding shared gateways."""
    ip_window = Window.partitionBy("ip")
    # Detecting a gateway takes only `max_devices` + 1 rows, and each task applies that limit before shuffling by IP.
    return (
        requests.filter(is_identified("ip") & is_identified("device_id"))
        .select("ip", "device_id")
        .distinct()
        .withColumn("rank", row_number().over(ip_window.orderBy("device_id")))
        .filter(col("rank") <= max_devices + 1)
        .withColumn("devices", F.max("rank").over(ip_window))
        .filter(col("devices") <= max_devices)
        .select("ip", "device_id")
    )


def ip_device_clusters(
    requests: DataFrame, max_devices: int = MAX_DEVICES_PER_ADDRESS
) -> DataFrame:
    """Return (ip, cluster, cluster_ips, cluster_devices). A cluster's ID is its lexicographically smallest IP."""
    # IP nodes sort before device nodes, so each component's root is its smallest IP, which has no row of its own.
    members = connected_components(_build_edges(device_links(requests, max_devices)))
    is_ip_node = col("node").startswith(_ADDRESS)
    clusters = Lookup(
        members.groupBy("component").agg(
            _strip_node_prefix("component").alias("cluster"),
            (count_if(is_ip_node) + 1).alias("cluster_ips"),
            count_if(~is_ip_node).alias("cluster_devices"),
        )
    )
    ip_nodes = members.filter(is_ip_node).union(
        clusters.rows.select("component", "component")
    )
    return clusters.attach(
        ip_nodes.select(_strip_node_prefix("node").alias("ip"), "component"),
        ["component"],
    ).drop("component")


def abuse_link_distance(
    requests: DataFrame, verdicts: DataFrame, max_devices: int = MAX_DEVICES_PER_ADDRESS
) -> DataFrame:
    """Return (ip, hops, source_ip) for each IP reachable via shared devices from an IP currently marked abusive."""
    links = materialize(device_links(requests, max_devices))
    abusive_links = links.join(
        current_verdicts(verdicts).filter("abusive"), "ip", "left_semi"
    )
    return (
        nearest_sources(_build_edges(links), _build_edges(abusive_links))
        .filter(col("node").startswith(_ADDRESS))
        .select(
            _strip_node_prefix("node").alias("ip"),
            (col("distance") / 2).cast("int").alias("hops"),
            _strip_node_prefix("source").alias("source_ip"),
        )
    )


def _build_edges(links: DataFrame) -> DataFrame:
    """Build the bipartite IP-device edge list, prefixing node IDs by type to avoid collisions."""
    return links.select(
        concat(lit(_ADDRESS), "ip").alias("node"),
        concat(lit(_DEVICE), "device_id").alias("neighbour"),
    )


def _strip_node_prefix(node_column: str) -> Column:
    return substr(node_column, lit(2))
