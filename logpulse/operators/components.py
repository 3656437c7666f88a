"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected components in MapReduce and beyond" (2014). No step increases the edge count,
and even long chains converge in few steps. Each step is a partial aggregation and a join of two materialized tables.
Adaptive query execution splits skewed partitions, so even a node with a third of all edges is spread across tasks.
Losing an executor requires recomputing at most one step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, stack, when

from logpulse.workspace import advance, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list. A component's ID is its smallest node ID.

    That root node is omitted, so a node without a row is its own component ID. Self-loops, duplicate edges and edges
    with a null endpoint are ignored.
    """
    endpoints = edges.toDF("one", "other")
    directed_edges = endpoints.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    )
    links = materialize(directed_edges.filter(col("node") != col("parent")).distinct())
    while not _is_star_forest(links):
        links = advance(advance(links, _large_star), _small_star)
    return links.withColumnRenamed("parent", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = _min_parents(links).withColumnRenamed("node", "parent")
    new_links = links.join(min_parents, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )
    return new_links.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and all its other parents to the node's smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    new_links = links.join(_min_parents(links), "node").select(
        child.alias("node"), col("least").alias("parent")
    )
    return new_links.distinct()


def _min_parents(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy("node").agg(F.min("parent").alias("least")))


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: no node has multiple parents, or both a parent and a child."""
    node_roles = links.select(
        stack(lit(2), "node", lit(1), "parent", lit(0)).alias("node", "is_child")
    )
    role_counts = node_roles.groupBy("node").agg(
        (F.sum("is_child") + F.max(1 - col("is_child"))).alias("ties")
    )
    return role_counts.filter(col("ties") > 1).isEmpty()
