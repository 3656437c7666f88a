"""Distributed multi-source shortest paths for undirected graphs of any size and topology.

Each iteration propagates labels along one arc, as in breadth-first search. On its own, that would take one iteration
per edge of a chain. Each iteration therefore also contracts (bypasses) a random subset of low-degree nodes, which
shrinks chains and trees geometrically (Miller and Reif, "Parallel tree contraction", 1985), and prunes the arcs of
nodes whose label is final. Contracted nodes are labelled from their neighbours afterwards, in reverse order.

Each iteration is materialized, so losing an executor requires recomputing at most one. Joins read materialized
tables, so adaptive query execution can split skewed partitions. A high-degree node's neighbours are never paired.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, stack, struct, xxhash64

from logpulse.workspace import advance, discard, materialize

# Contracting a node connects its neighbours. This limit handles chains a few nodes wide while adding few arcs.
_MAX_BYPASSED_DEGREE = 8


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (node, distance, source) for each node reachable from `sources` (node) via `edges` (node, neighbour).

    Ties are broken by the smallest source ID.
    """
    symmetric_edges = edges.select(
        stack(lit(2), "node", "neighbour", "neighbour", "node").alias(
            "node", "neighbour"
        )
    )
    arcs = _shortest(symmetric_edges.withColumn("length", lit(1).cast("bigint")))
    initial_label = struct(
        lit(0).cast("bigint").alias("distance"), col("node").alias("source")
    )
    labels = materialize(
        sources.select(
            "node", initial_label.alias("label"), lit(True).alias("changed")
        ).distinct()
    )
    contractions = []
    while (
        frontier_distance := labels.filter("changed")
        .agg(F.min("label.distance"))
        .first()[0]
    ) is not None:
        bypass_arcs = _select_bypass_arcs(arcs, seed=len(contractions))
        contractions.append(bypass_arcs)
        shortcuts = _shortcuts(bypass_arcs)
        # These labels are final: later iterations only produce distances greater than the frontier distance.
        settled_labels = labels.filter(col("label.distance") <= frontier_distance)
        pruned_nodes = settled_labels.select("node").union(bypass_arcs.select("node"))
        remaining_arcs = arcs.join(pruned_nodes, "node", "left_anti").join(
            pruned_nodes.toDF("neighbour"), "neighbour", "left_anti"
        )
        previous_state = labels, arcs
        labels = materialize(_propagate_labels(labels, arcs.unionByName(shortcuts)))
        arcs = _shortest(remaining_arcs.unionByName(shortcuts))
        discard(*previous_state)
    for bypass_arcs in reversed(contractions):
        labels = advance(
            labels,
            partial(
                _propagate_labels, arcs=bypass_arcs.toDF("neighbour", "node", "length")
            ),
        )
    return labels.select("node", "label.distance", "label.source")


def _shortest(arcs: DataFrame) -> DataFrame:
    """Return (node, neighbour, length), dropping self-loops and keeping the shortest of any parallel arcs."""
    non_loop_arcs = arcs.filter(col("node") != col("neighbour"))
    return materialize(
        non_loop_arcs.groupBy("node", "neighbour").agg(F.min("length").alias("length"))
    )


def _select_bypass_arcs(arcs: DataFrame, seed: int) -> DataFrame:
    """Return the outgoing arcs of an independent set of low-degree nodes.

    A node is selected only if its seeded hash is lower than those of all its neighbours, so no two are adjacent.
    """
    node_hash, neighbour_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("node", "neighbour")
    )
    is_bypassed = (count("*") <= _MAX_BYPASSED_DEGREE) & bool_and(
        node_hash < neighbour_hash
    )
    selected_nodes = (
        arcs.groupBy("node").agg(is_bypassed.alias("bypassed")).filter("bypassed")
    )
    return materialize(arcs.join(materialize(selected_nodes), "node", "left_semi"))


def _shortcuts(exits: DataFrame) -> DataFrame:
    two_hop_paths = exits.toDF("via", "node", "to_via").join(
        exits.withColumnRenamed("node", "via"), "via"
    )
    return two_hop_paths.select(
        "node", "neighbour", (col("to_via") + col("length")).alias("length")
    )


def _propagate_labels(labels: DataFrame, arcs: DataFrame) -> DataFrame:
    """Relax each arc once and return (node, label, changed) with the minimum label for each node."""
    candidate_label = struct(
        (col("label.distance") + col("length")).alias("distance"), "label.source"
    )
    candidates = arcs.join(labels, "node").select(
        "neighbour", candidate_label, lit(True)
    )
    current_labels = labels.withColumn("changed", lit(False))
    best_labels = (
        current_labels.union(candidates)
        .groupBy("node")
        .agg(F.min(struct("label", "changed")).alias("best"))
    )
    return best_labels.select("node", "best.*")
