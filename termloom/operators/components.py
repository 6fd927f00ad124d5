"""Connected and strongly connected components, without materializing the transitive closure.

Both take edges as ``source`` and ``target`` and return ``node`` and ``component``, where
``component`` is the id of one of the component's nodes. All randomization is derived from a hash
of the node, so task retries are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import join, semi_join, union_tables
from termloom.operators.propagation import propagate
from termloom.operators.staging import ScratchTable, stage

# Keep trimming sources and sinks while a pass retains less than this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.8


def _priority(node_col: str, attempt: int) -> Column:
    """Return a pseudorandom node sort key, independent of the graph and seeded by ``attempt``."""
    return F.expr(
        f"struct(xxhash64({node_col}, {attempt}) AS rank, {node_col} AS node)"
    )


def _label_endpoints(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = join(edges, labels.toDF(endpoint, f"{endpoint}_label"), endpoint)
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component of each node that has an edge to another node, ignoring direction.

    Each pass contracts the graph by merging nodes with a neighbour, which shrinks it by a constant
    factor. The first pass follows edge direction, which in a hierarchy merges almost all nodes at
    once.
    """
    scratch = ScratchTable(edges.sparkSession)
    pointers = ScratchTable(edges.sparkSession)
    edges, n_edges = scratch.store_counted(edges.filter("source <> target"))
    contractions: list[DataFrame] = []
    while n_edges:
        if contractions:
            initial_labels = _min_priority_neighbours(edges, attempt=len(contractions))
        else:
            initial_labels = _follow_pointers(pointers.store(_min_targets(edges)))
        labels = stage(_follow_pointers(pointers.store(initial_labels)))
        pointers.clear()
        contractions.append(labels)
        contracted = _label_endpoints(edges, labels).selectExpr(
            "source_label AS source", "target_label AS target"
        )
        edges, n_edges = scratch.store_counted(
            contracted.filter("source <> target").distinct()
        )

    components = edges.toDF("node", "component")
    for labels in reversed(contractions):
        components = join(
            labels, components.toDF("label", "component"), "label", "left"
        )
        components = components.selectExpr(
            "node", "coalesce(component, label) AS component"
        )
    return components


def _min_targets(edges: DataFrame) -> DataFrame:
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, NULL) AS (node, next)"
    )
    return adjacency.groupBy("node").agg(F.expr("coalesce(min(next), node) AS label"))


def _min_priority_neighbours(edges: DataFrame, attempt: int) -> DataFrame:
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, next)"
    )
    return adjacency.groupBy("node").agg(
        F.min(_priority("next", attempt))["node"].alias("label")
    )


def _follow_pointers(pointers: DataFrame) -> DataFrame:
    """Relabel each node by following the pointers (``node``, ``label``) for four hops.

    Pointer chains often end in a two-node cycle, so the smaller of the last two visited nodes is
    used as the label.
    """
    reached = pointers
    for _ in range(3):
        previous_hop = reached.selectExpr("node", "label AS via")
        reached = join(previous_hop, pointers.toDF("via", "label"), "via")
    return reached.selectExpr("node", "least(via, label) AS label")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the component of each node that lies on a cycle with other nodes.

    Some other nodes may also appear, as singleton components.

    Forward and backward label propagation finds each node's minimum-priority ancestor and
    descendant. If the two are the same node, that node is the component id. Nodes in one component
    share both labels, so edges between differently labelled nodes are removed and the process
    repeats on the remaining graph.
    """
    scratch = ScratchTable(edges.sparkSession)
    components = [
        edges.filter("false").selectExpr("source AS node", "target AS component")
    ]
    edges, n_edges = _trim_sources_and_sinks(edges.filter("source <> target"), scratch)
    while n_edges:
        bidirectional = edges.selectExpr(
            "stack(2, true, source, target, false, target, source) AS (forward, source, target)"
        )
        nodes = bidirectional.selectExpr(
            "forward", "explode(array(source, target)) AS node"
        ).distinct()
        seeds = nodes.withColumn("value", _priority("node", attempt=len(components)))
        label_expr = "struct(min(if(forward, value.node, NULL)), min(if(forward, NULL, value.node)))"
        labels = stage(
            propagate(seeds, bidirectional, by=["forward"])
            .groupBy("node")
            .agg(F.expr(label_expr).alias("label"))
        )
        is_resolved = F.expr("label.col1 = label.col2")
        components.append(
            labels.filter(is_resolved).selectExpr("node", "label.col1 AS component")
        )
        unresolved = _label_endpoints(edges, labels.filter(~is_resolved)).filter(
            "source_label = target_label"
        )
        edges, n_edges = _trim_sources_and_sinks(unresolved, scratch)
    return union_tables(components)


def _trim_sources_and_sinks(
    edges: DataFrame, scratch: ScratchTable
) -> tuple[DataFrame, int]:
    """Drop nodes with no incoming or no outgoing edges until a pass removes too few edges."""
    edges, n_edges = scratch.store_counted(edges.select("source", "target"))
    n_before = float("inf")
    while 0 < n_edges < _TRIM_RATIO_THRESHOLD * n_before:
        n_before = n_edges
        edges, n_edges = scratch.store_counted(_inner_edges(_inner_edges(edges)))
    return edges, n_edges


def _inner_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, leaves)"
    )
    inner_nodes = (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(leaves) AND bool_or(NOT leaves) AS both_ways"))
        .filter("both_ways")
        .select("node")
    )
    for endpoint in ("source", "target"):
        edges = semi_join(edges, inner_nodes, endpoint, unique=True)
    return edges.select("source", "target")
