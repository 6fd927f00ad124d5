"""Detect structural defects in the hierarchy: cycles, redundant links and disconnected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.hierarchy.ancestry import lineages, upward
from termloom.operators.components import (
    connected_components,
    strongly_connected_components,
)
from termloom.operators.joins import join, semi_join, with_group_aggregates
from termloom.operators.staging import stage


def _label_components(nodes: DataFrame, label_col: str) -> DataFrame:
    """Add each component's minimum node id and size. Nodes with no component become singletons."""
    nodes = stage(nodes.withColumn("component", F.coalesce("component", "node")))
    aggregates = (F.min("node").alias(label_col), F.count("*").alias("n_concepts"))
    return with_group_aggregates(nodes, "component", *aggregates).withColumnRenamed(
        "node", "concept_id"
    )


def find_cycles(links: DataFrame) -> DataFrame:
    """Find the ids that are their own ancestors. Mutually reachable ids share a ``cycle_id``."""
    links = stage(links)
    self_loops = links.filter("child_id = parent_id").selectExpr(
        "child_id AS node", "true AS loop"
    )
    candidates = strongly_connected_components(upward(links)).join(
        self_loops, "node", "full"
    )
    return (
        _label_components(candidates, "cycle_id")
        .filter("loop OR n_concepts > 1")
        .select("concept_id", "cycle_id", "n_concepts")
    )


def find_hierarchy_components(concepts: DataFrame, links: DataFrame) -> DataFrame:
    """Find each concept's connected component, using only links with both ends in ``concepts``."""
    subgraph_links = semi_join(
        semi_join(links, concepts, "child_id"), concepts, "parent_id"
    )
    nodes = concepts.toDF("node").join(
        connected_components(upward(subgraph_links)), "node", "left"
    )
    return _label_components(nodes, "island_id").select(
        "concept_id", "island_id", "n_concepts"
    )


def find_redundant_is_a_links(links: DataFrame) -> DataFrame:
    """Find links to a parent that is also reachable through another parent of the same concept.

    ``via_id`` is the smallest id among those other parents. Traversal starts only from the parents
    of multi-parent concepts, and a concept's parents are never joined pairwise.
    """
    links = stage(links.filter("child_id <> parent_id"))
    multi_parent_ids = (
        links.groupBy("child_id").count().filter("count > 1").select("child_id")
    )
    candidate_links = stage(semi_join(links, multi_parent_ids, "child_id"))

    ancestors = lineages(candidate_links.select("parent_id"), links).filter(
        "distance > 0"
    )
    indirect_paths = join(
        candidate_links.selectExpr("child_id", "parent_id AS via_id"),
        ancestors.selectExpr("concept_id AS via_id", "ancestor_id AS parent_id"),
        "via_id",
    )
    return (
        indirect_paths.groupBy("child_id", "parent_id")
        .agg(F.min("via_id").alias("via_id"))
        .join(candidate_links, ["child_id", "parent_id"])
        .withColumnRenamed("child_id", "concept_id")
    )
