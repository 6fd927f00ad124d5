"""Traverse the concept graph from the ids listed in requests. Concept limits are ignored.

Every traversal starts at the listed ids, so its cost scales with the reachable subgraph rather
than the full transitive closure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.extracts.selection import explode_listed_ids
from termloom.hierarchy.ancestry import downward, lineages, upward
from termloom.operators.components import strongly_connected_components
from termloom.operators.joins import anti_join, join, flag_matches, semi_join
from termloom.operators.parallel import stage_all
from termloom.operators.propagation import shortest_distances
from termloom.operators.staging import stage
from termloom.plans.edition import Edition


def _get_seed_concepts(edition: Edition, requests: DataFrame) -> DataFrame:
    """Return each request's listed ids that are active concepts."""
    seeds = semi_join(explode_listed_ids(requests), edition.live_concepts, "concept_id")
    return seeds.select("request_id", "concept_id")


def _get_descendants_or_self(edition: Edition, requests: DataFrame) -> DataFrame:
    seeds = _get_seed_concepts(edition, requests).toDF("request_id", "node")
    descendants = shortest_distances(seeds, downward(edition.links), by=["request_id"])
    return descendants.withColumnRenamed("node", "concept_id")


def expand_to_descendants(edition: Edition, requests: DataFrame) -> DataFrame:
    """Return each request's value set: eligible listed concepts and descendants, with distances."""
    members = semi_join(
        _get_descendants_or_self(edition, requests), edition.eligible, "concept_id"
    )
    return members.select("request_id", "concept_id", "distance")


def find_concepts_by_attribute_value(
    edition: Edition, requests: DataFrame
) -> DataFrame:
    """Find eligible concepts whose attribute value is a listed concept or one of its descendants.

    ``n_values`` counts the distinct matching values per request, concept and attribute type.
    """
    values = _get_descendants_or_self(edition, requests).selectExpr(
        "request_id", "concept_id AS value_id"
    )
    attributes = edition.attributes.selectExpr(
        "source_id AS concept_id", "type_id", "destination_id AS value_id"
    )
    eligible_attributes = semi_join(
        attributes, edition.eligible, "concept_id"
    ).distinct()
    return (
        join(values, eligible_attributes, "value_id")
        .groupBy("request_id", "concept_id", "type_id")
        .agg(F.count("*").alias("n_values"))
    )


def find_lowest_common_ancestors(edition: Edition, requests: DataFrame) -> DataFrame:
    """Find the lowest common ancestors of each request's listed concepts.

    A concept counts as its own ancestor. ``max_distance`` is the number of edges from the farthest
    listed concept. Ids in the same cycle are equally specific.
    """
    seeds, edges = stage_all(_get_seed_concepts(edition, requests), edition.links)
    ancestor_stats = (
        join(seeds, lineages(seeds.select("concept_id"), edges), "concept_id")
        .groupBy("request_id", "ancestor_id")
        .agg(F.count("*").alias("count"), F.max("distance").alias("max_distance"))
    )
    seed_counts = seeds.groupBy("request_id").count()
    common_ancestors = stage(
        semi_join(ancestor_stats, seed_counts, ["request_id", "count"]).drop("count")
    )

    # Every ancestor of a common ancestor is also a common ancestor. So a strongly connected
    # component is lowest unless it has an incoming edge from a common ancestor outside it.
    edges = stage(semi_join(edges, common_ancestors.select("ancestor_id"), "child_id"))
    components = strongly_connected_components(upward(edges))

    def with_scc_id(df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        joined = join(df, components.toDF(node_col, output_col), node_col, "left")
        return joined.withColumn(output_col, F.coalesce(output_col, node_col))

    common_ancestors = with_scc_id(common_ancestors, "ancestor_id", "unit")
    outgoing_edges = with_scc_id(edges, "parent_id", "entered").withColumnRenamed(
        "child_id", "ancestor_id"
    )
    cross_scc_edges = join(common_ancestors, outgoing_edges, "ancestor_id").filter(
        "entered <> unit"
    )
    lowest_ancestors = anti_join(
        common_ancestors,
        cross_scc_edges.select("request_id", "entered"),
        ["request_id", "unit"],
    )
    return lowest_ancestors.select("request_id", "ancestor_id", "max_distance")


def build_self_contained_subset(edition: Edition, requests: DataFrame) -> DataFrame:
    """Return the eligible ids listed by any request and all ids reachable via their relationships.

    An extract of these ids has no dangling relationship destinations.
    """
    seeds = semi_join(
        edition.eligible,
        explode_listed_ids(requests).select("concept_id"),
        "concept_id",
    )
    reachable = shortest_distances(seeds.toDF("node"), edition.edges)
    return flag_matches(
        reachable.toDF("concept_id", "distance"),
        edition.eligible,
        "concept_id",
        "eligible",
    )
