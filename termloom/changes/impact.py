"""Analyze the impact of changes on consumers and editors before the next release is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.changes.affected import (
    TERM_FAMILIES,
    AffectedTerms,
    to_row_versions,
    make_scan_lookup,
)
from termloom.changes.upsert import (
    select_family_changes,
    get_latest_changes,
    upsert_release,
)
from termloom.extracts.selection import explode_listed_ids
from termloom.functions.tables import source_table_matches, is_english
from termloom.hierarchy.ancestry import downward, upward
from termloom.model import DESCRIPTIONS, NORWEGIAN, RELATIONSHIPS
from termloom.operators.joins import join, semi_join, union_tables
from termloom.operators.propagation import propagate, shortest_distances
from termloom.operators.staging import stage
from termloom.plans import flatten
from termloom.plans.edition import Edition
from termloom.release import Release

# Bit flags for the releases in which an edge, or an entire path, exists.
_BEFORE, _AFTER = 1, 2
_BOTH = _BEFORE | _AFTER


def build_before_after_editions(
    snapshot: Release, changes: DataFrame
) -> tuple[Edition, Edition]:
    """Return the editions of the snapshot and of the updated release, merged independently."""
    return Edition(snapshot), Edition(upsert_release(snapshot, changes))


def diff_terms(snapshot: Release, changes: DataFrame) -> DataFrame:
    """Return the term rows whose occurrence count changes, with their before and after counts.

    The change feed is read once, and only the terms that it can affect are built and compared.
    """
    latest_changes = stage(
        to_row_versions(
            get_latest_changes(
                changes.filter(~source_table_matches(family=RELATIONSHIPS))
            )
        )
    )
    versions = to_row_versions(snapshot.stacked(families=TERM_FAMILIES)).union(
        latest_changes
    )
    affected = AffectedTerms(make_scan_lookup(versions), latest_changes)
    before = affected.in_snapshot()
    after = affected.updated()
    tagged_dfs = [
        before.withColumn("is_after", F.lit(False)),
        after.withColumn("is_after", F.lit(True)),
    ]
    return (
        union_tables(tagged_dfs)
        .groupBy(*flatten.TERM_COLUMNS)
        .agg(
            F.expr("count_if(NOT is_after) AS n_before"),
            F.expr("count_if(is_after) AS n_after"),
        )
        .filter("n_before <> n_after")
    )


def diff_transitive_closure(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the concept-ancestor pairs ``gained`` or ``lost`` between two edge tables.

    Only concepts at or below a changed edge can be affected. Their ancestors are traversed in both
    hierarchies at once, with a bitmask per path tracking the releases that contain all its edges.
    """
    tagged_dfs = [
        before.withColumn("step", F.lit(_BEFORE)),
        after.withColumn("step", F.lit(_AFTER)),
    ]
    edges = stage(
        union_tables(tagged_dfs)
        .groupBy("child_id", "parent_id")
        .agg(F.bit_or("step").alias("step"))
    )
    changed_nodes = (
        edges.filter(F.col("step") != _BOTH).selectExpr("child_id AS node").distinct()
    )
    affected_nodes = shortest_distances(changed_nodes, downward(edges))

    def intersect_masks(path_mask: Column, edge_mask: Column) -> Column:
        return F.nullifzero(path_mask.bitwiseAND(edge_mask))

    pairs = propagate(
        affected_nodes.selectExpr("node AS concept_id", "node", f"{_BOTH} AS value"),
        upward(edges),
        merge=F.bit_or,
        extend=intersect_masks,
        by=["concept_id"],
    )
    return pairs.filter(F.col("value") != _BOTH).selectExpr(
        "concept_id",
        "node AS ancestor_id",
        f"if(value = {_AFTER}, 'gained', 'lost') AS change_kind",
    )


def compute_retirement_impact(
    before: Edition, after: Edition, requests: DataFrame
) -> DataFrame:
    """Count the remaining dependents of each newly retired concept.

    Dependents are Norwegian descriptions, children, concepts that use it as an attribute value,
    and requests that list it.
    """
    retired = stage(
        before.live_concepts.join(after.live_concepts, "concept_id", "left_anti")
    )
    dependents = {
        "n_descriptions": after.live_in(DESCRIPTIONS, NORWEGIAN).select(
            "concept_id", "id"
        ),
        "n_children": after.links.select("parent_id", "child_id"),
        "n_used_by": after.attributes.select("destination_id", "source_id"),
        "n_requests": explode_listed_ids(requests).selectExpr(
            "concept_id", "string(request_id)"
        ),
    }
    dependencies = union_tables(
        df.toDF("concept_id", "dependent").withColumn("kind", F.lit(kind))
        for kind, df in dependents.items()
    )
    counts = (
        semi_join(dependencies.dropna(), retired, "concept_id")
        .distinct()
        .groupBy("concept_id")
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in dependents))
    )
    return retired.join(counts, "concept_id", "left").fillna(0)


def find_outdated_translations(eligible: DataFrame, changes: DataFrame) -> DataFrame:
    """Find eligible concepts with an English description change newer than any Norwegian one."""
    description_changes = select_family_changes(changes, DESCRIPTIONS).filter(
        "id IS NOT NULL AND concept_id IS NOT NULL"
    )
    latest_norwegian = (
        description_changes.filter(~is_english())
        .groupBy("concept_id")
        .agg(F.max("changed_at").alias("norwegian_changed_at"))
    )
    return (
        join(
            description_changes.filter(is_english()),
            latest_norwegian,
            "concept_id",
            "left",
        )
        .filter("norwegian_changed_at IS NULL OR changed_at > norwegian_changed_at")
        .groupBy("concept_id")
        .agg(
            F.max("changed_at").alias("english_changed_at"),
            F.max("norwegian_changed_at").alias("norwegian_changed_at"),
            F.count_distinct("delta_id").alias("n_changes"),
        )
        .join(eligible, "concept_id")
    )
