"""Reporting views over relationships: display names, counts, groups and PageRank scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.lexicon.names import pivot_preferred_terms, term_column_name
from termloom.model import BOKMAL, IS_A, RELATIONSHIPS
from termloom.operators.joins import join, filter_not_null, semi_join, union_tables
from termloom.operators.pagerank import pagerank
from termloom.operators.staging import stage
from termloom.plans import flatten
from termloom.plans.edition import Edition


def named_relations(edition: Edition) -> DataFrame:
    """Return the published relations with their source, destination and type names.

    Names use the preferred Bokmål term, falling back to the English full name. One join per
    endpoint retrieves both its name and its published flag.
    """
    concepts = stage(
        pivot_preferred_terms(flatten.terms(edition), [BOKMAL])
        .join(edition.full_names, "concept_id", "full")
        .join(edition.ids.withColumn("published", F.lit(True)), "concept_id", "full")
        .withColumn("name", F.coalesce(term_column_name(BOKMAL), "full_name"))
        .select("concept_id", "name", "published")
    )
    # Few concepts are used as types. Stage their names separately to avoid a shuffle on the
    # highly skewed type_id key.
    type_ids = edition.release[RELATIONSHIPS].select("type_id")
    type_names = stage(semi_join(concepts.drop("published"), type_ids, "concept_id"))

    relations = edition.live[RELATIONSHIPS]
    for endpoint in ("source", "destination"):
        lookup_df = concepts.toDF(
            f"{endpoint}_id", f"{endpoint}_name", f"{endpoint}_published"
        )
        relations = join(relations, lookup_df, f"{endpoint}_id", "left")
    relations = relations.filter("source_published OR destination_published")
    relations = join(
        relations, type_names.toDF("type_id", "type_name"), "type_id", "left"
    )
    return relations.select(
        "id",
        "source_id",
        "source_name",
        "destination_id",
        "destination_name",
        "relationship_group",
        "type_id",
        F.when(F.col("type_id") == IS_A, IS_A)
        .otherwise(F.col("type_name"))
        .alias("type_name"),
    )


def relation_counts(edition: Edition) -> DataFrame:
    """Count the distinct parents, children and attributes of each active concept.

    ``n_used_by`` counts the distinct concepts that reference it as an attribute value.
    """
    links = edition.links.filter("child_id <> parent_id")
    attributes = edition.attributes.drop("relationship_group").distinct()
    roles = union_tables(
        [
            links.selectExpr(
                "stack(2, child_id, 'parents', parent_id, 'children') AS (concept_id, role)"
            ),
            attributes.selectExpr("source_id AS concept_id", "'attributes' AS role"),
            attributes.drop("type_id")
            .distinct()
            .selectExpr("destination_id AS concept_id", "'used_by' AS role"),
        ]
    )
    counts = roles.groupBy("concept_id").agg(
        *(
            F.expr(f"count_if(role = '{role}') AS n_{role}")
            for role in ("parents", "children", "attributes", "used_by")
        )
    )
    return edition.live_concepts.join(counts, "concept_id", "left").fillna(0)


def relationship_groups(relations: DataFrame) -> DataFrame:
    """Collect the distinct attributes into a sorted array per concept and relationship group."""
    attribute = F.struct("type_id", "destination_id")
    return (
        filter_not_null(relations, "source_id", "destination_id", "relationship_group")
        .filter(F.col("type_id") != IS_A)
        .groupBy("source_id", "relationship_group")
        .agg(F.sort_array(F.collect_set(attribute)).alias("attributes"))
    )


def concept_importance(edition: Edition) -> DataFrame:
    """Compute the PageRank ``score`` of each active concept over all relationship types."""
    concepts = edition.live_concepts
    concept_edges = semi_join(
        semi_join(edition.edges, concepts, "source"), concepts, "target"
    )
    return pagerank(concepts.toDF("node"), concept_edges).toDF("concept_id", "score")
