"""Detect duplicate concepts by comparing their defining relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.model import IS_A
from termloom.operators.joins import with_group_aggregates
from termloom.operators.sets import set_fingerprint
from termloom.operators.staging import stage
from termloom.plans.edition import Edition


def identically_defined_concepts(edition: Edition) -> DataFrame:
    """Find active concepts that share exactly the same parents and grouped attributes.

    Concepts without attributes are excluded, since siblings would all match each other.
    ``first_id`` is the smallest concept ID in a duplicate group and ``n_concepts`` is its size.
    """
    is_attribute = F.col("type_id") != IS_A
    hash_columns = ["relationship_group", "type_id", "destination_id"]
    # Ignore the group on is-a relationships so that parents match regardless of group.
    normalized_group = F.when(is_attribute, F.col("relationship_group"))
    fingerprints = (
        edition.statements.withColumn("relationship_group", normalized_group)
        .distinct()
        .groupBy(F.col("source_id").alias("concept_id"))
        .agg(
            set_fingerprint(*hash_columns).alias("model"),
            F.bool_or(is_attribute).alias("modelled"),
        )
        .filter("modelled")
        .join(edition.live_concepts, "concept_id")
    )
    aggregates = (
        F.min("concept_id").alias("first_id"),
        F.count("*").alias("n_concepts"),
    )
    return (
        with_group_aggregates(stage(fingerprints), "model", *aggregates)
        .filter("n_concepts > 1")
        .select("concept_id", "first_id", "n_concepts")
    )
