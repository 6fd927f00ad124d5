"""Referential integrity checks for active rows that reference missing or inactive records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.tables import is_english
from termloom.model import CONCEPTS, MEMBERS, RELATIONSHIPS, TEXT_FAMILIES
from termloom.operators.joins import join, union_tables
from termloom.plans.edition import Edition
from termloom.plans.resolve import id_states


def dangling_references(edition: Edition) -> DataFrame:
    """Find foreign keys in active rows whose target is ``empty``, ``unknown`` or ``inactive``.

    Text and relationships reference concepts. Members reference text in the same language, in
    either package. The join key includes the target kind, so one join resolves all references.
    """
    concept_kind = F.lit("concept")
    text_kind = F.when(is_english(), "English text").otherwise("Norwegian text")
    foreign_keys = [
        *((family, concept_kind, ["concept_id"]) for family in TEXT_FAMILIES),
        (RELATIONSHIPS, concept_kind, ["source_id", "destination_id"]),
        (MEMBERS, text_kind, ["referenced_component_id"]),
    ]
    target_families = [
        (CONCEPTS, concept_kind),
        *((family, text_kind) for family in TEXT_FAMILIES),
    ]

    references = union_tables(
        edition.live[family]
        .withColumn("kind", kind)
        .unpivot(["source_table", "id", "kind"], columns, "column_name", "target_id")
        for family, kind, columns in foreign_keys
    )
    targets = (
        union_tables(
            id_states(edition.release[family].withColumn("kind", kind), by=["kind"])
            for family, kind in target_families
        )
        .groupBy("kind", F.col("id").alias("target_id"))
        .agg(F.bool_or("live").alias("live"))
    )
    return (
        join(references, targets, ["kind", "target_id"], "left")
        .filter("live IS NOT TRUE")
        .selectExpr(
            "source_table",
            "id",
            "column_name",
            "target_id",
            """CASE WHEN target_id IS NULL THEN 'empty'
                    WHEN live IS NULL THEN 'unknown'
                    ELSE 'inactive' END AS problem""",
        )
    )
