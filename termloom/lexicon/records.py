"""Nested dictionary entries, one per concept, for a term portal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import semi_join, union_tables


def build_concept_term_records(
    ids: DataFrame, terms: DataFrame, definitions: DataFrame, links: DataFrame
) -> DataFrame:
    """Collect each concept's distinct ``terms``, ``definitions`` and ``parents`` as sorted arrays.

    The inputs are unioned, filtered to the given concepts and aggregated once. Partial aggregation
    deduplicates before the shuffle, so no task holds more data per concept than its final record.
    """
    term_struct = F.struct(
        "lc", "type_id", "term_id", "term", "acceptability_id", "acceptability_id_gp"
    )
    combined = union_tables(
        [
            terms.select("concept_id", term_struct.alias("terms")),
            definitions.selectExpr(
                "concept_id", "struct(lc, definition_id, term) AS definitions"
            ),
            links.selectExpr("child_id AS concept_id", "parent_id AS parents"),
        ]
    )
    arrays = (
        F.sort_array(F.collect_set(c)).alias(c)
        for c in ("terms", "definitions", "parents")
    )
    filtered = semi_join(combined, ids, "concept_id", unique=True)
    return union_tables([ids, filtered]).groupBy("concept_id").agg(*arrays)
