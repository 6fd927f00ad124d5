"""Select the name of a concept in each dialect.

A concept's *preferred term* in a dialect is the synonym marked as preferred in that dialect. If
editors have marked several, the minimum is used so that the result never depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.literals import is_in
from termloom.model import (
    AMERICAN,
    BOKMAL,
    BRITISH,
    ENGLISH_DIALECTS,
    FULL_NAME,
    NORWEGIAN_DIALECTS,
    NYNORSK,
    PREFERRED,
    SYNONYM,
)
from termloom.operators.joins import filter_not_null

DIALECTS = (*NORWEGIAN_DIALECTS, *ENGLISH_DIALECTS)


def is_preferred(column: str = "acceptability_id") -> Column:
    """Return whether a row of the terms table is marked as preferred; never null."""
    return F.col(column).eqNullSafe(PREFERRED)


def filter_synonyms(terms: DataFrame, dialects: Sequence[str] = DIALECTS) -> DataFrame:
    """Return the synonym rows in the given dialects that have a non-null concept and term."""
    valid_terms = filter_not_null(terms, "concept_id", "term")
    return valid_terms.filter((F.col("type_id") == SYNONYM) & is_in("lc", dialects))


def term_column_name(dialect: str) -> str:
    """Return the column name for a dialect's preferred term, such as ``term_en_gb``."""
    return f"term_{dialect.lower().replace('-', '_')}"


def pivot_preferred_terms(
    terms: DataFrame, dialects: Sequence[str] = DIALECTS
) -> DataFrame:
    """Pivot preferred terms to one row per concept and one column per dialect."""
    term_columns = (
        F.min(F.when(F.col("lc") == dialect, F.col("term"))).alias(
            term_column_name(dialect)
        )
        for dialect in dialects
    )
    return (
        filter_synonyms(terms, dialects)
        .filter(is_preferred())
        .groupBy("concept_id")
        .agg(*term_columns)
    )


def get_preferred_terms(
    ids: DataFrame, terms: DataFrame, full_names: DataFrame
) -> DataFrame:
    """Return each concept's four preferred terms and full name, with no dialect fallback."""
    preferred_terms = ids.join(pivot_preferred_terms(terms), "concept_id", "left")
    return preferred_terms.join(full_names, "concept_id", "left")


def find_dialect_differences(ids: DataFrame, terms: DataFrame) -> DataFrame:
    """Find concepts whose preferred term differs between the two dialects of a language."""
    comparisons = (
        F.struct(
            F.lit(a).alias("lc_a"),
            F.lit(b).alias("lc_b"),
            F.col(term_column_name(a)).alias("term_a"),
            F.col(term_column_name(b)).alias("term_b"),
        )
        for a, b in (NORWEGIAN_DIALECTS, ENGLISH_DIALECTS)
    )
    difference_expr = """CASE WHEN term_b IS NULL THEN 'only_a'
                         WHEN term_a IS NULL THEN 'only_b'
                         ELSE 'wording' END"""
    return (
        ids.join(pivot_preferred_terms(terms), "concept_id")
        .select("concept_id", F.inline(F.array(*comparisons)))
        .filter("term_a IS DISTINCT FROM term_b")
        .withColumn("difference", F.expr(difference_expr))
    )


def select_gp_display_names(ids: DataFrame, terms: DataFrame) -> DataFrame:
    """Select each concept's Bokmål and Nynorsk display names for general practitioners (GPs).

    ``tier`` is the fallback level used: the GP term (1) and the preferred term (2) in the
    requested dialect, the same in the other dialect (3, 4), then British (5) and American
    (6) English.
    """

    def select_best_term(requested_dialect: str, fallback_dialect: str) -> Column:
        fallbacks = [
            (requested_dialect, "acceptability_id_gp"),
            (requested_dialect, "acceptability_id"),
            (fallback_dialect, "acceptability_id_gp"),
            (fallback_dialect, "acceptability_id"),
            (BRITISH, "acceptability_id"),
            (AMERICAN, "acceptability_id"),
        ]
        when_clauses = (
            f"WHEN lc = '{dialect}' AND {acceptability_column} = '{PREFERRED}' THEN {tier}"
            for tier, (dialect, acceptability_column) in enumerate(fallbacks, start=1)
        )
        tier = F.expr(f"CASE {' '.join(when_clauses)} END")
        candidate = F.when(tier.isNotNull(), F.struct(tier.alias("tier"), "term", "lc"))
        return F.min(candidate).alias(requested_dialect)

    display_names = (
        filter_synonyms(terms)
        .groupBy("concept_id")
        .agg(select_best_term(BOKMAL, NYNORSK), select_best_term(NYNORSK, BOKMAL))
    )
    return (
        ids.join(display_names, "concept_id", "left")
        .unpivot("concept_id", list(NORWEGIAN_DIALECTS), "wanted_lc", "choice")
        .select("concept_id", "wanted_lc", "choice.term", "choice.lc", "choice.tier")
    )


def find_preferred_term_violations(terms: DataFrame) -> DataFrame:
    """Find concept-dialect pairs without exactly one preferred term or with multiple full names."""
    term_flags = (
        filter_not_null(terms, "concept_id", "lc")
        .groupBy("concept_id", "lc", "term_id")
        .agg(
            F.bool_or((F.col("type_id") == SYNONYM) & is_preferred()).alias(
                "preferred"
            ),
            F.bool_or(F.col("type_id") == FULL_NAME).alias("full_name"),
        )
    )
    return (
        term_flags.groupBy("concept_id", "lc")
        .agg(
            F.count_if("preferred").alias("n_preferred"),
            F.count_if("full_name").alias("n_fsn"),
        )
        .filter("n_preferred <> 1 OR n_fsn > 1")
    )
