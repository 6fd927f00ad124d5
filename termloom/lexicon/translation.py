"""Reports for translators: coverage, a prioritized backlog and a bilingual glossary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import extract_semantic_tag
from termloom.lexicon.names import is_preferred, filter_synonyms
from termloom.lexicon.statistics import NONE
from termloom.model import BOKMAL, ENGLISH_DIALECTS, NORWEGIAN_DIALECTS, NYNORSK
from termloom.operators.joins import semi_join, union_tables
from termloom.operators.pairs import tiled_join
from termloom.operators.ranking import number_rows
from termloom.operators.staging import stage
from termloom.plans import flatten
from termloom.plans.edition import Edition


def build_bilingual_glossary(terms: DataFrame) -> DataFrame:
    """Pair each Norwegian synonym of a concept with each of its English synonyms.

    Both sides are deduplicated first, so the join produces no redundant rows.
    """
    norwegian_dialect = F.when(F.col("lc").isin(*NORWEGIAN_DIALECTS), F.col("lc"))
    entries = stage(
        filter_synonyms(terms, (*NORWEGIAN_DIALECTS, *ENGLISH_DIALECTS))
        .groupBy("concept_id", norwegian_dialect.alias("lc"), "term")
        .agg(F.bool_or(is_preferred()).alias("preferred"))
    )
    norwegian = entries.filter("lc IS NOT NULL").toDF(
        "concept_id", "lc", "term_no", "preferred_no"
    )
    english = (
        entries.filter("lc IS NULL")
        .drop("lc")
        .toDF("concept_id", "term_en", "preferred_en")
    )
    return tiled_join(norwegian, english, ["concept_id"]).selectExpr(
        "concept_id",
        "lc",
        "term_no",
        "term_en",
        "preferred_no AND preferred_en AS both_preferred",
    )


def compute_translation_coverage_by_tag(edition: Edition) -> DataFrame:
    """Count concepts per semantic tag: translated, named in each Norwegian dialect, and defined."""
    flag_rows = union_tables(
        [
            edition.live_concepts.selectExpr("concept_id", "true AS live"),
            edition.translated.selectExpr("concept_id", "true AS translated"),
            flatten.terms(edition).selectExpr(
                "concept_id", f"lc = '{BOKMAL}' AS nb", f"lc = '{NYNORSK}' AS nn"
            ),
            flatten.definitions(edition).select(
                "concept_id", F.col("lc").isin(*NORWEGIAN_DIALECTS).alias("defined")
            ),
        ]
    )
    coverage_flags = ("translated", "nb", "nn", "defined")
    flags = ("live", *coverage_flags)
    concepts = (
        flag_rows.filter(" OR ".join(flags))
        .groupBy("concept_id")
        .agg(*(F.bool_or(flag).alias(flag) for flag in flags))
        .filter("live")
    )
    return (
        concepts.join(edition.full_names, "concept_id", "left")
        .groupBy(
            F.coalesce(extract_semantic_tag("full_name"), F.lit(NONE)).alias("tag")
        )
        .agg(
            F.count("*").alias("n_concepts"),
            *(F.count_if(flag).alias(f"n_{flag}") for flag in coverage_flags),
        )
        .withColumn("translated_share", F.expr("n_translated / n_concepts"))
    )


def rank_translation_backlog(edition: Edition) -> DataFrame:
    """Rank untranslated concepts by the number of published concepts that reference them."""
    referrer_counts = (
        semi_join(edition.edges, edition.eligible, "source")
        .groupBy(F.col("target").alias("concept_id"))
        .agg(F.count("*").alias("n_referrers"))
    )
    backlog = (
        edition.untranslated.join(edition.full_names, "concept_id", "left")
        .join(referrer_counts, "concept_id", "left")
        .fillna({"n_referrers": 0})
    )
    ranked, _ = number_rows(backlog, [F.desc("n_referrers"), "concept_id"])
    return ranked
