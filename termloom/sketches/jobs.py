"""Entry points for the sketch-based estimates. Each reads its tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.model import RELATIONSHIPS, TEXT_FAMILIES
from termloom.plans.edition import read_edition
from termloom.plans.flatten import terms
from termloom.sketches import estimates
from termloom.sources.tables import read_snapshot


def approx_dialect_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dialect's concept coverage and the pairwise overlap between dialects."""
    return estimates.dialect_coverage(terms(read_edition(spark, data_dir)))


def approx_term_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate term length quantiles and the maximum length per source table."""
    texts = read_snapshot(spark, data_dir).stacked(families=TEXT_FAMILIES)
    return estimates.term_length_quantiles(texts)


def approx_frequent_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent relationship destinations with their estimated row counts."""
    return estimates.frequent_destinations(
        read_snapshot(spark, data_dir)[RELATIONSHIPS]
    )


def approx_descendant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active descendants of each active concept."""
    edition = read_edition(spark, data_dir)
    return estimates.descendant_counts(edition.live_concepts, edition.links)
