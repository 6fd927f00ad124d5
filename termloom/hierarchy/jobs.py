"""Entry points for the hierarchy jobs. Each job reads its tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.hierarchy import ancestry, defects
from termloom.plans.edition import read_edition
from termloom.sources.store import TableStore


def is_a_closure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the is-a transitive closure, so that a subsumption check is a single lookup."""
    closure = ancestry.is_a_closure(read_edition(spark, data_dir).links)
    return ancestry.STORED_CLOSURE.publish(TableStore(spark, output_dir), closure)


def hierarchy_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each concept's nearest root, depth and breadcrumb path."""
    edition = read_edition(spark, data_dir)
    return ancestry.hierarchy_depths(edition.live_concepts, edition.links)


def subtree_translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate translation coverage over each subtree of the hierarchy."""
    edition = read_edition(spark, data_dir)
    return ancestry.subtree_translation_coverage(
        edition, ancestry.is_a_closure(edition.links)
    )


def nearest_translated_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each untranslated concept's nearest ancestor that can be displayed in Norwegian."""
    return ancestry.nearest_translated_ancestor(read_edition(spark, data_dir))


def inherited_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and inherited attributes of each published concept."""
    edition = read_edition(spark, data_dir)
    return ancestry.inherited_attributes(edition, ancestry.is_a_closure(edition.links))


def hierarchy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concepts that are their own ancestors after the extension is merged."""
    return defects.find_cycles(read_edition(spark, data_dir).links)


def redundant_is_a_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find is-a links that are already implied by a path through another parent."""
    return defects.find_redundant_is_a_links(read_edition(spark, data_dir).links)


def hierarchy_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hierarchy's connected components, excluding inactive concepts and links."""
    edition = read_edition(spark, data_dir)
    return defects.find_hierarchy_components(edition.live_concepts, edition.links)
