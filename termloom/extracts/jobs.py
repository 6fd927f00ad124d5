"""Entry points for jobs that process the extract requests in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.extracts import selection, value_sets
from termloom.plans.edition import Edition, read_edition, resolve_release
from termloom.plans.publish import publish_release
from termloom.plans.resolve import IdFilter
from termloom.sources.store import TableStore
from termloom.sources.tables import read_requests, read_snapshot


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[Edition, DataFrame]:
    return read_edition(spark, data_dir), read_requests(spark, data_dir)


def flatten_listed_concepts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_filter: IdFilter | None = None,
) -> DataFrame:
    """Publish the four flat tables for the given concepts, defaulting to all requested ids."""
    if id_filter is None:
        id_filter = selection.combine_id_lists(read_requests(spark, data_dir))
    store = TableStore(spark, output_dir)
    return publish_release(
        read_snapshot(spark, data_dir), store, id_filter=id_filter
    ).stacked()


def select_concepts_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concepts selected by each request's id list and limit."""
    edition, requests = _read_inputs(spark, data_dir)
    return selection.select_concepts(edition.eligible, requests)


def extract_terms_per_request(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the terms table for every request so that each can be read independently."""
    edition = resolve_release(read_snapshot(spark, data_dir))
    extracts = selection.extract_terms(edition, read_requests(spark, data_dir))
    return selection.EXTRACTS.publish(TableStore(spark, output_dir), extracts)


def expand_requests_to_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each id list to a value set of the listed concepts and their published descendants."""
    return value_sets.expand_to_descendants(*_read_inputs(spark, data_dir))


def concepts_by_attribute_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id list, find concepts whose attribute value is a listed concept or a descendant."""
    return value_sets.find_concepts_by_attribute_value(*_read_inputs(spark, data_dir))


def request_common_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest common ancestors of the concepts in each id list."""
    return value_sets.find_lowest_common_ancestors(*_read_inputs(spark, data_dir))


def self_contained_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed concepts and every concept reachable through their relationships."""
    return value_sets.build_self_contained_subset(*_read_inputs(spark, data_dir))
