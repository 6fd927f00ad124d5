"""Entry points for the release job. Each reads its input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.model import CONCEPTS, DESCRIPTIONS
from termloom.operators.ranking import number_rows
from termloom.plans import edition, flatten, resolve, validation
from termloom.plans.edition import read_edition
from termloom.plans.publish import COVERAGE_REPORT, log_coverage, publish_release
from termloom.sources.store import TableStore, read_stored_release
from termloom.sources.tables import read_snapshot

TRIAL_SIZE = 50


def flatten_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the snapshot as four flat tables and return their union."""
    return publish_release(
        read_snapshot(spark, data_dir), TableStore(spark, output_dir)
    ).stacked()


def flatten_first_concepts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = TRIAL_SIZE,
) -> DataFrame:
    """Publish a small, deterministic trial release of the first ``limit`` concepts."""
    store = TableStore(spark, output_dir)
    return publish_release(read_snapshot(spark, data_dir), store, limit=limit).stacked()


def resolve_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the eligible concept ids and the 16 merged tables, filtered to the required rows."""
    resolved = edition.resolve_release(read_snapshot(spark, data_dir))
    tables = {
        **resolved.kept.by_name(),
        "ids": resolve.sort_ids(resolved.ids),
        COVERAGE_REPORT: coverage_counts(spark, data_dir),
    }
    store = TableStore(spark, output_dir)
    store.publish(tables, partition_by=["source_table"])
    log_coverage(store.read(COVERAGE_REPORT))
    return read_stored_release(store).stacked()


def flat_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active concept ids with a Norwegian description, numbered in lexicographic order."""
    numbered_ids, _ = number_rows(
        read_edition(spark, data_dir).eligible, ["concept_id"]
    )
    return numbered_ids


def flat_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Norwegian and English names with their concept, dialect, type and acceptability."""
    return flatten.terms(read_edition(spark, data_dir))


def flat_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Norwegian and English definitions of eligible concepts, with their dialect."""
    return flatten.definitions(read_edition(spark, data_dir))


def flat_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live relationships whose source or destination is an eligible concept."""
    return flatten.relations(read_edition(spark, data_dir))


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row that fails validation, with its first failing column."""
    return validation.invalid_rows(read_snapshot(spark, data_dir))


def strict_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the release passes strict validation, and which source tables fail."""
    return validation.validation_gate(read_snapshot(spark, data_dir))


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active concepts, concepts with a Norwegian description, and their intersection."""
    snapshot = read_snapshot(spark, data_dir)
    return resolve.coverage_counts(snapshot[CONCEPTS], snapshot[DESCRIPTIONS])
