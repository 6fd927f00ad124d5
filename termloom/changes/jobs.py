"""Entry points for jobs that process the snapshot and change feed in a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from termloom.changes import history, impact, upsert
from termloom.plans.edition import Edition
from termloom.sources.store import TableStore
from termloom.sources.tables import read_changes, read_requests, read_snapshot

DEFAULT_AS_OF_TIME = datetime(2025, 10, 1, tzinfo=timezone.utc)


def _read_editions(spark: SparkSession, data_dir: str) -> tuple[Edition, Edition]:
    return impact.build_before_after_editions(
        read_snapshot(spark, data_dir), read_changes(spark, data_dir)
    )


def merge_extension_into_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the base and upsert the extension into it, keeping inactive rows."""
    merged = upsert.merge_extension(
        TableStore(spark, output_dir), read_snapshot(spark, data_dir)
    )
    return merged.stacked("effective_time")


def apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the snapshot and upsert the changes into it to produce the next release."""
    snapshot = read_snapshot(spark, data_dir)
    changes = read_changes(spark, data_dir)
    updated = upsert.apply_changes(TableStore(spark, output_dir), snapshot, changes)
    return updated.stacked("delta_id")


def release_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    moment: datetime = DEFAULT_AS_OF_TIME,
) -> DataFrame:
    """Store the five tables as of a point in time to reproduce an earlier release."""
    snapshot = read_snapshot(spark, data_dir)
    changes = read_changes(spark, data_dir)
    rebuilt = upsert.rebuild_as_of(
        TableStore(spark, output_dir), snapshot, changes, moment
    )
    return rebuilt.stacked("delta_id")


def component_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the full version history of each changed row and return the validity intervals."""
    versions = history.build_component_history(read_changes(spark, data_dir))
    return (
        TableStore(spark, output_dir)
        .replace("history", versions)
        .select(
            "delta_id",
            "source_table",
            "id",
            "version",
            "active",
            "valid_from",
            "valid_to",
        )
    )


def coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active, translated and eligible concepts at the end of each month."""
    return history.compute_monthly_coverage(
        read_snapshot(spark, data_dir), read_changes(spark, data_dir)
    )


def flat_terms_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term rows that the next release adds or removes."""
    return impact.diff_terms(
        read_snapshot(spark, data_dir), read_changes(spark, data_dir)
    )


def is_a_closure_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concept-ancestor pairs that the next release adds or removes."""
    before, after = _read_editions(spark, data_dir)
    return impact.diff_transitive_closure(before.links, after.links)


def retirement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the remaining dependents of each concept that the changes retire."""
    return impact.compute_retirement_impact(
        *_read_editions(spark, data_dir), read_requests(spark, data_dir)
    )


def outdated_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published concepts whose English descriptions changed after their Norwegian ones."""
    _, after = _read_editions(spark, data_dir)
    return impact.find_outdated_translations(
        after.eligible, read_changes(spark, data_dir)
    )
