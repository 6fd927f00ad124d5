"""Entry points for the data quality reports. Each reads its tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.model import CONCEPTS, DESCRIPTIONS
from termloom.plans import resolve
from termloom.plans.edition import read_edition, resolve_release
from termloom.quality import accounting, integrity, lost_text, text_checks
from termloom.sources.tables import read_snapshot


def code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in every coded column to identify unmapped codes."""
    return accounting.code_usage(read_snapshot(spark, data_dir))


def concept_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each concept's eligibility: its packages and whether it is active and translated."""
    snapshot = read_snapshot(spark, data_dir)
    status = resolve.concept_status(snapshot[CONCEPTS], snapshot[DESCRIPTIONS])
    return status.filter("concept_id IS NOT NULL")


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all input rows by outcome: overridden, inactive, out of scope or kept."""
    return accounting.row_reconciliation(
        resolve_release(read_snapshot(spark, data_dir))
    )


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs duplicated within a source table."""
    return accounting.repeated_ids(read_snapshot(spark, data_dir))


def extension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extension's changes to the base package, flagging overrides of newer base rows."""
    return accounting.extension_changes(read_snapshot(spark, data_dir))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active rows that reference a missing or inactive concept or text."""
    return integrity.dangling_references(read_edition(spark, data_dir))


def gp_only_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Norwegian names that are excluded because they appear only in a GP refset."""
    return lost_text.gp_only_terms(read_edition(spark, data_dir))


def cross_package_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find English members that are dropped because their text is in the other package."""
    return lost_text.cross_package_members(read_edition(spark, data_dir))


def unpublished_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why active descriptions and definitions are excluded from the flat tables."""
    return lost_text.unpublished_text(read_edition(spark, data_dir))


def misfiled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text that passes validation but is in the wrong file for its language or type."""
    return text_checks.misfiled_text(read_edition(spark, data_dir))


def term_text_flaws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find formatting issues in names and definitions."""
    return text_checks.term_text_issues(read_edition(spark, data_dir))
