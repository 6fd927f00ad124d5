"""Entry points that return the intermediate result of each step of the release job.

Use them to trace which step filters out a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.extracts.selection import combine_id_lists
from termloom.model import (
    DEFINITION,
    DEFINITIONS,
    DESCRIPTIONS,
    ENGLISH,
    MEMBERS,
    NAME_TYPES,
    NORWEGIAN,
    RELATIONSHIPS,
    TEXT_FAMILIES,
)
from termloom.operators.joins import union_tables
from termloom.plans import flatten, resolve, validation
from termloom.plans.edition import read_edition, resolve_release
from termloom.plans.jobs import TRIAL_SIZE
from termloom.plans.publish import read_published, write_release
from termloom.sources.store import TableStore
from termloom.sources.tables import read_requests, read_snapshot


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the raw rows from all 16 source tables."""
    return read_snapshot(spark, data_dir).stacked()


def decoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with known codes replaced by their labels."""
    return read_edition(spark, data_dir).decoded.stacked()


def strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the snapshot passes strict validation, with invalid row counts on failure."""
    snapshot = read_snapshot(spark, data_dir)
    try:
        validation.require_valid(snapshot)
    except validation.InvalidReleaseError as error:
        failure_counts = error.invalid_rows.groupBy(
            "source_table", "failed_column"
        ).count()
        return failure_counts.selectExpr(
            "false AS accepted", "source_table", "failed_column", "count AS n_rows"
        )
    schema = (
        "accepted boolean, source_table string, failed_column string, n_rows bigint"
    )
    return spark.createDataFrame([(True, None, None, 0)], schema)


def merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded rows not overridden by the extension, including inactive rows."""
    return read_edition(spark, data_dir).decoded.map(resolve.drop_overridden).stacked()


def active_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that are active after the merge."""
    return read_edition(spark, data_dir).live.stacked()


def active_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concepts that are active after the merge."""
    return read_edition(spark, data_dir).live_concepts


def translated_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concept IDs that have an active Norwegian description."""
    return read_edition(spark, data_dir).translated


def eligible_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concepts that are both active and translated."""
    return read_edition(spark, data_dir).eligible


def sorted_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible concepts sorted lexicographically by ID."""
    return resolve.sort_ids(eligible_concepts(spark, data_dir))


def requested_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible concepts listed in any extract request, or all if none has an ID list."""
    eligible = eligible_concepts(spark, data_dir)
    requested_ids = combine_id_lists(read_requests(spark, data_dir))
    return (
        eligible
        if requested_ids is None
        else resolve.filter_ids(eligible, requested_ids)
    )


def first_concepts(
    spark: SparkSession, data_dir: str, limit: int = TRIAL_SIZE
) -> DataFrame:
    """Return the first ``limit`` eligible concepts, as used in a trial release."""
    return resolve.limit_ids(eligible_concepts(spark, data_dir), limit)


def kept_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active descriptions and definitions still in scope after concept selection."""
    return read_edition(spark, data_dir).kept.stacked(families=TEXT_FAMILIES)


def in_scope_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active members that reference in-scope text in the same package and language."""
    return read_edition(spark, data_dir).kept.stacked(families=[MEMBERS])


def in_scope_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active relationships that have an eligible endpoint, with their source table."""
    return read_edition(spark, data_dir).kept.stacked(families=[RELATIONSHIPS])


def publishable_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-scope names and definitions whose type matches their table."""
    edition = read_edition(spark, data_dir)
    return union_tables(
        edition.kept_text(family, language, types).select(
            "source_table", *family.columns
        )
        for family, types in ((DESCRIPTIONS, NAME_TYPES), (DEFINITIONS, [DEFINITION]))
        for language in (NORWEGIAN, ENGLISH)
    )


def members_with_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active members labeled with their dialect."""
    return flatten.label_dialect(
        read_edition(spark, data_dir).live.stacked(families=[MEMBERS])
    )


def members_with_gp_acceptability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular Norwegian members with their text's acceptability in the GP refset."""
    members = flatten.dialect_members(read_edition(spark, data_dir), NORWEGIAN)
    return flatten.annotate_gp(members).select(
        "id", "lc", "referenced_component_id", "acceptability_id", "acceptability_id_gp"
    )


def text_with_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join in-scope text to the active members that reference it in the same language."""
    edition = read_edition(spark, data_dir)
    text_members = union_tables(
        flatten.attach_text(
            union_tables(
                edition.kept_text(family, language) for family in TEXT_FAMILIES
            ),
            flatten.dialect_members(edition, language),
        )
        for language in (NORWEGIAN, ENGLISH)
    )
    return text_members.select(
        "text_id", "concept_id", "type_id", "term", "lc", "acceptability_id"
    )


def text_shaped_as_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the text-member pairs onto the terms table schema, before any are filtered out."""
    text_members = text_with_members(spark, data_dir)
    return flatten.shape_output(
        text_members, flatten.TERM_COLUMNS, {"text_id": "term_id"}
    )


def norwegian_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Norwegian rows of the terms table."""
    return flatten.norwegian_terms(read_edition(spark, data_dir))


def english_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English rows of the terms table."""
    return flatten.english_terms(read_edition(spark, data_dir))


def norwegian_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Norwegian rows of the definitions table."""
    return flatten.norwegian_definitions(read_edition(spark, data_dir))


def english_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English rows of the definitions table."""
    return flatten.english_definitions(read_edition(spark, data_dir))


def flat_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the four flat tables, without validating or publishing."""
    return flatten.denormalize(
        resolve_release(read_snapshot(spark, data_dir))
    ).stacked()


def written_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four flat tables to a store without their reports, then read them back."""
    store = TableStore(spark, output_dir)
    write_release(
        flatten.denormalize(resolve_release(read_snapshot(spark, data_dir))), store
    )
    return read_published(store).stacked()
