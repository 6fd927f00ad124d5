"""Reports on active text and dialect members that are excluded from the flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.literals import is_in
from termloom.functions.tables import source_table_matches, is_base, is_english
from termloom.model import (
    DEFINITION,
    DESCRIPTIONS,
    ENGLISH,
    MEMBERS,
    NAME_TYPES,
    NORWEGIAN,
    TEXT_FAMILIES,
)
from termloom.operators.joins import anti_join, join, flag_matches, union_tables
from termloom.operators.staging import stage
from termloom.plans.edition import Edition
from termloom.plans.flatten import dialect_members
from termloom.plans.resolve import drop_overridden, id_states


def gp_only_terms(edition: Edition) -> DataFrame:
    """Find Norwegian names that appear only in a dialect's general practitioner (GP) refset.

    The terms table excludes them because it is built from the regular members.
    """
    join_keys = ["lc", "term_id"]
    members = dialect_members(edition, NORWEGIAN).withColumnsRenamed(
        {
            "referenced_component_id": "term_id",
            "acceptability_id": "acceptability_id_gp",
        }
    )
    gp_members = (
        members.filter(source_table_matches(gp=True))
        .select(*join_keys, "acceptability_id_gp")
        .distinct()
    )
    gp_only_members = anti_join(
        gp_members,
        members.filter(source_table_matches(gp=False)).select(*join_keys),
        join_keys,
    )
    names = edition.live_in(DESCRIPTIONS, NORWEGIAN, NAME_TYPES)
    return (
        join(
            names.selectExpr("id AS term_id", "concept_id", "term"),
            gp_only_members,
            "term_id",
        )
        .select("concept_id", "term_id", "term", "lc", "acceptability_id_gp")
        .distinct()
    )


def cross_package_members(edition: Edition) -> DataFrame:
    """Find English members that are dropped because their text is in the other package."""
    english_texts = union_tables(
        edition.kept_text(family, ENGLISH) for family in TEXT_FAMILIES
    )
    texts = stage(
        english_texts.select("source_table", "id", "active", "concept_id", "term")
    )
    text_states = id_states(texts).withColumnRenamed("id", "referenced_component_id")
    members = join(
        edition.active_in(MEMBERS, ENGLISH), text_states, "referenced_component_id"
    )
    in_same_package = F.when(is_base(), F.col("in_base")).otherwise(
        F.col("in_extension")
    )
    dropped_members = drop_overridden(
        members.filter(~in_same_package), edition.release[MEMBERS]
    )
    members_with_text = join(
        dropped_members.selectExpr(
            "source_table AS member_table",
            "id AS member_id",
            "refset_id AS lc",
            "referenced_component_id AS text_id",
        ),
        texts.withColumnsRenamed({"source_table": "text_table", "id": "text_id"}),
        "text_id",
    )
    return members_with_text.select(
        "member_table", "member_id", "lc", "text_table", "text_id", "concept_id", "term"
    )


def unpublished_text(edition: Edition) -> DataFrame:
    """Return active but unpublished descriptions and definitions with an exclusion ``reason``.

    The first matching reason is reported: ``concept`` if the concept is not eligible, ``type`` if
    the type does not match the table, or ``member`` if no qualifying member references the text.
    """
    is_description = source_table_matches(family=DESCRIPTIONS)
    has_expected_type = F.when(is_description, is_in("type_id", NAME_TYPES)).otherwise(
        F.col("type_id") == DEFINITION
    )
    always_in_scope = source_table_matches(family=DESCRIPTIONS, language=NORWEGIAN)
    texts = stage(
        flag_matches(
            edition.live.stacked(families=TEXT_FAMILIES),
            edition.ids,
            "concept_id",
            "kept",
        )
        .withColumns({"kept": F.col("kept") | always_in_scope, "english": is_english()})
        .select(
            "source_table", "id", "concept_id", "term", "type_id", "kept", "english"
        )
    )
    memberships = (
        edition.members_of(texts.filter("kept"))
        .groupBy(
            is_english().alias("english"), F.col("referenced_component_id").alias("id")
        )
        .agg(F.bool_or(source_table_matches(gp=False)).alias("regular"))
    )
    # A GP refset member is sufficient for a definition, but a description needs a regular member.
    has_member = F.when(is_description, F.col("regular")).otherwise(
        F.isnotnull("regular")
    )
    reason = (
        F.when(~F.col("kept"), "concept")
        .when(~has_expected_type.eqNullSafe(True), "type")
        .when(~has_member.eqNullSafe(True), "member")
    )
    return (
        join(texts, memberships, ["english", "id"], "left")
        .select("source_table", "id", "concept_id", "term", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )
