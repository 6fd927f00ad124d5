"""Join text to its dialect members to build the flat tables for downstream consumers.

Rows are not deduplicated: a text appears once per member that references it, and is dropped if it
has none. Each language has its own plan to avoid unnecessary joins: Norwegian rows are never
overridden, and English rows have no general practitioner (GP) refset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.tables import (
    can_override,
    source_table_matches,
    is_base,
    norwegian_dialect,
)
from termloom.model import (
    DEFINITION,
    DEFINITIONS,
    DESCRIPTIONS,
    ENGLISH,
    MEMBERS,
    NAME_TYPES,
    NORWEGIAN,
    RELATIONSHIPS,
    TableFamily,
    column_type,
)
from termloom.operators.joins import (
    join,
    skew_safe_left_join,
    filter_not_null,
    union_tables,
)
from termloom.plans.edition import Edition
from termloom.plans.resolve import drop_overridden, sort_ids

TERM_COLUMNS = (
    "concept_id",
    "term_id",
    "term",
    "lc",
    "type_id",
    "acceptability_id",
    "acceptability_id_gp",
)
DEFINITION_COLUMNS = ("concept_id", "definition_id", "term", "lc")
_PUBLISHED_TYPES = {DESCRIPTIONS: NAME_TYPES, DEFINITIONS: (DEFINITION,)}
_STACKED_COLUMNS = tuple(
    dict.fromkeys(
        ("output_table", "concept_id", "term_id", "definition_id")
        + TERM_COLUMNS
        + RELATIONSHIPS.columns
    )
)


class FlatRelease(NamedTuple):
    """The four output tables of a published release."""

    ids: DataFrame
    terms: DataFrame
    definitions: DataFrame
    relations: DataFrame

    def stacked(self) -> DataFrame:
        """Union the four tables, recording each row's table name in ``output_table``."""
        tables = self._asdict().items()
        tagged_tables = (
            df.withColumn("output_table", F.lit(name)) for name, df in tables
        )
        return union_tables(tagged_tables).selectExpr(*_STACKED_COLUMNS)


def label_dialect(members: DataFrame) -> DataFrame:
    """Add ``lc``: the dialect of a Norwegian member's file, or an English member's refset."""
    return members.withColumn("lc", F.coalesce(norwegian_dialect(), "refset_id"))


def annotate_gp(members: DataFrame) -> DataFrame:
    """Left join regular members to their dialect's GP refset to add ``acceptability_id_gp``.

    ``members`` must be Norwegian and have ``lc``. A member gets one row per matching GP entry, or
    a null value if there is no match. GP entries without a regular member are dropped.
    """
    join_keys = ["lc", "referenced_component_id"]
    members = filter_not_null(members, "lc")
    gp_acceptability = members.filter(
        source_table_matches(family=MEMBERS, gp=True)
    ).selectExpr(*join_keys, "acceptability_id AS acceptability_id_gp")
    return skew_safe_left_join(
        members.filter(source_table_matches(family=MEMBERS, gp=False)),
        gp_acceptability,
        join_keys,
    )


def attach_text(text: DataFrame, members: DataFrame) -> DataFrame:
    """Join each member to every text row it references. Both inputs must be in the same language.

    The text's id becomes ``text_id``, and ``text_base`` flags text from the base package.
    """
    tagged_text = text.withColumns({"text_id": F.col("id"), "text_base": is_base()})
    return join(
        members.withColumnRenamed("referenced_component_id", "text_id"),
        tagged_text.drop(*members.columns),
        "text_id",
    )


def shape_output(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``renames`` and select ``columns`` in order, filling missing columns with null."""
    source_columns = {
        (renames or {}).get(column, column): column for column in df.columns
    }
    return df.selectExpr(
        *(
            f"{source_columns.get(c, f'CAST(NULL AS {column_type(c)})')} AS {c}"
            for c in columns
        )
    )


def as_terms(pairs: DataFrame, *leading_columns: str) -> DataFrame:
    """Project name-member pairs to the terms table schema."""
    return shape_output(
        pairs, (*leading_columns, *TERM_COLUMNS), {"text_id": "term_id"}
    )


def _as_definitions(pairs: DataFrame) -> DataFrame:
    return shape_output(pairs, DEFINITION_COLUMNS, {"text_id": "definition_id"})


def dialect_members(edition: Edition, language: str) -> DataFrame:
    """Return the live members for a language, with ``lc`` added."""
    return label_dialect(edition.live_in(MEMBERS, language))


def _attach_text_within_packages(
    edition: Edition, family: TableFamily, members: DataFrame
) -> DataFrame:
    """Join a family's English text to members whose own package retains a text with that id.

    The retained text is either the joined row or a row of the other family with the same id.
    Checking this on the text side is equivalent to pruning the members first, and saves a shuffle
    of the much larger member table. One lookup by id covers both this check and overrides.
    """
    other_family = DEFINITIONS if family is DESCRIPTIONS else DESCRIPTIONS
    other_text = edition.selected_text(other_family, ENGLISH)
    flags = union_tables(
        [
            edition.release[family]
            .filter(can_override())
            .selectExpr("id", "true AS overrides"),
            edition.release[other_family]
            .filter(can_override())
            .selectExpr("id", "true AS hides"),
            other_text.select("id", is_base().alias("base")),
        ]
    )
    flags_by_id = flags.groupBy("id").agg(
        F.expr("bool_or(overrides) AS overridden"),
        F.expr("bool_or(base) AND count(hides) = 0 AS in_base"),
        F.expr("bool_or(NOT base) AS in_extension"),
    )
    text = edition.selected_text(family, ENGLISH, _PUBLISHED_TYPES[family])
    text = join(text, flags_by_id, "id", "left")
    live_text = text.filter(F.isnull("overridden") | ~is_base())
    pairs = attach_text(live_text, members).withColumn("member_base", is_base())
    return pairs.filter(
        "member_base = text_base OR if(member_base, in_base, in_extension)"
    )


def english_name_pairs(edition: Edition) -> DataFrame:
    """Return the retained English members joined to their names, with package flags for both."""
    return _attach_text_within_packages(
        edition, DESCRIPTIONS, dialect_members(edition, ENGLISH)
    )


def norwegian_terms(edition: Edition) -> DataFrame:
    """Return Norwegian names, with one row per Bokmål or Nynorsk member and matching GP entry."""
    members = annotate_gp(dialect_members(edition, NORWEGIAN))
    return as_terms(
        attach_text(edition.kept_text(DESCRIPTIONS, NORWEGIAN, NAME_TYPES), members)
    )


def english_terms(edition: Edition) -> DataFrame:
    """Return the English names of published concepts, with one row per member."""
    return as_terms(english_name_pairs(edition))


def terms(edition: Edition) -> DataFrame:
    """Return all names with their concept, dialect (``lc``), type and acceptability."""
    return norwegian_terms(edition).union(english_terms(edition))


def norwegian_definitions(edition: Edition) -> DataFrame:
    """Return Norwegian definitions, with one row per member, including GP refset members."""
    text = edition.kept_text(DEFINITIONS, NORWEGIAN, [DEFINITION])
    return _as_definitions(attach_text(text, dialect_members(edition, NORWEGIAN)))


def english_definitions(edition: Edition) -> DataFrame:
    """Return the English definitions of published concepts, with one row per member."""
    # Few members reference a definition, so check for overrides after the join.
    members = label_dialect(edition.active_in(MEMBERS, ENGLISH))
    pairs = _attach_text_within_packages(edition, DEFINITIONS, members)
    return _as_definitions(drop_overridden(pairs, edition.release[MEMBERS]))


def definitions(edition: Edition) -> DataFrame:
    """Return all definitions of published concepts with their dialect."""
    return norwegian_definitions(edition).union(english_definitions(edition))


def relations(edition: Edition) -> DataFrame:
    """Return the live relationships whose source or destination is a published concept."""
    return edition.kept[RELATIONSHIPS].selectExpr(*RELATIONSHIPS.columns)


def denormalize(edition: Edition) -> FlatRelease:
    """Build the four flat tables of an edition as lazy DataFrames."""
    return FlatRelease(
        sort_ids(edition.ids), terms(edition), definitions(edition), relations(edition)
    )
