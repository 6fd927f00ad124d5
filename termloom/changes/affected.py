"""Find the terms affected by a batch of changes and the rows needed to recompute them.

The snapshot and the change feed together contain every *version* of every row. Id lookups select
a small subset of the release from them, and the standard merge runs on that subset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.changes.upsert import CHANGE_ORDER, upsert_rows
from termloom.functions.tables import source_table_matches, is_english, is_text
from termloom.model import CONCEPTS, DESCRIPTIONS, MEMBERS, NORWEGIAN, TEXT_FAMILIES
from termloom.operators.joins import filter_not_null, semi_join, union_tables
from termloom.operators.sieve import sieve
from termloom.operators.staging import stage
from termloom.plans import flatten
from termloom.plans.edition import Edition
from termloom.release import Release

TERM_FAMILIES = (CONCEPTS, *TEXT_FAMILIES, MEMBERS)

# Returns the row versions whose key (``id`` or ``target``) is in a staged table of distinct ids.
VersionLookup = Callable[[str, DataFrame], DataFrame]

_TERM_FAMILY_COLUMNS = dict.fromkeys(
    column for family in TERM_FAMILIES for column in family.columns
)


def to_row_versions(df: DataFrame) -> DataFrame:
    """Align snapshot rows or changes to one schema and add ``target``, the referenced id."""
    aligned = flatten.shape_output(
        df, ("source_table", *_TERM_FAMILY_COLUMNS, *CHANGE_ORDER)
    )
    target = F.when(is_text(), F.col("concept_id")).otherwise(
        F.col("referenced_component_id")
    )
    return aligned.withColumn("target", target)


def make_scan_lookup(versions: DataFrame) -> VersionLookup:
    """Return a full-scan lookup that prefilters the versions to shuffle few non-matching rows."""
    return lambda column, ids: semi_join(
        sieve(versions, ids, column), ids, column, unique=True
    )


class AffectedTerms:
    """The terms of the texts (``text_ids``) that a change batch visible to ``lookup`` may alter."""

    def __init__(self, lookup: VersionLookup, batch: DataFrame) -> None:
        self.text_ids = _find_affected_text_ids(lookup, batch)
        self._versions = _fetch_related_versions(lookup, self.text_ids)

    def in_snapshot(self) -> DataFrame:
        """Return the affected term rows as of the snapshot."""
        return self._terms(self._versions.filter("delta_id IS NULL"))

    def updated(self) -> DataFrame:
        """Return the affected term rows after applying all changes."""
        snapshot_rows = self._versions.filter("delta_id IS NULL")
        return self._terms(
            stage(
                upsert_rows(snapshot_rows, filter_not_null(self._versions, "delta_id"))
            )
        )

    def _terms(self, df: DataFrame) -> DataFrame:
        terms = flatten.terms(Edition(Release.unstack(df)))
        return semi_join(terms, self.text_ids, "term_id", unique=True).select(
            *terms.columns
        )


def _stage_distinct_ids(*id_dfs: DataFrame) -> DataFrame:
    ids = union_tables(df.toDF("id") for df in id_dfs)
    return stage(filter_not_null(ids, "id").distinct())


def _filter_norwegian_descriptions(df: DataFrame) -> DataFrame:
    return df.filter(source_table_matches(family=DESCRIPTIONS, language=NORWEGIAN))


def _find_affected_text_ids(lookup: VersionLookup, batch: DataFrame) -> DataFrame:
    """Return the ids of the texts that the batch may affect.

    A change can move a row to another concept or text, so all versions of the row are considered.
    """
    changed_versions = stage(
        lookup("id", _stage_distinct_ids(batch.select("id"))).select(
            "source_table", "target"
        )
    )
    # The eligibility of these concepts may have changed, which adds or removes English text.
    concept_ids = _stage_distinct_ids(
        batch.filter(source_table_matches(family=CONCEPTS)).select("id"),
        _filter_norwegian_descriptions(changed_versions).select("target"),
    )
    return _stage_distinct_ids(
        batch.filter(is_text()).select("id"),
        changed_versions.filter(source_table_matches(family=MEMBERS)).select("target"),
        lookup("target", concept_ids).filter(is_text() & is_english()).select("id"),
    )


def _fetch_related_versions(lookup: VersionLookup, text_ids: DataFrame) -> DataFrame:
    """Fetch the texts, their members, their concepts, and those concepts' Norwegian descriptions.

    Rows are looked up by id, so the result includes every version and any overriding rows.
    """
    concept_ids = _stage_distinct_ids(
        lookup("id", text_ids).filter(is_text()).select("target")
    )
    members = lookup("target", text_ids).filter(source_table_matches(family=MEMBERS))
    referencing_rows = stage(
        members.unionByName(
            _filter_norwegian_descriptions(lookup("target", concept_ids))
        )
    )
    required_ids = _stage_distinct_ids(
        text_ids, concept_ids, referencing_rows.select("id")
    )
    # Extension rows with a null id cannot be updated, but they still take effect in the merge.
    return stage(
        lookup("id", required_ids).unionByName(referencing_rows.filter("id IS NULL"))
    )
