"""Views of a release with its extension applied, used as input by nearly every job."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.codes import decode_codes, filter_by_types
from termloom.functions.tables import can_override, source_table_matches
from termloom.model import (
    CONCEPTS,
    DEFINITIONS,
    DESCRIPTIONS,
    ENGLISH,
    FULL_NAME,
    IS_A,
    MEMBERS,
    NORWEGIAN,
    RELATIONSHIPS,
    TEXT_FAMILIES,
    TableFamily,
)
from termloom.operators.joins import filter_not_null, union_tables
from termloom.operators.parallel import stage_all
from termloom.operators.sieve import sieve
from termloom.operators.staging import stage
from termloom.plans import resolve
from termloom.plans.validation import decode_release
from termloom.release import Release
from termloom.sources.tables import read_snapshot


class Edition:
    """Lazily evaluated views of a merged release.

    Args:
        release: The five tables with their raw codes.
        ids: The concepts to publish. Defaults to all eligible concepts.
        restricted: Whether ``ids`` was narrowed by an id filter or a limit. Norwegian descriptions
            are filtered by ``ids`` only in that case: a full edition publishes them all, including
            those of retired concepts.

    Attributes:
        decoded: All rows, with codes decoded to labels.
        live: The decoded rows that are active and not overridden.
    """

    def __init__(
        self,
        release: Release,
        ids: DataFrame | None = None,
        *,
        restricted: bool = False,
    ) -> None:
        self.release = release
        self.decoded = decode_release(release)
        self.live = self.decoded.map(resolve.live_rows)
        self._ids = ids
        self._restricted = restricted

    @cached_property
    def live_concepts(self) -> DataFrame:
        """``concept_id`` of each concept that is active after the merge."""
        return resolve.active_concepts(self.release[CONCEPTS])

    @cached_property
    def translated(self) -> DataFrame:
        """Distinct ``concept_id`` values with a live Norwegian description."""
        return resolve.translated_concepts(self.release[DESCRIPTIONS])

    @cached_property
    def eligible(self) -> DataFrame:
        """``concept_id`` of each concept that is both live and translated."""
        return resolve.eligible_concepts(self.live_concepts, self.translated)

    @cached_property
    def untranslated(self) -> DataFrame:
        """``concept_id`` of each live concept without a live Norwegian description."""
        return self.live_concepts.join(self.translated, "concept_id", "left_anti")

    @property
    def ids(self) -> DataFrame:
        """``concept_id`` of each concept that this edition publishes."""
        return self.eligible if self._ids is None else self._ids

    @cached_property
    def full_names(self) -> DataFrame:
        """The lexicographically first live English ``full_name`` for each ``concept_id``."""
        return (
            self.english_names(FULL_NAME)
            .groupBy("concept_id")
            .agg(F.min("term").alias("full_name"))
        )

    @cached_property
    def edges(self) -> DataFrame:
        """Distinct ``source`` and ``target`` pairs of live relationships, excluding self-loops."""
        non_loop_edges = self.live[RELATIONSHIPS].filter("source_id <> destination_id")
        return non_loop_edges.selectExpr(
            "source_id AS source", "destination_id AS target"
        ).distinct()

    @cached_property
    def statements(self) -> DataFrame:
        """Live relationships with a non-null source, destination and type, including duplicates."""
        df = filter_not_null(
            self.live[RELATIONSHIPS], "source_id", "destination_id", "type_id"
        )
        return df.select("source_id", "relationship_group", "type_id", "destination_id")

    @cached_property
    def links(self) -> DataFrame:
        """The distinct is-a statements, as ``child_id`` and ``parent_id``.

        Endpoints are not necessarily live concepts, and the graph may contain cycles.
        """
        is_a = filter_not_null(
            self._active(RELATIONSHIPS, [IS_A]), "source_id", "destination_id"
        )
        is_a = resolve.drop_overridden(is_a, self.release[RELATIONSHIPS])
        return is_a.selectExpr(
            "source_id AS child_id", "destination_id AS parent_id"
        ).distinct()

    @cached_property
    def attributes(self) -> DataFrame:
        """The statements whose type is not is-a."""
        return self.statements.filter(F.col("type_id") != IS_A)

    def _active(self, family: TableFamily, types: Sequence[str]) -> DataFrame:
        if not types:
            return resolve.filter_active(self.decoded[family])
        df = filter_by_types(self.release[family], family, types, self.release.profile)
        return resolve.filter_active(decode_codes(df, family, self.release.profile))

    def active_in(
        self, family: TableFamily, language: str, types: Sequence[str] = ()
    ) -> DataFrame:
        """Return a language's active rows, even if overridden, filtered by ``types`` if given."""
        return self._active(family, types).filter(
            source_table_matches(family=family, language=language)
        )

    def live_in(
        self, family: TableFamily, language: str, types: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows from ``active_in`` that are not overridden."""
        return self._not_overridden(
            self.active_in(family, language, types), family, language
        )

    def _not_overridden(
        self, df: DataFrame, family: TableFamily, language: str
    ) -> DataFrame:
        # Norwegian rows exist only in the extension, so they can skip the join.
        if language == NORWEGIAN:
            return df
        return resolve.drop_overridden(df, self.release[family])

    def english_names(self, text_type: str) -> DataFrame:
        """Return ``concept_id`` and ``term`` for live English descriptions of the given type."""
        names = self.live_in(DESCRIPTIONS, ENGLISH, [text_type])
        return filter_not_null(names, "concept_id", "term").select("concept_id", "term")

    def selected_text(
        self, family: TableFamily, language: str, types: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``active_in`` text selected for this edition, before applying overrides."""
        text = self.active_in(family, language, types)
        if self._restricted or (family, language) != (DESCRIPTIONS, NORWEGIAN):
            return resolve.restrict_to_concepts(text, self.ids)
        return text

    def kept_text(
        self, family: TableFamily, language: str, types: Sequence[str] = ()
    ) -> DataFrame:
        """Return this edition's live descriptions or definitions in the given language."""
        return self._not_overridden(
            self.selected_text(family, language, types), family, language
        )

    def members_of(self, text: DataFrame) -> DataFrame:
        """Return live members that reference a ``text`` row in the same package and language."""
        matched_members = resolve.prune_members(
            resolve.filter_active(self.decoded[MEMBERS]), text
        )
        return resolve.drop_overridden(matched_members, self.release[MEMBERS])

    @cached_property
    def kept(self) -> Release:
        """The live rows required by the published concepts, plus all live concept rows.

        The concept filter is applied first because it removes far more rows than overrides do.
        """
        return Release(self._kept)

    def _kept(self, family: TableFamily) -> DataFrame:
        if family in TEXT_FAMILIES:
            return union_tables(
                self.kept_text(family, lang) for lang in (NORWEGIAN, ENGLISH)
            )
        if family is MEMBERS:
            return self.members_of(self.kept.stacked(families=TEXT_FAMILIES))
        if family is RELATIONSHIPS:
            incident_edges = resolve.filter_incident_edges(
                resolve.filter_active(self.decoded[family]), self.ids
            )
            return resolve.drop_overridden(incident_edges, self.release[family])
        return self.live[family]


def resolve_release(
    release: Release,
    id_filter: resolve.IdFilter | None = None,
    limit: int | None = None,
) -> Edition:
    """Merge a release and select its eligible concepts, applying ``id_filter`` and then ``limit``.

    An empty list or a limit of 0 is ignored; a DataFrame of ids is always applied. The selected
    ids are staged because every output depends on them.
    """
    has_id_filter = isinstance(id_filter, DataFrame) or bool(id_filter)
    ids = Edition(release).eligible
    if has_id_filter:
        ids = resolve.filter_ids(ids, id_filter)
    ids = stage(resolve.limit_ids(ids, limit))
    return (
        _extract_edition(release, ids)
        if has_id_filter or limit
        else Edition(release, ids)
    )


def _extract_edition(release: Release, ids: DataFrame) -> Edition:
    """Build an edition for the given concepts from staged copies of their text and members.

    Staging gives the planner an accurate size for each table used in the next filter. For a small
    selection these are broadcast, so the large tables are scanned but not shuffled. Decoding and
    merging are idempotent, so repeating them on the copies is safe.
    """
    source_edition = Edition(release, ids, restricted=True)
    staged_tables = dict(
        zip(TEXT_FAMILIES, stage_all(*(source_edition.kept[f] for f in TEXT_FAMILIES)))
    )
    staged_tables[MEMBERS] = stage(
        source_edition.members_of(union_tables(staged_tables.values()))
    )
    subset_release = Release(
        lambda family: staged_tables.get(family, release[family]), release.profile
    )
    return Edition(subset_release, ids, restricted=True)


def edition_for_definitions(release: Release) -> Edition:
    """Build an edition with all definitions, pruning most members that reference other text.

    Few members reference a definition, so this avoids shuffling most of the largest table.
    """
    members = release[MEMBERS]
    definition_ids = release[DEFINITIONS].select("id")
    candidate_members = sieve(
        members.filter(~can_override()), definition_ids, "referenced_component_id"
    )
    pruned_tables = {MEMBERS: candidate_members.union(members.filter(can_override()))}
    return Edition(
        Release(
            lambda family: pruned_tables.get(family, release[family]), release.profile
        )
    )


def read_edition(spark: SparkSession, data_dir: str) -> Edition:
    """Read the snapshot in ``data_dir`` as a full edition."""
    return Edition(read_snapshot(spark, data_dir))
