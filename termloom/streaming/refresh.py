"""Incremental refresh of the published terms table, recomputing only the terms a batch can affect.

Changes are indexed in a lookup table by both their own id and the id they reference, so a batch
reads only the partitions for the ids it needs. The much larger snapshot is written once as is and
then scanned in full, since all but the smallest batches would touch every partition anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from termloom.changes.affected import (
    TERM_FAMILIES,
    AffectedTerms,
    to_row_versions,
    make_scan_lookup,
)
from termloom.changes.upsert import get_latest_changes
from termloom.functions.tables import source_table_matches
from termloom.model import RELATIONSHIPS
from termloom.operators.joins import filter_not_null
from termloom.plans import flatten
from termloom.plans.edition import Edition
from termloom.release import Release
from termloom.sources.keyed import KeyedTable
from termloom.sources.lookup import LookupTable
from termloom.sources.store import read_stored_release
from termloom.streaming.runner import StreamRunner

_VERSIONS = LookupTable("versions", keys=("key",))


def refresh_terms(
    changes: DataFrame, snapshot: Release, runner: StreamRunner
) -> DataFrame:
    """Initialize ``terms`` from the snapshot, then upsert the terms affected by each batch."""
    terms = KeyedTable(runner.store, "terms", ["term_id"])
    index_store = runner.store.within("index")
    snapshot_store = runner.store.within("snapshot")
    snapshot_store.publish(
        {family.name: snapshot[family] for family in TERM_FAMILIES}, number=0
    )
    lookup_snapshot = make_scan_lookup(
        to_row_versions(
            read_stored_release(snapshot_store).stacked(families=TERM_FAMILIES)
        )
    )

    def index_changes(latest_changes: DataFrame, batch_number: int) -> None:
        index_keys_expr = "stack(2, 'id', id, 'target', target) AS (key_column, key)"
        _VERSIONS.append(
            index_store,
            filter_not_null(
                to_row_versions(latest_changes).selectExpr("*", index_keys_expr), "key"
            ),
            batch_number,
        )

    def lookup_versions(column: str, ids: DataFrame) -> DataFrame:
        matches = filter_not_null(_VERSIONS.find_all(index_store, ids), "delta_id")
        changed_rows = matches.filter(f"key_column = '{column}'").drop(
            "key_column", "key"
        )
        return lookup_snapshot(column, ids).unionByName(changed_rows)

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        index_changes(get_latest_changes(batch), batch_number)
        affected = AffectedTerms(lookup_versions, batch)
        terms.upsert(affected.updated(), batch_number, replaced=affected.text_ids)

    if not terms.exists():
        terms.create(flatten.terms(Edition(snapshot)))
    runner.run(
        changes.filter(~source_table_matches(family=RELATIONSHIPS)), process_batch
    )
    return terms.read()
