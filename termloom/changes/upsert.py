"""Upsert a change feed or the extension package into stored tables.

A *change* is the complete new version of a row, keyed by ``source_table`` and ``id``. Changes are
ordered by ``changed_at``, with ``delta_id`` as the tiebreaker. Out-of-order and duplicate delivery
do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.tables import source_table_matches, is_base
from termloom.model import TableFamily
from termloom.operators.joins import anti_join, union_tables
from termloom.plans.resolve import drop_overridden
from termloom.release import Release
from termloom.sources.store import TableStore, read_stored_release

ROW_KEY = ("source_table", "id")
CHANGE_ORDER = ("changed_at", "delta_id")

CHANGES_WITHOUT_ID = "changes_without_id"


def get_latest_changes(changes: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest change for each row key and optional ``per`` columns, batch or streaming.

    Changes with a null id are dropped. Using an aggregate instead of a window lets skewed keys
    with many versions be partially aggregated before the shuffle.
    """
    keys = [*ROW_KEY, *per]
    values = F.struct(*(column for column in changes.columns if column not in keys))
    latest = F.max_by(values, F.struct(*CHANGE_ORDER)).alias("latest")
    return (
        changes.filter("id IS NOT NULL")
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "latest.*")
    )


def select_family_changes(changes: DataFrame, family: TableFamily) -> DataFrame:
    """Filter the changes to one table family and select that family's columns."""
    family_changes = changes.filter(source_table_matches(family=family))
    return family_changes.select("source_table", *family.columns, *CHANGE_ORDER)


def upsert_rows(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change for each key, replacing all existing rows with that key."""
    unchanged = anti_join(existing, changes.select(*ROW_KEY), ROW_KEY)
    return union_tables([unchanged, get_latest_changes(changes)])


def upsert_release(release: Release, changes: DataFrame) -> Release:
    """Upsert the changes into the release without merging the extension.

    The result includes ``changed_at`` and ``delta_id``, which are null for snapshot rows. It
    supports further upserts: an applied change is only overwritten by a later one.
    """

    def upsert_family(family: TableFamily) -> DataFrame:
        existing = release[family]
        incoming = select_family_changes(changes, family)
        if "delta_id" in existing.columns:
            incoming = incoming.union(
                existing.filter("delta_id IS NOT NULL").select(*incoming.columns)
            )
            existing = existing.filter("delta_id IS NULL")
        return upsert_rows(existing, incoming)

    return Release(upsert_family)


def rebuild_as_of(
    store: TableStore, snapshot: Release, changes: DataFrame, as_of: datetime
) -> Release:
    """Publish the release with all changes made up to ``as_of``, including late-arriving ones.

    A naive datetime is treated as UTC. The inputs are not modified, so any other point in time
    can still be rebuilt.
    """
    as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    changes_as_of = changes.filter(F.col("changed_at") <= as_of)
    store.publish(
        upsert_release(snapshot, changes_as_of).by_name(), moment=as_of.isoformat()
    )
    return read_stored_release(store)


def _compute_fingerprint(release: Release) -> str:
    """Return the row count and sum of row hashes, independent of row order and file layout."""
    row_hash = "CAST(xxhash64(to_json(struct(*))) AS decimal(38, 0)) AS row_hash"
    hashes = union_tables(df.selectExpr(row_hash) for df in release.by_name().values())
    return hashes.selectExpr("concat_ws(':', count(*), sum(row_hash))").first()[0]


def _resolve_current_release(
    store: TableStore, release: Release
) -> tuple[Release, str]:
    """Return the latest stored state derived from ``release``, and the fingerprint of ``release``.

    The store is initialized from ``release`` if it is empty or its origin fingerprint differs.
    """
    fingerprint = _compute_fingerprint(release)
    if not store.versions() or store.notes(store.latest()).get("origin") != fingerprint:
        store.publish(release.by_name(), origin=fingerprint)
    return read_stored_release(store), fingerprint


def apply_changes(store: TableStore, snapshot: Release, changes: DataFrame) -> Release:
    """Upsert a batch of changes into the stored release, which is initialized from ``snapshot``.

    Changes with a null id are quarantined in the ``changes_without_id`` table. Runs are idempotent
    and safe to resume. Passing a different snapshot reinitializes the store from it.
    """
    stored, fingerprint = _resolve_current_release(store, snapshot)
    tables = upsert_release(stored, changes).by_name()
    tables[CHANGES_WITHOUT_ID] = changes.filter("id IS NULL").distinct()
    store.publish(tables, origin=fingerprint)
    return read_stored_release(store)


def merge_extension(store: TableStore, release: Release) -> Release:
    """Upsert a release's extension into the stored tables, which are initialized from its base.

    Inactive rows are kept. An extension row replaces the base rows it overrides and any previously
    merged rows with the same source table and id, so the merge is idempotent. Passing a different
    base reinitializes the store from it.
    """
    stored, fingerprint = _resolve_current_release(
        store, release.map(lambda df: df.filter(is_base()))
    )
    # Array comparison is null-safe, so rows with a null id are not duplicated either.
    join_key = F.array(*ROW_KEY)

    def merge_family(family: TableFamily) -> DataFrame:
        incoming = release[family].filter(~is_base())
        existing = stored[family].filter(~is_base()).withColumn("key", join_key)
        unchanged = anti_join(existing, incoming.select(join_key), "key").drop("key")
        return drop_overridden(
            union_tables([stored[family].filter(is_base()), unchanged, incoming])
        )

    store.publish(Release(merge_family).by_name(), origin=fingerprint)
    return read_stored_release(store)
