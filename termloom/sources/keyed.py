"""A stored table that supports streaming upserts without a full rewrite per batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import union_tables
from termloom.sources.store import COMPACTED, TableStore


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for its keys.

    Each batch is stored as a patch, so write cost is proportional to the change. Reads apply the
    patches to the latest compacted version, and the table is compacted again after ``max_patches``
    patches. Keys in patches must not be null.
    """

    def __init__(
        self, store: TableStore, name: str, keys: Sequence[str], max_patches: int = 20
    ) -> None:
        self._store = store
        self._copies = store.within(COMPACTED)
        self._name = name
        self._keys = list(keys)
        self._max_patches = max_patches

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return bool(self._store.versions())

    def create(self, df: DataFrame) -> None:
        """Write the table's initial rows, before the first batch."""
        self._copies.publish({self._name: df}, number=0)
        self.upsert(df.limit(0), number=0)

    def upsert(
        self, df: DataFrame, number: int, replaced: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key. Replaying a batch number is a no-op.

        ``replaced`` may list additional keys, whose rows are deleted if ``df`` has none for them.
        """
        patch = df.withColumn("_removed", F.lit(False))
        if replaced is not None:
            tombstones = replaced.toDF(*self._keys).withColumn("_removed", F.lit(True))
            patch = union_tables([patch, tombstones])
        patch = patch.withColumn("_batch", F.lit(number).cast("bigint"))
        version = self._store.publish(
            {self._name: patch}, number=number, patches=self._keys
        )
        last_compacted = max((v.number for v in self._copies.versions()), default=0)
        if number - last_compacted >= self._max_patches:
            self._copies.publish(
                {self._name: self._store.read(self._name, version)}, number=number
            )

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._store.read(self._name)
