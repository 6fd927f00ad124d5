"""Publish tables atomically, so an interrupted or retried run never exposes partial results.

Each run writes its tables to a new directory, then commits a manifest under ``_versions``::

    output/00000002-5f0c.../terms/part-....parquet
    output/00000002-5f0c.../ids/part-....parquet
    output/_versions/00000002-5f0c...

Readers see only directories with a manifest, and normally use the highest version number. Nothing
is overwritten or deleted, so writes never affect concurrent readers; cleanup of old versions is
left to the storage's retention policy. A store supports one writer at a time.

The manifest also records whether the version *replaces* its tables or, as streaming batches do,
*appends* to them or *patches* rows by key. ``read`` returns the full table in each case.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.operators.joins import anti_join, semi_join, union_tables
from termloom.operators.parallel import run_in_parallel
from termloom.operators.staging import scratch_path
from termloom.profile import DEFAULT_PROFILE, Profile
from termloom.release import Release
from termloom.sources.filesystem import FileSystem, literal_path

logger = logging.getLogger(__name__)

# Subdirectory for compacted versions of appended batches and patched tables.
COMPACTED = "full"
_BATCHES_PER_MERGE = 8


class Version(NamedTuple):
    """A published set of tables, each stored in ``<store>/<folder>/<table>``."""

    number: int
    folder: str


class TableStore:
    """An output directory with numbered versions of one or more tables.

    Without a ``root``, the store uses scratch space and lasts until the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or scratch_path(spark)).rstrip("/")
        self._storage = FileSystem(spark, self.root)
        self._index = f"{self.root}/_versions"

    def within(self, name: str) -> TableStore:
        """Return a separate store in a subdirectory of this one."""
        return TableStore(self.spark, f"{self.root}/{name}")

    def versions(self, before: float = math.inf) -> list[Version]:
        """List published versions, oldest first, optionally only those below ``before``."""
        names = (entry.name for entry in self._storage.entries(self._index))
        folders = {
            int(name.partition("-")[0]): name for name in names if name[0].isdigit()
        }
        return [
            Version(number, folders[number])
            for number in sorted(folders)
            if number < before
        ]

    def latest(self) -> Version:
        """Return the latest published version.

        Raises:
            FileNotFoundError: No version has been published.
        """
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return versions[-1]

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        *,
        number: int | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **metadata: object,
    ) -> Version:
        """Write the tables in parallel and commit them atomically.

        ``number`` defaults to the next version number. Publishing an existing number is a no-op,
        which makes streaming batch replays idempotent. Each table is partitioned by whichever
        ``partition_by`` columns it contains. ``metadata`` is saved in the manifest.
        """
        published = {version.number: version for version in self.versions()}
        if number is None:
            number = max(published, default=0) + 1
        elif number in published:
            return published[number]
        version = Version(number, f"{number:08d}-{uuid4().hex}")

        def write_table(name: str) -> None:
            df = tables[name]
            partition_cols = [column for column in partition_by if column in df.columns]
            df.write.save(
                self.path(name, version),
                file_format,
                partitionBy=partition_cols or None,
            )

        run_in_parallel(self.spark, write_table, tables)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        manifest = json.dumps({**metadata, "format": file_format, "schemas": schemas})
        self._storage.write_line(self._index, version.folder, manifest)
        logger.info(
            "published %s in %s/%s", ", ".join(tables), self.root, version.folder
        )
        return version

    def append(
        self,
        tables: Mapping[str, DataFrame],
        number: int,
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Append a batch of rows. Replaying a batch number adds no rows.

        Every 8th batch also compacts the last 8 into one directory, every 64th the last 64, and so
        on. This tiered compaction keeps both the number of directories read and the write
        amplification logarithmic in the number of batches.
        """
        version = self.publish(
            tables, number=number, partition_by=partition_by, appends=True
        )
        n_batches = 1
        while number and number % (n_batches * _BATCHES_PER_MERGE) == 0:
            n_batches *= _BATCHES_PER_MERGE
        if n_batches > 1:
            after = number - n_batches
            merged = {
                name: self._read_appended(name, version, after).hint(
                    "rebalance", *partition_by
                )
                for name in tables
            }
            compacted = self.within(COMPACTED)
            compacted.publish(
                merged, number=number, partition_by=partition_by, after=after
            )
        return version

    def replace(
        self, name: str, df: DataFrame, *, file_format: str = "parquet"
    ) -> DataFrame:
        """Publish a single table as the next version and read it back."""
        return self.read(name, self.publish({name: df}, file_format=file_format))

    def path(self, name: str, version: Version) -> str:
        """Return a table's directory for the given version."""
        return f"{self.root}/{version.folder}/{name}"

    def notes(self, version: Version) -> dict:
        """Read the manifest of a published version."""
        return json.loads(self._storage.first_line(f"{self._index}/{version.folder}"))

    def schema(self, name: str, version: Version) -> StructType:
        """Return the schema that a table was published with."""
        schemas = self.notes(version)["schemas"]
        if name not in schemas:
            raise FileNotFoundError(
                f"{self.root} has no table {name}, only {', '.join(schemas)}"
            )
        return StructType.fromJson(schemas[name])

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """Read the full table as of a version, defaulting to the latest."""
        version = version or self.latest()
        manifest = self.notes(version)
        if manifest.get("patches"):
            return self._read_patched(name, version, manifest["patches"])
        if manifest.get("appends"):
            return self._read_appended(name, version)
        return self.read_written(name, [version])

    def read_written(self, name: str, versions: Sequence[Version]) -> DataFrame:
        """Read only the rows written by the given versions."""
        paths = [literal_path(self.path(name, version)) for version in versions]
        file_format = self.notes(versions[-1])["format"]
        return self.spark.read.load(paths, file_format, self.schema(name, versions[-1]))

    def _read_appended(self, name: str, version: Version, after: int = -1) -> DataFrame:
        compacted = self.within(COMPACTED)
        compactions = {
            compaction.number: compaction for compaction in compacted.versions()
        }
        dfs, max_unread = [], version.number
        for batch in reversed(self.versions()):
            if not after < batch.number <= max_unread:
                continue
            if compaction := compactions.get(batch.number):
                dfs.append(compacted.read_written(name, [compaction]))
                max_unread = compacted.notes(compaction)["after"]
            else:
                dfs.append(self.read_written(name, [batch]))
        return union_tables(dfs)

    def _read_patched(self, name: str, version: Version, keys: list[str]) -> DataFrame:
        compacted = self.within(COMPACTED)
        base = compacted.versions(before=version.number + 1)[-1:]
        base_number = base[0].number if base else -1
        patches = [
            v for v in self.versions() if base_number < v.number <= version.number
        ]
        if not patches:
            return compacted.read_written(name, base)
        patch_df = self.read_written(name, patches)
        latest_df = patch_df.groupBy(*keys).agg(F.max("_batch"))
        if len(patches) > 1:
            patch_df = semi_join(patch_df, latest_df, [*keys, "_batch"]).select(
                *patch_df.columns
            )
        upserted_df = patch_df.filter("NOT _removed").drop("_removed", "_batch")
        if not base:
            return upserted_df
        unchanged_df = anti_join(
            compacted.read_written(name, base), latest_df.select(*keys), keys
        )
        return upserted_df.unionByName(unchanged_df)


def read_stored_release(
    store: TableStore, profile: Profile = DEFAULT_PROFILE
) -> Release:
    """Read the five release tables as of the store's latest version."""
    latest = store.latest()
    return Release(lambda family: store.read(family.name, latest), profile)
