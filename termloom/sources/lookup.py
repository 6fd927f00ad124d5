"""Stored tables that support key lookups without a full scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.literals import is_in
from termloom.operators.joins import semi_join
from termloom.sources.store import TableStore, Version

_MIN_BUCKETS = 8
# The session's shuffle partition count reflects its data volume, so deriving the bucket count from
# it keeps each bucket to a few files.
_PARTITIONS_PER_BUCKET = 16


def _bucket(key_columns: Iterable[Column | str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key_columns), F.lit(n_buckets)).cast("int")


def _buckets_for_session(store: TableStore) -> int:
    n_partitions = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    return max(_MIN_BUCKETS, n_partitions // _PARTITIONS_PER_BUCKET)


@dataclass(frozen=True)
class LookupTable:
    """A table that is hash-partitioned into buckets and sorted by key.

    A lookup reads one partition and skips row groups using their min/max statistics. Unlike
    partitioning by the key itself, this keeps the file count independent of key cardinality.
    """

    name: str
    keys: tuple[str, ...]

    def publish(self, store: TableStore, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the table's next version and read it back."""
        bucketed_df = self._arranged(df, _buckets_for_session(store))
        version = store.publish({self.name: bucketed_df}, partition_by=["bucket"])
        return store.read(self.name, version).drop("bucket")

    def append(self, store: TableStore, df: DataFrame, batch_id: int) -> None:
        """Append a batch of rows. Replaying a batch ID adds no rows."""
        n_buckets = (
            self._n_buckets(store) if store.versions() else _buckets_for_session(store)
        )
        store.append(
            {self.name: self._arranged(df, n_buckets)},
            batch_id,
            partition_by=["bucket"],
        )

    def find_all(self, store: TableStore, keys: DataFrame) -> DataFrame:
        """Look up rows for any number of distinct keys, scanning only their buckets."""
        version = store.latest()
        buckets = keys.select(
            _bucket(keys.columns, self._n_buckets(store, version))
        ).distinct()
        bucket_filter = is_in("bucket", [bucket for (bucket,) in buckets.collect()])
        df = store.read(self.name, version).filter(bucket_filter).drop("bucket")
        return semi_join(df, keys, self.keys, unique=True)

    def find(self, store: TableStore, keys: Iterable[Sequence[object]]) -> DataFrame:
        """Look up rows for a small number of keys, each a sequence of key column values."""
        version = store.latest()
        df = store.read(self.name, version)
        n_buckets = self._n_buckets(store, version)
        schema = df.schema

        def matches_key(key: Sequence[object]) -> Column:
            values = {
                c: F.lit(v).cast(schema[c].dataType) for c, v in zip(self.keys, key)
            }
            in_bucket = F.col("bucket") == _bucket(values.values(), n_buckets)
            return reduce(
                and_, (F.col(c) == value for c, value in values.items()), in_bucket
            )

        return df.filter(reduce(or_, map(matches_key, keys), F.lit(False))).drop(
            "bucket"
        )

    def _n_buckets(self, store: TableStore, version: Version | None = None) -> int:
        return store.schema(self.name, version or store.latest())["bucket"].metadata[
            "n_buckets"
        ]

    def _arranged(self, df: DataFrame, n_buckets: int) -> DataFrame:
        # Rebalancing handles skew by splitting a hot key's bucket across tasks based on its size.
        return (
            df.withColumn("bucket", _bucket(self.keys, n_buckets))
            .withMetadata("bucket", {"n_buckets": n_buckets})
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", *self.keys)
        )
