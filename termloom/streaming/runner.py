"""Micro-batch execution of a stream into a table store, with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.staging import ScratchTable, scratch_scope
from termloom.sources.store import TableStore

BatchHandler = Callable[[DataFrame, int], object]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch.
        poll_every: Processing-time interval, such as ``"1 minute"``, to run until stopped. If
            unset, the stream processes the available data and exits, which suits scheduled jobs.
    """

    files_per_batch: int = 1000
    poll_every: str | None = None

    @property
    def trigger(self) -> dict[str, object]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamRunner:
    """Runs one streaming query into ``store``, with offsets and state under its ``_checkpoint``."""

    store: TableStore
    pace: Pace = AVAILABLE_NOW

    def run(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Call ``handler(batch, batch_number)`` for each micro-batch of new or updated rows.

        Batches are numbered from 1. After a restart, the last batch may be replayed with the same
        rows and number, so the handler should publish under that number to stay idempotent. If the
        stream has never produced a batch, an empty batch 0 is processed to create its tables.
        """
        spark = self.store.spark

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            # Staging evaluates stateful operators exactly once. It also moves the batch out of the
            # streaming session, where AQE is disabled and skewed partitions would not be split.
            with scratch_scope(spark):
                handler(ScratchTable(spark).store(batch), batch_id + 1)

        writer = (
            stream.writeStream.foreachBatch(on_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .trigger(**self.pace.trigger)
        )
        with _use_rocksdb_state_store(spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.store.versions():
            handler(spark.createDataFrame([], stream.schema), 0)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless a provider is already configured.

    Without a watermark, state grows with the input, so it should stay off the executor heap.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each ``delta_id`` once however late its duplicates arrive.

    Built-in streaming deduplication has no map-side combine, so many copies of one row would skew
    a single task. An aggregation merges them before the shuffle. ``current_timestamp`` is constant
    within a micro-batch, so a change is new if its first-seen and last-seen timestamps are equal.
    """
    grouped = changes.withColumn("_seen", F.current_timestamp()).groupBy(
        *changes.columns
    )
    return (
        grouped.agg(F.expr("min(_seen) = max(_seen) AS _new"))
        .filter("_new")
        .drop("_new")
    )
