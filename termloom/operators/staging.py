"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss, and gives the planner
accurate size statistics. Each application uses its own directory under ``spark.checkpoint.dir``,
which is deleted when the application ends.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.sources.filesystem import FileSystem

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="termloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


@cache
def _application_folder(spark: SparkSession, checkpoint_dir: str) -> str:
    app_dir = f"{checkpoint_dir.rstrip('/')}/termloom-{uuid4().hex}"
    FileSystem(spark, app_dir).make_temporary_folder(app_dir)
    return app_dir


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage for data that need not outlive the application."""
    parent_dir = _scope.get() or _application_folder(spark, _checkpoint_dir(spark))
    return f"{parent_dir}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, to limit storage use in long runs."""
    scope_dir = scratch_path(spark)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        FileSystem(spark, scope_dir).remove(scope_dir)


class ScratchTable:
    """Temporary storage for one intermediate table, such as the state of an iterative job.

    Each write deletes the previous version once it completes, so at most two exist at a time.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.path: str | None = None

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write the rows, which may derive from the previous table, and read them back."""
        path = scratch_path(self._spark)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(path, partitionBy=list(partition_by) or None)
        self.clear()
        self.path = path
        return self._spark.read.schema(rows.schema).parquet(path)

    def store_counted(
        self,
        rows: DataFrame,
        condition: Column | None = None,
        partition_by: Sequence[str] = (),
    ) -> tuple[DataFrame, int]:
        """Store and count the rows in one pass, counting only ``condition`` matches if given."""
        observation = Observation()
        count_expr = F.count("*") if condition is None else F.count_if(condition)
        stored = self.store(
            rows.observe(observation, count_expr.alias("count")), partition_by
        )
        return stored, observation.get["count"]

    def clear(self) -> None:
        """Delete the most recently stored table."""
        if self.path:
            FileSystem(self._spark, self.path).remove(self.path)
            self.path = None


class AppendOnlyTable:
    """A table built by appending batches. Each is written once, and all are read in one scan."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._parts: list[ScratchTable] = []
        self._schema: StructType | None = None

    def add(
        self, rows: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Append a batch with the same schema; return its ``ScratchTable.store_counted`` result."""
        scratch = ScratchTable(self._spark)
        batch, count = scratch.store_counted(rows, condition)
        self._parts.append(scratch)
        self._schema = batch.schema
        return batch, count

    @property
    def rows(self) -> DataFrame:
        """All rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(
            *(part.path for part in self._parts)
        )

    def clear(self) -> None:
        """Delete all batches."""
        while self._parts:
            self._parts.pop().clear()


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame so it can be reused without recomputation."""
    return ScratchTable(rows.sparkSession).store(rows)


def stage_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage a DataFrame and count its rows, or only those matching ``condition`` if given."""
    return ScratchTable(rows.sparkSession).store_counted(rows, condition)
