"""Checkpointing of intermediate results for multi-step jobs over a large corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termloom.operators.staging import stage_and_count

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` to the shared checkpoint directory and return it reloaded, with its row count.

    The step's shuffle files are no longer needed afterwards, so Spark is configured to delete them
    immediately instead of waiting for garbage collection. A job then only needs enough local disk
    for its largest step, not for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage_and_count(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with ``checkpoint_and_count`` and return only the DataFrame."""
    return checkpoint_and_count(df)[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
