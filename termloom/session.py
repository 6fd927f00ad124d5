"""SparkSession configuration for command-line jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins rely on adaptive query execution to handle skewed keys; see termloom.operators.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark records only the average shuffle block size, which hides skew.
    # Record accurate sizes for skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid a sort when every partition is within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes building a plan five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; ``settings`` extends or overrides the recommended defaults.

    The master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the cluster
    configuration.
    """
    builder = SparkSession.builder.appName("termloom")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
