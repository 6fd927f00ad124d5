"""Distributed row numbering that avoids sorting a whole table or group in a single task.

Rows are range-partitioned, each partition is numbered independently, and per-partition summaries
supply the offsets and boundary values. The partitioned rows are staged first, since range
boundaries come from sampling and could differ between evaluations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.operators.staging import stage

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a 1-based ``position`` in the given order, and return the result with its row count."""
    ordered = stage(
        df.orderBy(*order_by).withColumn("_row", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_row", _ROW_BITS).cast("int")

    # Collects only one row per shuffle partition, regardless of table size.
    sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    first_positions = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")

    position = F.get(first_positions, partition_id) + F.col("_row") % (1 << _ROW_BITS)
    return ordered.withColumn("position", position).drop("_row"), sum(sizes.values())


def sequence_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number each group's rows in ascending order, supporting arbitrarily large groups.

    Adds ``position``, the 1-based row number within the group, and ``following``, a struct with the
    ``order_by`` columns of the group's next row, or null for its last row. Keys must not be null.
    """
    partitioned = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    sort_key = F.struct(*order_by)

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    boundaries = (
        partitioned.groupBy(*partition_keys)
        .agg(F.count("*").alias("_size"), F.min(sort_key).alias("_first"))
        .select(
            *partition_keys,
            (F.sum("_size").over(group_window) - F.col("_size")).alias("_before"),
            F.lead("_first").over(group_window).alias("_after"),
        )
        .filter("_before > 0 OR _after IS NOT NULL")
    )

    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    numbered = partitioned.withColumns(
        {
            "position": F.row_number().over(local_window),
            "following": F.lead(sort_key).over(local_window),
        }
    )
    # Only a partition's first and last groups can cross its boundaries, so the broadcast has at
    # most two rows per partition.
    return (
        numbered.join(F.broadcast(boundaries), partition_keys, "left")
        .withColumns(
            {
                "position": F.expr("position + coalesce(_before, 0)"),
                "following": F.coalesce("following", "_after"),
            }
        )
        .drop("_slice", "_before", "_after")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``position``.

    For a small ``k`` Spark also applies the limit before the shuffle, so a skewed group sends at
    most ``k`` rows from each task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)
