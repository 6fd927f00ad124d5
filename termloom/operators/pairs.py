"""Many-to-many joins with output skew, where a key has few input rows but a huge output.

Adaptive query execution detects skew from a partition's input size, so it would leave such a key
to a single task. This module counts the rows per key first and salts keys with too many pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import anti_join, join, filter_not_null
from termloom.operators.staging import stage_and_count

TILE_SIDE = 1000


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join, salting hot keys into tiles of about ``TILE_SIDE`` rows from each side.

    Both sides are read more than once, so they should be staged unless they are cheap to recompute.
    """
    combined = left.selectExpr(*keys, "1 AS n_left").union(right.selectExpr(*keys, "0"))
    grid_sizes = (
        filter_not_null(combined, *keys)
        .groupBy(*keys)
        .agg(
            F.expr(f"sum(n_left) / {TILE_SIDE} AS _height"),
            F.expr(f"sum(1 - n_left) / {TILE_SIDE} AS _width"),
        )
    )
    hot_keys, n_hot = stage_and_count(grid_sizes.filter("_height * _width > 1"))
    if not n_hot:
        return join(left, right, keys)

    # An explicit partition count stops AQE from coalescing the small tiles.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*keys, "_height", "_width"]

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            join(df, hot_keys, keys)
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), F.ceil(salt_col)))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.ceil(replica_col) - 1))
            )
            .repartition(n_partitions, *salted_keys)
        )

    salted = add_salt(left, "_height", "_width").join(
        add_salt(right, "_width", "_height"), salted_keys
    )
    unsalted = join(
        anti_join(left, hot_keys.select(*keys), keys, unique=True), right, keys
    )
    return unsalted.unionByName(salted.drop("_height", "_width"))
