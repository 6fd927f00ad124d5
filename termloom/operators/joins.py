"""Skew-safe joins for data in which one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both sides
come directly from a shuffle and the next operator does not rely on the join's partitioning. A join
to a table that was just aggregated by the join key, or one followed by an aggregation on it,
silently loses that optimization, and those are the most common joins in this project.

``join`` therefore adds the hash of the key as an extra join key. No adjacent operator is
partitioned that way, so the join gets its own shuffles and can always be split. No join hint is
set: Spark still broadcasts a side whose size is below the threshold, avoiding the shuffle
entirely.

Joins with one row per key on both sides cannot be skewed and use ``DataFrame.join`` directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Keys = str | Sequence[str]

_KEY_HASH = "_key_hash"
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily base automatic broadcast joins on AQE runtime statistics only.

    Otherwise Spark estimates table size from file size, which for repetitive numeric data can be a
    hundredth of the in-memory size.
    """
    saved_conf = {
        key: spark.conf.get(key, None)
        for key in (_BROADCAST_THRESHOLD_KEY, _AQE_BROADCAST_THRESHOLD_KEY)
    }
    spark.conf.set(
        _AQE_BROADCAST_THRESHOLD_KEY,
        saved_conf[_AQE_BROADCAST_THRESHOLD_KEY]
        or spark.conf.get(_BROADCAST_THRESHOLD_KEY),
    )
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
    try:
        yield
    finally:
        for key, value in saved_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _key_names(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def join(
    left: DataFrame, right: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Equi-join on columns present on both sides. Null keys never match.

    Inner joins tolerate hot keys on both sides; other join types only on the left side.
    """
    key_names = _key_names(keys)
    key_hash = F.expr(f"hash({', '.join(key_names)})")
    left, right = (side.withColumn(_KEY_HASH, key_hash) for side in (left, right))
    return left.join(right, [_KEY_HASH, *key_names], how).drop(_KEY_HASH)


def _key_set(keys_df: DataFrame, keys: Keys, unique: bool) -> DataFrame:
    # AQE cannot split the right side of these joins, so deduplicate it first.
    renamed = keys_df.toDF(*_key_names(keys))
    return renamed if unique else renamed.distinct()


def semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Keys, *, unique: bool = False
) -> DataFrame:
    """Return the rows whose ``keys`` appear in ``keys_df``, matching its columns by position.

    Set ``unique`` to save a shuffle when ``keys_df`` is known to have no duplicates.
    """
    return join(df, _key_set(keys_df, keys, unique), keys, "left_semi")


def anti_join(
    df: DataFrame, keys_df: DataFrame, keys: Keys, *, unique: bool = False
) -> DataFrame:
    """Return the rows that ``semi_join`` would drop, including all rows with a null key."""
    return join(df, _key_set(keys_df, keys, unique), keys, "left_anti")


def flag_matches(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Keys,
    flag_col: str,
    *,
    unique: bool = False,
) -> DataFrame:
    """Add the column ``flag_col``: true for rows that ``semi_join`` would keep, otherwise false."""
    flags = _key_set(keys_df, keys, unique).withColumn(flag_col, F.lit(True))
    return join(df, flags, keys, "left").withColumn(flag_col, F.isnotnull(flag_col))


def skew_safe_left_join(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Left join to a table that may also have hot keys.

    AQE cannot split the right side, so matched and unmatched rows are computed separately.
    """
    unmatched = anti_join(left, right.select(*_key_names(keys)), keys)
    return union_tables([join(left, right, keys), unmatched])


def with_group_aggregates(df: DataFrame, keys: Keys, *aggregates: Column) -> DataFrame:
    """Add group aggregates to each row, avoiding a window function's single task per group.

    ``df`` is read twice, so it should be staged unless it is cheap to recompute.
    """
    return join(df, df.groupBy(*_key_names(keys)).agg(*aggregates), keys)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows in which all the given columns are non-null.

    Unlike ``dropna``, this filter is pushed down to the scan. Joins infer the same filter for their
    keys, so applying it up front also keeps two uses of a plan identical and lets Spark reuse it.
    """
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
