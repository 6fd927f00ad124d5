"""Propagation of values along graph edges until convergence.

Shortest distances, nearest seeds, minimum reachable labels and sketches of a node's descendants
are all instances of this computation. Messages to a node are combined map-side before the shuffle,
so a high-degree node receives one row per task rather than one per edge.

There is no depth limit. Each pass covers several hops with a single shuffle of the value table,
and stores only the values that changed. If a graph turns out to be deep, each further pass adds
shortcut edges four times as long as the previous ones, so the number of passes for a long chain is
logarithmic in its length. Shortcuts represent real paths and never change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import join, filter_not_null, union_tables
from termloom.operators.staging import AppendOnlyTable, stage, stage_and_count

Merge = Callable[[Column], Column]
Extend = Callable[[Column, Column], Column]

HOPS_PER_PASS = 4
PASSES_WITHOUT_SHORTCUTS = 5


def unchanged(value: Column, _step: Column) -> Column:
    """Return ``value`` as is; the identity function for ``extend``."""
    return value


def propagate(
    seeds: DataFrame,
    edges: DataFrame,
    *,
    merge: Merge = F.min,
    extend: Extend = unchanged,
    by: Sequence[str] = (),
) -> DataFrame:
    """Propagate seed values to every reachable node, merging the values from all paths.

    Args:
        seeds: The ``by`` columns, ``node`` and ``value``.
        edges: ``source``, ``target`` and, if ``extend`` needs it, ``step``. An edge that has some
            of the ``by`` columns propagates only the values that match it on those columns.
        merge: An aggregate that ignores nulls and duplicates, such as ``min``.
        extend: Returns a value after traversing an edge, or null if the edge blocks it. It must be
            associative, since it is also used to combine two steps into one.
        by: Columns that identify independent searches.

    Returns:
        A staged DataFrame with the ``by`` columns, ``node`` and ``value``.
    """
    keys = [*by, "node"]
    group_keys = [column for column in by if column in edges.columns]
    if "step" not in edges.columns:
        edges = edges.withColumn("step", F.lit(True))
    edges = stage(
        edges.filter("source <> target").select(*group_keys, "source", "target", "step")
    )
    shortcuts = _generate_shortcut_edges(edges, group_keys, extend)
    values = AppendOnlyTable(seeds.sparkSession)
    updates, n_pending = values.add(seeds.selectExpr(*keys, "value", "true AS pending"))

    incoming_value = merge(extend(F.col("value"), F.col("step"))).alias("value")
    merged_value = merge(F.col("value"))

    def changed_since(hop: int) -> Column:
        return ~merged_value.eqNullSafe(
            merge(F.expr(f"CASE WHEN hop < {hop} THEN value END"))
        )

    n_passes = 0
    while n_pending:
        if (
            n_passes >= PASSES_WITHOUT_SHORTCUTS
            and (new_edges := next(shortcuts, None)) is not None
        ):
            edges = edges.unionByName(new_edges)
        out_edges = filter_not_null(
            edges, *group_keys, "source", "target"
        ).withColumnRenamed("source", "node")
        frontier = updates.filter("pending").drop("pending")
        messages = [values.rows.selectExpr(*keys, "value", "0 AS hop")]
        for hop in range(1, HOPS_PER_PASS + 1):
            frontier = (
                join(frontier, out_edges, [*group_keys, "node"])
                .groupBy(*by, "target")
                .agg(incoming_value)
                .toDF(*keys, "value")
                .dropna()
            )
            messages.append(frontier.withColumn("hop", F.lit(hop)))
        # Only updates from the last hop are pending; earlier ones have already been propagated.
        flags = changed_since(HOPS_PER_PASS).alias("pending"), changed_since(1).alias(
            "changed"
        )
        merged = (
            union_tables(messages)
            .groupBy(*keys)
            .agg(merged_value.alias("value"), *flags)
        )
        updates, n_pending = values.add(
            merged.filter("changed").drop("changed"), F.col("pending")
        )
        n_passes += 1
    result = stage(values.rows.groupBy(*keys).agg(merged_value.alias("value")))
    values.clear()
    return result


def _generate_shortcut_edges(
    edges: DataFrame, group_keys: Sequence[str], extend: Extend
) -> Iterator[DataFrame]:
    """Yield shortcut edges for paths of length 4, 16, 64, ... using pointer jumping.

    Paths follow one selected outgoing or incoming edge per node, so each batch has at most two
    rows per node regardless of graph density.
    """
    selected_edges = union_tables(
        edges.groupBy(*group_keys, endpoint)
        .agg(F.min(F.struct(*edges.columns)).alias("edge"))
        .select("edge.*", F.lit(endpoint).alias("chosen_by"))
        for endpoint in ("source", "target")
    )
    shortcuts, n_shortcuts = stage_and_count(selected_edges)
    path_length = 1
    # Cycles would produce ever longer shortcuts, but any simple path has fewer edges than this.
    max_path_length = n_shortcuts
    while n_shortcuts and path_length < max_path_length:
        for _ in range(2):
            first_hop = shortcuts.withColumnsRenamed(
                {"target": "via", "step": "first_step"}
            )
            second_hop = shortcuts.withColumnRenamed("source", "via")
            shortcuts = (
                join(first_hop, second_hop, [*group_keys, "chosen_by", "via"])
                .withColumn("step", extend(F.col("first_step"), F.col("step")))
                .filter("source <> target AND step IS NOT NULL")
                .select(*selected_edges.columns)
            )
            path_length *= 2
        shortcuts, n_shortcuts = stage_and_count(shortcuts)
        yield shortcuts.drop("chosen_by")


def shortest_distances(
    seeds: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the minimum hop count from any seed to each reachable node.

    ``seeds`` has the ``by`` columns and ``node``. The result has those columns plus ``distance``,
    which is 0 for the seeds themselves.
    """
    reached = propagate(
        seeds.withColumn("value", F.expr("0L")),
        edges.withColumn("step", F.expr("1L")),
        extend=add,
        by=by,
    )
    return reached.selectExpr(*by, "node", "CAST(value AS int) AS distance")
