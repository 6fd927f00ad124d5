"""Weighted source mixing that fits each source's budget exactly by solving a subset sum.

A source whose target exceeds its size is first repeated for as many full epochs as fit. The
remaining budget is filled from a histogram of the source's exact document lengths. Most of it is
allocated proportionally to preserve the length distribution, and the rest by a bounded knapsack.
A seeded random order then determines which documents of each length are sampled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.staging import checkpoint
from termloom.operators.joins import join
from termloom.operators.ranking import number_rows, sequence_groups

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_QUOTA_SCHEMA = "source_key string, size long, source_size long, target double, epochs int, quota long"


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name, defaulting to 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = number_rows(sources, [F.col("source").asc_nulls_last()])
        weight_idx = ((F.col("position") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.lit([float(w) for w in weights]), weight_idx)
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    fraction: float = 1.0,
    max_epochs: int = 3,
    size_of: Callable[[Column], Column] = word_count,
    seed: int = 1,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``fraction`` times the corpus size is split across sources by weight. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never
    sampled. Rows with null or duplicate ids are treated as ordinary documents. The result is
    independent of row order and partitioning.
    """
    doc_sizes = checkpoint(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
            size_of(F.col("text")).cast("bigint").alias("size"),
        )
    )
    histogram = checkpoint(
        doc_sizes.groupBy("source", "source_key", "size").agg(F.count("*").alias("n"))
    )
    sources = histogram.groupBy("source", "source_key").agg(
        F.expr("sum(size * n) AS source_size")
    )
    targets = _compute_source_targets(
        checkpoint(weight_fn(sources)), fraction, max_epochs
    )

    # Each group has one row per distinct length, so its size is bounded by its maximum word count.
    quotas = (
        join(histogram.drop("source"), targets, "source_key")
        .groupBy("source_key")
        .applyInArrow(lambda group: _compute_source_quotas(group, seed), _QUOTA_SCHEMA)
    )
    with_sort_key = doc_sizes.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    ranked = sequence_groups(with_sort_key, ["source_key", "size"], ["draw", "doc_id"])
    return join(ranked.drop("following"), quotas, ["source_key", "size"]).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "if(size = 0, 0, epochs + int(position <= quota)) AS copies",
    )


def mix_sources(
    docs: DataFrame, weight_fn: WeightFunction, **options: object
) -> DataFrame:
    """Build the mixed corpus by replicating rows per ``plan_mix``, with a one-based ``epoch``.

    An existing ``epoch`` column is replaced. The plan cannot distinguish rows with the same id,
    source and size, so each of them gets their rounded average number of copies.
    """
    size = options.get("size_of", word_count)(docs["text"])
    plan = checkpoint(
        plan_mix(docs, weight_fn, **options)
        .groupBy("doc_id", "source", "size")
        .agg(F.expr("int(round(avg(copies))) AS copies"))
        .filter("copies > 0")
    )
    join_conditions = [
        docs[name].eqNullSafe(plan[name]) for name in ("doc_id", "source")
    ]
    docs = docs.drop("epoch")
    return docs.join(plan, [*join_conditions, (size - plan["size"]) == 0]).select(
        docs["*"], F.explode(F.sequence(F.lit(1), plan["copies"])).alias("epoch")
    )


def _compute_source_targets(
    sources: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise the target per unit weight until no new source is capped."""
    cap = F.col("source_size") * max_epochs
    level, n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * level >= cap
        totals = sources.agg(
            F.count_if(is_capped).alias("n_capped"),
            (
                F.sum("source_size") * fraction
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("left"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("weight"),
        ).first()
        if totals.n_capped == n_capped or not totals.weight:
            target = F.least(F.col("weight") * level, cap.cast("double"))
            return sources.select("source_key", "source_size", target.alias("target"))
        level = max(level, totals.left / totals.weight)
        n_capped = totals.n_capped


def _compute_source_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    histogram = histogram.sort_by("size")
    source_size = histogram["source_size"][0].as_py()
    target = histogram["target"][0].as_py()
    epochs, budget = divmod(round(target), max(source_size, 1))
    quotas = fit_budget(
        histogram["size"].to_pylist(), histogram["n"].to_pylist(), budget, seed
    )
    return (
        histogram.select(["source_key", "size", "source_size", "target"])
        .append_column("epochs", pa.array([epochs] * len(histogram), pa.int32()))
        .append_column("quota", pa.array(quotas, pa.int64()))
    )


def fit_budget(
    sizes: Sequence[int],
    counts: Sequence[int],
    budget: int,
    seed: int,
    reserve: int = 1 << 16,
) -> list[int]:
    """Return the number of documents to sample per size so the total is closest to ``budget``.

    The knapsack solver fills the last ``reserve`` words, or twice the largest size if greater.
    The rest is allocated proportionally, with rounding errors carried over to smaller sizes.
    """
    total_size = sum(size * count for size, count in zip(sizes, counts))
    bulk_budget = max(0, budget - max(reserve, 2 * max(sizes)))
    quotas, cum_size, allocated = [0] * len(sizes), 0, 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if sizes[i]:
            cum_size += sizes[i] * counts[i]
            quotas[i] = min(
                counts[i],
                (bulk_budget * cum_size // total_size - allocated) // sizes[i],
            )
            allocated += quotas[i] * sizes[i]

    available = [count - quota for count, quota in zip(counts, quotas)]
    return [
        a + b
        for a, b in zip(
            quotas, _solve_knapsack(sizes, available, budget - allocated, seed)
        )
    ]


def _solve_knapsack(
    sizes: Sequence[int], counts: Sequence[int], budget: int, seed: int
) -> list[int]:
    """Solve bounded subset sum by binary splitting: bundles of 1, 2, 4, ... can form any count."""
    limit = budget + min(budget, max(sizes))
    bundles = []
    for size_idx, (size, count) in enumerate(zip(sizes, counts)):
        remaining = min(count, limit // size) if size else 0
        n = 1
        while remaining:
            bundles.append((size_idx, min(n, remaining)))
            remaining = remaining - min(n, remaining)
            n = 2 * n
    bundles = [
        bundles[i] for i in np.random.RandomState(seed).permutation(len(bundles))
    ]

    reachable = np.arange(limit + 1) == 0
    last_bundle = np.zeros(limit + 1, np.int32)
    for bundle_idx, (size_idx, n) in enumerate(bundles):
        if reachable[budget]:
            break
        bundle_size = n * sizes[size_idx]
        new_sums = (
            np.flatnonzero(reachable[:-bundle_size] & ~reachable[bundle_size:])
            + bundle_size
        )
        reachable[new_sums], last_bundle[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    remaining_sum = int(sums[np.abs(sums - budget).argmin()])
    quotas = [0] * len(sizes)
    while remaining_sum:
        size_idx, n = bundles[last_bundle[remaining_sum]]
        quotas[size_idx] += n
        remaining_sum -= n * sizes[size_idx]
    return quotas
