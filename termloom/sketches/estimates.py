"""Approximate distinct counts, quantiles and frequent items using Spark's mergeable sketches.

Each task builds partial sketches from its own rows, and only the sketches are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.hierarchy.ancestry import upward
from termloom.operators.joins import join, filter_not_null
from termloom.operators.propagation import propagate
from termloom.operators.ranking import number_rows

# A theta sketch of size n is exact up to 2^n values; above that, its standard error is 2^(-n/2).
DIALECT_SKETCH_SIZE = 14
DESCENDANT_SKETCH_SIZE = 11

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def dialect_coverage(terms: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the concepts covered by each dialect pair.

    A dialect paired with itself gives its own concept count. The terms are scanned once to build
    one sketch per dialect.
    """
    sketch_agg = F.theta_sketch_agg(
        F.xxhash64("concept_id"), DIALECT_SKETCH_SIZE
    ).alias("sketch")
    sketches = filter_not_null(terms, "concept_id", "lc").groupBy("lc").agg(sketch_agg)
    dialects, n_dialects = number_rows(sketches, ["lc"])
    left_df = dialects.selectExpr(
        "lc AS lc_a",
        "sketch AS a",
        f"explode(sequence(position, {n_dialects})) AS position",
    )
    right_df = dialects.selectExpr("lc AS lc_b", "sketch AS b", "position")
    return join(left_df, right_df, "position").select(
        "lc_a",
        "lc_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", DIALECT_SKETCH_SIZE)).alias(
            "n_either"
        ),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("n_both"),
    )


def term_length_quantiles(texts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 term lengths per source table, with the exact count and maximum."""
    quantiles = F.percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        texts.filter("term IS NOT NULL")
        .select("source_table", F.length("term").alias("length"))
        .groupBy("source_table")
        .agg(
            F.count("*").alias("n_terms"),
            F.max("length").alias("max_length"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def frequent_destinations(
    relationships: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Estimate row counts for destinations found in at least a ``min_support`` fraction of rows.

    There are no false negatives, and no destination below ``min_support - tolerance`` is reported.
    The error in each count is less than ``tolerance`` times the total row count.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of all rows: under half the tolerance.
    max_items_tracked = math.ceil(8 / tolerance)
    top_k = math.ceil(1 / (min_support - tolerance))
    summary = relationships.filter("destination_id IS NOT NULL").selectExpr(
        f"approx_top_k(destination_id, {top_k}, {max_items_tracked}) AS top",
        "count(*) AS n_all",
    )
    return (
        summary.selectExpr("inline(top) AS (destination_id, n_rows)", "n_all")
        .filter(F.col("n_rows") >= F.col("n_all") * (min_support - tolerance / 2))
        .drop("n_all")
    )


def descendant_counts(concepts: DataFrame, links: DataFrame) -> DataFrame:
    """Estimate each concept's number of descendants among ``concepts``.

    Sketches are propagated up the hierarchy and merged at each node. This avoids materializing
    concept-ancestor pairs and counts each descendant once, even if reachable by multiple paths.
    """
    node_sketch = F.theta_sketch_agg(F.xxhash64("node"), DESCENDANT_SKETCH_SIZE).alias(
        "value"
    )
    subtree_sketches = propagate(
        concepts.toDF("node").groupBy("node").agg(node_sketch),
        upward(links),
        merge=lambda sketch: F.theta_union_agg(sketch, DESCENDANT_SKETCH_SIZE),
    )
    counts = subtree_sketches.selectExpr(
        "node AS concept_id", "theta_sketch_estimate(value) - 1 AS n_descendants"
    )
    return concepts.join(counts, "concept_id")
