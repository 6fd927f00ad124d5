"""Exact best-match search between token sets, using Jaccard similarity.

Identical sets are deduplicated first. The search then uses two strategies:

* Short sets, which cover nearly all names, are joined on their subsets. Among the targets that
  share a given subset with a probe, the smallest is the most similar, so only one target per
  subset is kept. This avoids pairwise comparison, however many names are similar.
* Long sets have too many subsets, so pairs involving one use prefix filtering: two sets with
  enough overlap must share one of their rarest tokens. Candidates are pruned by set size and token
  position before their tokens are compared, and a tiled join handles skewed tokens.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import join, union_tables
from termloom.operators.pairs import tiled_join
from termloom.operators.parallel import stage_all
from termloom.operators.staging import stage

# At a threshold of 0.6, a set of this size has 386 subsets that meet the minimum overlap.
MAX_SHORT_SET_SIZE = 10


def best_matches(
    probes: DataFrame, targets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each probe's most similar target, if the similarity is at least ``threshold``.

    Both inputs have ``id`` and ``words``, a sorted array of distinct tokens. The result has
    the probe's ``id``, ``match_id`` and ``similarity``; ties go to the smallest id.
    """
    probes, targets = stage_all(
        probes.filter("size(words) > 0"),
        targets.filter("size(words) > 0").groupBy("words").agg(F.min("id").alias("id")),
    )
    distinct_probes = probes.groupBy("words").agg(F.min("id").alias("id"))
    overlaps = union_tables(
        strategy(distinct_probes, targets, threshold)
        for strategy in (_match_by_subsets, _match_by_prefix_filter)
    )
    top_matches = (
        overlaps.filter(_meets_threshold("n_shared", threshold))
        .withColumn(
            "similarity", F.expr("n_shared / (probe_size + target_size - n_shared)")
        )
        .groupBy("probe")
        .agg(
            F.expr(
                "min_by(struct(match_id, similarity), struct(-similarity, match_id)) AS best"
            )
        )
    )
    matches_by_set = distinct_probes.withColumnRenamed("id", "probe").join(
        top_matches, "probe"
    )
    return join(probes, matches_by_set, "words").select("id", "best.*")


def _meets_threshold(overlap_expr: str, threshold: Fraction) -> str:
    union_size_expr = f"(probe_size + target_size - {overlap_expr})"
    return f"{overlap_expr} * {threshold.denominator} >= {union_size_expr} * {threshold.numerator}"


def _min_overlap(size: str, threshold: Fraction) -> Column:
    """Return the minimum number of tokens a set of this size must share to meet the threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return F.expr(f"int(({size} * {numerator} + {denominator - 1}) DIV {denominator})")


def _match_by_subsets(
    probes: DataFrame, targets: DataFrame, threshold: Fraction
) -> DataFrame:
    def build_masks_sql(size: int) -> str:
        masks = (
            mask for mask in range(1, 1 << size) if mask.bit_count() >= size * threshold
        )
        return f"array({', '.join(map(str, masks))})"

    masks_by_size = ", ".join(map(build_masks_sql, range(1, MAX_SHORT_SET_SIZE + 1)))
    subset_masks = F.expr(f"get(array({masks_by_size}), size(words) - 1)")

    def explode_subsets(token_sets: DataFrame) -> DataFrame:
        return (
            token_sets.filter(F.size("words") <= MAX_SHORT_SET_SIZE)
            .withColumn("mask", F.explode(subset_masks))
            .selectExpr(
                "xxhash64(filter(words, (word, i) -> bit_get(mask, i) = 1)) AS subset",
                "bit_count(mask) AS n_shared",
                "size(words) AS size",
                "id",
            )
        )

    smallest_targets = (
        explode_subsets(targets)
        .groupBy("subset")
        .agg(F.expr("min(struct(size AS target_size, id AS match_id)) AS target"))
    )
    return join(explode_subsets(probes), smallest_targets, "subset").selectExpr(
        "id AS probe", "size AS probe_size", "n_shared", "target.*"
    )


def _match_by_prefix_filter(
    probes: DataFrame, targets: DataFrame, threshold: Fraction
) -> DataFrame:
    min_set_size = math.ceil((MAX_SHORT_SET_SIZE + 1) * threshold)
    tokens = (
        probes.withColumn("is_probe", F.lit(True))
        .unionByName(targets.withColumn("is_probe", F.lit(False)))
        .filter(F.size("words") >= min_set_size)
        .selectExpr("is_probe", "id", "size(words) AS size", "explode(words) AS word")
    )
    frequencies = tokens.groupBy("word").agg(
        F.expr("count_if(is_probe) * double(count_if(NOT is_probe)) AS n_pairs")
    )
    # Drop tokens found on only one side: they cannot match, but still count toward the set size.
    sorted_sets = stage(
        join(tokens, frequencies.filter("n_pairs > 0"), "word")
        .groupBy("is_probe", "id", "size")
        .agg(
            F.expr("sort_array(collect_list(struct(n_pairs, word))).word AS shareable")
        )
    )
    prefix_length = F.greatest(
        F.size("shareable") - _min_overlap("size", threshold) + 1, F.lit(0)
    )
    prefix_token = F.posexplode(F.slice("shareable", 1, prefix_length))

    probe_prefixes = (
        sorted_sets.filter("is_probe")
        .select("id", "size", "shareable", prefix_token)
        .toDF("probe", "probe_size", "probe_words", "probe_at", "word")
    )
    target_prefixes = (
        sorted_sets.filter("NOT is_probe")
        .groupBy("shareable")
        .agg(F.expr("min(struct(size, id)) AS smallest"))
        .select("smallest.*", "shareable")
        .select("id", "size", "shareable", prefix_token)
        .toDF("match_id", "target_size", "target_words", "target_at", "word")
    )
    # Short probes only need long targets, since the subset join already covers short targets.
    long_target_flags = (
        f"if(probe_size > {MAX_SHORT_SET_SIZE}, array(true, false), array(true))"
    )
    candidates = tiled_join(
        probe_prefixes.withColumn("long_target", F.explode(F.expr(long_target_flags))),
        target_prefixes.withColumn(
            "long_target", F.col("target_size") > MAX_SHORT_SET_SIZE
        ),
        ["word", "long_target"],
    )
    # Positional filter: in both sets, all other shared tokens follow the rarest shared token.
    max_overlap = "least(size(probe_words) - probe_at, size(target_words) - target_at)"
    return candidates.filter(_meets_threshold(max_overlap, threshold)).selectExpr(
        "probe",
        "probe_size",
        "size(array_intersect(probe_words, target_words)) AS n_shared",
        "target_size",
        "match_id",
    )
