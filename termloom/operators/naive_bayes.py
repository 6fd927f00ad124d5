"""Leave-one-out Naive Bayes: no example is scored by a model trained on its label.

The model is a table of counts, so leaving an example out is only a subtraction. Every example gets
a held-out prediction from a single aggregation, whereas cross-validation would train once per fold.
The model is joined to the examples and never collected to the driver.

*Samples* have ``example``, ``label`` (null if unknown) and ``features``, an array of strings. An
example may span several rows. If there is a ``group`` column, each group is held out as a
whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import join, union_tables
from termloom.operators.staging import stage, stage_and_count

# Every example has this feature, so its counts are the class sizes.
_BIAS_FEATURE = "xxhash64('')"

# Logarithms are summed as fixed-point integers, so results do not depend on summation order.
_FIXED_POINT_SCALE = 1e9


def _held_out_scores(samples: DataFrame, smoothing: float) -> DataFrame:
    """Compute the log ``prior`` and log ``evidence`` of each example's ``candidate`` labels.

    Counts are smoothed towards the class priors (an m-estimate with weight ``smoothing``). A
    feature then gives no evidence for a class it never occurs with, so only the labels that share
    a feature with the example need scoring, plus the two most frequent as a fallback. Every
    example also gets a row with a null candidate.
    """
    hashed_feature = F.expr(
        "explode(transform(array_append(features, ''), f -> xxhash64(f)))"
    )
    occurrences, n_labelled = stage_and_count(
        samples.withColumn("feature", hashed_feature).drop("features").distinct(),
        F.expr(f"feature = {_BIAS_FEATURE} AND label IS NOT NULL"),
    )
    labelled = occurrences.filter("label IS NOT NULL")
    counts = labelled.groupBy("feature", F.col("label").alias("candidate")).count()
    class_sizes = counts.filter(f"feature = {_BIAS_FEATURE}")
    fallback = (
        class_sizes.orderBy(F.desc("count"), "candidate")
        .limit(2)
        .withColumn("count", F.lit(0))
    )
    model = join(
        counts.filter(f"feature <> {_BIAS_FEATURE}").union(fallback),
        class_sizes.selectExpr("candidate", "count AS size"),
        "candidate",
    )

    scores = (
        join(_with_held_out_counts(occurrences, labelled), stage(model), "feature")
        .selectExpr(
            "example",
            "label",
            "candidate",
            "greatest(count - zeroifnull(try_element_at(own, candidate)), 0) AS seen",
            "size - zeroifnull(try_element_at(own_sizes, candidate)) AS size",
            f"{n_labelled} - nvl(aggregate(map_values(own_sizes), 0L, (a, b) -> a + b), 0) AS n",
        )
        .filter("size > 0")
        .groupBy("example", "label", "candidate")
        .agg(
            F.expr("ln(max(size / n)) AS prior"),
            F.expr(
                f"sum(bigint({_FIXED_POINT_SCALE}D * log1p(seen / ({smoothing}D * size / n)))) / {_FIXED_POINT_SCALE}D"
            ).alias("evidence"),
        )
    )
    return union_tables(
        [
            scores,
            occurrences.filter(f"feature = {_BIAS_FEATURE}").select("example", "label"),
        ]
    )


def _with_held_out_counts(occurrences: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add the held-out examples' per-label contributions to the feature counts and class sizes."""
    if "group" not in occurrences.columns:
        example_counts = F.expr("CASE WHEN label IS NOT NULL THEN map(label, 1L) END")
        return occurrences.withColumns(
            {"own": example_counts, "own_sizes": example_counts}
        )
    group_counts = (
        labelled.groupBy("group", "feature", "label")
        .count()
        .groupBy("group", "feature")
        .agg(F.expr("map_from_entries(collect_list(struct(label, count))) AS own"))
    )
    group_sizes = group_counts.filter(f"feature = {_BIAS_FEATURE}").selectExpr(
        "group", "own AS own_sizes"
    )
    return join(
        join(occurrences, group_counts, ["group", "feature"], "left"),
        group_sizes,
        "group",
        "left",
    )


def predict(
    samples: DataFrame, *, smoothing: float, balanced: bool = False
) -> DataFrame:
    """Return each ``example`` with its ``label`` and its ``predicted`` label.

    The prediction is null if no other example is labelled. ``balanced`` uses uniform class priors,
    so that minority classes are not suppressed.
    """
    score = "evidence" if balanced else "prior + evidence"
    rank = f"CASE WHEN candidate IS NOT NULL THEN struct(evidence = 0, -({score}), candidate) END"
    return (
        _held_out_scores(samples, smoothing)
        .groupBy("example", "label")
        .agg(F.expr(f"min_by(candidate, {rank}) AS predicted"))
    )


def probability(samples: DataFrame, *, smoothing: float) -> DataFrame:
    """Return each ``example`` with its Boolean ``label`` and positive-class ``probability``."""
    return (
        _held_out_scores(samples, smoothing)
        .groupBy("example", "label")
        .agg(
            F.expr("max(if(candidate, prior + evidence, NULL)) AS yes"),
            F.expr("max(if(NOT candidate, prior + evidence, NULL)) AS no"),
        )
        .selectExpr(
            "example",
            "label",
            """CASE WHEN yes IS NULL AND no IS NULL THEN 0.5D
                    WHEN yes IS NULL THEN 0D
                    WHEN no IS NULL THEN 1D
                    ELSE 1 / (1 + exp(no - yes)) END AS probability""",
        )
    )
