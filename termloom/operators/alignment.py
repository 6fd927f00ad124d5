"""Word alignment: learn translation probabilities from parallel texts (IBM Model 1)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.operators.joins import join, with_group_aggregates
from termloom.operators.staging import ScratchTable, stage


def align_words(
    pairs: DataFrame, iterations: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the ``probability`` of each ``target_word`` given each co-occurring ``source_word``.

    ``pairs`` has the sets ``source_words`` and ``target_words``, plus the ``by`` columns when
    training several models at once. Each expectation-maximization (EM) iteration splits a count of
    1 per target word across the pair's source words, in proportion to the current probabilities.
    The initial probabilities are uniform.
    """
    word_pair_keys = [*by, "source_word", "target_word"]
    cooccurrences = stage(
        pairs.groupBy(*by, "source_words", "target_words")
        .agg(F.count("*").alias("copies"))
        .withColumn("pair", F.monotonically_increasing_id())
        .withColumn("target_word", F.explode("target_words"))
        .withColumn("source_word", F.explode("source_words"))
        .select("pair", "copies", *word_pair_keys)
    )
    # Each window partition is bounded by the number of words in a single text.
    target_window = Window.partitionBy("pair", "target_word")
    expected_count = F.expr("copies * probability") / F.sum("probability").over(
        target_window
    )

    scratch = ScratchTable(pairs.sparkSession)
    scored = cooccurrences.withColumn("probability", F.lit(1.0))
    model = scored.select(*word_pair_keys, "probability").distinct()
    for _ in range(iterations):
        alignments = scored.withColumn("share", expected_count)
        counts = alignments.groupBy(*word_pair_keys).agg(F.sum("share").alias("got"))
        with_totals = with_group_aggregates(
            counts, [*by, "source_word"], F.sum("got").alias("total")
        )
        model = scratch.store(
            with_totals.selectExpr(*word_pair_keys, "got / total AS probability")
        )
        scored = join(cooccurrences, model, word_pair_keys)
    return model
