"""Stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.staging import checkpoint
from termloom.operators.joins import union_tables


def sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int,
    max_bytes_per_label: int = 16 << 20,
) -> DataFrame:
    """Return a bounded, deterministic sample per label: ``doc_id``, full ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, as are
    ids that have both. Texts are deduplicated within each label, and any text over a quarter of the
    byte budget is dropped, so neither duplicates nor oversized texts can dominate the sample. Null
    text is treated as empty.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    sampled_labels = union_tables(
        valid_labels.filter(f"label = {label}")
        .orderBy(*sample_order)
        .limit(max_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("label").orderBy(*sample_order)
    )
    return checkpoint(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= max_bytes_per_label // 4)
        .groupBy("label", "text")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("bytes_so_far", cumulative_bytes)
        .filter(F.col("bytes_so_far") <= max_bytes_per_label)
        .select("doc_id", "text", "label")
        .repartition("doc_id")
    )
