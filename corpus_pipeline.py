"""Build a training mix from raw documents: filter, deduplicate, decontaminate, pseudonymize, mix.

Each stage takes a Spark session, the output of the previous stage, and the data directory that
contains ``labels`` and ``benchmark``. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.llm.decontamination import drop_contaminated
from termloom.llm.jobs import SOURCE_WEIGHTS, get_pseudonym_key, build_quality_model
from termloom.llm.mixing import mix_sources
from termloom.llm.near_duplicates import drop_near_duplicates
from termloom.llm.pseudonyms import pseudonymize
from termloom.llm.quality import drop_low_quality
from termloom.llm.staging import checkpoint
from termloom.llm.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, or keep all if none are labelled.

    Each row is scored on its full text only. Null text is treated as empty.
    """
    return drop_low_quality(docs, build_quality_model(spark, docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first.

    Exact duplicate rows collapse to one. Rows with a null id or no words are never treated as
    near-duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows and the length of each text."""
    return pseudonymize(docs, get_pseudonym_key(spark))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, numbered by ``epoch``, to match the source weights.

    Texts with no words are excluded. A null source is weighted like any other.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_pseudonyms", replace_personal_data),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
