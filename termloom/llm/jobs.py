"""Jobs that run the corpus operators with production settings on tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.decontamination import find_contamination
from termloom.llm.mixing import cyclic_weights, plan_mix
from termloom.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from termloom.llm.pseudonyms import pseudonymize_text
from termloom.llm.quality import QualityModel, score_quality, train_quality_model
from termloom.llm.repeats import remove_repeated_substrings
from termloom.llm.tables import read_table
from termloom.llm.toxicity import score_toxicity, train_toxicity_model
from termloom.llm.vector_search import build_index, search
from termloom.llm.warc import read_warc, resolve_revisits, write_warc
from termloom.operators.staging import scratch_path

SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])
KEY_SETTING = "spark.termloom.pseudonyms.secret"

_TRIAL_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Read ``KEY_SETTING`` from the Spark config, falling back to an insecure trial key."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_SETTING)
    return key or _TRIAL_KEY


def _in_fold(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", F.col(label_col).alias("label"))


def _build_predictions(
    scores: DataFrame, held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def build_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a document quality model, holding out a third of the labels in ``data_dir``."""
    return train_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality", _in_fold(3, 1))
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for word substitutions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back and return each record's metadata."""
    folder = folder or scratch_path(spark)
    records = read_warc(
        write_warc(read_table(spark, data_dir, "pages"), folder), folder
    )
    resolved = resolve_revisits(
        records, payload_bytes=F.length("payload").cast("bigint")
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(docs, build_quality_model(spark, docs, data_dir))
    return _build_predictions(scores, _in_fold(3, 1), 0.5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, including repeats."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = "copies * size AS taken"
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding, using integer-quantized vectors."""

    def quantize(component: Column) -> Column:
        component = component.cast("double")
        return F.when(F.abs(component) < float("inf"), F.floor(256 * component))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    queries = vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return search(build_index(vectors), queries, k=5, exclude_self=True)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, and the number of replacements."""
    result = pseudonymize_text(F.col("text"), get_pseudonym_key(spark))
    return read_table(spark, data_dir, "documents").select(
        "doc_id", F.inline(F.array(result))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8 and mark one per group as kept."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=2))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remainder."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the documents in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    model = train_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _build_predictions(score_toxicity(docs, model), held_out, 0.3, "word")
