"""Build an inverted index of the words in terms and search it for concepts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import word_set
from termloom.lexicon.wordings import drop_incomplete_rows
from termloom.operators.joins import join, with_group_aggregates
from termloom.operators.staging import stage
from termloom.sources.lookup import LookupTable
from termloom.sources.store import TableStore

WORD_INDEX = LookupTable("word_index", keys=("lc", "word"))


def build_word_index(terms: DataFrame) -> DataFrame:
    """Build one posting per dialect, word and concept, with a TF-IDF ``weight`` for ranking.

    The weight increases with the number of the concept's terms containing the word (``n_terms``)
    and decreases with the share of the dialect's concepts containing it (``n_concepts``).
    """
    # Aggregate each term's rows first to avoid shuffling every word with the term id.
    term_texts = (
        drop_incomplete_rows(terms)
        .groupBy("term_id", "concept_id", "lc")
        .agg(F.array_join(F.collect_set("term"), " ").alias("term"))
    )
    postings = stage(
        term_texts.select(
            "lc", "concept_id", "term_id", F.explode(word_set("term")).alias("word")
        )
        .groupBy("lc", "word", "concept_id")
        .agg(F.count("term_id").alias("n_terms"))
    )
    # Stage the totals so the planner knows their size and does not shuffle the postings by dialect.
    dialect_totals = stage(
        postings.groupBy("lc").agg(F.count_distinct("concept_id").alias("n_all"))
    )
    # With concept_id pruned, millions of postings would look small enough to broadcast.
    postings = postings.hint("merge")
    with_counts = with_group_aggregates(
        postings, ["lc", "word"], F.count("*").alias("n_concepts")
    )
    return join(with_counts, dialect_totals, "lc").selectExpr(
        "lc",
        "word",
        "concept_id",
        "n_terms",
        "n_concepts",
        "n_terms * ln(1 + n_all / n_concepts) AS weight",
    )


def search(store: TableStore, text: str, dialect: str, limit: int = 20) -> DataFrame:
    """Return the top concepts in the stored index, ranked by matched word count, then weight."""
    query_words = store.spark.range(1).select(word_set(F.lit(text))).first()[0]
    return (
        WORD_INDEX.find(store, [(dialect, word) for word in query_words])
        .groupBy("concept_id")
        .agg(F.count("*").alias("n_words"), F.sum("weight").alias("weight"))
        .orderBy(F.desc("n_words"), F.desc("weight"), "concept_id")
        .limit(limit)
    )
