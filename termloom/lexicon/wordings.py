"""Match normalized text to find ambiguous terms and mentions of terms in definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import count_occurrences, normalize_text, tokenize
from termloom.lexicon.names import is_preferred
from termloom.model import SYNONYM
from termloom.operators.joins import join, filter_not_null, with_group_aggregates
from termloom.operators.parallel import stage_all
from termloom.operators.staging import stage


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows of the terms or definitions table with a null concept, dialect or text."""
    return filter_not_null(df, "concept_id", "lc", "term")


def find_ambiguous_terms(terms: DataFrame) -> DataFrame:
    """Find concepts that share a normalized term with other concepts in the same dialect.

    Case, extra whitespace and punctuation are ignored. Concepts are listed with a count instead of
    in pairs, which avoids quadratic output for widely shared terms.
    """
    normalized_terms = stage(
        drop_incomplete_rows(terms)
        .groupBy("lc", normalize_text("term").alias("wording"), "concept_id")
        .agg(F.bool_or(is_preferred()).alias("preferred"))
    ).filter("wording <> ''")
    return (
        with_group_aggregates(
            normalized_terms, ["lc", "wording"], F.count("*").alias("n_concepts")
        )
        .filter("n_concepts > 1")
        .select("lc", "wording", "concept_id", "n_concepts", "preferred")
    )


def find_definition_term_mentions(
    terms: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Find the other concepts mentioned by name in each definition, in the definition's dialect.

    Only synonyms of two or more words that are unique to one concept in the dialect are matched.
    ``n_words`` is the word count of the mentioned concept's longest matching synonym.

    Each bigram in a definition is joined to the lengths of the synonyms that start with it. Only
    those spans are extracted and compared, so definitions and synonyms may have any length, and a
    prefix shared by many synonyms costs no more than any other.
    """
    phrases, tokenized_definitions = stage_all(
        drop_incomplete_rows(terms)
        .filter(F.col("type_id") == SYNONYM)
        .groupBy("lc", normalize_text("term").alias("phrase"))
        .agg(
            F.min("concept_id").alias("mentioned_id"),
            F.max("concept_id").alias("last_id"),
        )
        .filter("mentioned_id = last_id")
        .drop("last_id"),
        drop_incomplete_rows(definitions)
        .select("concept_id", "definition_id", "lc", tokenize("term").alias("words"))
        .withColumn("text", F.monotonically_increasing_id()),
    )
    phrases = phrases.filter("contains(phrase, ' ')")

    # A hash collision only adds a candidate span, which the exact phrase join then rejects.
    lengths_by_prefix = (
        phrases.withColumn("words", F.split("phrase", " "))
        .groupBy(F.expr("xxhash64(lc, words[0], words[1]) AS opening"))
        .agg(F.collect_set(F.size("words")).alias("lengths"))
    )
    bigrams = tokenized_definitions.selectExpr(
        "text",
        "posexplode(transform(words, (word, i) -> xxhash64(lc, word, get(words, i + 1))))"
        " AS (start, opening)",
    )
    spans = (
        join(bigrams, lengths_by_prefix, "opening")
        .selectExpr("text", "start", "explode(lengths) AS length")
        .groupBy("text")
        .agg(F.expr("collect_list(struct(start, length)) AS stretches"))
    )
    span_texts_expr = "transform(stretches, s -> array_join(slice(words, s.start + 1, s.length), ' '))"
    candidates = tokenized_definitions.join(spans, "text").selectExpr(
        "concept_id",
        "definition_id",
        "lc",
        f"explode(array_distinct({span_texts_expr})) AS phrase",
    )
    return (
        join(candidates, phrases, ["lc", "phrase"])
        .filter("mentioned_id <> concept_id")
        .groupBy("concept_id", "definition_id", "lc", "mentioned_id")
        .agg(F.max(count_occurrences("phrase", " ") + 1).alias("n_words"))
    )
