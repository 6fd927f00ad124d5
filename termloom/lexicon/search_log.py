"""Replay a search log against the word index and analyze the concepts users selected.

Each search has ``search_id``, ``lc``, ``search_text`` and ``chosen_concept_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import word_set, normalize_text
from termloom.lexicon.statistics import NONE
from termloom.model import ENGLISH_DIALECTS, NORWEGIAN_DIALECTS
from termloom.operators.joins import anti_join, join, semi_join, with_group_aggregates
from termloom.operators.overlaps import top_k_overlaps
from termloom.operators.ranking import number_rows
from termloom.operators.staging import stage

_WORD_KEY = ["lc", "word"]
_POSTING_KEY = [*_WORD_KEY, "concept_id"]


def rank_search_results(
    searches: DataFrame, index: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each search's top concepts, with ``position`` by matched word count, then ``score``.

    Searches with the same dialect and words are evaluated once. The result is exact without joining
    every posting of a frequent word to every search containing it; see ``top_k_overlaps``.
    """
    searches = searches.select(
        "search_id", "lc", word_set("search_text").alias("words")
    )
    queries = stage(
        searches.groupBy("lc", "words").agg(F.min("search_id").alias("question"))
    )
    query_words = queries.select("question", "lc", F.explode("words").alias("word"))
    vocabulary, _ = number_rows(
        query_words.groupBy(*_WORD_KEY).count(), ["count", *_WORD_KEY]
    )
    tokens = vocabulary.selectExpr(*_WORD_KEY, "position AS token").hint("merge")
    results = top_k_overlaps(
        join(query_words, tokens, _WORD_KEY).select("question", "token"),
        join(index, tokens, _WORD_KEY).selectExpr(
            "concept_id AS holder", "lc", "token", "weight"
        ),
        limit,
        apart=["lc"],
    ).toDF("question", "position", "concept_id", "n_words", "score")
    # Force sort-merge joins: logs compress so well that Spark would broadcast an oversized one.
    searches_with_query = join(searches, queries.hint("merge"), ["lc", "words"])
    return join(searches_with_query, results.hint("merge"), "question").select(
        "search_id", "position", "concept_id", "n_words", "score"
    )


def evaluate_search_quality(searches: DataFrame, results: DataFrame) -> DataFrame:
    """Compute zero-result counts and rank metrics for the selected concepts, per dialect."""
    outcomes = (
        searches.join(results, "search_id", "left")
        .groupBy("search_id", "lc", "chosen_concept_id")
        .agg(
            F.expr("count(position) = 0 AS is_empty"),
            F.expr("min(if(concept_id = chosen_concept_id, position, NULL)) AS rank"),
        )
    )
    reciprocal_rank = "if(chosen_concept_id IS NULL, NULL, zeroifnull(1 / rank))"
    return outcomes.groupBy(F.coalesce("lc", F.lit(NONE)).alias("lc")).agg(
        F.count("*").alias("n_searches"),
        F.count_if("is_empty").alias("n_empty"),
        F.count("chosen_concept_id").alias("n_chosen"),
        F.expr("count_if(rank = 1) AS n_first"),
        F.count("rank").alias("n_found"),
        F.expr(f"avg({reciprocal_rank}) AS mean_reciprocal_rank"),
    )


def find_missing_synonyms(
    searches: DataFrame, index: DataFrame, eligible: DataFrame
) -> DataFrame:
    """Find queries with words missing from the terms of the published concept the user selected.

    ``choice_share`` is the concept's share of the selections made for the normalized query, which
    distinguishes a true synonym from an accidental click.
    """
    click_counts = (
        searches.filter(F.col("lc").isin(*NORWEGIAN_DIALECTS, *ENGLISH_DIALECTS))
        .withColumns(
            {
                "wording": normalize_text("search_text"),
                "concept_id": F.col("chosen_concept_id"),
            }
        )
        .filter("wording <> ''")
        .groupBy("lc", "wording", "concept_id")
        .agg(F.count("*").alias("n_searches"))
    )
    click_counts = stage(semi_join(click_counts, eligible, "concept_id", unique=True))
    query_words = click_counts.withColumn(
        "word", F.explode(F.array_distinct(F.split("wording", " ")))
    )
    new_words = (
        anti_join(query_words, index.select(*_POSTING_KEY), _POSTING_KEY, unique=True)
        .groupBy("lc", "wording", "concept_id")
        .agg(F.sort_array(F.collect_list("word")).alias("new_words"))
    )
    totals = with_group_aggregates(
        click_counts, ["lc", "wording"], F.sum("n_searches").alias("n_all")
    )
    return new_words.join(totals, ["lc", "wording", "concept_id"]).selectExpr(
        *new_words.columns, "n_searches", "n_searches / n_all AS choice_share"
    )
