"""Correct misspelled and truncated search words using the word index.

There is no pairwise word comparison. Each indexed word is expanded into *patterns*: the word
itself, the word with one letter replaced by ``?``, and its prefixes followed by ``*``. Only the
most frequent word per pattern is kept, so each pattern of a query word matches at most one row,
however many similar words exist.

Spark estimates the size of the patterns from the compressed file of their words, but they need
hundreds of times more memory. The joins therefore use merge hints to prevent broadcasting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import word_set
from termloom.operators.joins import anti_join, join
from termloom.operators.staging import stage

_WORD_KEY = ["lc", "word"]
# Shorter words have too many near matches, longer ones are not typed by hand, and changing a digit
# would change a dose or size.
_CORRECTABLE_WORD_PATTERN = r"^\p{L}{4,64}\z"


def suggest_corrections(searches: DataFrame, index: DataFrame) -> DataFrame:
    """Suggest a ``correction``, if any, for each query ``word`` missing from its dialect's index.

    ``kind`` is ``slip`` for a single substitution, deletion, insertion or adjacent transposition,
    and ``completion`` if the word is only a prefix of its correction. Single edits rank first, with
    ties broken by highest concept count, then lexicographically. Both words have 4 to 64 letters.
    """
    is_correctable = F.col("word").rlike(_CORRECTABLE_WORD_PATTERN)
    vocabulary = stage(
        index.select(*_WORD_KEY, "n_concepts").filter(is_correctable).distinct()
    )
    query_words = _explode_search_words(searches).filter(is_correctable)
    query_words = query_words.groupBy(*_WORD_KEY).agg(F.count("*").alias("n_searches"))
    unknown_words = anti_join(
        query_words, vocabulary.select(*_WORD_KEY).hint("merge"), _WORD_KEY, unique=True
    )

    substitutions = _per_letter_expr("left(word, n - 1) || '?' || substr(word, n + 1)")
    prefixes = _per_letter_expr("left(word, n) || '*'")
    most_frequent_words = (
        _with_patterns(vocabulary, "array(word)", substitutions, prefixes)
        .groupBy("lc", "pattern")
        .agg(F.expr("min(struct(-n_concepts AS rarity, word)) AS commonest"))
    )
    query_patterns = _with_patterns(
        unknown_words,
        substitutions,
        _per_letter_expr("left(word, n - 1) || '?' || substr(word, n)"),
        _per_letter_expr("left(word, n - 1) || substr(word, n + 1)"),
        _per_letter_expr(
            "left(word, n - 1) || reverse(substr(word, n, 2)) || substr(word, n + 2)"
        ),
        "array(word || '?', word || '*')",
    )
    return (
        join(query_patterns, most_frequent_words.hint("merge"), ["lc", "pattern"])
        .groupBy(*_WORD_KEY, "n_searches")
        .agg(
            F.expr(
                "min(struct(endswith(pattern, '*') AS completes, commonest)) AS best"
            )
        )
        .selectExpr(
            *_WORD_KEY,
            "best.commonest.word AS correction",
            "if(best.completes, 'completion', 'slip') AS kind",
            "n_searches",
        )
    )


def apply_corrections(searches: DataFrame, corrections: DataFrame) -> DataFrame:
    """Rebuild ``search_text`` from distinct corrected words, dropping searches with no words."""
    words = join(_explode_search_words(searches), corrections, _WORD_KEY, "left")
    # Each collected set is bounded by the size of one search text.
    corrected_words = F.sort_array(F.collect_set(F.coalesce("correction", "word")))
    return words.groupBy("search_id", "lc").agg(
        F.array_join(corrected_words, " ").alias("search_text")
    )


def _explode_search_words(searches: DataFrame) -> DataFrame:
    return searches.select(
        "search_id", "lc", F.explode(word_set("search_text")).alias("word")
    )


def _per_letter_expr(pattern_expr: str) -> str:
    return f"transform(sequence(1, length(word)), n -> {pattern_expr})"


def _with_patterns(words: DataFrame, *array_exprs: str) -> DataFrame:
    return words.withColumn("pattern", F.explode(F.concat(*map(F.expr, array_exprs))))
