"""Translation memory matching and word alignment based on existing translations."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from termloom.functions.text import strip_semantic_tag, word_set
from termloom.lexicon.names import pivot_preferred_terms, term_column_name
from termloom.model import AMERICAN, NORWEGIAN_DIALECTS
from termloom.operators.alignment import align_words
from termloom.operators.similarity import best_matches
from termloom.plans.edition import Edition


def find_translation_memory_matches(
    edition: Edition, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Match each untranslated concept to the eligible concept with the most similar full name.

    ``similarity`` is the fraction of words that the two names share, excluding semantic tags.
    """

    def build_word_sets(concept_ids: DataFrame) -> DataFrame:
        named_concepts = concept_ids.join(edition.full_names, "concept_id")
        return named_concepts.select(
            "concept_id", word_set(strip_semantic_tag("full_name"))
        ).toDF("id", "words")

    matches = best_matches(
        build_word_sets(edition.untranslated),
        build_word_sets(edition.eligible),
        threshold,
    )
    return matches.withColumnRenamed("id", "concept_id")


def build_translation_pairs(
    terms: DataFrame, dialects: Sequence[str] = NORWEGIAN_DIALECTS
) -> DataFrame:
    """Pair each concept's preferred ``english`` (US) and ``norwegian`` terms, one row per dialect."""
    renames = {term_column_name(dialect): dialect for dialect in dialects}
    return (
        pivot_preferred_terms(terms, [AMERICAN, *dialects])
        .withColumnsRenamed({term_column_name(AMERICAN): "english", **renames})
        .unpivot(["concept_id", "english"], list(dialects), "lc", "norwegian")
        .dropna()
    )


def estimate_word_translations(translation_pairs: DataFrame) -> DataFrame:
    """Estimate P(``word_no`` | ``word_en``) per dialect from ``build_translation_pairs`` output."""
    tokenized_pairs = translation_pairs.select(
        "lc",
        word_set("english").alias("source_words"),
        word_set("norwegian").alias("target_words"),
    )
    return align_words(tokenized_pairs, by=["lc"]).toDF(
        "lc", "word_en", "word_no", "probability"
    )
