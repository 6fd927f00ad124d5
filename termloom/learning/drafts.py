"""Generate word-by-word Norwegian draft translations from the editors' existing translations.

Each English word is translated by the first strategy that applies:

1. Use the learned translation for the target dialect, or the other dialect's translation with its
   suffix adapted, whichever has the higher confidence.
2. Fall back to loanword spelling, since most clinical words are cognates. These words are counted
   as unknown so that editors can see which drafts need the most review.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import (
    strip_semantic_tag,
    word_set,
    normalize_text,
    tokenize,
)
from termloom.learning.translator import (
    build_translation_pairs,
    estimate_word_translations,
)
from termloom.model import BOKMAL, NORWEGIAN_DIALECTS, NYNORSK
from termloom.operators.joins import join, union_tables, with_group_aggregates
from termloom.operators.parallel import stage_all
from termloom.operators.staging import stage
from termloom.plans.edition import Edition

# Regex replacements for the Norwegian spelling of Greek and Latin loanwords, applied in order.
LOANWORD_SPELLING_RULES = {
    "ph": "f",
    "th": "t",
    "qu": "kv",
    "x": "ks",
    "c(?=[eiy])": "s",
    "ch?": "k",
}

# Confidence multiplier for a translation taken from the other dialect.
BORROWED_CONFIDENCE_FACTOR = 0.75

# Minimum common prefix length for a word pair to be used in learning suffix rules.
_MIN_STEM_LENGTH = 3
_SUFFIXES_EXPR = (
    "explode(array_distinct(transform(sequence(2, 5), n -> right(word, n)))) AS ending"
)


def draft_translations(edition: Edition, terms: DataFrame) -> DataFrame:
    """Generate a Bokmål and a Nynorsk ``draft`` of each untranslated concept's untagged full name."""
    english_names = edition.untranslated.join(edition.full_names, "concept_id").select(
        "concept_id", F.rtrim(strip_semantic_tag("full_name")).alias("english")
    )
    return draft_names(english_names, stage(build_translation_pairs(terms)))


def evaluate_draft_accuracy(terms: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Evaluate drafts against the editors' reference translations on held-out concepts.

    Per dialect, ``exact_share`` is the exact match rate after normalization, and ``word_share`` is
    the fraction of reference words that appear in the drafts (word recall).
    """
    translation_pairs = stage(build_translation_pairs(terms))
    is_held_out = F.expr("pmod(xxhash64(concept_id), 1000)") < 1000 * test_fraction
    english_names = (
        translation_pairs.filter(is_held_out).select("concept_id", "english").distinct()
    )
    drafts = draft_names(english_names, translation_pairs.filter(~is_held_out))

    reference_words = word_set("norwegian")
    n_matched = F.size(F.array_intersect(reference_words, word_set("draft")))
    return (
        drafts.join(translation_pairs.drop("english"), ["concept_id", "lc"])
        .groupBy("lc")
        .agg(
            F.count("*").alias("n_concepts"),
            F.avg((F.col("draft") == normalize_text("norwegian")).cast("int")).alias(
                "exact_share"
            ),
            F.try_divide(F.sum(n_matched), F.sum(F.size(reference_words))).alias(
                "word_share"
            ),
        )
    )


def draft_names(english_names: DataFrame, translation_pairs: DataFrame) -> DataFrame:
    """Draft translations of ``english_names`` (``concept_id``, ``english``) in both dialects.

    ``translation_pairs`` is the training data, as returned by ``build_translation_pairs``.
    ``confidence`` is the mean over a name's words, with unknown words counted as 0. Names with no
    tokens are dropped.
    """
    lexicon = stage(_build_bilingual_lexicon(translation_pairs))
    cross_dialect_lexicon = lexicon.selectExpr(
        f"if(lc = '{BOKMAL}', '{NYNORSK}', '{BOKMAL}') AS lc",
        "word_en",
        "word_no AS word",
        f"confidence * {BORROWED_CONFIDENCE_FACTOR} AS confidence",
    )
    dialect_rules, loanword_rules = stage_all(
        _learn_suffix_rules(cross_dialect_lexicon.join(lexicon, ["lc", "word_en"])),
        _learn_suffix_rules(
            lexicon.withColumn("word", _apply_loanword_spelling("word_en"))
        ),
    )
    best_translations = (
        union_tables(
            [lexicon, _apply_suffix_rules(cross_dialect_lexicon, dialect_rules)]
        )
        .groupBy("lc", "word_en")
        .agg(F.expr("max(struct(confidence, word_no)) AS known"))
    )

    tokens = english_names.withColumn(
        "lc", F.explode(F.lit(list(NORWEGIAN_DIALECTS)))
    ).select(
        "concept_id",
        "lc",
        F.posexplode(_tokenize_in_natural_order("english")).alias("place", "word_en"),
    )
    fallbacks = _apply_suffix_rules(
        tokens.withColumn("word", _apply_loanword_spelling("word_en")), loanword_rules
    )
    indexed_word_expr = "struct(place, coalesce(known.word_no, word_no) AS word)"
    drafts = (
        join(fallbacks, best_translations, ["lc", "word_en"], "left")
        .groupBy("concept_id", "lc")
        .agg(
            F.expr(
                f"array_join(sort_array(collect_list({indexed_word_expr})).word, ' ') AS draft"
            ),
            F.expr("double(avg(coalesce(known.confidence, 0))) AS confidence"),
            F.expr("count_if(known IS NULL) AS n_unknown_words"),
        )
    )
    return english_names.join(drafts, "concept_id").select(
        "concept_id", "lc", "english", "draft", "confidence", "n_unknown_words"
    )


def _tokenize_in_natural_order(name_col: str) -> Column:
    """Tokenize an English name, reordering inverted forms such as "Fracture, open"."""
    return tokenize(F.regexp_replace(name_col, r"\A([^,]*), ([^,]*)\z", "$2 $1"))


def _apply_loanword_spelling(word_col: str) -> Column:
    return reduce(
        lambda text, rule: F.regexp_replace(text, *rule),
        LOANWORD_SPELLING_RULES.items(),
        word_col,
    )


def _build_bilingual_lexicon(translation_pairs: DataFrame) -> DataFrame:
    """Select the best ``word_no`` for each ``word_en`` and dialect, with its ``confidence``.

    Confidence is the mean of two estimates: the alignment probability, which uses every name pair,
    and the positional co-occurrence rate in names with equal token counts, which disambiguates
    words that always occur together.
    """
    pair_counts = (
        translation_pairs.select(
            "lc",
            _tokenize_in_natural_order("english").alias("en"),
            tokenize("norwegian").alias("no"),
        )
        .filter("size(en) = size(no)")
        .selectExpr("lc", "inline(arrays_zip(en, no)) AS (word_en, word_no)")
        .groupBy("lc", "word_en", "word_no")
        .count()
    )
    positional_probs = with_group_aggregates(
        pair_counts, ["lc", "word_en"], F.sum("count").alias("total")
    )
    positional_probs = positional_probs.withColumn(
        "probability", F.expr("count / total")
    )
    # Cast to decimal so that the confidence does not depend on floating-point summation order.
    return (
        union_tables([estimate_word_translations(translation_pairs), positional_probs])
        .groupBy("lc", "word_en", "word_no")
        .agg(F.expr("CAST(sum(probability) / 2 AS decimal(7, 6)) AS confidence"))
        .groupBy("lc", "word_en")
        .agg(
            F.expr(
                "max(struct(confidence, -levenshtein(word_en, word_no), word_no)) AS best"
            )
        )
        .select("lc", "word_en", "best.word_no", "best.confidence")
    )


def _learn_suffix_rules(word_pairs: DataFrame) -> DataFrame:
    """Learn the most frequent ``word`` to ``word_no`` rewrite per dialect and suffix (``ending``)."""
    stem_length_expr = """size(filter(sequence(1, least(len(word), len(word_no))),
                          n -> left(word, n) = left(word_no, n))) AS stem"""
    rewrite_counts = (
        word_pairs.selectExpr("lc", "word", "word_no", stem_length_expr)
        .filter(f"stem >= {_MIN_STEM_LENGTH}")
        .selectExpr(
            "lc",
            _SUFFIXES_EXPR,
            "len(word) - stem AS n_cut",
            "substr(word_no, stem + 1) AS added",
        )
        .groupBy("lc", "ending", "n_cut", "added")
        .count()
    )
    return (
        rewrite_counts.groupBy("lc", "ending")
        .agg(
            F.expr("max(struct(count, n_cut, added)) AS usual"),
            F.sum("count").alias("total"),
        )
        .filter("usual.count > 1 AND usual.n_cut <= len(ending)")
        .selectExpr(
            "lc",
            "ending",
            "struct(usual.count / (total + 1), usual.n_cut, usual.added) AS rule",
        )
    )


def _apply_suffix_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``word_no`` by rewriting ``word`` with its highest-scoring matching suffix rule, if any."""
    suffixes = (
        df.select("lc", "word").distinct().selectExpr("lc", "word", _SUFFIXES_EXPR)
    )
    matching_rules = join(suffixes, rules, ["lc", "ending"])
    best_rules = matching_rules.groupBy("lc", "word").agg(F.max("rule").alias("rule"))
    rewrite_expr = "coalesce(left(word, len(word) - rule.n_cut) || rule.added, word)"
    return join(df, best_rules, ["lc", "word"], "left").withColumn(
        "word_no", F.expr(rewrite_expr)
    )
