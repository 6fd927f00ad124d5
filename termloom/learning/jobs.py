"""Entry points for the model jobs. Each job trains on the tables in a data directory.

Jobs with ground-truth labels log their held-out metrics.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.learning import classifiers, drafts, parents, translator
from termloom.model import BOKMAL, NORWEGIAN_DIALECTS
from termloom.operators.staging import stage
from termloom.plans.edition import read_edition
from termloom.plans.flatten import terms

logger = logging.getLogger(__name__)


def _log_held_out_metric(metric_name: str, value: float | None) -> None:
    logger.info(
        "held-out %s: %s",
        metric_name,
        "too few labels" if value is None else f"{value:.3f}",
    )


def learn_semantic_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each concept's semantic tag from its synonyms, to help fill in or review tags."""
    predictions = stage(
        classifiers.predict_semantic_tags(read_edition(spark, data_dir))
    )
    _log_held_out_metric(
        "tag accuracy",
        classifiers.compute_accuracy(predictions, "tag", "predicted_tag"),
    )
    return predictions


def learn_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify Norwegian terms as Bokmål or Nynorsk, to label those without member rows."""
    predictions = stage(classifiers.predict_dialects(read_edition(spark, data_dir)))
    for dialect in NORWEGIAN_DIALECTS:
        dialect_predictions = predictions.filter(F.col("known_lc") == dialect)
        accuracy = classifiers.compute_accuracy(
            dialect_predictions, "known_lc", "predicted_lc"
        )
        _log_held_out_metric(f"{dialect} accuracy", accuracy)
    return predictions


def learn_preferred_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each synonym is to be preferred, to suggest one where the choice is unresolved."""
    edition = read_edition(spark, data_dir)
    predictions = stage(
        classifiers.score_preferred_synonyms(terms(edition), edition.full_names)
    )
    _log_held_out_metric(
        "area under ROC", classifiers.compute_roc_auc(predictions, "preferred", "score")
    )
    return predictions


def suggest_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five parents for each concept based on its name."""
    edition = read_edition(spark, data_dir)
    known_parents = stage(parents.get_known_parents(edition))
    suggestions = stage(parents.suggest_parents(edition, known_parents))
    _log_held_out_metric(
        "hit rate", parents.compute_hit_rate(suggestions, known_parents)
    )
    return suggestions


def translation_memory_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match untranslated concepts to translated ones by English name."""
    return translator.find_translation_memory_matches(read_edition(spark, data_dir))


def learn_word_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an English-to-Bokmål lexicon from concepts with preferred terms in both languages."""
    translation_pairs = translator.build_translation_pairs(
        terms(read_edition(spark, data_dir)), [BOKMAL]
    )
    return (
        translator.estimate_word_translations(translation_pairs)
        .drop("lc")
        .withColumnRenamed("word_no", "word_nb")
    )


def draft_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft Bokmål and Nynorsk names for untranslated concepts, for editors to review."""
    edition = read_edition(spark, data_dir)
    return drafts.draft_translations(edition, terms(edition))


def draft_translation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate drafts against the editors' reference translations on held-out concepts."""
    return drafts.evaluate_draft_accuracy(terms(read_edition(spark, data_dir)))
