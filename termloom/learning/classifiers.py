"""Classifiers for semantic tags, term dialects and preferred synonyms.

Every prediction is held out (see ``naive_bayes``), so comparing predictions with the known labels
estimates performance on unseen data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.tables import source_table_matches
from termloom.functions.text import extract_semantic_tag, strip_semantic_tag, tokenize
from termloom.lexicon.names import is_preferred, filter_synonyms
from termloom.model import (
    ACCEPTABLE,
    AMERICAN,
    BOKMAL,
    DESCRIPTIONS,
    NORWEGIAN,
    NORWEGIAN_DIALECTS,
    PREFERRED,
    SYNONYM,
)
from termloom.operators import naive_bayes
from termloom.operators.joins import join
from termloom.operators.ranking import number_rows
from termloom.plans.edition import Edition
from termloom.plans.flatten import dialect_members


def predict_semantic_tags(edition: Edition) -> DataFrame:
    """Return the actual ``tag`` and a synonym-based prediction per active concept with English synonyms."""
    concepts = edition.live_concepts.join(edition.full_names, "concept_id", "left")
    tokenized_synonyms = join(
        edition.english_names(SYNONYM), concepts, "concept_id"
    ).select(
        "concept_id",
        extract_semantic_tag("full_name").alias("label"),
        tokenize("term").alias("words"),
    )
    # Use unigrams and bigrams, with an end marker because the end of a name best predicts its tag.
    samples = tokenized_synonyms.selectExpr(
        "concept_id AS example",
        "label",
        """concat(words, transform(words, (word, i) -> word || ' ' || nvl(get(words, i + 1), '$')))
           AS features""",
    )
    return naive_bayes.predict(samples, smoothing=1.0).toDF(
        "concept_id", "tag", "predicted_tag"
    )


def predict_dialects(edition: Edition) -> DataFrame:
    """Return each distinct Norwegian term's known dialects and the one predicted from its spelling.

    ``known_lc`` is ``nb``, ``nn``, ``both`` or ``none``; only the first two are used for training.
    """
    non_gp_members = dialect_members(edition, NORWEGIAN).filter(
        source_table_matches(gp=False)
    )
    description_dialects = non_gp_members.selectExpr(
        "referenced_component_id AS id", "lc"
    ).distinct()
    term_dialects = (
        join(
            edition.live_in(DESCRIPTIONS, NORWEGIAN).filter("term IS NOT NULL"),
            description_dialects,
            "id",
            "left",
        )
        .groupBy("term")
        .agg(F.expr("if(min(lc) <> max(lc), 'both', nvl(min(lc), 'none')) AS known_lc"))
    )
    # Use suffixes and unigrams as features, since that is where the two dialects differ most.
    samples = term_dialects.withColumn("words", tokenize("term")).select(
        F.struct("term", "known_lc").alias("example"),
        F.when(F.col("known_lc").isin(*NORWEGIAN_DIALECTS), F.col("known_lc")).alias(
            "label"
        ),
        F.expr("""flatten(transform(words, word ->
                   array_append(transform(sequence(2, 5), n -> '-' || right(word, n)), word)))
               AS features"""),
    )
    predictions = naive_bayes.predict(samples, smoothing=4.0, balanced=True)
    return predictions.selectExpr(
        "example.*", f"nvl(predicted, '{BOKMAL}') AS predicted_lc"
    )


def score_preferred_synonyms(terms: DataFrame, full_names: DataFrame) -> DataFrame:
    """Return each US English synonym's ``preferred`` label and predicted probability (``score``).

    Features describe the term's surface form and its similarity to the concept's full name.
    """
    candidates = (
        filter_synonyms(terms, [AMERICAN])
        .filter(F.col("acceptability_id").isin(PREFERRED, ACCEPTABLE))
        .groupBy("concept_id", "term")
        .agg(F.bool_or(is_preferred()).alias("label"))
    )
    untagged_name = F.rtrim(strip_semantic_tag("full_name"))
    tokenized_candidates = join(
        candidates, full_names, "concept_id", "left"
    ).withColumns(
        {
            "name": untagged_name,
            "name_words": tokenize(untagged_name),
            "words": tokenize("term"),
        }
    )
    feature_exprs = {
        "likeness": """CASE WHEN term = name THEN 'same text'
                            WHEN words = name_words THEN 'same words'
                            ELSE concat(size(array_except(words, name_words)), ' added, ',
                                        size(array_except(name_words, words)), ' lost') END""",
        "same start": "get(words, 0) = get(name_words, 0)",
        "length": "size(words)",
        "capitals": "term = upper(term)",
        "marks": r"regexp_replace(term, r'[\p{L}\p{N} ]', '')",
    }
    features = (
        F.concat_ws(": ", F.lit(k), F.expr(v).cast("string"))
        for k, v in feature_exprs.items()
    )
    samples = tokenized_candidates.select(
        F.struct("concept_id", "term").alias("example"),
        F.col("concept_id").alias("group"),
        "label",
        F.array(*features).alias("features"),
    )
    scores = naive_bayes.probability(samples, smoothing=4.0)
    return scores.selectExpr("example.*", "label AS preferred", "probability AS score")


def compute_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> float | None:
    """Return the accuracy over the labelled examples, or ``None`` if there are none."""
    is_correct = F.col(label_col).eqNullSafe(F.col(prediction_col)).cast("int")
    return predictions.dropna(subset=label_col).agg(F.avg(is_correct)).first()[0]


def compute_roc_auc(
    predictions: DataFrame, label_col: str, score_col: str
) -> float | None:
    """Return the area under the ROC curve, or ``None`` unless both classes are present.

    Uses the rank sum of the positive examples (Mann-Whitney U), with average ranks for ties.
    """
    ranked, n_total = number_rows(predictions.select(label_col, score_col), [score_col])
    n_positive, rank_sum = (
        ranked.groupBy(score_col)
        .agg(F.count_if(label_col).alias("n_true"), F.avg("position").alias("rank"))
        .selectExpr("sum(n_true)", "sum(n_true * rank)")
        .first()
    )
    if not n_positive or n_positive == n_total:
        return None
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * (n_total - n_positive)
    )
