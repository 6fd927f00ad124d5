"""Toxicity classifier: a string-kernel support vector machine (SVM) trained on labelled sentences.

Scores are max-pooled from words to sentences to documents, so surrounding text does not dilute an
insult. Training follows the multiple-instance SVM (Andrews et al., 2002): every word of a clean
sentence must be classified as clean, and one *witness* word of each toxic sentence as toxic. In
each round, Spark scores all words in the sample to select the witnesses and the hard negatives
(the clean words most similar to them), and the solver is then fitted on those words only.

Obfuscation is handled in three ways. Normalization strips punctuation and symbols and joins
spaced-out letters. Words padded with digits or repeated letters are also scored without the
padding. The kernel tolerates any remaining insertions and gaps.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.attention import sigmoid
from termloom.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    find_true_runs,
    split_words,
    iter_text_slices,
)
from termloom.llm.sampling import sample_by_label
from termloom.llm.staging import checkpoint
from termloom.llm.string_kernel import SubsequenceKernel, WordSVM, fit_svm
from termloom.operators.joins import join
from termloom.operators.ranking import top_per_group

_SENTENCE_BREAK_PATTERN = r"(?<=\S\S[.!?])\s+|\n+"
_MIN_SPACED_LETTERS = 3
# Matches digits between letters, and the repeats in a run of three or more identical characters.
_PADDING_PATTERN = re.compile(r"(?<=(\D))(?:\d+(?=\D)|\1\1+)")
# Longer words are scored in overlapping chunks of this length.
_PIECE_LENGTH = 64
# Prefix lengths used as stems, so that inflected forms share their counts.
_STEM_LENGTHS = (4, 5, 7)
# Minimum fraction of a toxic document's top evidence score needed to label a sentence toxic.
_INDICATIVE_SHARE = 0.6
# Relative cost of the augmented copy of each witness, which has a noise character inserted.
_OBFUSCATION_COST = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """SVM hyperparameters and limits on the size of the solver's training set."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    cost: float = 3.0
    n_rounds: int = 3
    n_landmarks: int = 768
    max_witnesses: int = 1000
    clean_words_per_round: int = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the logistic calibration that maps a text's maximum margin to a score."""

    machine: WordSVM
    slope: float = 4.0
    intercept: float = 0.0

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score``, its maximum ``margin`` and the ``word`` with that margin."""
        vocabulary, ids, offsets = tokenize_normalized(texts)
        margins = _margins(self.machine, vocabulary)
        ids_by_margin = np.argsort(margins)
        ranks = np.append(np.argsort(ids_by_margin)[ids], 0)
        has_words = np.diff(offsets) > 0
        top_word_ids = ids_by_margin[np.maximum.reduceat(ranks, offsets[:-1])]
        max_margins = np.where(
            has_words, margins[top_word_ids], min(-1.0, self.machine.bias)
        )
        top_words = vocabulary.take(pa.array(top_word_ids, mask=~has_words))
        columns = [
            sigmoid(self.slope * max_margins + self.intercept),
            max_margins,
            top_words,
        ]
        return pa.StructArray.from_arrays(columns, ["score", "margin", "word"])


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric words, also joining runs of single letters into words."""
    raw_tokens, ids, offsets = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens), r"[^\pL\pN]+", ""
    )
    encoded = normalized.dictionary_encode()
    vocabulary, ids = encoded.dictionary, encoded.indices.to_numpy()[ids]
    lengths = pc.utf8_length(vocabulary).to_numpy()[ids]
    ids, offsets, lengths = (
        ids[lengths > 0],
        lengths_to_offsets(lengths > 0)[offsets],
        lengths[lengths > 0],
    )

    run_continues = np.append((lengths[:-1] == 1) & (lengths[1:] == 1), False)
    run_continues[offsets[1:] - 1] = False
    starts, ends = find_true_runs(run_continues)
    meets_min_length = ends - starts + 1 >= _MIN_SPACED_LETTERS
    starts, ends = starts[meets_min_length], ends[meets_min_length]
    letter_runs = [
        vocabulary.take(ids[start : end + 1]) for start, end in zip(starts, ends)
    ]
    joined_words = pa.array(
        ["".join(run.to_pylist()) for run in letter_runs], vocabulary.type
    )
    ids[starts] = len(vocabulary) + np.arange(len(joined_words))
    return TokenizedTexts(pa.concat_arrays([vocabulary, joined_words]), ids, offsets)


def toxicity_struct(text: Column, model: ToxicityModel) -> Column:
    """Return a struct column of ``score`` (0 to 1), raw ``margin`` and the top-scoring ``word``.

    A text that is null or has no words is treated as clean: its margin is at most -1 and its
    ``word`` is null.
    """

    @F.arrow_udf("score double, margin double, word string")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.judge(texts[rows]) for rows in iter_text_slices(texts)]
        )

    return score_texts(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text independently; return ``doc_id`` and ``toxicity_struct`` fields."""
    scored = docs.select(
        "doc_id", toxicity_struct(F.col("text"), model).alias("toxicity")
    )
    return scored.select("doc_id", "toxicity.*")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 3000,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model from document-level ``labels`` (``doc_id``, ``label``; 1 is toxic).

    ``sample_by_label`` selects at most ``max_per_label`` documents per label. The model is trained
    on sentence labels derived from these documents, then calibrated on the documents themselves.
    If there are no toxic examples, the model classifies every text as clean.
    """
    sample = sample_by_label(docs, labels, max_per_label)
    model = train_on_sentences(label_sentences(sample), config)
    scored = sample.select(toxicity_struct(F.col("text"), model)["margin"], "label")
    return _calibrate(model, *np.array(sorted(scored.collect())).reshape(-1, 2).T)


def label_sentences(docs: DataFrame, max_per_document: int = 6) -> DataFrame:
    """Split documents (``doc_id``, ``text``, ``label``) into sentences (``text``, ``label``).

    All sentences of a clean document are labelled clean. Most sentences of a toxic document are
    also clean, so only the few with its most indicative words are labelled toxic and the rest are
    dropped.
    """
    sentence = F.posexplode(F.split("text", _SENTENCE_BREAK_PATTERN)).alias(
        "number", "text"
    )
    sentences = docs.select("doc_id", "label", sentence)
    key_columns = ["doc_id", "number"]
    candidates = sentences.filter("label = 1")
    log_ratios = _word_log_ratios(
        docs.select("label", _extract_words("text").alias("words"))
    )
    words = candidates.select(
        *key_columns, F.explode(_extract_words("text")).alias("word")
    )
    scored = (
        join(words, log_ratios, "word")
        .groupBy(*key_columns)
        .agg(F.max("evidence").alias("evidence"))
    )
    top_sentences = (
        top_per_group(
            scored, ["doc_id"], [F.desc("evidence"), "number"], max_per_document
        )
        .withColumn("top", F.expr("max(evidence) OVER (PARTITION BY doc_id)"))
        .filter(f"position = 1 OR evidence >= {_INDICATIVE_SHARE} * top AND top > 0")
    )
    toxic_sentences = candidates.join(top_sentences, key_columns, "left_semi")
    return (
        sentences.filter("label = 0")
        .unionByName(toxic_sentences)
        .select("text", "label")
    )


def train_on_sentences(
    sentences: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to sentences (``text``, ``label``), ignoring null texts and labels not 0 or 1."""
    labelled = sentences.filter("label IN (0, 1)")
    sentences = checkpoint(
        labelled.select("label", _extract_words("text").alias("words"))
    )
    toxic = sentences.filter("label = 1").selectExpr(
        "xxhash64(words) AS sentence", "explode(words) AS word"
    )
    clean = sentences.filter("label = 0").selectExpr("explode(words) AS word")
    clean = checkpoint(clean.groupBy("word").count())

    scored_toxic = join(
        toxic, _word_log_ratios(sentences).toDF("word", "rating"), "word"
    )
    scored_clean = clean.withColumn("rating", F.col("count"))
    hard_negatives: dict[str, int] = {}
    svm = WordSVM(config.kernel, [], np.zeros(0), bias=-1.0)
    for _ in range(config.n_rounds):
        top_words = scored_toxic.groupBy("sentence").agg(
            F.expr("max(struct(rating, word)).word AS word")
        )
        witness_counts = (
            top_words.groupBy("word").count().withColumn("rating", F.col("count"))
        )
        witnesses = _top_word_counts(witness_counts, config.max_witnesses)
        if not witnesses:
            break
        hard_negatives |= _top_word_counts(scored_clean, config.clean_words_per_round)
        svm = _fit_word_classifier(witnesses, hard_negatives, svm, config)
        margin = _margin_column("word", svm)
        scored_toxic = toxic.withColumn("rating", margin)
        scored_clean = clean.withColumn("rating", margin)
    return ToxicityModel(svm)


def _top_word_counts(words: DataFrame, limit: int) -> dict[str, int]:
    top_words = words.orderBy(F.desc("rating"), "word").limit(limit)
    return {row["word"]: row["count"] for row in top_words.collect()}


def _fit_word_classifier(
    witnesses: dict[str, int],
    hard_negatives: dict[str, int],
    previous_svm: WordSVM,
    config: TrainingConfig,
) -> WordSVM:
    """Fit the SVM with the most frequent witnesses and the hardest negatives as landmarks."""
    clean = list(hard_negatives)
    ranked_negatives = [
        clean[i] for i in np.argsort(-previous_svm.margins(clean), kind="stable")
    ]
    landmarks = list(
        dict.fromkeys([*list(witnesses)[: config.n_landmarks // 2], *ranked_negatives])
    )
    obfuscated = {
        f"{word[: len(word) // 2]}*{word[len(word) // 2 :]}": count
        * _OBFUSCATION_COST**2
        for word, count in witnesses.items()
    }
    toxic = witnesses | obfuscated
    labels = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    costs = config.cost * np.sqrt([*toxic.values(), *hard_negatives.values()])
    words = [*toxic, *clean]
    return fit_svm(config.kernel, landmarks[: config.n_landmarks], words, labels, costs)


def _word_log_ratios(texts: DataFrame) -> DataFrame:
    """Score how strongly each ``word`` in the toxic texts, or any of its stems, indicates toxicity.

    The score is the log ratio of toxic to clean occurrences. Add-one smoothing of the clean count
    keeps rare words from scoring highly.
    """
    occurrences = texts.selectExpr(
        "explode(words) AS word", "label AS n_toxic", "1 - label AS n_clean"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_toxic", "n_clean")]
    stems_sql = ", ".join(
        ["word || ' '", *(f"left(word, {length})" for length in _STEM_LENGTHS)]
    )
    stemmed = checkpoint(occurrences.groupBy("word").agg(*sum_exprs)).selectExpr(
        "*", f"explode(array_distinct(array({stems_sql}))) AS stem"
    )
    stem_counts = stemmed.groupBy("stem").agg(*sum_exprs).filter("n_toxic > 0")
    return (
        join(stemmed.filter("n_toxic > 0").select("word", "stem"), stem_counts, "stem")
        .groupBy("word")
        .agg(F.expr("max(ln(n_toxic / (n_clean + 1))) AS evidence"))
    )


def _calibrate(
    model: ToxicityModel, margins: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Apply Platt scaling, regularized toward the model's current slope and intercept.

    Regularization keeps the fit stable on small or separable samples.
    """
    features = np.column_stack([margins, np.ones(len(margins))])
    weights = prior = np.array([model.slope, model.intercept])
    # The sigmoid's derivative is at most 1/4, so this step size guarantees descent.
    step = np.linalg.inv(features.T @ features / 4 + np.eye(2))
    for _ in range(500):
        weights = weights - step @ (
            features.T @ (sigmoid(features @ weights) - labels) + weights - prior
        )
    return ToxicityModel(model.machine, *map(float, weights))


def _margins(svm: WordSVM, words: pa.Array) -> np.ndarray:
    """Return the larger of each word's margins with and without its padding characters."""
    words = words.to_numpy(zero_copy_only=False).tolist()
    margins = _raw_margins(svm, words)
    padded_indices = [
        i for i, padding in enumerate(map(_PADDING_PATTERN.search, words)) if padding
    ]
    unpadded_margins = _raw_margins(
        svm, [_PADDING_PATTERN.sub("", words[i]) for i in padded_indices]
    )
    margins[padded_indices] = np.maximum(margins[padded_indices], unpadded_margins)
    return margins


def _raw_margins(svm: WordSVM, words: list[str]) -> np.ndarray:
    margins = svm.margins([word[:_PIECE_LENGTH] for word in words])
    for i, word in enumerate(words):
        if len(word) > _PIECE_LENGTH:
            starts = range(0, len(word) - _PIECE_LENGTH // 2, _PIECE_LENGTH // 2)
            margins[i] = svm.margins(
                [word[s : s + _PIECE_LENGTH] for s in starts]
            ).max()
    return margins


def _margin_column(word_column: str, svm: WordSVM) -> Column:
    @F.arrow_udf("double")
    def compute_margins(words: pa.Array) -> pa.Array:
        return pa.array(_margins(svm, words))

    return compute_margins(word_column)


def _extract_words(text_column: str) -> Column:
    """Return a text's distinct normalized words, excluding those too long for training."""

    def tokenize_slice(texts: pa.Array) -> pa.Array:
        vocabulary, ids, offsets = tokenize_normalized(texts)
        return pa.ListArray.from_arrays(offsets, vocabulary.take(ids))

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [tokenize_slice(texts[rows]) for rows in iter_text_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters, where each copy
    # would start more Python workers.
    tokens = tokenize.asNondeterministic()(text_column)
    return F.filter(
        F.array_distinct(tokens), lambda word: F.length(word) <= _PIECE_LENGTH
    )
