"""Document quality classifier using attention-based multiple-instance learning.

A document is a bag of passages, and labels exist only at the document level. The network learns
which passages to attend to, so a few low-quality lines can reject a long document that would pass
under mean pooling.

Passage features are extracted on the executors for both training and scoring. The network has a few
thousand weights and is trained on a bounded sample. Scoring uses the full text and needs no
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.attention import GatedAttention, fit_network
from termloom.llm.batches import Batches, split_batches, iter_text_slices
from termloom.llm.passages import PassageFeatures
from termloom.llm.sampling import sample_by_label

_N_COMMON_WORDS = 48
# Floor the standard deviation so near-constant features are not amplified, and clip z-scores so a
# single outlier cannot dominate.
_LEAST_SPREAD, _MAX_DEVIATIONS = 0.1, 6


@dataclass(frozen=True)
class QualityModel:
    """A passage feature extractor, standardisation statistics and the scoring network."""

    features: PassageFeatures
    centre: np.ndarray
    spread: np.ndarray
    network: GatedAttention

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score`` and per-passage ``attention`` weights."""
        feature_matrix, offsets = self.features.describe(texts)
        output = self.network.forward(
            _standardise(feature_matrix, self.centre, self.spread), offsets
        )
        attention = pa.ListArray.from_arrays(
            offsets, output.attention.astype(np.float32)
        )
        return pa.StructArray.from_arrays(
            [output.scores, attention], ["score", "attention"]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 3000,
    passage_words: int = 48,
    n_steps: int = 600,
    seed: int = 1,
) -> QualityModel:
    """Train a model on document ``text`` and ``labels`` (``doc_id``, ``label``; 1 is high quality).

    Uses at most ``max_per_label`` documents per label, selected by ``sample_by_label``.
    If the sample is empty, the model scores every document 0.5.
    """
    sample = sample_by_label(docs, labels, max_per_label)
    features = PassageFeatures(passage_words, _find_common_words(sample))
    training_data = sample.mapInArrow(
        partial(_extract_features, features=features),
        "doc_id bigint, label int, passages binary",
    )
    training_data = training_data.toArrow().sort_by(
        [("doc_id", "ascending"), ("passages", "ascending")]
    )

    empty_text_features, _ = features.describe(pa.array([""]))
    n_features = empty_text_features.shape[1]
    bags = [
        np.frombuffer(passages, np.float32).reshape(-1, n_features)
        for passages in training_data["passages"].to_pylist()
    ]
    feature_matrix = np.concatenate(bags or [empty_text_features])
    mean = feature_matrix.mean(axis=0)
    std = np.maximum(feature_matrix.std(axis=0), _LEAST_SPREAD)
    bags = [_standardise(bag, mean, std) for bag in bags]
    network = fit_network(
        bags, training_data["label"].to_numpy(), n_features, n_steps, seed
    )
    return QualityModel(features, mean, std, network)


def predict_quality(text: Column, model: QualityModel) -> Column:
    """Return a struct of ``score`` (0 to 1) and per-passage ``attention`` weights.

    Null text is scored like an empty string: as a single passage with no words.
    """

    @F.arrow_udf("score double, attention array<float>")
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.judge(texts[rows]) for rows in iter_text_slices(texts)]
        )

    return predict_batch(text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``attention`` for each row, based only on its full text."""
    scored = docs.select(
        "doc_id", predict_quality(F.col("text"), model).alias("quality")
    )
    return scored.select("doc_id", "quality.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(predict_quality(F.col("text"), model)["score"] >= min_score)


def _standardise(
    feature_matrix: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    return np.clip((feature_matrix - mean) / std, -_MAX_DEVIATIONS, _MAX_DEVIATIONS)


def _find_common_words(sample: DataFrame) -> tuple[str, ...]:
    distinct_words = F.array_distinct(F.split(F.lower("text"), r"\s+"))
    words = sample.select(F.explode(distinct_words).alias("word"))
    counts = words.filter("word <> ''").groupBy("word").count()
    return tuple(
        row.word
        for row in counts.orderBy(F.desc("count"), "word").take(_N_COMMON_WORDS)
    )


def _extract_features(
    batches: Batches, features: PassageFeatures
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        feature_matrix, offsets = features.describe(batch["text"])
        passages = [bag.tobytes() for bag in np.split(feature_matrix, offsets[1:-1])]
        yield batch.select(["doc_id", "label"]).append_column(
            "passages", pa.array(passages)
        )
