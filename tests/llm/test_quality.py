"""Tests for the attention network's gradient and the quality classifier on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm.attention import init_network
from termloom.llm.passages import PassageFeatures
from termloom.llm.quality import drop_low_quality, score_quality, train_quality_model
from termloom.llm.sampling import sample_by_label
from tests.llm.corpus import make_documents, random_words, random_sentences
from tests.support.tables import row_multiset, column_values, create_dataframe

LABEL_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (None, "x" * 100_000),
    (4, "é"),
    (4, "é"),
]


def make_low_quality_text(seed):
    """Generate low-quality text: a navigation menu, all-caps text or repeated words."""
    words = random_words(seed, 70)
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:5] * 14)),
    ]
    return variants[seed % 3]


def example(doc_id):
    """Generate a document that is clean for odd ids and has one low-quality passage otherwise."""
    rng = random.Random(doc_id)
    parts = [random_sentences(rng.random(), rng.randint(20, 300)) for _ in range(2)]
    return f" {'' if doc_id % 2 else make_low_quality_text(doc_id)} ".join(parts)


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [(n, example(n)) for n in range(200)], clashing=["label", "word"]
    )
    return train_quality_model(
        docs,
        create_dataframe(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(200)]),
        n_steps=200,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.RandomState(1)
    network = init_network(4, rng)
    network.head[:] = rng.normal(size=len(network.head))
    features = rng.normal(size=(9, 4))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - network.forward(features, offsets).scores)
        ).mean()

    for weights, gradient in zip(network, network.gradient(features, offsets, labels)):
        step = 1e-7 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-13
        )
        weights -= step


def test_features_are_independent_of_batching():
    extractor = PassageFeatures(48, ("ba",))
    texts = [example(1), None, "ba ba", "ba", example(1)]
    unbatched_features = [
        extractor.describe(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(
        extractor.describe(pa.array(texts))[0], np.concatenate(unbatched_features)
    )


def test_classifies_held_out_documents(spark, model):
    docs = make_documents(
        spark, [(n, example(n)) for n in range(200, 400)], clashing=["score"]
    )
    filtered_docs = drop_low_quality(docs, model)
    assert filtered_docs.columns == ["doc_id", "text", "score"]
    assert (
        len(set(column_values(filtered_docs, "doc_id")) ^ set(range(201, 400, 2))) <= 4
    )


def test_attention_detects_low_quality_passage_at_end_of_long_text(spark, model):
    docs = make_documents(
        spark, [(1, f"{random_sentences(1, 1500)} {make_low_quality_text(0)}")]
    )
    (row,) = score_quality(docs, model).collect()
    assert row.score < 0.5
    assert sum(row.attention[-4:]) > 0.5


def test_scores_edge_case_rows_and_empty_input(spark, model):
    scores = column_values(
        score_quality(make_documents(spark, EDGE_CASE_ROWS, ["quality"]), model),
        "score",
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[:3] == pytest.approx(scores[:1] * 3) and scores[4] == pytest.approx(
        scores[5]
    )
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_untrained_model_keeps_all_documents(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    untrained_model = train_quality_model(
        docs, create_dataframe(spark, LABEL_SCHEMA, [])
    )
    assert row_multiset(drop_low_quality(docs, untrained_model)) == row_multiset(
        EDGE_CASE_ROWS
    )


def test_sample_is_capped_per_label_and_skips_invalid_labels(spark):
    docs = make_documents(
        spark, [(n, f"text {n}") for n in range(30)] + [(30, "same"), (31, "same")]
    )
    labels = [(n, 1) for n in range(20)] + [(30, 0), (31, 0)]
    labels += [(20, None), (21, 2), (22, 0), (22, 1), (None, 0), (99, 0)]
    sample = sample_by_label(
        docs, create_dataframe(spark, LABEL_SCHEMA, labels), max_per_label=5
    )
    assert sample.filter("label = 1").count() == 5
    assert row_multiset(sample.filter("label = 0")) == row_multiset([(30, "same", 0)])
