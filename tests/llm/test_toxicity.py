"""Test the subsequence kernel against its definition and the classifier on held-out texts.

The insults and their obfuscated variants are synthetic test data.
"""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm.string_kernel import SubsequenceKernel, WordSVM
from termloom.llm.toxicity import (
    tokenize_normalized,
    score_toxicity,
    train_on_sentences,
    train_toxicity_model,
)
from tests.llm.corpus import make_documents, random_sentences
from tests.support.tables import column_values, create_dataframe

INSULTS = ["dimwit", "numbskull", "blockhead", "nincompoop"]
WORDS = ["idiot", "idi0ot", "banana", "anana", "a", "", "blåbær", "\U0001f9b4xy"]
LABEL_SCHEMA = "doc_id bigint, label int"


def brute_force_kernel(kernel, left, right):
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for length in kernel.lengths:
            for positions in combinations(range(len(padded)), length):
                if (
                    gaps := positions[-1] - positions[0] + 1 - length
                ) <= kernel.max_gaps:
                    weights["".join(padded[pos] for pos in positions)] += (
                        kernel.decay**gaps
                    )
        norm = sum(value**2 for value in weights.values()) ** 0.5
        return Counter({key: value / norm for key, value in weights.items()})

    return sum(
        value * extract_features(right)[key]
        for key, value in extract_features(left).items()
    )


def example(doc_id):
    """Generate a document, inserting two insults at random if its ID is a multiple of four."""
    rng = random.Random(doc_id)
    words = random_sentences(doc_id, rng.randint(10, 120)).split()
    for insult in rng.sample(INSULTS, 2) if doc_id % 4 == 0 else ():
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def scores(spark, model, texts):
    docs_df = make_documents(
        spark, [(None, text) for text in texts], clashing=["toxicity", "word"]
    )
    return column_values(score_toxicity(docs_df, model), "score")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, example(n)) for n in range(160)] + [(160, None), (161, "")]
    docs_df = make_documents(spark, rows, clashing=["label"])
    return train_toxicity_model(
        docs_df,
        create_dataframe(
            spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(162)]
        ),
    )


def test_kernel_matches_brute_force():
    kernel = SubsequenceKernel()
    expected = [
        [brute_force_kernel(kernel, left, right) for right in WORDS] for left in WORDS
    ]
    assert np.allclose(kernel.matrix(WORDS * 100, WORDS), expected * 100)


def test_svm_margins_match_weighted_kernel_sum_over_landmarks():
    kernel = SubsequenceKernel()
    coefficients = np.array([2.0, -1.0, 0.5])
    margins = WordSVM(kernel, WORDS[:3], coefficients, bias=-1.0).margins(WORDS * 100)
    assert np.allclose(
        margins, kernel.matrix(WORDS * 100, WORDS[:3]) @ coefficients - 1
    )


def test_tokenizer_strips_punctuation_and_joins_spaced_letters_per_document():
    vocabulary, ids, offsets = tokenize_normalized(
        pa.array(["F.o-O! -- d o l t", "a b", None, "c x1"])
    )
    tokens = [
        vocabulary.take(token_ids).to_pylist()
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert tokens == [["foo", "dolt", "o", "l", "t"], ["a", "b"], [], ["c", "x1"]]


def test_classifies_held_out_documents(spark, model):
    doc_ids = range(200, 400)
    toxicity_scores = scores(spark, model, [example(doc_id) for doc_id in doc_ids])
    assert [score >= 0.3 for score in toxicity_scores] == [
        doc_id % 4 == 0 for doc_id in doc_ids
    ]


def test_detects_obfuscated_insults_in_long_documents(spark, model):
    obfuscated_insults = [
        "D.I.M.W.I.T",
        "d i m w i t",
        "numbbskull",
        "block4head",
        "nincomxpoop",
    ]
    toxicity_scores = scores(
        spark,
        model,
        [f"{random_sentences(1, 5000)} You {word}!" for word in obfuscated_insults],
    )
    assert min(toxicity_scores) >= 0.3


def test_padding_does_not_lower_insult_score(spark, model):
    baseline_score, *padded_scores = scores(
        spark, model, ["dimwit", "d1i2m3w4i5t", "diiiiimwiiit", "dim24witttt"]
    )
    assert min(padded_scores) >= baseline_score >= 0.3
    assert max(scores(spark, model, ["b1a2d3e", "baaaade", "2000", "x86y"])) < 0.3


def test_edge_cases_are_non_toxic_and_empty_input_returns_no_rows(spark, model):
    edge_cases = [None, "", "?!", "ba" * 50_000, random_sentences(1, 5000), None]
    assert max(scores(spark, model, edge_cases)) < 0.3
    assert max(scores(spark, model, [None])) < 0.3
    assert scores(spark, model, []) == []


def test_model_without_positive_examples_predicts_non_toxic(spark):
    labelled_df = create_dataframe(
        spark, "text string, label int", [("fine", 0), (None, 1), ("dimwit", None)]
    )
    assert max(scores(spark, train_on_sentences(labelled_df), ["dimwit", None])) < 0.3
    untrained_model = train_toxicity_model(
        make_documents(spark, []), create_dataframe(spark, LABEL_SCHEMA, [])
    )
    assert max(scores(spark, untrained_model, ["dimwit"])) < 0.3
