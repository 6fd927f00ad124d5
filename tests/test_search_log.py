"""Tests that search ranking is exact and shuffle volume scales with input. Data is synthetic."""

import random
from itertools import combinations

import pytest

from termloom.lexicon import search, search_log
from termloom.operators import overlaps
from tests.support.tables import assert_same_rows, create_dataframe
from tests.support.work import measured

LOG_SCHEMA = "search_id bigint, lc string, search_text string, chosen_concept_id string"
INDEX_SCHEMA = (
    "lc string, word string, concept_id string, n_concepts bigint, weight double"
)
TERMS_SCHEMA = "lc string, concept_id string, term_id string, term string"


def create_log_and_index(spark, searches, concepts):
    log_rows = [(n, "nb", " ".join(words), "0") for n, words in enumerate(searches)]
    index_rows = [
        ("nb", word, concept_id, len(concepts), weight)
        for concept_id, weights in concepts.items()
        for word, weight in weights.items()
    ]
    return create_dataframe(spark, LOG_SCHEMA, log_rows), create_dataframe(
        spark, INDEX_SCHEMA, index_rows
    )


@pytest.mark.parametrize(("longest_path", "largest_gathered"), [(4, 256), (2, 5)])
def test_search_results_match_brute_force(
    spark, monkeypatch, longest_path, largest_gathered
):
    monkeypatch.setattr(overlaps, "LONGEST_PATH", longest_path)
    monkeypatch.setattr(overlaps, "LARGEST_GATHERED", largest_gathered)
    rng = random.Random(4)

    def sample_words():
        return sorted(
            {f"w{int(rng.expovariate(0.2))}" for _ in range(rng.randint(1, 9))}
        )

    searches = [sample_words() for _ in range(300)]
    concepts = {
        str(n): {w: rng.randint(1, 3) / 2 for w in sample_words()} for n in range(900)
    }
    expected = []
    for search_id, words in enumerate(searches):
        matched_weights = {
            c: [weights[w] for w in words if w in weights]
            for c, weights in concepts.items()
        }
        ranked = sorted(
            (-len(weights), -sum(weights), c)
            for c, weights in matched_weights.items()
            if weights
        )
        expected += [
            (search_id, rank, c, -n, -score)
            for rank, (n, score, c) in enumerate(ranked[:3], 1)
        ]
    assert_same_rows(
        search_log.rank_search_results(
            *create_log_and_index(spark, searches, concepts), 3
        ),
        expected,
    )


@pytest.fixture
def common_words(spark):
    """Return a log of 1,140 three-word searches and an index with 342 concepts per word."""
    words = [f"w{n}" for n in range(20)]
    pairs = list(combinations(words, 2)) * 18
    concepts = {str(n): dict.fromkeys(pair, 1.0) for n, pair in enumerate(pairs)}
    return create_log_and_index(spark, combinations(words, 3), concepts)


def test_common_words_do_not_cause_join_explosion(spark, common_words):
    with measured(spark) as metrics:
        assert len(search_log.rank_search_results(*common_words).collect()) == 11_400
    assert 0 < metrics.shuffled < 1140 * 342


def test_quality_evaluation_avoids_shuffling_all_search_concept_pairs(
    spark, common_words
):
    searches_df, index_df = common_words
    with measured(spark) as metrics:
        quality_df = search_log.evaluate_search_quality(
            searches_df, search_log.rank_search_results(searches_df, index_df)
        )
        # The chosen concept ranks first in the 18 searches that contain both of its words.
        assert_same_rows(quality_df, [("nb", 1140, 0, 1140, 18, 18, 18 / 1140)])
    assert 0 < metrics.shuffled < 1140 * 342


def test_word_pairs_absent_from_searches_are_not_shuffled(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(20)]
    concepts = {
        str(n): dict.fromkeys(rng.sample(words, 12), 1.0) for n in range(1, 3000)
    }
    concepts["0"] = dict.fromkeys(words[:12], 1.0)
    searches_df, index_df = create_log_and_index(
        spark, [(words[n % 20], f"own{n}") for n in range(1600)], concepts
    )
    with measured(spark) as metrics:
        quality_df = search_log.evaluate_search_quality(
            searches_df, search_log.rank_search_results(searches_df, index_df)
        )
        assert_same_rows(quality_df, [("nb", 1600, 0, 1600, 960, 960, 0.6)])
    # Each concept has 12 words, which yield 66 pairs.
    assert 0 < metrics.shuffled < 3000 * 66


def test_shuffles_only_top_concepts_for_a_long_common_phrase(spark):
    names = [["w1", "w2", "w3", "w4", "w5", f"own{n}"] for n in range(900)]
    concepts = {str(n): dict.fromkeys(name, 1.0) for n, name in enumerate(names)}
    searches_df, index_df = create_log_and_index(spark, names[:400], concepts)
    with measured(spark) as metrics:
        quality_df = search_log.evaluate_search_quality(
            searches_df, search_log.rank_search_results(searches_df, index_df)
        )
        # The chosen concept ranks second, behind the exact match, in all but one search.
        assert_same_rows(quality_df, [("nb", 400, 0, 400, 1, 400, (1 + 399 / 2) / 400)])
    assert 0 < metrics.shuffled < 400 * 900


def test_word_index_shuffles_each_word_at_most_once_per_term(spark):
    name = " ".join(f"w{n}" for n in range(10))
    terms_df = create_dataframe(
        spark, TERMS_SCHEMA, [("nb", str(n // 100), str(n), name) for n in range(1000)]
    )
    with measured(spark) as metrics:
        assert [row.n_terms for row in search.build_word_index(terms_df).collect()] == [
            100
        ] * 100
    assert 0 < metrics.shuffled < 1000 * 10


def test_word_index_counts_distinct_term_ids(spark):
    rows = [("1", "a b"), ("1", "a b"), ("1", "B c"), ("2", "c c"), (None, "c d")]
    terms_df = create_dataframe(
        spark, TERMS_SCHEMA, [("nb", "7", *row) for row in rows]
    )
    counts_df = search.build_word_index(terms_df).select("word", "n_terms")
    assert_same_rows(counts_df, [("a", 1), ("b", 1), ("c", 2), ("d", 0)])
