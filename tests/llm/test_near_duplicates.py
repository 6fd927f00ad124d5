"""Tests for circulant MinHash, and for near-duplicate grouping against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm.minhash import CirculantMinHash, compute_shingle_sets
from termloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_connected_components,
)
from tests.llm.corpus import make_documents, random_words
from tests.support.graphs import distances
from tests.support.tables import row_multiset, create_dataframe


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(bool(words), len(words) - size + 1))
    }


def min_node_by_component(nodes, edges):
    undirected_edges = [*edges, *(edge[::-1] for edge in edges)]
    return {node: min(distances(undirected_edges, [node])) for node in nodes}


def brute_force(rows, size):
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    group_ids = min_node_by_component(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in group_ids.items()
    ]


def test_shingle_sets_normalize_ascii_case_and_whitespace():
    texts = [
        "A b\tC\x0b\x0cd\r\n",
        " a B c d",
        "É é é é",
        "a b\x1fc",
        "one",
        "",
        " ",
        None,
    ]
    shingle_sets = compute_shingle_sets(pa.array(texts), 2)
    assert [len(shingle_set) for shingle_set in shingle_sets] == [
        len(shingles(text, 2)) for text in texts
    ]
    assert shingle_sets[0].tolist() == shingle_sets[1].tolist()


def test_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash(40, 6, seed=1)
    elements = np.random.RandomState(1).randint(
        1 << 64, size=(200, 100), dtype=np.uint64
    )
    matches = np.array(
        [minhash.signature(e[:90]) == minhash.signature(e[10:]) for e in elements]
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.reshape(-1, 6).all(axis=1).mean() == pytest.approx(0.8**6, abs=0.02)


def test_groups_match_brute_force(spark):
    rng = random.Random(1)

    def perturb_words(words, n_edits):
        edit_positions = set(rng.sample(range(len(words)), n_edits))
        return [
            w + rng.choice("xy") if i in edit_positions else w
            for i, w in enumerate(words)
        ]

    chain = [random_words(1, 400)[start : start + 60] for start in range(0, 200, 5)]
    noisy_variants = [
        perturb_words(random_words(2, 60), rng.randint(0, 6)) for _ in range(120)
    ]
    boilerplate = [
        random_words(3, 50) + random_words(100 + n, rng.randint(2, 40))
        for n in range(80)
    ]
    threshold_cases = [list("abcde"), list("abcdef"), list("uvwx"), list("uvwxy")]
    texts = [
        " ".join(words)
        for words in chain + noisy_variants + boilerplate + threshold_cases
    ]
    texts += [
        None,
        None,
        "",
        " ",
        "One",
        "one",
        " ".join(random_words(4, 9000)),
        " ".join(random_words(4, 8000)),
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)), start=-3))

    docs = make_documents(
        spark, rows, clashing=["node", "component", "buckets", "kept"]
    )
    groups = group_near_duplicates(
        docs, SimilarityConfig(shingle_words=2), block_bytes=6000
    )
    assert row_multiset(groups) == row_multiset(brute_force(rows, 2))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(1, 100))
    rows = [(2, text), (2, text), (3, text + " more")]
    rows += [(4, "other"), (5, None), (6, None), (None, text)]
    deduplicated = drop_near_duplicates(
        make_documents(spark, rows, clashing=["row", "kept"])
    )
    assert row_multiset(deduplicated) == row_multiset(
        [(*row, "own", "own") for row in [rows[0], *rows[3:]]]
    )


def test_connected_components_when_edges_exceed_task_limit(spark):
    edges = [(n + 1, n) for n in range(12)] + [(30, 20), (30, 25), (40, 41)]
    components = find_connected_components(
        create_dataframe(spark, "source long, target long", edges), links_per_task=3
    )
    assert dict(components.collect()) == min_node_by_component(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_input(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []
