"""Tests for spaced-seed decontamination against a brute-force check of all alignments."""

import random
import re

import pytest

from termloom.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import make_documents, random_words
from tests.support.tables import row_multiset, create_dataframe

ITEMS = [
    (n, " ".join(random_words(n, length)))
    for n, length in enumerate([30, 13, 10, 8, 7])
]
EDGE_CASE_ITEMS = [(9, ITEMS[0][1]), (10, None), (11, ""), ITEMS[1]]


def make_benchmark(spark, rows):
    return create_dataframe(spark, "item_id bigint, text string", rows).selectExpr(
        "*", "0 AS seed"
    )


def overlaps(text, item):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (t or "").lower()) for t in (text, item)
    )
    if len(item_words) < OverlapConfig.min_item_words:
        return False
    word_by_position = dict(enumerate(doc_words))
    min_matches = OverlapConfig().words_needed(len(item_words))
    alignments = (
        [word_by_position.get(offset + i) == word for i, word in enumerate(item_words)]
        for offset in range(-len(item_words), len(doc_words))
    )
    return any(
        sum(a[i : i + 13]) >= min_matches
        for a in alignments
        for i in range(len(item_words))
    )


@pytest.mark.parametrize(
    "max_broadcast_seeds", [1_000_000, 0], ids=["broadcast", "shuffled"]
)
def test_contamination_matches_brute_force(spark, max_broadcast_seeds):
    rng = random.Random(1)

    def make_noisy_excerpt(doc_id):
        words = rng.choice(ITEMS)[1].split()[rng.randint(0, 2) :][: rng.randint(8, 20)]
        perturbed = ["other" if rng.random() < 0.15 else word for word in words]
        prefix = random_words(100 + doc_id, rng.randint(0, 9))
        suffix = random_words(300 + doc_id, doc_id % 3)
        return " ".join(prefix + perturbed + suffix)

    rows = [(doc_id, make_noisy_excerpt(doc_id)) for doc_id in range(150)]
    rows += [(200, None), (201, ""), (None, ITEMS[1][1]), (None, "clean"), rows[0]]
    rows += [
        (
            202,
            " ".join(random_words(7, 2000))
            + " "
            + ITEMS[1][1].upper().replace(" ", ",\n"),
        )
    ]
    first_match_ids = [
        next((n for n, item in ITEMS if overlaps(text, item)), None) for _, text in rows
    ]
    assert 20 < first_match_ids.count(None) < len(rows) - 20

    docs = make_documents(spark, rows, clashing=["tokens", "item_id", "position"])
    items = make_benchmark(spark, ITEMS + EDGE_CASE_ITEMS)
    result = find_contamination(docs, items, max_broadcast_seeds=max_broadcast_seeds)
    expected = [
        (row[0], item_id is not None, item_id)
        for row, item_id in zip(rows, first_match_ids)
    ]
    assert row_multiset(result.drop("hit_word")) == row_multiset(expected)


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [(1, ITEMS[0][1]), (1, "clean"), (2, None), (2, None), (None, "")]
    docs = make_documents(spark, rows, clashing=["text_id", "hit_word"])
    clean_docs = drop_contaminated(docs, make_benchmark(spark, [(None, ITEMS[0][1])]))
    assert row_multiset(clean_docs) == row_multiset(
        [(*row, "own", "own") for row in rows[1:]]
    )


def test_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, ITEMS)
        ).collect()
        == []
    )
    result = find_contamination(
        make_documents(spark, ITEMS[:1]), make_benchmark(spark, [])
    )
    assert row_multiset(result) == row_multiset([(0, False, None, None)])


def test_rejects_masks_that_can_miss_overlaps():
    assert [OverlapConfig().words_needed(length) for length in (8, 13, 50)] == [
        7,
        10,
        10,
    ]
    with pytest.raises(ValueError, match="can miss"):
        OverlapConfig(masks=("#####",))
