"""Tests for suffix arrays and substring deduplication against brute-force implementations."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm.repeats import remove_repeated_substrings
from termloom.llm.suffix_array import (
    Shard,
    find_anchors,
    build_lcp_array,
    build_suffix_array,
)
from tests.llm.corpus import make_documents, random_sentences
from tests.support.tables import row_multiset

BYTE_FRAGMENTS = st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 12])
repetitive_bytes = st.lists(BYTE_FRAGMENTS, max_size=40).map(b"".join)


def sliding_windows(text, window):
    return [text[pos : pos + window] for pos in range(len(text) - window + 1)]


def brute_force(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        value for _, text in texts for value in sliding_windows(text, window)
    )
    for doc_id, text in texts:
        repeat_mask = [False] * len(text)
        for pos, value in enumerate(sliding_windows(text, window)):
            if counts[value] > 1:
                repeat_mask[pos : pos + window] = [True] * window
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeated
        ]
        deduplicated = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], deduplicated


@settings(deadline=None, database=None)
@given(repetitive_bytes)
def test_suffix_and_lcp_arrays_match_brute_force(data):
    suffix_array = build_suffix_array(data)
    suffixes = [data[pos:] for pos in suffix_array]
    assert suffixes == sorted(data[pos:] for pos in range(len(data)))
    expected = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert build_lcp_array(data, suffix_array).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(repetitive_bytes, max_size=3),
    st.lists(repetitive_bytes, max_size=3),
    st.integers(1, 12),
)
def test_merged_shards_mark_exactly_the_repeated_windows(left, right, window):
    shards = [Shard(left, window), Shard(right, window)]
    shards[0].merge(shards[1])
    counts = Counter(
        value for text in left + right for value in sliding_windows(text, window)
    )
    for shard, texts in zip(shards, (left, right)):
        expected = [
            counts[value] > 1
            for text in texts
            for value in sliding_windows(text, window)
        ]
        assert shard.repeated[shard.is_window].tolist() == expected


@settings(deadline=None, database=None)
@given(repetitive_bytes, st.integers(1, 40))
def test_equal_windows_have_equal_anchors(data, window):
    data += b"x" * window
    starts, hashes = find_anchors(data, window)
    windows = enumerate(sliding_windows(data, window))
    anchors = {
        (value, starts[pos] - pos, hashes[starts[pos]]) for pos, value in windows
    }
    assert len(anchors) == len(set(sliding_windows(data, window)))


def test_edge_cases_match_brute_force_with_default_window(spark):
    passage = random_sentences(1, 70)
    base_text = random_sentences(2, 90)
    rows = [
        (1, f"{random_sentences(3, 40)} {passage} {random_sentences(4, 40)}"),
        (2, f"blåbær {passage[:199]}|{passage[30:230]}ø"),
        (
            3,
            f"{random_sentences(5, 3000)} {passage} {random_sentences(6, 50)} {random_sentences(5, 100)}",
        ),
        (4, "é" * 101),
        (5, "x" * 200),
        # A match must not cross a document boundary.
        *[(6, base_text), (7, base_text[:150]), (8, base_text[150:300])],
        *[(9, None), (10, ""), (11, "short"), (12, "short")],
        *[(13, random_sentences(7, 50))] * 2,
        *[
            (None, random_sentences(8, 50)),
            (None, passage),
            (1, random_sentences(9, 60)),
        ],
    ]
    docs_df = make_documents(spark, rows, clashing=["bytes", "start", "anchor", "kept"])
    assert row_multiset(
        remove_repeated_substrings(docs_df, shard_bytes=2048)
    ) == row_multiset(list(brute_force(rows, 200)))


def test_frequent_passage_is_split_across_groups(spark):
    rng = random.Random(1)

    def random_padding():
        return "".join(rng.choices("abc", k=rng.randint(0, 25)))

    passage = random_sentences(1, 10)
    rows = [
        (
            n,
            random_padding()
            + passage[: rng.choice([14, 19, 23, 40])]
            + random_padding(),
        )
        for n in range(300)
    ]
    result_df = remove_repeated_substrings(
        make_documents(spark, rows), window=24, shard_bytes=256, max_group=8
    )
    assert row_multiset(result_df) == row_multiset(list(brute_force(rows, 24)))


def test_accepts_empty_input_and_rejects_invalid_shard_size(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="out of range"):
        remove_repeated_substrings(make_documents(spark, []), shard_bytes=100)
