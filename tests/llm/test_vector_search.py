"""Tests for vector-approximation search against brute-force pairwise scoring."""

import math
import random

import pytest

from termloom.llm.vector_search import build_index, search
from tests.support.tables import assert_same_rows, row_multiset, create_dataframe


def brute_force(rows, queries, k, exclude_self):
    def get_valid_vectors(records):
        return {
            key: vector
            for key, vector in records
            if None not in (key, vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        }

    for query_id, query in get_valid_vectors(queries).items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in get_valid_vectors(rows).items()
            if not (exclude_self and vec_id == query_id)
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def find(spark, rows, queries, element_type, k, **options):
    vectors_df = create_dataframe(
        spark, f"vec_id bigint, vector array<{element_type}>", rows
    )
    index = build_index(
        vectors_df.selectExpr("*", "0 AS leader", "0 AS score"), bits=2, file_rows=64
    )
    queries = create_dataframe(
        spark, f"query_id bigint, vector array<{element_type}>", queries
    )
    return search(index, queries, k, **options)


def test_search_is_exact_with_coarse_quantization_ties_and_edge_cases(spark):
    rng = random.Random(1)
    vectors = [[rng.randint(-6, 6) for _ in range(6)] for _ in range(300)] + [
        [6] * 6
    ] * 150
    rng.shuffle(vectors)
    rows = list(enumerate([[0] * 6, None, [1, None], [], [9], [1] * 9, *vectors]))
    rows += [(None, [99] * 6), rows[10]]
    queries = rows[:30] + rows[-2:]
    block_options = {"block_queries": 16, "block_files": 2}
    result_df = find(
        spark, rows, queries, "bigint", 5, exclude_self=True, **block_options
    )
    assert row_multiset(result_df) == row_multiset(
        list(brute_force(rows, queries, 5, exclude_self=True))
    )


def test_float_vectors_with_fewer_than_k_candidates(spark):
    rows = [
        (1, [0.5, -1.25]),
        (2, [2.0, 0.125]),
        (3, [math.nan, 1.0]),
        (4, [math.inf, 1.0]),
    ]
    result_df = find(spark, rows, rows, "double", 5)
    assert_same_rows(result_df, list(brute_force(rows, rows, 5, exclude_self=False)))


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    rows = [(1, [2**60, 0]), (2, [2**60, 1]), (3, [2**62, 0])]
    assert row_multiset(find(spark, rows, [(0, [4, 1])], "bigint", 2)) == row_multiset(
        [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**62 + 1)]
    )


@pytest.mark.parametrize(("rows", "queries"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_tables(spark, rows, queries):
    assert find(spark, rows, queries, "bigint", 5).collect() == []
