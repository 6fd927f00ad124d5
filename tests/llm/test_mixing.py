"""Tests for per-source targets, the knapsack solver against brute force, and corpus mixing."""

import random
from collections import Counter
from itertools import product

import pytest

from termloom.llm.mixing import (
    cyclic_weights,
    fit_budget,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests.support.tables import row_multiset, create_dataframe, settings

SCHEMA = "doc_id bigint, text string, source string"


def weighted_total(sizes, quotas):
    return sum(size * quota for size, quota in zip(sizes, quotas))


def test_fit_budget_finds_closest_subset_sum():
    rng = random.Random(1)
    for seed in range(200):
        sizes = rng.sample(range(40), 4)
        counts = [rng.randint(1, 4) for _ in sizes]
        budget = rng.randrange(weighted_total(sizes, counts))
        subset_sums = {
            weighted_total(sizes, quotas)
            for quotas in product(*(range(n + 1) for n in counts))
        }
        quotas = fit_budget(sizes, counts, budget, seed)
        assert all(0 <= quota <= count for quota, count in zip(quotas, counts))
        assert abs(weighted_total(sizes, quotas) - budget) == min(
            abs(total - budget) for total in subset_sums
        )


def test_large_budget_is_met_exactly_with_proportional_quotas():
    sizes = list(range(1, 2000, 7))
    counts = [10**9] * 286
    budget = weighted_total(sizes, counts) // 3
    quotas = fit_budget(sizes, counts, budget, seed=1)
    assert weighted_total(sizes, quotas) == budget
    assert quotas == pytest.approx([10**9 / 3] * 286, rel=1e-3)


def test_redistributes_excess_budget_from_capped_sources(spark):
    lengths = {"B": [1, 2, 3, 4] * 80, "a": [5] * 26, "é": [4, 6], None: [6] * 10}
    rows = [(" w w\n" * n, source) for source, sizes in lengths.items() for n in sizes]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate([*rows, (None, "a"), (" ", "a")])
    ]
    docs = create_dataframe(spark, SCHEMA, rows).selectExpr(
        "*", "0 AS size", "0 AS target", "0 AS position"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = plan_mix(docs, cyclic_weights([1, 2, 3])).collect()

    # The third source's 3/7 share of 1,000 words is capped at 30; the other 970 are split 1:2:1.
    targets = {"B": 242.5, "a": 485, "é": 30, None: 242.5}
    # That redistribution pushes the second and last sources over their caps too.
    targets |= {"a": 390, None: 180, "B": 400}
    words_by_source = Counter()
    for row in plan:
        assert (row.source_size, row.target) == (
            sum(lengths[row.source]),
            targets[row.source],
        )
        assert row.copies <= 3
        words_by_source[row.source] += row.copies * row.size
    assert (words_by_source, len(plan)) == (targets, len(rows))
    assert row_multiset(
        plan_mix(docs.repartition(3), cyclic_weights([1, 2, 3]))
    ) == row_multiset(plan)


def test_mix_upsamples_and_drops_whole_rows(spark):
    rows = [(1, "a b", "up"), (None, "a", "up"), *[(2, "c", "up")] * 2, (3, None, "up")]
    rows += [(4, "a b c d e", "out")]
    docs = create_dataframe(spark, SCHEMA, rows).selectExpr(
        "*", "'own' AS copies", "9 AS epoch"
    )
    mixed = mix_sources(docs, named_weights({"up": 1}))
    assert row_multiset(mixed) == row_multiset(
        [(*row, "own", epoch) for row in rows[:4] for epoch in (1, 2)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_plan_mix_handles_empty_corpus(spark, rows):
    plan = plan_mix(create_dataframe(spark, SCHEMA, rows), cyclic_weights([1]))
    assert row_multiset(plan) == row_multiset([(1, None, 0, 0, 0.0, 0)] * len(rows))
