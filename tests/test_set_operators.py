"""Tests for ranking, set comparison and similarity search against brute-force results."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from termloom.operators.ranking import number_rows, sequence_groups
from termloom.operators.similarity import MAX_SHORT_SET_SIZE, best_matches
from tests.support.tables import row_multiset, create_dataframe, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_rows_are_numbered_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df, count = number_rows(spark.range(1000), [F.desc("id")])
    assert count == 1000
    assert row_multiset(numbered_df) == row_multiset(
        [(row_id, 1000 - row_id) for row_id in range(1000)]
    )


def test_skewed_group_is_sequenced_across_partitions(spark):
    sizes = {"a": 3, "hot": 700, "m": 1, "z": 200}
    rows = [(key, step) for key, size in sizes.items() for step in range(size)]
    random.Random(1).shuffle(rows)
    with settings(spark, NO_COALESCE_CONF):
        sequenced_df = sequence_groups(
            create_dataframe(spark, "key string, step int", rows), ["key"], ["step"]
        )
    expected = [(k, s, s + 1, (s + 1,) if s + 1 < sizes[k] else None) for k, s in rows]
    assert row_multiset(sequenced_df) == row_multiset(expected)


def test_best_matches_are_exact_for_short_and_long_sets(spark):
    rng = random.Random(3)

    def generate_word_sets(prefix):
        vocabulary = [f"w{n}" for n in range(20)] + [f"{prefix}{n}" for n in range(3)]
        sets = [set(rng.sample(vocabulary, rng.randint(0, 18))) for _ in range(200)]
        return {f"{prefix}{n}": words for n, words in enumerate(sets + sets[:30])}

    probes = generate_word_sets("p")
    targets = generate_word_sets("t")
    expected = []
    for probe_id, words in probes.items():
        jaccard_distance, match_id = min(
            (
                1 - Fraction(len(words & target_words), len(words | target_words) or 1),
                target_id,
            )
            for target_id, target_words in targets.items()
        )
        if 1 - jaccard_distance >= Fraction(3, 5):
            expected.append((probe_id, match_id, float(1 - jaccard_distance)))
    sizes = {(len(probes[p]), len(targets[t])) for p, t, _ in expected}
    assert (
        len({(a > MAX_SHORT_SET_SIZE, b > MAX_SHORT_SET_SIZE) for a, b in sizes}) == 4
    )

    probes_df, targets_df = (
        create_dataframe(
            spark,
            "id string, words array<string>",
            [(k, sorted(v)) for k, v in sets.items()],
        )
        for sets in (probes, targets)
    )
    assert row_multiset(
        best_matches(probes_df, targets_df, Fraction(3, 5))
    ) == row_multiset(expected)
