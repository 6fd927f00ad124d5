"""Tests that sketch estimates stay within their documented error bounds."""

import random
from collections import Counter, defaultdict

import pytest

from termloom.sketches import estimates, jobs
from tests.support.tables import row_multiset, create_dataframe, query_duckdb


def test_dialect_coverage_is_exact_at_low_cardinality(spark, tangled_dir):
    concepts = defaultdict(set)
    for lc, concept_id in query_duckdb(
        tangled_dir, "SELECT lc, concept_id FROM term_rows"
    ):
        if None not in (lc, concept_id):
            concepts[lc].add(concept_id)
    expected = [
        (a, b, len(concepts[a] | concepts[b]), len(concepts[a] & concepts[b]))
        for a in concepts
        for b in concepts
        if a <= b
    ]
    assert row_multiset(
        jobs.approx_dialect_coverage(spark, tangled_dir)
    ) == row_multiset(expected)


def test_dialect_coverage_is_within_tolerance_above_sketch_capacity(spark):
    terms_df = spark.range(300_000).selectExpr(
        "if(id < 200000, 'nb', 'nn') AS lc",
        "string(if(id < 200000, id, id - 30000)) AS concept_id",
    )
    coverage = estimates.dialect_coverage(terms_df).filter("lc_a < lc_b").first()
    assert coverage.n_either == pytest.approx(270_000, abs=0.05 * 270_000)
    assert coverage.n_both == pytest.approx(30_000, abs=0.05 * 270_000)


def test_length_quantiles_are_observed_values_within_rank_error(spark, training_dir):
    lengths_by_table = defaultdict(list)
    query = "SELECT source_table, length(term) FROM raw_rows WHERE term IS NOT NULL"
    for table, length in query_duckdb(training_dir, query):
        lengths_by_table[table].append(length)

    rows = jobs.approx_term_length_quantiles(spark, training_dir).collect()
    assert {row.source_table for row in rows} == lengths_by_table.keys()
    for row in rows:
        lengths = lengths_by_table[row.source_table]
        assert (row.n_terms, row.max_length) == (len(lengths), max(lengths))
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in lengths
            assert sum(length < value for length in lengths) <= (
                quantile + 0.002
            ) * len(lengths)
            assert sum(length <= value for length in lengths) >= (
                quantile - 0.002
            ) * len(lengths)


def test_finds_frequent_destinations_above_sketch_capacity(spark):
    destination_sql = """CASE WHEN id >= 400000 THEN NULL
                          WHEN id % 1000 < 333 THEN 'a third'
                          WHEN id % 1000 < 338 THEN 'just frequent'
                          WHEN id % 1000 < 342 AND id > 1000 THEN 'just too rare'
                          ELSE string(id) END AS destination_id"""
    relationships_df = spark.range(500_000).selectExpr(destination_sql)
    counts = dict(estimates.frequent_destinations(relationships_df).collect())
    assert counts == pytest.approx(
        {"a third": 133_200, "just frequent": 2_000}, abs=400
    )


def test_descendant_counts_are_exact_for_small_subtrees(spark, tangled_dir):
    expected_sql = """SELECT ancestor_id, count(*) - 1 FROM lineage JOIN live_ids USING (concept_id)
                   WHERE ancestor_id IN (FROM live_ids) GROUP BY ancestor_id"""
    counts_df = jobs.approx_descendant_counts(spark, tangled_dir)
    assert row_multiset(counts_df) == row_multiset(
        query_duckdb(tangled_dir, expected_sql)
    )


def test_descendant_counts_are_within_tolerance_above_sketch_capacity(spark):
    rng = random.Random(1)
    ancestors, edges = {0: set()}, {(0, 1)}
    for child in range(1, 12_000):
        parents = {child // 4, rng.randrange(child // 4 + 1)}
        edges |= {(child, parent) for parent in parents}
        ancestors[child] = parents.union(*(ancestors[parent] for parent in parents))
    exact_counts = Counter(
        ancestor for ancestor_set in ancestors.values() for ancestor in ancestor_set
    )
    # The edge from 0 to 1 creates a cycle, so every other node is also a descendant of 1.
    exact_counts[1] = exact_counts[0]

    counts_df = estimates.descendant_counts(
        spark.range(12_000).selectExpr("string(id) AS concept_id"),
        create_dataframe(
            spark,
            "child_id string, parent_id string",
            [map(str, edge) for edge in edges],
        ),
    )
    expected = {str(concept): exact_counts[concept] for concept in ancestors}
    assert dict(counts_df.collect()) == pytest.approx(expected, rel=0.1)


@pytest.mark.parametrize(
    "job",
    [
        jobs.approx_dialect_coverage,
        jobs.approx_frequent_destinations,
        jobs.approx_descendant_counts,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
