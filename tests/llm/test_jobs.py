"""Integration tests for the corpus jobs and pipeline on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from termloom.llm import jobs
from termloom.llm.staging import checkpoint
from termloom.llm.tables import read_table
from termloom.sql import get_job_statement
from tests.llm import test_near_duplicates, test_repeats
from tests.support.tables import row_multiset, create_dataframe


def read_rows(data_dir, table, *columns):
    values = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return list(zip(*(values[column] for column in columns)))


@pytest.mark.parametrize("job", [jobs.archived_pages, jobs.nearest_vectors])
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for table in ("pages", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").to_view(table)
        expected = connection.sql(get_job_statement(job))
        result = job(spark, sample_dir)
        assert (result.columns, row_multiset(result)) == (
            expected.columns,
            row_multiset(expected.fetchall()),
        )


def test_duplicates_and_repeats_match_brute_force(spark, sample_dir):
    docs = read_rows(sample_dir, "documents", "doc_id", "text")
    expected_groups = test_near_duplicates.brute_force(docs, 2)
    assert row_multiset(jobs.near_duplicate_groups(spark, sample_dir)) == row_multiset(
        expected_groups
    )
    assert row_multiset(jobs.repeated_bytes(spark, sample_dir)) == row_multiset(
        [
            (
                doc_id,
                n_bytes,
                n_bytes - len(retained_bytes),
                len(removed),
                sha256(retained_bytes).hexdigest(),
            )
            for doc_id, n_bytes, removed, retained_bytes in test_repeats.brute_force(
                docs, 200
            )
        ]
    )


def test_quality_accuracy_on_held_out_documents(spark, training_dir):
    labels = dict(read_rows(training_dir, "labels", "doc_id", "quality"))
    scores = jobs.quality_scores(spark, training_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in held_out) >= 0.95 * len(
        held_out
    )


def test_each_pipeline_stage_takes_effect(spark, training_dir):
    docs = read_table(spark, training_dir, "documents")
    labels = dict(read_rows(training_dir, "labels", "doc_id", "quality"))
    texts = read_rows(training_dir, "documents", "doc_id", "text")
    good_texts = [
        text for doc_id, text in texts if labels.get(doc_id) and len(text) > 2000
    ]
    (benchmark_text,) = read_rows(training_dir, "benchmark", "text")[0]
    # Synthetic cases: low-quality text, two near-duplicates, benchmark contamination and an email.
    injected_texts = {
        -1: " | ".join(good_texts[0].split()),
        -2: good_texts[1] + " more",
        -3: good_texts[1],
        -4: f"{good_texts[2][:900]} {benchmark_text} {good_texts[3][:900]}",
        -5: f"{good_texts[4][:900]} kari.14@mail.example.com {good_texts[5][:900]}",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()]
    injected_docs = create_dataframe(
        spark, docs.schema.toDDL(), [*rows, rows[2], (None,) * 5, (-6, "", "en", "", 0)]
    )
    docs = docs.union(injected_docs).selectExpr(
        "*", "0 AS score", "0 AS size", "0 AS node"
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            checkpoint(stage(spark, results[-1] if results else docs, training_dir))
        )
    *filtered, mixed = results
    assert all(result.columns == docs.columns for result in filtered)
    retained_by_stage = [
        result.filter(result.doc_id.isin(*injected_texts)).collect()
        for result in filtered
    ]
    ids = [sorted(row.doc_id for row in rows) for rows in retained_by_stage]
    assert ids == [[-5, -4, -3, -3, -2], [-5, -4, -3], [-5, -3], [-5, -3]]
    assert not any("kari.14@" in row.text for row in retained_by_stage[-1])

    def count_words(df):
        return sum(len((row.text or "").encode().split()) for row in df.collect())

    assert count_words(mixed) == pytest.approx(count_words(filtered[-1]), rel=0.01)
    assert max(Counter(row.doc_id for row in mixed.collect()).values()) in (2, 3)
