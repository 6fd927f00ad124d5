"""Tests for model quality on held-out examples, label leakage and determinism."""

import logging
import random

import pytest
from pyspark.sql import functions as F

from termloom import read_edition
from termloom.learning import classifiers, jobs, parents
from termloom.learning.drafts import draft_names
from termloom.operators import naive_bayes
from termloom.operators.staging import stage
from tests.support.tables import (
    row_multiset,
    column_values,
    create_dataframe,
    settings,
    query_duckdb,
)

SAMPLE_SCHEMA = "example int, label string, features array<string>"
UNTAGGED_NAME_SQL = r"regexp_replace(full_name, '\([^()]+\)$', '')"
DISTINCT_WORDS_SQL = (
    rf"list_distinct(regexp_extract_all(lower({UNTAGGED_NAME_SQL}), '[\pL\pN]+'))"
)


@pytest.fixture(autouse=True)
def reports(caplog):
    caplog.set_level(logging.INFO, "termloom.learning")
    return caplog


def fraction_true(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


def test_predicts_tags_for_every_concept_with_a_synonym(spark, training_dir, reports):
    rows = jobs.learn_semantic_tags(spark, training_dir).collect()
    expected_sql = r"""
        SELECT concept_id, nullif(regexp_extract(full_name, '\(([^()]+)\)$', 1), '')
        FROM live_ids LEFT JOIN full_names USING (concept_id)
        WHERE concept_id IN (SELECT concept_id FROM live_text WHERE term IS NOT NULL
                             AND type_id = 'synonym' AND source_table LIKE 'description_en%')"""
    assert row_multiset([row[:2] for row in rows]) == row_multiset(
        query_duckdb(training_dir, expected_sql)
    )
    assert {row.predicted_tag for row in rows} <= {row.tag for row in rows} - {None}
    accuracy = fraction_true(row.tag == row.predicted_tag for row in rows if row.tag)
    assert accuracy > 0.85
    assert f"tag accuracy: {accuracy:.3f}" in reports.text


def test_classifies_both_dialects_accurately(spark, training_dir, reports):
    rows = jobs.learn_dialects(spark, training_dir).collect()
    for dialect in ("nb", "nn"):
        accuracy = fraction_true(
            row.predicted_lc == dialect for row in rows if row.known_lc == dialect
        )
        assert accuracy > 0.85
        assert f"{dialect} accuracy: {accuracy:.3f}" in reports.text


def test_predicts_a_dialect_for_every_edge_case_term(spark, tangled_dir):
    rows = jobs.learn_dialects(spark, tangled_dir).collect()
    expected_sql = """
        SELECT t.term, if(count(DISTINCT m.lc) = 2, 'both', coalesce(any_value(m.lc), 'none'))
        FROM live_text t
        LEFT JOIN live_members m ON m.referenced_component_id = t.id
                                AND m.source_table IN ('language_nb_no', 'language_nn_no')
        WHERE t.source_table = 'description_no_no' AND t.term IS NOT NULL GROUP BY t.term"""
    assert row_multiset([row[:2] for row in rows]) == row_multiset(
        query_duckdb(tangled_dir, expected_sql)
    )
    assert {row.predicted_lc for row in rows} <= {"nb", "nn"}


def test_preferred_synonyms_score_higher_than_acceptable_synonyms(
    spark, training_dir, reports
):
    rows = jobs.learn_preferred_synonyms(spark, training_dir).collect()
    expected_sql = """
        SELECT concept_id, term, bool_or(acceptability_id = 'tilrådd') FROM term_rows
        WHERE lc = 'en-US' AND type_id = 'synonym' AND term IS NOT NULL
          AND acceptability_id IN ('tilrådd', 'akseptabel') GROUP BY ALL"""
    assert row_multiset([row[:3] for row in rows]) == row_multiset(
        query_duckdb(training_dir, expected_sql)
    )
    assert all(0 <= row.score <= 1 for row in rows)
    roc_auc = fraction_true(
        (a.score > b.score) + (a.score == b.score) / 2
        for a in rows
        for b in rows
        if a.preferred and not b.preferred
    )
    assert roc_auc > 0.75
    assert f"area under ROC: {roc_auc:.3f}" in reports.text


def test_roc_auc_is_none_for_a_single_class(spark):
    scored_df = create_dataframe(
        spark, "label boolean, score double", [(True, 0.1), (True, 0.9)]
    )
    assert classifiers.compute_roc_auc(scored_df, "label", "score") is None


def test_predictions_are_leave_one_out(spark):
    samples = [
        (1, "rare", ["own word", "shared"]),
        (2, "small", ["shared"]),
        (3, "large", ["x"]),
        (4, "large", ["x"]),
        (5, "large", ["x"]),
        (6, None, ["own word"]),
        (7, None, []),
    ]
    predictions_df = naive_bayes.predict(
        create_dataframe(spark, SAMPLE_SCHEMA, samples), smoothing=1.0
    ).drop("label")
    assert dict(predictions_df.collect()) == {
        **{1: "small", 2: "rare", 6: "rare"},
        **dict.fromkeys([3, 4, 5, 7], "large"),
    }


def test_prediction_is_null_without_other_labelled_examples(spark):
    samples_df = create_dataframe(
        spark, SAMPLE_SCHEMA, [(1, "a", ["x"]), (2, None, ["y"])]
    )
    assert row_multiset(naive_bayes.predict(samples_df, smoothing=1.0)) == row_multiset(
        [(1, "a", None), (2, None, "a")]
    )


def test_group_labels_do_not_leak_into_own_scores(spark):
    rng = random.Random(1)
    rows = [
        (n, n // 4, rng.random() < 0.4, rng.sample("abcdefgh", 3)) for n in range(80)
    ]
    samples_df = create_dataframe(
        spark, "example int, group int, label boolean, features array<string>", rows
    )
    flipped_df = samples_df.withColumn(
        "label", F.expr("label <> (group = 0)")
    ).repartition(5)
    before, after = (
        dict(naive_bayes.probability(df, smoothing=1.0).drop("label").collect())
        for df in (samples_df, flipped_df)
    )
    assert {n for n in before if before[n] == after[n]} >= {0, 1, 2, 3}
    assert before != after


def test_parent_suggestions_meet_hit_rate_without_leakage(spark, training_dir, reports):
    suggestions_df = jobs.suggest_parents(spark, training_dir)
    rows = suggestions_df.collect()
    ranks = {(row.concept_id, row.position) for row in rows}
    suggested_edges = {(row.concept_id, row.parent_id) for row in rows}
    assert len(ranks) == len(suggested_edges) == len(rows)
    assert all(n == 1 or (n <= 5 and (concept, n - 1) in ranks) for concept, n in ranks)
    assert all(concept != parent for concept, parent in suggested_edges)

    edition = read_edition(spark, training_dir)
    known_parents_df = stage(parents.get_known_parents(edition))
    known_edges = set(row_multiset(known_parents_df))
    hit_concept_ids = {concept for concept, _ in known_edges & suggested_edges}
    hit_rate = len(hit_concept_ids) / len({concept for concept, _ in known_edges})
    assert hit_rate > 0.5
    assert f"hit rate: {hit_rate:.3f}" in reports.text

    is_held_out = F.col("concept_id") == min(hit_concept_ids)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        recomputed_df = parents.suggest_parents(
            edition, known_parents_df.filter(~is_held_out)
        )
        assert row_multiset(recomputed_df.filter(is_held_out)) == row_multiset(
            suggestions_df.filter(is_held_out)
        )


@pytest.mark.parametrize("folder", ["training_dir", "tangled_dir"])
def test_translation_memory_finds_best_match_per_concept(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected_sql = f"""
        WITH named AS (SELECT concept_id, {DISTINCT_WORDS_SQL} AS words,
                              concept_id IN (FROM eligible_ids) AS done
                       FROM live_ids JOIN full_names USING (concept_id) WHERE len(words) > 0)
        SELECT a.concept_id, b.concept_id,
               len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS s
        FROM named a, named b WHERE NOT a.done AND b.done AND s >= 0.6
        QUALIFY row_number() OVER (PARTITION BY a.concept_id ORDER BY s DESC, b.concept_id) = 1"""
    matches_df = jobs.translation_memory_matches(spark, data_dir)
    assert row_multiset(matches_df) == row_multiset(
        query_duckdb(data_dir, expected_sql)
    )


def test_drafts_translate_known_words_and_preserve_unknown_words(spark):
    translations = [
        ("1", "Blue screw", "nb", "blå skrue"),
        ("2", "Blue nail", "nb", "blå spiker"),
        ("3", "White screw", "nb", "hvit skrue"),
        ("3", "White screw", "nn", "kvit skrue"),
        ("4", "White", "nn", "kvit"),
        ("5", "--", "nb", "tom"),
    ]
    translations_df = create_dataframe(
        spark,
        "concept_id string, english string, lc string, norwegian string",
        translations,
    )
    untranslated = [("9", "NAIL M8, white"), ("8", "?")]
    drafts_df = draft_names(
        create_dataframe(spark, "concept_id string, english string", untranslated),
        translations_df,
    )
    assert row_multiset(
        drafts_df.select("concept_id", "lc", "draft", "n_unknown_words")
    ) == row_multiset(
        [("9", "nb", "hvit spiker m8", 1), ("9", "nn", "kvit spiker m8", 1)]
    )
    assert all(
        0 < confidence < 2 / 3 for confidence in column_values(drafts_df, "confidence")
    )


def test_every_untranslated_name_is_drafted_in_both_dialects(spark, tangled_dir):
    expected_sql = f"""
        SELECT concept_id, unnest(['nb', 'nn']) FROM live_ids JOIN full_names USING (concept_id)
        WHERE concept_id NOT IN (FROM eligible_ids) AND len({DISTINCT_WORDS_SQL}) > 0"""
    drafts_df = jobs.draft_translations(spark, tangled_dir).select("concept_id", "lc")
    assert row_multiset(drafts_df) == row_multiset(
        query_duckdb(tangled_dir, expected_sql)
    )


def test_drafts_meet_accuracy_thresholds_on_held_out_concepts(spark, training_dir):
    rows = jobs.draft_translation_accuracy(spark, training_dir).collect()
    assert {row.lc for row in rows} == {"nb", "nn"}
    assert all(row.word_share > 0.7 and row.exact_share > 0.35 for row in rows)


@pytest.mark.parametrize("job", [jobs.learn_semantic_tags, jobs.suggest_parents])
def test_empty_input_returns_no_rows(spark, empty_dir, reports, job):
    assert job(spark, empty_dir).collect() == []
    assert "too few labels" in reports.text
