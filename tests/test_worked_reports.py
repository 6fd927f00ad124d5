"""Tests for the quality and lexicon reports against hand-computed results. All text is synthetic."""

from math import log

import pytest

from termloom.learning.parents import compute_name_match_stats
from termloom.lexicon import jobs as lexicon
from termloom.lexicon import (
    names,
    records,
    search,
    search_log,
    statistics,
    translation,
    wordings,
)
from termloom.plans.flatten import DEFINITION_COLUMNS, TERM_COLUMNS
from termloom.quality import jobs as quality
from tests.support.small_release import ACC, DEF, FSN, GB, PREF, SYN, US
from tests.support.tables import assert_same_rows, create_dataframe, write_data_folder

BEST, FINE = "tilrådd", "akseptabel"
TERMS = [
    ("1", "t1", "blå skrue", "nb", "synonym", BEST, None),
    ("1", "t1", "blå skrue", "nb", "synonym", BEST, None),
    ("1", "t2", "skrue", "nb", "synonym", FINE, BEST),
    ("1", "t3", "Blå skrue", "nn", "synonym", BEST, None),
    ("1", "t4", "blue screw", "en-GB", "synonym", FINE, None),
    ("1", "t4", "blue screw", "en-US", "synonym", BEST, None),
    ("2", "t5", "Skrue!", "nb", "fsn", BEST, None),
    ("2", "t6", "bolt", "en-US", "synonym", BEST, None),
    ("2", "t7", "Bolt", "en-US", "synonym", BEST, None),
]
SEARCHES = [
    (1, "nb", "Skrue, BLÅ skrue", "1"),
    (2, "nb", "liten skrue", "2"),
    (3, "nb", " Liten-skrue", "1"),
    (4, "nb", "liten skrue", "2"),
    (5, "nb", "?", "2"),
    (6, None, "skrue", None),
]


def create_string_dataframe(spark, columns, rows):
    return create_dataframe(
        spark, ", ".join(f"{name} string" for name in columns), rows
    )


@pytest.fixture
def terms(spark):
    return create_string_dataframe(spark, TERM_COLUMNS, TERMS)


@pytest.fixture
def ids(spark):
    return create_string_dataframe(spark, ["concept_id"], ["1", "2", "3"])


# Each case is (job, filter applied to its output, expected rows for the small release).
SMALL_RELEASE_CASES = [
    (
        quality.code_usage,
        "source_table = 'language_en_no'",
        [
            ("language_en_no", "refset_id", GB, "en-GB", True, 2),
            ("language_en_no", "refset_id", US, "en-US", True, 1),
            ("language_en_no", "refset_id", "777", "777", False, 1),
            ("language_en_no", "acceptability_id", PREF, BEST, True, 3),
            ("language_en_no", "acceptability_id", ACC, FINE, True, 1),
        ],
    ),
    (
        quality.concept_status,
        "concept_id NOT IN ('9', '40')",
        [
            ("10", True, False, True, True, True),
            ("20", True, True, False, True, False),
            ("30", True, True, True, True, True),
            ("50", True, False, True, False, False),
            ("100", False, True, True, True, True),
        ],
    ),
    (
        quality.row_reconciliation,
        "source_table LIKE '%int'",
        [
            ("concept_int", 6, 2, 0, 0, 4),
            ("description_en_int", 6, 2, 0, 2, 2),
            ("definition_en_int", 2, 1, 0, 0, 1),
            ("language_en_int", 9, 1, 0, 5, 3),
            ("relationship_int", 6, 1, 1, 1, 3),
        ],
    ),
    (
        quality.extension_changes,
        "id IN ('20', '30', '100', 'e2', 'r5')",
        [
            ("concept_no", "20", "retired", None, None, False),
            ("concept_no", "30", "revived", None, None, False),
            ("concept_no", "100", "added", None, None, False),
            ("description_en_no", "e2", "replaced", None, None, False),
            ("relationship_no", "r5", "retired", None, None, False),
        ],
    ),
    (
        quality.dangling_references,
        "true",
        [
            ("description_no_no", "n4", "concept_id", "20", "inactive"),
            ("description_en_int", "e5", "concept_id", "20", "inactive"),
            ("definition_no_no", "d2", "concept_id", "20", "inactive"),
            ("language_nb_no", "b5", "referenced_component_id", "n6", "inactive"),
            ("language_nb_no", "b9", "referenced_component_id", "zz", "unknown"),
            ("language_en_int", "i7", "referenced_component_id", "e6", "inactive"),
            ("relationship_int", "r3", "source_id", "20", "inactive"),
        ],
    ),
    (
        quality.cross_package_members,
        "member_id <> 'i9'",
        [
            (
                "language_en_int",
                "i3",
                "en-US",
                "description_en_no",
                "e2",
                "10",
                "New wording",
            ),
            (
                "language_en_no",
                "i4",
                "en-US",
                "description_en_int",
                "e3",
                "9",
                "Three inch",
            ),
        ],
    ),
    (
        quality.unpublished_text,
        "true",
        [
            ("description_no_no", "n5", "30", "uten medlem", "member"),
            ("description_no_no", "n8", "10", "feil fil", "type"),
            ("description_en_int", "e3", "9", "Three inch", "member"),
            ("description_en_int", "e4", "40", "Untranslated", "concept"),
            ("description_en_int", "e5", "20", "Retired ring", "concept"),
            ("definition_no_no", "d2", "20", "En utgått ring.", "concept"),
        ],
    ),
    (
        quality.misfiled_text,
        "true",
        [("description_no_no", "n8", "10", "no", "definition", "feil fil", "type")],
    ),
    (
        quality.term_text_flaws,
        "true",
        [("description_no_no", "n3", '"3 tommer', "odd_quotes")],
    ),
    (
        lexicon.translation_coverage_by_tag,
        "true",
        [("part", 1, 1, 1, 0, 1, 1.0), ("(none)", 5, 3, 2, 1, 0, 0.6)],
    ),
    (lexicon.translation_backlog, "true", [("40", None, 1, 1), ("50", None, 0, 2)]),
]


@pytest.mark.parametrize("case", SMALL_RELEASE_CASES, ids=lambda case: case[0].__name__)
def test_report_returns_expected_rows_for_small_release(spark, small_dir, case):
    job, predicate, expected = case
    assert_same_rows(job(spark, small_dir).filter(predicate), expected)


def test_repeated_ids_distinguishes_exact_duplicates_from_versions(spark, tmp_path):
    rows = [
        ("a", 1, SYN),
        ("a", 1, SYN),
        ("b", 1, FSN),
        ("b", None, FSN),
        ("b", 1, DEF),
    ]
    rows += [("c", 1, SYN), (None, 1, SYN), (None, 1, SYN)]
    descriptions = [
        {
            "source_table": "description_no_no",
            "id": key,
            "active": active,
            "type_id": type_id,
        }
        for key, active, type_id in rows
    ]
    descriptions.append({"source_table": "description_en_no", "id": "c"})
    assert_same_rows(
        quality.repeated_ids(
            spark, write_data_folder(tmp_path, {"descriptions": descriptions})
        ),
        [
            ("description_no_no", "a", 2, 1, False),
            ("description_no_no", "b", 3, 3, True),
        ],
    )


def test_selects_preferred_terms_and_gp_display_names(spark, ids, terms):
    full_names_df = create_string_dataframe(
        spark, ["concept_id", "full_name"], [("2", "Bolt (part)")]
    )
    assert_same_rows(
        names.get_preferred_terms(ids, terms, full_names_df),
        [
            ("1", "blå skrue", "Blå skrue", None, "blue screw", None),
            ("2", None, None, None, "Bolt", "Bolt (part)"),
            ("3", None, None, None, None, None),
        ],
    )
    assert_same_rows(
        names.select_gp_display_names(ids, terms),
        [
            *[("1", "nb", "skrue", "nb", 1), ("1", "nn", "Blå skrue", "nn", 2)],
            *[("2", "nb", "Bolt", "en-US", 6), ("2", "nn", "Bolt", "en-US", 6)],
            *[("3", "nb", None, None, None), ("3", "nn", None, None, None)],
        ],
    )


def test_finds_dialect_differences_preferred_term_violations_and_ambiguous_terms(
    ids, terms
):
    assert_same_rows(
        names.find_dialect_differences(ids, terms),
        [
            ("1", "nb", "nn", "blå skrue", "Blå skrue", "wording"),
            ("1", "en-GB", "en-US", None, "blue screw", "only_b"),
            ("2", "en-GB", "en-US", None, "Bolt", "only_b"),
        ],
    )
    expected_violations = [
        ("1", "en-GB", 0, 0),
        ("2", "nb", 0, 1),
        ("2", "en-US", 2, 0),
    ]
    assert_same_rows(names.find_preferred_term_violations(terms), expected_violations)
    expected_ambiguous = [("nb", "skrue", "1", 2, False), ("nb", "skrue", "2", 2, True)]
    assert_same_rows(wordings.find_ambiguous_terms(terms), expected_ambiguous)


def test_definition_mentions_match_phrases_of_other_concepts_in_same_dialect(
    spark, terms
):
    rows = [("2", "d1", "Ingen BLÅ-skrue.", "nb"), ("2", "d2", "A blue screw.", "nb")]
    rows += [("1", "d3", "En blå skrue.", "nb"), ("3", "d4", "En skrue, blå.", "nb")]
    mentions_df = wordings.find_definition_term_mentions(
        terms, create_string_dataframe(spark, DEFINITION_COLUMNS, rows)
    )
    assert_same_rows(mentions_df, [("2", "d1", "nb", "1", 2)])


def test_term_statistics_have_subtotals(terms):
    assert_same_rows(
        statistics.compute_term_statistics(terms).filter(
            "level = 0 OR lc = 'nb' AND level IN (1, 4)"
        ),
        [
            (0, "(all)", "(all)", "(all)", "(all)", 9, 7, 2, 66 / 9),
            (1, "nb", "(all)", "(all)", "(all)", 4, 3, 2, 29 / 4),
            (4, "nb", "synonym", BEST, "(none)", 2, 1, 1, 9.0),
            (4, "nb", "synonym", FINE, BEST, 1, 1, 1, 5.0),
            (4, "nb", "fsn", BEST, "(none)", 1, 1, 1, 6.0),
        ],
    )


def test_records_include_only_requested_concepts(spark, ids, terms):
    definitions_df = create_string_dataframe(
        spark, DEFINITION_COLUMNS, [("2", "d1", "En bolt.", "nb")] * 2
    )
    edges_df = create_string_dataframe(
        spark, ["child_id", "parent_id"], [("2", "9"), ("2", "10"), ("1", "9")]
    )
    expected_terms = [
        ("en-US", "synonym", "t6", "bolt", BEST, None),
        ("en-US", "synonym", "t7", "Bolt", BEST, None),
        ("nb", "fsn", "t5", "Skrue!", BEST, None),
    ]
    assert_same_rows(
        records.build_concept_term_records(
            ids.filter("concept_id > '1'"), terms, definitions_df, edges_df
        ),
        [
            ("2", expected_terms, [("nb", "d1", "En bolt.")], ["10", "9"]),
            ("3", [], [], []),
        ],
    )


def test_glossary_combines_english_dialects(terms):
    assert_same_rows(
        translation.build_bilingual_glossary(terms),
        [
            ("1", "nb", "blå skrue", "blue screw", True),
            ("1", "nb", "skrue", "blue screw", False),
            ("1", "nn", "Blå skrue", "blue screw", True),
        ],
    )


def test_search_ranking_quality_metrics_and_missing_synonyms(spark, ids, terms):
    schema = "search_id bigint, lc string, search_text string, chosen_concept_id string"
    searches_df = create_dataframe(spark, schema, SEARCHES)
    index_df = search.build_word_index(terms)
    results_df = search_log.rank_search_results(searches_df, index_df)
    assert_same_rows(
        results_df.filter("search_id <= 2"),
        [
            *[(1, 1, "1", 2, log(3) + 2 * log(2)), (1, 2, "2", 1, log(2))],
            *[(2, 1, "1", 1, 2 * log(2)), (2, 2, "2", 1, log(2))],
        ],
    )
    assert_same_rows(
        search_log.evaluate_search_quality(searches_df, results_df),
        [("nb", 5, 1, 5, 2, 4, 3 / 5), ("(none)", 1, 1, 0, 0, 0, None)],
    )
    assert_same_rows(
        search_log.find_missing_synonyms(searches_df, index_df, ids),
        [
            ("nb", "liten skrue", "2", ["liten"], 2, 2 / 3),
            ("nb", "liten skrue", "1", ["liten"], 1, 1 / 3),
        ],
    )


def test_name_match_stats_count_all_candidates_sharing_a_name(spark):
    suffixes_df = spark.sql(
        "SELECT 'c' AS concept_id, 0 AS fold, 1 AS n_dropped, 7 AS ending"
    )
    candidates_df = spark.range(20).selectExpr(
        "7 AS ending", "string(id) AS parent_id", "true AS by_full_name"
    )
    known_parents_df = create_string_dataframe(
        spark, ["concept_id", "parent_id"], [("c", "9")]
    )
    stats_df = compute_name_match_stats(suffixes_df, candidates_df, known_parents_df)
    assert_same_rows(
        stats_df.selectExpr("tries[0]", "hits[0]", "tries[1]"), [(20, 1, 0)]
    )
