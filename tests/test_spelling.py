"""Tests for search spelling correction, with synthetic typos and hand-computed results."""

import pytest

from termloom.lexicon.jobs import tolerant_search_terms
from termloom.lexicon.spelling import suggest_corrections, apply_corrections
from tests.support.tables import row_multiset, create_dataframe
from tests.support.work import executed_plan

INDEX = [
    ("nb", "blære", 3),
    ("nb", "skrue", 5),
    ("nb", "skrum", 2),
    ("nb", "skrutrekker", 9),
    ("nb", "ring", 1),
    ("nb", "rang", 1),
    ("nb", "5000", 4),
    ("nn", "skruve", 1),
]
SEARCHES = [
    (1, "nb", "Blere, BLERE!"),
    (2, "nb", "blere blre blæære bælre"),
    (3, "nb", "skru skrutr"),
    (4, "nb", "rong skrum"),
    (5, "nb", "rin 5001 ukjent"),
    (6, "nn", "skrue"),
    (7, None, "blere"),
    (8, "nb", None),
]


@pytest.fixture(scope="module")
def searches(spark):
    return create_dataframe(
        spark, "search_id bigint, lc string, search_text string", SEARCHES
    )


@pytest.fixture(scope="module")
def corrections(spark, searches):
    return suggest_corrections(
        searches,
        create_dataframe(spark, "lc string, word string, n_concepts bigint", INDEX),
    )


def test_prefers_typo_fixes_over_completions_and_common_over_rare_words(corrections):
    assert row_multiset(corrections) == row_multiset(
        [
            ("nb", "blere", "blære", "slip", 2),
            ("nb", "blre", "blære", "slip", 1),
            ("nb", "blæære", "blære", "slip", 1),
            ("nb", "bælre", "blære", "slip", 1),
            ("nb", "skru", "skrue", "slip", 1),
            ("nb", "skrutr", "skrutrekker", "completion", 1),
            ("nb", "rong", "rang", "slip", 1),
            ("nn", "skrue", "skruve", "slip", 1),
        ]
    )


def test_known_words_short_words_and_numbers_are_not_corrected(searches, corrections):
    assert row_multiset(
        apply_corrections(searches, corrections).drop("lc")
    ) == row_multiset(
        [
            (1, "blære"),
            (2, "blære"),
            (3, "skrue skrutrekker"),
            (4, "rang skrum"),
            (5, "5001 rin ukjent"),
            (6, "skruve"),
            (7, "blere"),
        ]
    )


def test_words_and_patterns_are_not_broadcast(corrections, capsys):
    assert "Broadcast" not in executed_plan(corrections, capsys)


def test_corrected_search_log_is_not_broadcast(spark, sample_dir, capsys):
    plan = executed_plan(tolerant_search_terms(spark, sample_dir), capsys)
    search_log_joins = [
        line for line in plan.splitlines() if "Join" in line and "words#" in line
    ]
    assert search_log_joins
    assert not any("Broadcast" in line for line in search_log_joins)
