"""End-to-end tests of the release job, with hand-written input and expected rows."""

import logging

import pytest

from termloom import (
    InvalidReleaseError,
    TableStore,
    denormalize,
    process_release,
    publish_release,
    read_published,
    read_snapshot,
    resolve_release,
)
from termloom.plans import resolve
from tests.support import small_release
from tests.support.tables import row_multiset, column_values, create_dataframe

EXPECTED_IDS = ["10", "100", "30", "9"]
EXPECTED_TERMS = [
    ("10", "n1", "blå skrue (del)", "nb", "fsn", "tilrådd", None),
    ("10", "n2", "blå skrue", "nb", "synonym", "akseptabel", "tilrådd"),
    ("9", "n3", '"3 tommer', "nb", "synonym", "tilrådd", None),
    ("9", "n3", '"3 tommer', "nn", "synonym", "999", None),
    ("20", "n4", "utgått ring", "nb", "synonym", "tilrådd", None),
    ("100", "n7", "NA", "nb", "synonym", "tilrådd", "tilrådd"),
    ("100", "n7", "NA", "nb", "synonym", "tilrådd", "akseptabel"),
    ("10", "e1", "Blue screw (part)", "en-GB", "fsn", "tilrådd", None),
    ("10", "e1", "Blue screw (part)", "en-US", "fsn", "tilrådd", None),
    ("10", "e2", "New wording", "en-GB", "synonym", "tilrådd", None),
    ("100", "e7", "Local bolt", "777", "synonym", "tilrådd", None),
]
EXPECTED_DEFINITIONS = [
    ("10", "d1", "En blå skrue.", "nb"),
    ("10", "d1", "En blå skrue.", "nb"),
    ("10", "d1", "En blå skrue.", "nn"),
    ("10", "d3", "A blue screw.", "en-US"),
    ("9", "d4", "New definition.", "en-GB"),
]
EXPECTED_RELATIONS = [
    ("r1", 1, "10", "9", "0", "Is a (attribute)", "800"),
    ("r2", 1, "10", "40", "1", "555", "800"),
    ("r3", 1, "20", "9", "0", "Is a (attribute)", "800"),
    ("r7", 1, "100", "10", "0", "Is a (attribute)", "800"),
]


def assert_matches_full_release(flat_tables):
    assert column_values(flat_tables.ids, "concept_id") == EXPECTED_IDS
    assert row_multiset(flat_tables.terms) == row_multiset(EXPECTED_TERMS)
    assert row_multiset(flat_tables.definitions) == row_multiset(EXPECTED_DEFINITIONS)
    assert row_multiset(flat_tables.relations) == row_multiset(EXPECTED_RELATIONS)


def test_process_release_produces_flat_tables_and_reports(spark, tmp_path, caplog):
    small_release.write_files(tmp_path / "in")
    with caplog.at_level(logging.INFO, "termloom"):
        flat_tables = process_release(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    assert_matches_full_release(flat_tables)
    store = TableStore(spark, str(tmp_path / "out"))
    assert row_multiset(store.read("coverage")) == row_multiset([(6, 5, 4)])
    invalid_df = store.read("invalid_rows").select("id", "failed_column")
    assert row_multiset(invalid_df) == row_multiset(
        [("n6", "language_code"), ("y1", "acceptability_id")]
    )
    assert "6 active, 5 translated and 4 eligible concepts" in caplog.text
    assert "language_nn_no has 1 row(s) with an invalid acceptability_id" in caplog.text


@pytest.mark.parametrize(
    ("limit", "id_filter", "ids", "n_terms", "n_definitions", "relations"),
    [
        (0, [], EXPECTED_IDS, 11, 5, ["r1", "r2", "r3", "r7"]),
        (99, None, EXPECTED_IDS, 10, 5, ["r1", "r2", "r3", "r7"]),
        (1, None, ["10"], 5, 4, ["r1", "r2", "r7"]),
        (-1, None, ["10", "100", "30"], 8, 4, ["r1", "r2", "r7"]),
        (None, ["9", "20", "40", " 10", "it's"], ["9"], 2, 1, ["r1", "r3"]),
        (1, ["9", "100"], ["100"], 3, 0, ["r7"]),
        (None, ["40"], [], 0, 0, []),
    ],
)
def test_applies_id_filter_and_limit(
    spark, small_dir, limit, id_filter, ids, n_terms, n_definitions, relations
):
    flat_tables = denormalize(
        resolve_release(read_snapshot(spark, small_dir), id_filter, limit)
    )
    assert column_values(flat_tables.ids, "concept_id") == ids
    assert (flat_tables.terms.count(), flat_tables.definitions.count()) == (
        n_terms,
        n_definitions,
    )
    assert sorted(column_values(flat_tables.relations, "id")) == relations


@pytest.mark.parametrize("limit", [resolve.TOP_K_LIMIT + 1, 2**70, -7, -(2**70)])
def test_large_and_negative_limits_slice_sorted_ids(spark, limit):
    n_ids = resolve.TOP_K_LIMIT + 50
    ids_df = spark.range(n_ids).selectExpr("string(id) AS concept_id")
    limited_ids = sorted(column_values(resolve.limit_ids(ids_df, limit), "concept_id"))
    assert limited_ids == sorted(map(str, range(n_ids)))[:limit]


def test_filter_ids_rejects_a_bare_string(spark):
    with pytest.raises(TypeError):
        resolve.filter_ids(
            create_dataframe(spark, "concept_id string", [("1",)]), "10,9"
        )


def test_rerun_overwrites_output_and_validation_does_not_affect_rows(
    spark, small_dir, tmp_path
):
    release = read_snapshot(spark, small_dir)
    store = TableStore(spark, str(tmp_path))
    publish_release(release, store, limit=1)
    publish_release(release.map(lambda df: df.repartition(3)), store, validate=False)
    assert_matches_full_release(read_published(store))


def test_strict_run_raises_with_invalid_row_and_publishes_nothing(
    spark, small_dir, tmp_path
):
    release = read_snapshot(spark, small_dir)
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(InvalidReleaseError, match="'sv'.*'n6'|'999'.*'y1'"):
        publish_release(release, store, id_filter=["100"], strict=True)
    assert list(tmp_path.iterdir()) == []


def test_strict_run_publishes_valid_release(spark, small_dir, tmp_path):
    valid_release = read_snapshot(spark, small_dir).map(
        lambda df: df.filter("id NOT IN ('n6', 'y1')")
    )
    store = TableStore(spark, str(tmp_path))
    assert (
        publish_release(valid_release, store, strict=True).terms.count()
        == len(EXPECTED_TERMS) - 1
    )
    assert store.read("invalid_rows").isEmpty()
