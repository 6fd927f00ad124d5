"""Tests that upserts are idempotent and independent of how changes are batched."""

from datetime import datetime

import pytest

from termloom import TableStore, read_snapshot
from termloom.changes import jobs, upsert
from termloom.sources.tables import read_changes
from tests.support.tables import assert_matches_sql, row_multiset, query_duckdb


def test_extension_merge_is_idempotent(spark, tangled_dir, tmp_path):
    for _ in range(2):
        merged_df = jobs.merge_extension_into_base(spark, tangled_dir, str(tmp_path))
    assert_matches_sql(merged_df, jobs.merge_extension_into_base, tangled_dir)


@pytest.mark.parametrize("job", [jobs.merge_extension_into_base, jobs.apply_changes])
def test_different_release_replaces_stored_release(
    spark, small_dir, tangled_dir, tmp_path, job
):
    job(spark, small_dir, str(tmp_path))
    assert_matches_sql(job(spark, tangled_dir, str(tmp_path)), job, tangled_dir)


def test_release_as_of_returns_point_in_time_snapshot(spark, tangled_dir, tmp_path):
    def get_release_as_of(*datetime_args):
        return jobs.release_as_of(
            spark, tangled_dir, str(tmp_path), datetime(*datetime_args)
        )

    assert_matches_sql(get_release_as_of(2030, 1, 1), jobs.apply_changes, tangled_dir)
    initial_df = get_release_as_of(2025, 7, 28, 23, 59, 59).drop("delta_id")
    assert row_multiset(initial_df) == row_multiset(
        read_snapshot(spark, tangled_dir).stacked()
    )
    assert not get_release_as_of(2025, 7, 29).filter("delta_id IS NOT NULL").isEmpty()


def test_apply_changes_handles_out_of_order_and_replayed_changes(
    spark, tangled_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    snapshot = read_snapshot(spark, tangled_dir)
    changes_df = read_changes(spark, tangled_dir)
    for batch_filter in ("changed_at >= '2025-07-31'", "changed_at < '2025-08-02'"):
        updated_snapshot = upsert.apply_changes(
            store, snapshot, changes_df.filter(batch_filter)
        )
    assert_matches_sql(
        updated_snapshot.stacked("delta_id"), jobs.apply_changes, tangled_dir
    )


def test_changes_with_null_id_are_quarantined(spark, tangled_dir, tmp_path):
    jobs.apply_changes(spark, tangled_dir, str(tmp_path))
    quarantined_df = TableStore(spark, str(tmp_path)).read(upsert.CHANGES_WITHOUT_ID)
    expected = query_duckdb(
        tangled_dir, "SELECT DISTINCT delta_id FROM delta_rows WHERE id IS NULL"
    )
    assert expected and row_multiset(quarantined_df.select("delta_id")) == row_multiset(
        expected
    )


def test_history_table_stores_all_values_for_each_version(spark, tangled_dir, tmp_path):
    jobs.component_history(spark, tangled_dir, str(tmp_path))
    history_df = TableStore(spark, str(tmp_path)).read("history")
    actual_df = history_df.select("delta_id", "term", "source_id")
    expected_sql = (
        "SELECT DISTINCT delta_id, term, source_id FROM delta_rows WHERE id IS NOT NULL"
    )
    assert row_multiset(actual_df) == row_multiset(
        query_duckdb(tangled_dir, expected_sql)
    )
