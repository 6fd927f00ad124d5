"""Tests that streaming results match batch results regardless of arrival order, batching or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from termloom import TableStore
from termloom.sources.filesystem import FileSystem
from termloom.streaming import jobs
from termloom.streaming.runner import Pace
from tests.support import small_release, tangled_release
from tests.support.small_release import DEF, GB, PREF, SYN
from tests.support.tables import (
    TABLE_COLUMNS,
    add_part,
    assert_matches_sql,
    row_multiset,
    column_values,
    corrupt_files,
    settings,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_tables_except_feed(data_dir, tables, feed):
    for table in TABLE_COLUMNS.keys() - {feed}:
        add_part(data_dir, table, tables.get(table, []))
    return str(data_dir)


def fail_next_commit(patch, *, completed):
    """Inject a commit failure: after the version becomes visible if `completed`, otherwise before."""
    original_write_line = FileSystem.write_line

    def failing_write_line(*args):
        if completed:
            original_write_line(*args)
        raise OSError("stopped for the test")

    patch.setattr(FileSystem, "write_line", failing_write_line)


@pytest.mark.parametrize(
    ("job", "feed", "table", "commit_completed"),
    [
        (jobs.stream_latest_versions, "delta_rows", "versions", False),
        (jobs.stream_validate_changes, "delta_rows", "changes", True),
        (jobs.stream_daily_change_counts, "delta_rows", "daily_counts", True),
        (jobs.stream_shadowed_changes, "delta_rows", "alerts", False),
        (jobs.stream_pair_text_with_members, "delta_rows", "pairs", True),
        (jobs.stream_refresh_terms, "delta_rows", "terms", True),
        (jobs.stream_release_lines, "release_lines", "concepts", False),
    ],
)
def test_stream_recovers_from_commit_failure_with_out_of_order_input(
    spark, tmp_path, monkeypatch, job, feed, table, commit_completed
):
    tables = tangled_release.generate_tables(seed=2)
    data_dir = write_tables_except_feed(tmp_path / "data", tables, feed)
    output_dir = str(tmp_path / "out")
    rows = random.Random(2).sample(tables[feed], len(tables[feed]))

    add_part(data_dir, feed, rows[0::3])
    job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)

    add_part(data_dir, feed, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_next_commit(patch, completed=commit_completed)
        job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)

    add_part(data_dir, feed, rows[2::3])
    result_df = job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)
    assert_matches_sql(result_df, job, data_dir)

    stored_df = TableStore(spark, output_dir).read(table)
    assert not any(name.startswith("_") for name in stored_df.columns)
    if feed == "delta_rows":
        assert_matches_sql(stored_df.select(*result_df.columns), job, data_dir)
    else:
        assert stored_df.count() == sum(
            column_values(result_df.filter("source_table LIKE 'concept%'"), "n_rows")
        )


def make_change_record(delta_id, source_table, key, active=1, **values):
    changed_at = datetime(2025, 7, 1, tzinfo=timezone.utc)
    row = {"source_table": source_table, "id": key, "active": active, **values}
    return {"delta_id": delta_id, "changed_at": changed_at, **row}


def test_incremental_refresh_rewrites_only_affected_terms(spark, tmp_path):
    data_dir = write_tables_except_feed(
        tmp_path / "data", small_release.build_tables(), "delta_rows"
    )
    store = TableStore(spark, str(tmp_path / "out"))
    synonym_fields = {"type_id": SYN, "term": "ny"}
    member_fields = {"refset_id": GB, "acceptability_id": PREF}
    batches = [
        # The concept's first Norwegian description adds e4, and an extension override
        # reassigns a member away from e1.
        (
            [
                make_change_record(
                    1, "description_no_no", "n9", concept_id="40", **synonym_fields
                ),
                make_change_record(
                    2,
                    "language_en_no",
                    "i1",
                    referenced_component_id="later",
                    **member_fields,
                ),
            ],
            {"n9", "e4", "e1", "later"},
        ),
        # Moving the description to another concept removes e4. Adding a base definition
        # makes the base member of e2 apply.
        (
            [
                make_change_record(
                    3, "description_no_no", "n9", concept_id="50", **synonym_fields
                ),
                make_change_record(
                    4, "description_en_no", "later", concept_id="9", **synonym_fields
                ),
                make_change_record(
                    5,
                    "definition_en_int",
                    "e2",
                    concept_id="100",
                    type_id=DEF,
                    term="x",
                ),
            ],
            {"n9", "e4", "later", "e2"},
        ),
        # Inactivating that definition's concept excludes the member again and removes e7.
        ([make_change_record(6, "concept_no", "100", active=0)], {"e2", "e7"}),
    ]
    for changes, affected_ids in batches:
        add_part(data_dir, "delta_rows", changes)
        terms_df = jobs.stream_refresh_terms(spark, data_dir, store.root)
        assert_matches_sql(terms_df, jobs.stream_refresh_terms, data_dir)
        assert (
            set(column_values(store.read_written("terms", [store.latest()]), "term_id"))
            == affected_ids
        )


def test_late_member_prunes_day_partitions_and_replaces_unmatched_row(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    store = TableStore(spark, str(tmp_path / "out"))
    september = {"changed_at": datetime(2025, 9, 1, tzinfo=timezone.utc)}
    text_changes = [
        make_change_record(1, "description_no_no", "n1"),
        make_change_record(2, "description_no_no", "n1") | september,
    ]
    add_part(data_dir, "delta_rows", text_changes)
    unmatched_df = jobs.stream_pair_text_with_members(spark, data_dir, store.root)
    assert column_values(unmatched_df, "member_table") == [None, None]

    corrupt_files(max((tmp_path / "out").rglob("day=*")).glob("*.parquet"))
    member_change = make_change_record(
        3, "language_nb_no", "b1", referenced_component_id="n1"
    )
    add_part(data_dir, "delta_rows", [member_change])
    jobs.stream_pair_text_with_members(spark, data_dir, store.root)
    pairs_df = store.read("pairs").select("text_delta_id", "member_delta_id")
    assert row_multiset(pairs_df) == row_multiset([(1, 3), (2, None)])


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    store = TableStore(spark, str(tmp_path / "out"))
    add_part(data_dir, "delta_rows", [make_change_record(1, "concept_no", "1")])
    add_part(
        tmp_path / "next",
        "delta_rows",
        [make_change_record(2, "concept_no", "1", active=0)],
    )

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while len(store.versions()) < count and time.monotonic() < deadline:
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        trigger = Pace(poll_every="200 milliseconds")
        future = pool.submit(
            jobs.stream_daily_change_counts, spark, data_dir, store.root, trigger
        )
        try:
            wait_for_batches(1)
            (new_file,) = (tmp_path / "next").glob("*/*.parquet")
            new_file.rename(f"{data_dir}/delta_rows.parquet/arrival.parquet")
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert tuple(future.result().select("n_changes", "n_inactive").first()) == (2, 1)


def test_empty_feed_returns_empty_table(spark, tmp_path):
    (tmp_path / "delta_rows.parquet").mkdir()
    assert jobs.stream_latest_versions(spark, str(tmp_path)).isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
