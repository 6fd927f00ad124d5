"""Tests for table publishing, lookups, upserts and staging."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from termloom import TableStore
from termloom.operators.parallel import stage_all
from termloom.operators.staging import ScratchTable, scratch_path, scratch_scope, stage
from termloom.sources.keyed import KeyedTable
from termloom.sources.lookup import LookupTable
from tests.support.tables import row_multiset, corrupt_files, create_dataframe, settings


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_failed_publish_preserves_previous_version(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(2).selectExpr(
        "if(id = 1, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(PySparkException):
        store.publish({"a": spark.range(2), "b": failing_df})
    assert (store.read("a").count(), store.read("b").count()) == (1, 1)

    store.publish({"a": spark.range(3), "b": spark.range(3)})
    assert (store.read("a").count(), store.read("b").count()) == (3, 3)


def test_publish_does_not_delete_existing_files(spark, store, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    first_df = store.replace("a", spark.range(1))
    store.replace("a", spark.range(2))
    assert first_df.count() == 1
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_append_is_idempotent_per_batch_id(spark, store):
    for batch_id in (1, 2, 2):
        store.append({"a": spark.range(batch_id)}, batch_id)
    assert store.read("a").count() == 3


@pytest.mark.parametrize("folders", [["day"], []])
def test_appended_batches_are_compacted_without_data_loss(spark, store, folders):
    for batch_id in [*range(9), 8, 9]:
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1).selectExpr(
            "id", "id % 2 AS day"
        )
        store.append({"a": batch_df}, batch_id, partition_by=folders)
    assert row_multiset(store.read("a")) == row_multiset(
        [(batch_id, batch_id % 2) for batch_id in range(10)]
    )
    assert (
        len({file.parents[len(folders)] for file in get_input_files(store.read("a"))})
        == 3
    )
    assert store.read("a", store.versions()[4]).count() == 5


def test_reading_unpublished_table_raises(spark, store):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        store.read("a")
    store.publish({"b": spark.range(1)})
    with pytest.raises(FileNotFoundError, match="no table a, only b"):
        store.read("a")


def test_lookup_prunes_partitions_by_key(spark, store, capsys):
    table = LookupTable("t", keys=("key",))
    df = spark.range(500).selectExpr("id % 50 AS key", "id")
    # The reader and writer may use different shuffle partition counts.
    with settings(spark, {"spark.sql.shuffle.partitions": "210"}):
        assert table.publish(store, df).count() == 500
    matched_df = table.find(store, [(7,)])
    assert row_multiset(matched_df) == row_multiset(
        [(7, row_id) for row_id in range(7, 500, 50)]
    )
    matched_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(bucket" in capsys.readouterr().out


def test_find_all_with_few_keys_prunes_partitions_after_appends(spark, store, tmp_path):
    table = LookupTable("t", keys=("key",))
    for batch_id in (0, 1):
        table.append(
            store,
            spark.range(50).selectExpr("id AS key", f"{batch_id} AS batch"),
            batch_id,
        )
    target_partition = f"bucket={store.read('t').filter('key = 7').first().bucket}"
    corrupt_files(
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != target_partition
    )
    assert row_multiset(table.find_all(store, spark.range(7, 8))) == row_multiset(
        [(7, 0), (7, 1)]
    )


def test_keyed_table_applies_upserts_across_compaction(spark, store):
    def make_df(*rows):
        return create_dataframe(spark, "key string, value int", rows)

    table = KeyedTable(store, "t", ["key"], max_patches=3)
    table.create(make_df(("a", 0), ("a", 0), ("b", 0), ("c", 0), (None, 0)))
    table.upsert(make_df(("a", 1), ("d", 1), ("d", 1)), 1)
    table.upsert(
        make_df(("a", 2)),
        2,
        replaced=create_dataframe(spark, "key string", [("a",), ("b",)]),
    )
    table.upsert(make_df(("a", 99)), 2)
    assert row_multiset(table.read()) == row_multiset(
        [("a", 2), ("c", 0), ("d", 1), ("d", 1), (None, 0)]
    )

    table.upsert(make_df(("b", 3)), 3)
    table.upsert(make_df(("d", 4)), 4)
    assert row_multiset(table.read()) == row_multiset(
        [("a", 2), ("b", 3), ("c", 0), ("d", 4), (None, 0)]
    )
    assert row_multiset(store.read("t")) == row_multiset(table.read())
    assert [version.number for version in store.within("full").versions()] == [0, 3]


def test_stage_writes_to_session_checkpoint_dir(spark):
    (file,) = get_input_files(stage(spark.range(3).coalesce(1)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(checkpoint_dir).path) in file.parents


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_table_retains_only_latest_state(spark):
    scratch = ScratchTable(spark)
    first_df, first_count = scratch.store_counted(spark.range(10))
    first_files = get_input_files(first_df)
    second_df, matching_count = scratch.store_counted(
        first_df.filter("id < 6"), first_df.id > 3
    )
    assert (first_count, matching_count, second_df.count()) == (10, 2, 6)
    assert not any(file.exists() for file in first_files)


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    outer_df = stage(spark.range(2))
    with scratch_scope(spark):
        scoped_files = [
            file for df in stage_all(outer_df, outer_df) for file in get_input_files(df)
        ]
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 2
