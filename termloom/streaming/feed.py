"""Streaming jobs for the change feed: latest versions, validation, activity counts and alerts.

Each function processes a change stream, writes to its runner's store and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.changes.upsert import ROW_KEY, get_latest_changes
from termloom.functions.codes import decode_mixed_codes, mixed_failed_column
from termloom.functions.dates import utc_day
from termloom.functions.tables import can_override, extension_table, is_base
from termloom.operators.joins import join
from termloom.operators.staging import stage
from termloom.release import Release
from termloom.sources.keyed import KeyedTable
from termloom.streaming.runner import StreamRunner, deduplicate_changes


def keep_latest_versions(changes: DataFrame, runner: StreamRunner) -> DataFrame:
    """Upsert the latest change for each row key into the ``versions`` table.

    Streaming state tracks the latest change per key, so older changes that arrive late are ignored.
    """
    table = KeyedTable(runner.store, "versions", ROW_KEY)
    runner.run(get_latest_changes(changes), table.upsert)
    return table.read()


def validate_changes(changes: DataFrame, runner: StreamRunner) -> DataFrame:
    """Deduplicate and decode changes, then append them to ``changes`` with ``failed_column``.

    Invalid changes are retained and also appended to the ``invalid_changes`` report.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = decode_mixed_codes(batch_df).withColumn(
            "failed_column", mixed_failed_column()
        )
        invalid_df = checked_df.filter("failed_column IS NOT NULL")
        runner.store.append(
            {"changes": checked_df, "invalid_changes": invalid_df}, batch_id
        )

    runner.run(deduplicate_changes(changes), process_batch)
    return runner.store.read("changes")


def count_daily_changes(changes: DataFrame, runner: StreamRunner) -> DataFrame:
    """Maintain ``daily_counts`` of changes and deactivations per UTC day and source table.

    Late changes are counted under their event date. With at most 16 rows per day, the table is
    small enough to republish in full after each batch.
    """
    store = runner.store

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.withColumn("change_day", utc_day("changed_at")).selectExpr(
            "change_day",
            "source_table",
            "1L AS n_changes",
            "bigint(active <=> 0) AS n_inactive",
        )
        if previous_versions := store.versions(before=batch_id):
            counts = counts.union(store.read("daily_counts", previous_versions[-1]))
        totals = counts.groupBy("change_day", "source_table").agg(
            F.sum("n_changes").alias("n_changes"),
            F.sum("n_inactive").alias("n_inactive"),
        )
        store.publish({"daily_counts": totals}, number=batch_id)

    projected_df = changes.select("delta_id", "changed_at", "source_table", "active")
    runner.run(deduplicate_changes(projected_df), process_batch)
    return store.read("daily_counts")


def alert_shadowed_changes(
    changes: DataFrame, snapshot: Release, runner: StreamRunner
) -> DataFrame:
    """Append to ``alerts`` each change to a base row that the snapshot's extension overrides.

    These changes have no effect in the national edition. ``disagrees`` flags those whose active
    status differs from the extension's.
    """
    overrides = stage(
        snapshot.stacked()
        .filter(can_override())
        .groupBy(F.col("source_table").alias("extension"), "id")
        .agg(F.expr("bool_or(active <=> 1) AS extension_active"))
    )
    columns = ["delta_id", "source_table", "id", "active"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = batch_df.withColumn("extension", extension_table())
        alerts = join(keyed_df, overrides, ["extension", "id"]).selectExpr(
            *columns,
            "extension_active",
            "(active <=> 1) <> extension_active AS disagrees",
        )
        runner.store.append({"alerts": alerts}, batch_id)

    runner.run(
        deduplicate_changes(changes.filter(is_base()).select(*columns)), process_batch
    )
    return runner.store.read("alerts")
