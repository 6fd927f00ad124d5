"""Streaming job entry points. Each reads files as they are added to a table in ``data_dir``.

Rerun a job with the same ``output_dir`` to resume from its checkpoint. ``pace`` configures the
trigger: the micro-batch size and whether the job keeps polling for new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.sources.store import TableStore
from termloom.sources.tables import (
    read_file_list,
    read_snapshot,
    stream_changes,
    stream_lines,
)
from termloom.streaming import feed, ingest, pairing, refresh
from termloom.streaming.runner import AVAILABLE_NOW, Pace, StreamRunner


def _open_change_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None, pace: Pace
) -> tuple[DataFrame, StreamRunner]:
    changes = stream_changes(spark, data_dir, pace.files_per_batch)
    return changes, StreamRunner(TableStore(spark, output_dir), pace)


def stream_latest_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table with the latest version of every changed row."""
    return feed.keep_latest_versions(
        *_open_change_stream(spark, data_dir, output_dir, pace)
    )


def stream_validate_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Decode and validate incoming changes, flagging invalid rows without dropping them."""
    validated = feed.validate_changes(
        *_open_change_stream(spark, data_dir, output_dir, pace)
    )
    decoded_columns = ["type_id", "refset_id", "acceptability_id"]
    return validated.select(
        "delta_id", "source_table", "id", *decoded_columns, "failed_column"
    )


def stream_daily_change_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain change counts per day and source table."""
    return feed.count_daily_changes(
        *_open_change_stream(spark, data_dir, output_dir, pace)
    )


def stream_shadowed_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Alert extension editors to changes in base rows that the extension overrides."""
    changes, runner = _open_change_stream(spark, data_dir, output_dir, pace)
    return feed.alert_shadowed_changes(changes, read_snapshot(spark, data_dir), runner)


def stream_pair_text_with_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join each text change to the member changes that reference it within 24 hours."""
    return pairing.pair_text_with_members(
        *_open_change_stream(spark, data_dir, output_dir, pace)
    )


def stream_refresh_terms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally refresh the published terms table as concepts, text and members change."""
    changes, runner = _open_change_stream(spark, data_dir, output_dir, pace)
    return refresh.refresh_terms(changes, read_snapshot(spark, data_dir), runner)


def stream_release_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest a stream of lines into the five release tables and return summary counts."""
    files = read_file_list(spark, data_dir)
    runner = StreamRunner(TableStore(spark, output_dir), pace)
    ingest.ingest_lines(
        stream_lines(spark, data_dir, pace.files_per_batch), files, runner
    )
    return ingest.ingest_summary(runner.store)
