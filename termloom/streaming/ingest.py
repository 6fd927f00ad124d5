"""Streaming ingestion of release file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import join, union_tables
from termloom.operators.staging import stage
from termloom.plans.validation import flag_invalid_rows
from termloom.sources import delivery
from termloom.sources.store import TableStore, read_stored_release
from termloom.streaming.runner import StreamRunner

REJECTED_LINES = "rejected_lines"


def ingest_lines(lines: DataFrame, file_list: DataFrame, runner: StreamRunner) -> None:
    """Parse, decode and validate a stream of lines, and append them to the five release tables.

    Invalid rows are flagged in ``failed_column``. A line whose ``active`` is not an integer is
    written to ``rejected_lines`` instead of failing the stream.
    """
    file_table_map = stage(delivery.map_files_to_tables(file_list))

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        parsed = stage(delivery.parse_lines(join(batch, file_table_map, "file_id")))
        tables = flag_invalid_rows(delivery.accepted_rows(parsed)).by_name()
        rejected = parsed.filter("rejected_line IS NOT NULL").selectExpr(
            "source_table", "file_id", "line_id", "rejected_line AS line_text"
        )
        runner.store.append({**tables, REJECTED_LINES: rejected}, batch_number)

    runner.run(lines, process_batch)


def ingest_summary(store: TableStore) -> DataFrame:
    """Count the stored, active and invalid rows and the rejected lines for each source table."""
    rows = read_stored_release(store).stacked("failed_column")
    return (
        union_tables([rows, store.read(REJECTED_LINES)])
        .groupBy("source_table")
        .agg(
            F.expr("count_if(line_text IS NULL) AS n_rows"),
            F.expr("count_if(active = 1) AS n_active"),
            F.count("failed_column").alias("n_invalid"),
            F.count("line_text").alias("n_rejected"),
        )
    )
