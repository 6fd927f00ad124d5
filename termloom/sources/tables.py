"""Read a data directory, where each table is a ``NAME.parquet`` file or directory of part files.

==================== ===============================================================
Table                Content
==================== ===============================================================
the five families    the snapshot, with codes not yet decoded
``delta_rows``       changes made after the snapshot, each with the full new row
``extract_requests`` ID filters and limits for extracting subsets of the release
``search_log``       term portal search queries and the results users selected
``release_files``    file paths and header lines of an unparsed delivery
``release_lines``    the data lines of those files
==================== ===============================================================

Schemas are explicit, which avoids running Spark jobs for schema inference.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from termloom.model import ROW_COLUMNS, schema_of
from termloom.operators.parallel import run_in_parallel
from termloom.release import Release
from termloom.sources.filesystem import literal_path

CHANGE_COLUMNS = (*ROW_COLUMNS, "delta_id", "changed_at")
REQUEST_COLUMNS = ("request_id", "id_filter", "concept_limit")
SEARCH_COLUMNS = ("search_id", "lc", "search_text", "chosen_concept_id")
FILE_COLUMNS = ("file_id", "file_path", "header_line")
LINE_COLUMNS = ("line_id", "file_id", "line_text")


def _read(
    spark: SparkSession, data_dir: str, name: str, columns: Iterable[str]
) -> DataFrame:
    return spark.read.schema(schema_of(columns)).parquet(
        literal_path(f"{data_dir}/{name}.parquet")
    )


def _stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Iterable[str],
    files_per_batch: int,
) -> DataFrame:
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    pattern = f"{literal_path(data_dir)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema_of(columns))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def read_snapshot(spark: SparkSession, data_dir: str) -> Release:
    """Read the five snapshot tables."""
    return Release(
        lambda family: _read(spark, data_dir, family.name, family.stored_columns)
    )


def write_snapshot(
    release: Release, data_dir: str, reports: Mapping[str, DataFrame] | None = None
) -> None:
    """Write a release and optional reports to a new data directory, failing if a table exists.

    Release tables are partitioned by source table, so jobs scan only the packages and languages
    they need.
    """
    tables = release.by_name()
    writers = {
        name: df.write.partitionBy("source_table") for name, df in tables.items()
    }
    writers |= {name: df.write for name, df in (reports or {}).items()}

    def write_table(name: str) -> None:
        writers[name].parquet(f"{data_dir}/{name}.parquet")

    run_in_parallel(tables["concepts"].sparkSession, write_table, writers)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed as a batch."""
    return _read(spark, data_dir, "delta_rows", CHANGE_COLUMNS)


def stream_changes(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    """Read the change feed as a stream that picks up new files."""
    return _stream(spark, data_dir, "delta_rows", CHANGE_COLUMNS, files_per_batch)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract requests."""
    return _read(spark, data_dir, "extract_requests", REQUEST_COLUMNS)


def read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the search log."""
    return _read(spark, data_dir, "search_log", SEARCH_COLUMNS)


def read_file_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file paths and header lines of the unparsed delivery."""
    return _read(spark, data_dir, "release_files", FILE_COLUMNS)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data lines of the unparsed delivery as a batch."""
    return _read(spark, data_dir, "release_lines", LINE_COLUMNS)


def stream_lines(spark: SparkSession, data_dir: str, files_per_batch: int) -> DataFrame:
    """Read the data lines of the unparsed delivery as a stream that picks up new files."""
    return _stream(spark, data_dir, "release_lines", LINE_COLUMNS, files_per_batch)
