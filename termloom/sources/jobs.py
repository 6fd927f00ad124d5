"""Entry points for an unparsed delivery stored as tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.sources import delivery
from termloom.sources.tables import read_file_list, read_lines


def check_release_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source table and malformed line counts for each release file."""
    file_list = read_file_list(spark, data_dir)
    delivery.log_unmatched_tables(file_list)
    return delivery.check_lines(read_lines(spark, data_dir), file_list)
