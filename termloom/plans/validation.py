"""Validate a release against the allowed column values.

All rows are validated after decoding, including inactive and overridden rows. Validation does not
remove invalid rows from the release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.codes import decode_codes, failed_column
from termloom.model import FAMILIES, SOURCE_TABLES
from termloom.release import Release


class InvalidReleaseError(ValueError):
    """Raised when strict validation fails. ``invalid_rows`` holds all failing rows."""

    def __init__(self, message: str, invalid_rows: DataFrame) -> None:
        super().__init__(message)
        self.invalid_rows = invalid_rows


def decode_release(release: Release) -> Release:
    """Return the release with known codes replaced by their labels."""
    return Release(
        lambda f: decode_codes(release[f], f, release.profile), release.profile
    )


def flag_invalid_rows(release: Release) -> Release:
    """Decode the release and add ``failed_column``, which is null for valid rows."""
    decoded = decode_release(release)
    return Release(lambda f: decoded[f].withColumn("failed_column", failed_column(f)))


def invalid_rows(release: Release, *extra_columns: str) -> DataFrame:
    """Return each invalid row once, decoded, with the first column that fails validation."""
    families_with_rules = [family for family in FAMILIES if family.allowed]
    flagged_df = flag_invalid_rows(release).stacked(
        "failed_column", *extra_columns, families=families_with_rules
    )
    return flagged_df.filter("failed_column IS NOT NULL")


def raise_if_invalid(invalid_df: DataFrame) -> None:
    """Raise if ``invalid_df`` is not empty. The scan stops at the first row.

    Raises:
        InvalidReleaseError: If there are invalid rows. The message includes one example.
    """
    row = invalid_df.first()
    if row is not None:
        values = {
            column: value for column, value in row.asDict().items() if value is not None
        }
        violation = f"the invalid {row.failed_column} {row[row.failed_column]!r}"
        raise InvalidReleaseError(
            f"{row.source_table} has {violation} in {values}", invalid_df
        )


def require_valid(release: Release) -> Release:
    """Return the release if all its rows are valid.

    Raises:
        InvalidReleaseError: If there are invalid rows. The message includes one example.
    """
    raise_if_invalid(invalid_rows(release))
    return release


def validation_gate(release: Release) -> DataFrame:
    """Report whether each of the 16 source tables, and the release, passes strict validation."""
    counts = (
        flag_invalid_rows(release)
        .stacked("failed_column")
        .groupBy("source_table")
        .agg(
            F.expr(
                "struct(count(*) AS n_rows, count(failed_column) AS n_invalid) AS counts"
            )
        )
    )
    # Aggregate the counts (at most 16) into one row, then explode so empty tables also get a row.
    summary = counts.selectExpr(
        "map_from_entries(collect_list(struct(source_table, counts))) AS by_table",
        "count_if(counts.n_invalid > 0) = 0 AS release_accepted",
    )
    table_names = F.split(F.lit(" ".join(table.name for table in SOURCE_TABLES)), " ")
    return summary.withColumn("source_table", F.explode(table_names)).selectExpr(
        "source_table",
        "coalesce(try_element_at(by_table, source_table).n_rows, 0) AS n_rows",
        "coalesce(try_element_at(by_table, source_table).n_invalid, 0) AS n_invalid",
        "n_invalid = 0 AS table_accepted",
        "release_accepted",
    )
