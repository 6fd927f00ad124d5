"""Decode coded columns to labels and validate them against the allowed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.literals import map_values, is_in
from termloom.functions.tables import source_table_matches
from termloom.model import FAMILIES, TableFamily
from termloom.profile import DEFAULT_PROFILE, Profile


def decode_codes(
    df: DataFrame, family: TableFamily, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Replace a table family's known codes with their labels, leaving other values unchanged."""
    decoded_cols = {
        c: map_values(c, codes, keep=True)
        for c, codes in profile.labels_of(family).items()
    }
    return df.withColumns(decoded_cols) if decoded_cols else df


def filter_by_types(
    df: DataFrame,
    family: TableFamily,
    types: Sequence[str],
    profile: Profile = DEFAULT_PROFILE,
) -> DataFrame:
    """Keep the rows whose raw or decoded ``type_id`` is in ``types``.

    Apply this before decoding so that the filter is pushed down to the scan.
    """
    codes = [
        code
        for code, label in profile.labels_of(family)["type_id"].items()
        if label in types
    ]
    return df.filter(is_in("type_id", [*codes, *types]))


def decode_mixed_codes(df: DataFrame) -> DataFrame:
    """Decode rows from multiple table families, using the code mapping of each row's family."""
    decoded_cols: dict[str, Column] = {}
    for family in FAMILIES:
        for column, codes in family.labels.items():
            label = F.when(
                source_table_matches(family=family),
                map_values(column, codes, keep=True),
            )
            decoded_cols[column] = label.otherwise(
                decoded_cols.get(column, F.col(column))
            )
    return df.withColumns(decoded_cols)


def failed_column(family: TableFamily) -> Column:
    """Return the name of a decoded row's first column with a disallowed value, or null if none.

    Null values always fail validation.
    """
    failures = [
        F.when(is_in(column, allowed_values), None).otherwise(column)
        for column, allowed_values in family.allowed.items()
    ]
    return F.coalesce(*failures) if failures else F.lit(None).cast("string")


def mixed_failed_column() -> Column:
    """Return ``failed_column`` for rows from multiple table families."""
    return F.coalesce(
        *(F.when(source_table_matches(family=f), failed_column(f)) for f in FAMILIES)
    )
