"""A container for the five tables of a release."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame

from termloom.functions.tables import source_table_matches
from termloom.model import FAMILIES, ROW_COLUMNS, TableFamily
from termloom.operators.joins import union_tables
from termloom.profile import DEFAULT_PROFILE, Profile


class Release:
    """One DataFrame per table family, accessed by key, as in ``release[DESCRIPTIONS]``.

    Tables are loaded or planned lazily on first access, so a job reads only the tables it needs.
    ``profile`` provides the code-to-label mappings.
    """

    def __init__(
        self,
        table_factory: Callable[[TableFamily], DataFrame],
        profile: Profile = DEFAULT_PROFILE,
    ) -> None:
        self._table = cache(table_factory)
        self.profile = profile

    @classmethod
    def unstack(
        cls, df: DataFrame, *extra_columns: str, profile: Profile = DEFAULT_PROFILE
    ) -> Release:
        """Split a DataFrame by family, selecting each family's columns plus ``extra_columns``."""

        def select_family(family: TableFamily) -> DataFrame:
            family_columns = [
                column for column in family.stored_columns if column in df.columns
            ]
            return df.filter(source_table_matches(family=family)).selectExpr(
                *family_columns, *extra_columns
            )

        return cls(select_family, profile)

    def __getitem__(self, family: TableFamily) -> DataFrame:
        return self._table(family)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Release:
        """Return a new release with ``transform`` applied to each table."""
        return Release(lambda family: transform(self[family]), self.profile)

    def by_name(self) -> dict[str, DataFrame]:
        """Return the five tables keyed by their stored table name."""
        return {family.name: self[family] for family in FAMILIES}

    def stacked(
        self, *extra_columns: str, families: Iterable[TableFamily] = FAMILIES
    ) -> DataFrame:
        """Union the given families into one DataFrame, filling missing columns with nulls."""
        df = union_tables(self[family] for family in families)
        available_columns = df.columns
        return df.selectExpr(
            *(c for c in ROW_COLUMNS if c in available_columns), *extra_columns
        )
