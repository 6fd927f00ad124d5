"""Expressions that derive a row's family, package, language and dialect from ``source_table``."""

from __future__ import annotations

from pyspark.sql import Column

from termloom.functions.literals import map_values, is_in
from termloom.model import (
    BASE,
    EXTENSION_BY_BASE,
    ENGLISH,
    SOURCE_TABLES,
    TEXT_FAMILIES,
    source_tables,
)


def source_table_matches(**criteria: object) -> Column:
    """Check whether the row's source table has the given attributes, such as ``family=MEMBERS``.

    The predicate is an ``IN`` list of table names, which allows pushdown and partition pruning.
    """
    return is_in("source_table", (table.name for table in source_tables(**criteria)))


def is_base() -> Column:
    """Check whether the row belongs to the base package."""
    return source_table_matches(package=BASE)


def is_english() -> Column:
    """Check whether the row comes from an English text or member table."""
    return source_table_matches(language=ENGLISH)


def is_text() -> Column:
    """Check whether the row is a description or a definition."""
    return is_in(
        "source_table", (t.name for t in SOURCE_TABLES if t.family in TEXT_FAMILIES)
    )


def can_override() -> Column:
    """Check whether the row comes from an extension table that has a base table to override."""
    return is_in("source_table", (table.name for table in EXTENSION_BY_BASE.values()))


def extension_table() -> Column:
    """Map a base ``source_table`` to the extension table that overrides it; others are unchanged."""
    base_to_extension = {
        base.name: extension.name for base, extension in EXTENSION_BY_BASE.items()
    }
    return map_values("source_table", base_to_extension, keep=True)


def norwegian_dialect() -> Column:
    """Return ``nb`` or ``nn`` for a Norwegian member row, and null otherwise."""
    return map_values(
        "source_table", {t.name: t.dialect for t in SOURCE_TABLES if t.dialect}
    )
