"""Expressions over small collections of literals, each built with a single ``F.expr`` call."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Constant = str | int | None | list


def _to_sql_literal(value: Constant) -> str:
    if isinstance(value, list):
        return f"array({', '.join(map(_to_sql_literal, value))})"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


def is_in(column: str, values: Iterable[Constant]) -> Column:
    """Check whether the column's value is in ``values``, with SQL ``IN`` null semantics."""
    in_list = ", ".join(map(_to_sql_literal, values))
    return F.expr(f"{column} IN ({in_list})" if in_list else "false")


def map_values(
    column: str, mapping: Mapping[Constant, Constant], *, keep: bool = False
) -> Column:
    """Look up the column in ``mapping``. Unmapped values become null, or pass through if ``keep``."""
    default = column if keep else "NULL"
    when_clauses = " ".join(
        f"WHEN {_to_sql_literal(k)} THEN {_to_sql_literal(v)}"
        for k, v in mapping.items()
    )
    return F.expr(
        f"CASE {column} {when_clauses} ELSE {default} END" if when_clauses else default
    )
