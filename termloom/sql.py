"""Reference SQL queries for validating job output with DuckDB on small datasets.

Each job's query is in ``sql/<job>.sql`` in its package and references the tables of a data
directory by name. It may use the views in the ``*_views.sql`` files. Merged release views prefixed
with ``next_`` show the release after the changes are applied.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from termloom.model import FAMILIES


def _read(package: str, name: str) -> str | None:
    file = files(package) / "sql" / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None


@cache
def _load_views() -> dict[str, str]:
    """Return the SQL of each shared view by name, in dependency order."""

    def parse_views(package: str, name: str) -> dict[str, str]:
        sql = _read(package, name)
        return dict(
            re.findall(r"^CREATE VIEW (\w+) AS\n(.*?);$", sql, re.MULTILINE | re.DOTALL)
        )

    current = parse_views("termloom.plans", "merged_release_views")
    updated_tables = parse_views("termloom.changes", "updated_release_views")
    delivery = parse_views("termloom.sources", "parsed_delivery_views")
    search = parse_views("termloom.lexicon", "search_views")
    name_regex = re.compile(
        rf"(?<!')\b({'|'.join([*current, *(f.name for f in FAMILIES)])})\b"
    )
    next_views = {
        f"next_{name}": name_regex.sub(r"next_\1", sql) for name, sql in current.items()
    }
    return {**current, **updated_tables, **next_views, **delivery, **search}


def with_views(statement: str) -> str:
    """Make a statement self-contained by prepending the views it depends on as CTEs."""
    ctes: list[str] = []
    for name, sql in reversed(_load_views().items()):
        if re.search(rf"\b{name}\b", "\n".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS (\n{sql}\n)")
    cte_sql = ",\n".join(ctes)
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def get_job_statement(job: Callable[..., object]) -> str | None:
    """Return a job's self-contained query, or ``None`` if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    statement = _read(package, job.__name__) if package else None
    return statement and with_views(statement)
