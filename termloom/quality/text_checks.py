"""Row-level checks on descriptions and definitions for issues that validation does not cover."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.literals import is_in
from termloom.functions.tables import source_table_matches, is_english
from termloom.functions.text import count_occurrences
from termloom.model import (
    DEFINITION,
    DESCRIPTIONS,
    ENGLISH,
    NAME_TYPES,
    NORWEGIAN,
    TEXT_FAMILIES,
)
from termloom.plans.edition import Edition


def _explode_findings(checks: Mapping[str, Column]) -> Column:
    """Generate one row with the check name for each check whose condition is true."""
    check_names = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return F.explode(F.array_compact(check_names))


def misfiled_text(edition: Edition) -> DataFrame:
    """Find active text that is in the wrong file for its ``language`` or ``type``.

    Text with a language mismatch is still published under the file's language. Text with a type
    mismatch is dropped.
    """
    other_language = F.when(is_english(), NORWEGIAN).otherwise(ENGLISH)
    type_mismatch = F.when(
        source_table_matches(family=DESCRIPTIONS), F.col("type_id") == DEFINITION
    ).otherwise(is_in("type_id", NAME_TYPES))
    checks = {
        "language": F.col("language_code") == other_language,
        "type": type_mismatch,
    }
    texts = edition.live.stacked(families=TEXT_FAMILIES)
    return texts.drop("active").withColumn("problem", _explode_findings(checks))


def term_text_issues(edition: Edition) -> DataFrame:
    """Return one row per formatting issue in active text, which is published without cleanup."""
    term = F.col("term")
    checks = {
        "missing": term.isNull() | (term == ""),
        "padded": term.startswith(" ") | term.endswith(" "),
        "double_space": term.contains("  "),
        "no_break_space": term.contains("\N{NO-BREAK SPACE}"),
        "combining_mark": term.rlike(r"[\u0300-\u036f]"),
        "odd_quotes": count_occurrences(term, '"') % 2 == 1,
        "brackets": count_occurrences(term, "(") != count_occurrences(term, ")"),
    }
    texts = edition.live.stacked(families=TEXT_FAMILIES)
    return texts.select(
        "source_table", "id", "term", _explode_findings(checks).alias("flaw")
    )
