"""Map delivery files to source tables and parse their lines.

A *file list* is a DataFrame of any size with ``file_id``, ``file_path`` and ``header_line``.

Lines are split manually because the CSV reader would interpret quotes, skip tab-only lines, and
treat a carriage return inside a term as a line terminator.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.literals import map_values
from termloom.model import FAMILIES, SOURCE_TABLES, SourceTable, column_type
from termloom.operators.joins import join
from termloom.profile import DEFAULT_PROFILE, Profile
from termloom.release import Release

logger = logging.getLogger(__name__)

_INTEGER = r"\A[+-]?[0-9]+\z"
_IS_BLANK = r"line_text IN ('', '\r')"
# Maps each column to its camelCase header name, e.g. ``concept_id`` to ``conceptId``.
_HEADER_NAMES = {
    column: re.sub("_(.)", lambda match: match[1].upper(), column)
    for family in FAMILIES
    for column in (*family.columns, *family.optional_columns)
}


def _fields(column: str) -> Column:
    trimmed = F.expr(
        rf"if(endswith({column}, '\r'), left({column}, len({column}) - 1), {column})"
    )
    return F.split(trimmed, "\t")


def _field(position: Column) -> Column:
    return F.nullif(F.get("fields", position), F.lit(""))


def _header_position(heading: Column) -> Column:
    return F.array_position(_fields("header_line"), heading).cast("int") - 1


def _as_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _matched_tables(profile: Profile) -> Column:
    """Return the source tables matching ``file_path``: normally one, none for an unknown file."""
    path = F.col("file_path")
    names = (
        F.when(path.contains(profile.pattern_of(t)), t.name) for t in SOURCE_TABLES
    )
    is_candidate = path.rlike(rf"(?s)\A(?:{profile.path_pattern})\z")
    return F.when(is_candidate, F.array_compact(F.array(*names)))


def log_unmatched_tables(
    file_list: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> None:
    """Warn about each source table with no file or multiple files, as either would fail a load."""
    matches = file_list.select(
        F.explode(_matched_tables(profile)).alias("name"), "file_path"
    )
    summary = matches.groupBy("name").agg(
        F.count("*"), F.min("file_path"), F.max("file_path")
    )
    stats = {name: values for name, *values in summary.collect()}
    for table in SOURCE_TABLES:
        if table.name not in stats:
            logger.warning(
                "%s has no file like %s", table.name, profile.pattern_of(table)
            )
        elif stats[table.name][0] > 1:
            logger.warning(
                "%s has %d files, among them %s and %s", table.name, *stats[table.name]
            )


def field_positions(path: str, header_line: str, table: SourceTable) -> list[int]:
    """Return a file's column ``positions`` for ``parse_lines``, with -1 for absent columns.

    Raises:
        ValueError: The header is missing a required column.
    """
    header = header_line.removesuffix("\r").split("\t")
    if missing := [
        column for column in table.family.columns if _HEADER_NAMES[column] not in header
    ]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    return [
        header.index(name) if name in header else -1 for name in _HEADER_NAMES.values()
    ]


def map_files_to_tables(
    file_list: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Return ``file_id``, ``source_table`` and ``positions`` for each file-to-table match.

    Raises:
        ValueError: A header is missing a required column.
    """
    matches = file_list.withColumn("source_table", F.explode(_matched_tables(profile)))
    required = {
        t.name: [_HEADER_NAMES[column] for column in t.family.columns]
        for t in SOURCE_TABLES
    }
    missing = F.array_except(
        map_values("source_table", required), _fields("header_line")
    )
    if (
        invalid := matches.withColumn("missing", missing)
        .filter("size(missing) > 0")
        .first()
    ):
        raise ValueError(
            f"the header of {invalid.file_path} lacks {', '.join(invalid.missing)}"
        )
    positions = F.transform(F.lit(list(_HEADER_NAMES.values())), _header_position)
    return matches.select("file_id", "source_table", positions.alias("positions"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line (``source_table``, ``positions``, ``line_text``) into one typed row.

    Text is read verbatim, empty or missing fields become null, and extra fields are ignored. Empty
    lines are flagged with ``is_blank``. If ``active`` is neither empty nor an integer,
    ``rejected_line`` contains the raw line; otherwise it is null.
    """
    split_df = lines.withColumns(
        {"fields": _fields("line_text"), "is_blank": F.expr(_IS_BLANK)}
    )
    raw_df = split_df.withColumns(
        {c: _field(F.col("positions")[i]) for i, c in enumerate(_HEADER_NAMES)}
    )
    int_columns = {
        c: _as_integer(F.col(c)) for c in _HEADER_NAMES if column_type(c) == "bigint"
    }
    rejected = F.when(
        F.isnotnull("active") & int_columns["active"].isNull(), F.col("line_text")
    )
    typed_df = raw_df.withColumns({**int_columns, "rejected_line": rejected})
    return typed_df.drop("line_text", "fields", "positions")


def accepted_rows(
    parsed_df: DataFrame, *extra_columns: str, profile: Profile = DEFAULT_PROFILE
) -> Release:
    """Split the output of ``parse_lines`` into five tables, dropping blank and rejected lines."""
    accepted_df = parsed_df.filter("rejected_line IS NULL AND NOT is_blank")
    return Release.unstack(accepted_df, *extra_columns, profile=profile)


def check_lines(
    lines: DataFrame,
    file_list: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    *,
    with_headers: bool = False,
) -> DataFrame:
    """Report the source table and malformed line counts for each file.

    ``n_short`` and ``n_long`` count lines with fewer and more fields than the header, and
    ``n_bad_active`` those whose ``active`` is neither empty nor a 64-bit integer. Set
    ``with_headers`` if ``lines`` includes header lines, to exclude them from the counts.
    """
    layouts = file_list.select(
        "file_id",
        F.size(_fields("header_line")).alias("width"),
        _header_position(F.lit("active")).alias("active_at"),
    )
    active = _field(F.col("active_at"))
    counts = (
        join(lines.filter(f"NOT {_IS_BLANK}"), layouts, "file_id")
        .withColumn("fields", _fields("line_text"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.expr("count_if(size(fields) < width) AS n_short"),
            F.expr("count_if(size(fields) > width) AS n_long"),
            F.count_if(active.isNotNull() & _as_integer(active).isNull()).alias(
                "n_bad_active"
            ),
        )
    )
    n_headers = r"int(header_line NOT IN ('', '\r'))" if with_headers else "0"
    files = file_list.withColumn("source_table", F.array_min(_matched_tables(profile)))
    return files.join(counts, "file_id", "left").selectExpr(
        "file_id",
        "file_path",
        "source_table",
        f"coalesce(n_lines - {n_headers}, 0) AS n_lines",
        "coalesce(n_short, 0) AS n_short",
        "coalesce(n_long, 0) AS n_long",
        f"greatest(n_bad_active - {n_headers}, 0) AS n_bad_active",
    )
