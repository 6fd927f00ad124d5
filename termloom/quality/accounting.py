"""Source data reports: code usage, duplicate IDs, extension changes and row reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.literals import map_values
from termloom.functions.tables import can_override, extension_table, is_base
from termloom.model import FAMILIES, ROW_COLUMNS, TableFamily
from termloom.operators.joins import join, union_tables
from termloom.operators.staging import stage
from termloom.plans.edition import Edition
from termloom.plans.resolve import drop_overridden, id_states
from termloom.release import Release


def code_usage(release: Release) -> DataFrame:
    """Return the label and row count for each value of each coded column, per source table.

    ``mapped`` is false for codes that have no label and would be published unchanged.
    """

    def count_codes(family: TableFamily) -> DataFrame:
        codes = release[family].unpivot(
            "source_table", list(family.labels), "column_name", "code"
        )
        counts = codes.dropna().groupBy("source_table", "column_name", "code").count()
        label_exprs = (
            F.when(
                F.col("column_name") == column, map_values("code", mapping, keep=True)
            )
            for column, mapping in family.labels.items()
        )
        return counts.withColumn("label", F.coalesce(*label_exprs))

    return union_tables(
        count_codes(family) for family in FAMILIES if family.labels
    ).selectExpr(
        "source_table",
        "column_name",
        "code",
        "label",
        "label <> code AS mapped",
        "count AS n_rows",
    )


def repeated_ids(release: Release) -> DataFrame:
    """Find IDs duplicated within a source table, which cause fan-out in the published rows.

    ``n_versions`` is 1 for exact duplicates. ``active_conflict`` is true when only some of an ID's
    rows are active.
    """
    key_columns = ["source_table", "id"]
    rows = release.stacked().filter("id IS NOT NULL")
    # Shuffle only the keys to find duplicates, then compare full rows for just those keys.
    duplicate_keys = stage(
        rows.groupBy(*key_columns).count().filter("count > 1").select(*key_columns)
    )
    versions = (
        join(rows, duplicate_keys, key_columns, "left_semi")
        .groupBy(*ROW_COLUMNS)
        .count()
    )
    return versions.groupBy(*key_columns).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.expr(
            "bool_or(active <=> 1) AND NOT bool_and(active <=> 1) AS active_conflict"
        ),
    )


def extension_changes(release: Release) -> DataFrame:
    """Classify the ``effect`` of each extension ID on the base package.

    The extension takes precedence regardless of effective time, so ``base_is_newer`` flags newer
    base rows that it overrides.
    """
    rows = release.stacked("effective_time").filter("id IS NOT NULL")
    merge_rows = rows.filter(is_base() | can_override()).withColumn(
        "extension", extension_table()
    )
    max_time_aggs = (
        F.expr("max(if(base, effective_time, NULL)) AS base_time"),
        F.expr("max(if(base, NULL, effective_time)) AS extension_time"),
    )
    return (
        id_states(merge_rows, by=["extension"], also=max_time_aggs)
        .filter("in_extension")
        .selectExpr(
            "extension AS source_table",
            "id",
            """CASE WHEN NOT in_base THEN 'added'
                    WHEN base_on AND extension_on THEN 'replaced'
                    WHEN base_on THEN 'retired'
                    WHEN extension_on THEN 'revived'
                    ELSE 'still_inactive' END AS effect""",
            "base_time",
            "extension_time",
            "coalesce(base_time > extension_time, false) AS base_is_newer",
        )
    )


def row_reconciliation(edition: Edition) -> DataFrame:
    """Count the overridden, inactive, out-of-scope and kept rows in each source table.

    The number of rows a step removes is the difference between its input and output row counts.
    """
    merged = edition.release.map(drop_overridden).stacked()
    step_flags = union_tables(
        [
            edition.release.stacked().selectExpr("source_table", "true AS delivered"),
            merged.selectExpr("source_table", "true AS merged", "active = 1 AS live"),
            edition.kept.stacked().selectExpr("source_table", "true AS kept"),
        ]
    )
    return step_flags.groupBy("source_table").agg(
        F.expr("count_if(delivered) AS n_rows"),
        F.expr("count_if(delivered) - count_if(merged) AS n_overridden"),
        F.expr("count_if(merged) - count_if(live) AS n_inactive"),
        F.expr("count_if(live) - count_if(kept) AS n_out_of_scope"),
        F.expr("count_if(kept) AS n_kept"),
    )
