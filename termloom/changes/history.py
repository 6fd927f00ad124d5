"""Build row version history and monthly coverage metrics from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.changes.upsert import CHANGE_ORDER, ROW_KEY, get_latest_changes
from termloom.functions.dates import utc_month
from termloom.functions.tables import source_table_matches
from termloom.model import BASE, CONCEPTS, DESCRIPTIONS, EXTENSION, NORWEGIAN
from termloom.operators.joins import join, union_tables
from termloom.operators.ranking import sequence_groups
from termloom.release import Release

_COVERAGE_COLUMNS = ("n_active", "n_translated", "n_eligible")


def build_component_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a ``version`` number and validity interval for each change.

    ``valid_to`` is exclusive and null for the current version. When changes to a row share a
    timestamp, all but the last have an empty interval.
    """
    deduplicated = changes.filter("id IS NOT NULL").distinct()
    return (
        sequence_groups(deduplicated, ROW_KEY, CHANGE_ORDER)
        .withColumns(
            {
                "version": F.col("position").cast("int"),
                "valid_to": F.col("following.changed_at"),
            }
        )
        .withColumnRenamed("changed_at", "valid_from")
        .drop("position", "following")
    )


def compute_monthly_coverage(snapshot: Release, changes: DataFrame) -> DataFrame:
    """Count the active, translated and eligible concepts at the end of each month with changes.

    The release is not rebuilt for each month. A running sum of row deltas gives each concept's
    status, and a running sum of status deltas gives the counts, so the cost does not grow with
    the number of months.
    """
    changes = changes.withColumn("month_start", utc_month("changed_at"))
    is_active = F.expr("active = 1")
    conditions = {
        "base_on": source_table_matches(family=CONCEPTS, package=BASE) & is_active,
        "in_extension": source_table_matches(family=CONCEPTS, package=EXTENSION),
        "extension_on": source_table_matches(family=CONCEPTS, package=EXTENSION)
        & is_active,
        "described": source_table_matches(family=DESCRIPTIONS) & is_active,
    }
    concept_id = F.when(source_table_matches(family=CONCEPTS), F.col("id")).otherwise(
        F.col("concept_id")
    )
    concept_deltas = (
        _compute_monthly_row_deltas(snapshot, changes)
        .groupBy(concept_id.alias("concept"), "month_start")
        .agg(
            *(
                F.sum(F.when(condition, F.col("sign"))).alias(name)
                for name, condition in conditions.items()
            )
        )
        .filter("concept IS NOT NULL")
    )

    # There is one row per concept and month here; the snapshot's month is null and sorts first.
    concept_window = Window.partitionBy("concept").orderBy("month_start")
    status = concept_deltas.withColumns(
        {
            name: F.zeroifnull(F.sum(name).over(concept_window)) > 0
            for name in conditions
        }
    ).selectExpr(
        "concept",
        "month_start",
        "int(extension_on OR (base_on AND NOT in_extension)) AS n_active",
        "int(described) AS n_translated",
        "n_active * n_translated AS n_eligible",
    )
    status_deltas = status.withColumns(
        {c: F.col(c) - F.lag(c, 1, 0).over(concept_window) for c in _COVERAGE_COLUMNS}
    )
    monthly_deltas = (
        union_tables([status_deltas, changes.select("month_start")])
        .groupBy("month_start")
        .agg(*(F.sum(c).alias(c) for c in _COVERAGE_COLUMNS))
    )

    # An unpartitioned window is safe here because only one row per month remains.
    month_window = Window.orderBy("month_start")
    running_totals = monthly_deltas.withColumns(
        {c: F.zeroifnull(F.sum(c).over(month_window)) for c in _COVERAGE_COLUMNS}
    )
    return running_totals.filter("month_start IS NOT NULL")


def _compute_monthly_row_deltas(snapshot: Release, changes: DataFrame) -> DataFrame:
    """Return signed deltas for each month-end version of a concept or Norwegian description.

    Each version emits ``sign`` 1 in the month it took effect and -1 in the month it was superseded.
    """
    is_relevant = source_table_matches(family=CONCEPTS) | source_table_matches(
        family=DESCRIPTIONS, language=NORWEGIAN
    )
    columns = [*ROW_KEY, "active", "concept_id"]

    month_end_versions = get_latest_changes(
        changes.filter(is_relevant).select(*columns, *CHANGE_ORDER, "month_start"),
        per=["month_start"],
    )
    key_window = Window.partitionBy(*ROW_KEY).orderBy("month_start")
    changed_rows = month_end_versions.withColumn(
        "until", F.lead("month_start").over(key_window)
    )
    snapshot_rows = join(
        snapshot.stacked(families=[CONCEPTS, DESCRIPTIONS])
        .filter(is_relevant)
        .select(*columns),
        month_end_versions.groupBy(*ROW_KEY).agg(F.min("month_start").alias("until")),
        ROW_KEY,
        "left",
    )
    deltas = union_tables([snapshot_rows, changed_rows]).selectExpr(
        *columns, "stack(2, month_start, 1, until, -1) AS (month_start, sign)"
    )
    return deltas.filter("sign = 1 OR month_start IS NOT NULL")
