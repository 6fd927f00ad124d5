"""Transformations that merge the extension into the base and filter a release by concept.

Each step is a function over DataFrames, composed by ``Edition``. Id sets are deduplicated
single-column DataFrames, which are joined and never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.literals import is_in
from termloom.functions.tables import (
    can_override,
    source_table_matches,
    is_base,
    is_english,
)
from termloom.model import DESCRIPTIONS, NORWEGIAN
from termloom.operators.joins import anti_join, filter_not_null, semi_join
from termloom.operators.ranking import number_rows

IdFilter = DataFrame | Collection[str]

# Limits up to this size use a single-task top-k; larger ones use distributed row numbering.
TOP_K_LIMIT = 10_000


def drop_overridden(rows: DataFrame, family_rows: DataFrame | None = None) -> DataFrame:
    """Drop a family's base rows that are overridden by the extension or have a null id.

    Overrides match on id alone, regardless of dates or ``active``: an inactive extension row
    retires an active base row. If ``rows`` has been pre-filtered, which makes this join cheaper,
    ``family_rows`` must therefore contain the unfiltered family.
    """
    extension = (rows if family_rows is None else family_rows).filter(can_override())
    tagged = rows.withColumn("_base", is_base()).filter("id IS NOT NULL OR NOT _base")
    remaining = anti_join(tagged, extension.selectExpr("id", "true"), ["id", "_base"])
    return remaining.selectExpr(*rows.columns)


def filter_active(rows: DataFrame) -> DataFrame:
    """Return the rows where ``active`` equals 1."""
    return rows.filter("active = 1")


def live_rows(rows: DataFrame) -> DataFrame:
    """Return a family's rows that are active and not overridden."""
    return filter_active(drop_overridden(rows))


def id_states(
    rows: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Compute each id's status in both packages with a single aggregation and no join.

    ``in_base`` and ``in_extension`` flag whether a package contains the id, ``base_on`` and
    ``extension_on`` whether it has an active row for it, and ``live`` whether ``live_rows`` keeps
    one. If ``rows`` mixes families or languages, ``by`` must include grouping columns that separate
    them. ``also`` lists additional aggregates, which may reference the ``base`` flag.
    """
    flag_exprs = (
        "bool_or(base) AS in_base",
        "bool_or(NOT base) AS in_extension",
        "bool_or(base AND active <=> 1) AS base_on",
        "bool_or(NOT base AND active <=> 1) AS extension_on",
    )
    states = (
        rows.withColumn("base", is_base())
        .groupBy(*by, "id")
        .agg(*map(F.expr, flag_exprs), *also)
    )
    live_condition = "extension_on OR (base_on AND NOT in_extension AND id IS NOT NULL)"
    return states.withColumn("live", F.expr(live_condition))


def active_concepts(concepts: DataFrame) -> DataFrame:
    """Return the ``concept_id`` of each concept that is active after the merge."""
    return (
        id_states(concepts.filter("id IS NOT NULL"))
        .filter("live")
        .selectExpr("id AS concept_id")
    )


def _described_in_norwegian(descriptions: DataFrame) -> DataFrame:
    norwegian = descriptions.filter(
        source_table_matches(family=DESCRIPTIONS, language=NORWEGIAN)
    )
    return filter_active(norwegian).select("concept_id").distinct()


def translated_concepts(descriptions: DataFrame) -> DataFrame:
    """Return ids with an active Norwegian description of any type, with or without members."""
    return _described_in_norwegian(descriptions).filter("concept_id IS NOT NULL")


def eligible_concepts(active_ids: DataFrame, translated_ids: DataFrame) -> DataFrame:
    """Return the publishable concepts: those that are both active and translated."""
    # The upstream aggregations already partition both sides by the join key, so there is no shuffle.
    return translated_ids.join(active_ids.hint("merge"), "concept_id")


def concept_status(concepts: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return each id's package flags and whether it is live, translated and eligible.

    A null id in either table gets its own row and is never eligible.
    """
    states = id_states(concepts).selectExpr(
        "id AS concept_id", "in_base", "in_extension", "live"
    )
    translated = _described_in_norwegian(descriptions).withColumn(
        "translated", F.lit(True)
    )
    status = states.join(translated, "concept_id", "full").fillna(False)
    return status.withColumn("eligible", F.expr("live AND translated"))


def coverage_counts(concepts: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return a single row with the counts of active, translated and eligible concepts.

    A null id counts as one active or translated value, so malformed input shows up in the counts.
    """
    return concept_status(concepts, descriptions).selectExpr(
        "count_if(live) AS n_active",
        "count_if(translated) AS n_translated",
        "count_if(eligible) AS n_eligible",
    )


def filter_ids(ids: DataFrame, id_filter: IdFilter) -> DataFrame:
    """Filter ids by a collection of strings or a single-column DataFrame of any size."""
    if isinstance(id_filter, DataFrame):
        return semi_join(ids, id_filter, "concept_id")
    if isinstance(id_filter, str):
        raise TypeError("give the ids as a collection of strings, not as one string")
    return ids.filter(is_in("concept_id", map(str, id_filter)))


def sort_ids(ids: DataFrame) -> DataFrame:
    """Sort ids in ascending lexicographic order, so ``'100'`` comes before ``'9'``."""
    return ids.orderBy("concept_id")


def limit_ids(ids: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` ids in lexicographic order.

    A negative limit drops that many ids from the end. ``None`` and 0 keep all.
    """
    if not limit:
        return ids
    if 0 < limit <= TOP_K_LIMIT:
        return sort_ids(ids).limit(limit)
    numbered_ids, count = number_rows(ids, ["concept_id"])
    max_position = min(limit, count) if limit > 0 else max(count + limit, 0)
    return numbered_ids.filter(F.col("position") <= max_position).drop("position")


def restrict_to_concepts(text: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter descriptions or definitions to those of the given concepts."""
    return semi_join(text, ids, "concept_id", unique=True).selectExpr(*text.columns)


def prune_members(members: DataFrame, text: DataFrame) -> DataFrame:
    """Keep the members that reference a ``text`` row in the same package and language.

    As a result, when the extension overrides an English description, its base members are dropped.
    """
    scope_columns = {"_base": is_base(), "_english": is_english()}
    join_keys = [*scope_columns, "referenced_component_id"]
    matched_members = semi_join(
        members.withColumns(scope_columns),
        text.select(*scope_columns.values(), "id"),
        join_keys,
    )
    return matched_members.selectExpr(*members.columns)


def filter_incident_edges(relationships: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the relationships with at least one endpoint in ``ids``, without duplicating rows.

    An OR condition would force a nested loop join. Instead, join on the source first and reshuffle
    only the unmatched rows by destination, whose keys are far more skewed.
    """
    first_endpoint = F.coalesce("source_id", "destination_id")
    edges = filter_not_null(relationships.withColumn("_end", first_endpoint), "_end")
    unmatched_edges = anti_join(edges, ids, "_end", unique=True)
    incident_edges = semi_join(edges, ids, "_end", unique=True).unionByName(
        semi_join(unmatched_edges, ids, "destination_id", unique=True)
    )
    return incident_edges.selectExpr(*relationships.columns)
