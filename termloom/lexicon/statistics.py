"""Summary statistics of the terms table for release notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import filter_not_null, union_tables
from termloom.operators.staging import stage

DIMENSIONS = ("lc", "type_id", "acceptability_id", "acceptability_id_gp")
ALL = "(all)"
NONE = "(none)"


def _rollup_keys(cell: Column) -> Column:
    """Return every prefix of ``cell``, a row's array of dimension values, as its rollup keys."""
    return F.array(*(F.slice(cell, 1, level) for level in range(len(DIMENSIONS) + 1)))


def compute_term_statistics(terms: DataFrame) -> DataFrame:
    """Roll up row counts, distinct term and concept counts, and mean length over ``DIMENSIONS``.

    ``level`` is the number of dimensions that a row is grouped by. A plain ``rollup`` with two
    distinct counts would shuffle each row ten times. Instead, each id is shuffled once with its few
    dimension combinations, and subtotals are computed afterwards.
    """
    cell = F.array(*(F.coalesce(dimension, F.lit(NONE)) for dimension in DIMENSIONS))
    facts = stage(
        terms.select(
            cell.alias("cell"),
            "term_id",
            "concept_id",
            F.length("term").alias("length"),
        )
    )

    def rollup_distinct_ids(id_column: str, measure: str) -> DataFrame:
        cells_by_id = (
            filter_not_null(facts, id_column)
            .groupBy(id_column)
            .agg(F.collect_set("cell").alias("all"))
        )
        group_keys = F.array_distinct(F.flatten(F.transform("all", _rollup_keys)))
        return cells_by_id.select(
            F.explode(group_keys).alias("cell"), F.lit(1).alias(measure)
        )

    sums = (
        facts.groupBy("cell")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("length").alias("n_measured"),
            F.sum("length").alias("length"),
        )
        .withColumn("cell", F.explode(_rollup_keys(F.col("cell"))))
    )
    measures = [
        sums,
        rollup_distinct_ids("term_id", "term"),
        rollup_distinct_ids("concept_id", "concept"),
    ]
    dimension_columns = (
        F.coalesce(F.get("cell", index), F.lit(ALL)).alias(dimension)
        for index, dimension in enumerate(DIMENSIONS)
    )
    return (
        union_tables(measures)
        .groupBy(F.size("cell").alias("level"), *dimension_columns)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("term").alias("n_terms"),
            F.count("concept").alias("n_concepts"),
            F.try_divide(F.sum("length"), F.sum("n_measured")).alias("mean_length"),
        )
    )
