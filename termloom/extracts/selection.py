"""Select concepts and terms according to each request's id list and limit.

A request has ``request_id``, ``id_filter`` (comma-separated ids; null or empty for no filter) and
``concept_limit`` (null or 0 for no limit). Each result matches a run of the release job with those
options, but the release is merged and flattened only once for all requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.tables import is_base
from termloom.model import DEFINITIONS, ENGLISH
from termloom.operators.joins import join, semi_join, union_tables
from termloom.operators.pairs import tiled_join
from termloom.operators.parallel import stage_all
from termloom.operators.ranking import number_rows
from termloom.plans import flatten
from termloom.plans.edition import Edition
from termloom.sources.lookup import LookupTable

EXTRACTS = LookupTable("extracts", keys=("request_id",))

_HAS_LIST = "coalesce(id_filter, '') <> ''"
_IS_RESTRICTED = f"({_HAS_LIST} OR coalesce(concept_limit, 0) <> 0)"

# Requests without an id list are joined to the sorted ids in blocks of this size.
_BLOCK_SIZE = 1024
# Number of hash buckets used to join unrestricted requests to all terms.
_TERM_SLICES = 4096


def explode_listed_ids(requests: DataFrame) -> DataFrame:
    """Explode each request's id list to one row per distinct ``concept_id``, without trimming."""
    concept_id = F.explode(F.array_distinct(F.split("id_filter", ",")))
    return (
        requests.filter(_HAS_LIST)
        .withColumn("concept_id", concept_id)
        .drop("id_filter")
    )


def combine_id_lists(requests: DataFrame) -> DataFrame | None:
    """Return the ids listed by any request, or ``None`` if no request has an id list."""
    ids = explode_listed_ids(requests).select("concept_id")
    return None if ids.isEmpty() else ids


def _last_position(n_concepts: Column) -> Column:
    limit = F.col("concept_limit")
    return F.when(limit > 0, F.least(limit, n_concepts)).otherwise(
        n_concepts + F.zeroifnull(limit)
    )


def select_concepts(eligible: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's selected concepts with their ``position`` in lexicographic id order."""
    ranked, n_eligible = number_rows(eligible, ["concept_id"])

    # Each window partition is bounded by the size of a single request's id list.
    request_window = Window.partitionBy("request_id")
    list_candidates = join(
        explode_listed_ids(requests), ranked, "concept_id", "left_semi"
    ).withColumns(
        {
            "position": F.row_number()
            .over(request_window.orderBy("concept_id"))
            .cast("bigint"),
            "last": _last_position(F.count("*").over(request_window)),
        }
    )

    request_blocks = (
        requests.filter(f"NOT {_HAS_LIST}")
        .withColumn("last", _last_position(F.lit(n_eligible)))
        .filter("last > 0")
        .withColumn(
            "block", F.expr(f"explode(sequence(0, (last - 1) DIV {_BLOCK_SIZE}))")
        )
    )
    concept_blocks = ranked.withColumn(
        "block", F.expr(f"(position - 1) DIV {_BLOCK_SIZE}")
    )
    block_candidates = tiled_join(request_blocks, concept_blocks, ["block"])

    selected = union_tables([list_candidates, block_candidates]).filter(
        "position <= last"
    )
    return selected.select("request_id", "concept_id", "position")


def extract_terms(edition: Edition, requests: DataFrame) -> DataFrame:
    """Return the terms selected by each request. Unrestricted requests get the full terms table."""
    # An English member in a different package from its description only applies through a
    # definition with the same id in the member's package, so the request must also select that
    # definition's concept.
    english_pairs = flatten.english_name_pairs(edition).withColumn(
        "needs_base", F.expr("nullif(member_base, text_base)")
    )
    terms, selected = stage_all(
        union_tables(
            [
                flatten.norwegian_terms(edition),
                flatten.as_terms(english_pairs, "needs_base"),
            ]
        ),
        select_concepts(edition.ids, requests.filter(_IS_RESTRICTED)).drop("position"),
    )

    definitions = join(edition.kept_text(DEFINITIONS, ENGLISH), selected, "concept_id")
    unconditional_terms = join(
        selected, terms.filter("needs_base IS NULL"), "concept_id"
    )
    conditional_terms = semi_join(
        join(selected, terms.filter("needs_base IS NOT NULL"), "concept_id"),
        definitions.select("request_id", "id", is_base()),
        ["request_id", "term_id", "needs_base"],
    )

    unrestricted_terms = join(
        requests.filter(f"NOT {_IS_RESTRICTED}").selectExpr(
            "request_id", f"explode(sequence(0, {_TERM_SLICES - 1})) AS slice"
        ),
        terms.withColumn("slice", F.expr(f"pmod(hash(term_id), {_TERM_SLICES})")),
        "slice",
    )
    extracts = union_tables(
        [unconditional_terms, conditional_terms, unrestricted_terms]
    )
    return extracts.select("request_id", *flatten.TERM_COLUMNS)
