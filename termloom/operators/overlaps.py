"""Exact top-k set similarity join: find the weighted sets sharing the most tokens with each query.

A *query* (``question``) and a *candidate* (``holder``) are joined on a *prefix* (``path``): their
first shared tokens, in ascending order. Each row keeps its remaining tokens in ``rest``, so a pair
can be scored without another join.

A prefix with many queries and candidates is *hot*, and its full cross product is skipped. A
candidate that shares no further tokens with a query can reach the top k only if it is in the
prefix's own top k, and one that does share more is matched again on a longer prefix. Candidates are
extended only to prefixes that queries use. Shuffle volume therefore grows with the sum of queries
and candidates rather than their product.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import anti_join, join, semi_join, union_tables
from termloom.operators.pairs import tiled_join
from termloom.operators.parallel import stage_all
from termloom.operators.ranking import top_per_group
from termloom.operators.sieve import sieve
from termloom.operators.staging import stage, stage_and_count

# Near-duplicate sets share exponentially many prefixes, so use a tiled join at this length.
LONGEST_PATH = 4
# Candidates with more tokens than this are joined token by token, not collected into one row.
LARGEST_GATHERED = 256

_EXPLODE_TOKENS_EXPR = "posexplode(rest) AS (at, next)"
_REMAINING_TOKENS_EXPR = "slice(rest, at + 2, size(rest)) AS rest"


def top_k_overlaps(
    query_tokens: DataFrame, postings: DataFrame, limit: int, apart: Sequence[str] = ()
) -> DataFrame:
    """Return the top candidates for each query, ranked by number of shared tokens.

    Ties are broken by highest score, rounded to six decimals, and then by lowest id.

    Args:
        query_tokens: Distinct rows of ``question`` and ``token``; rare tokens should sort first.
        postings: One row for each ``holder`` and ``token``, with its ``weight``.
        limit: The maximum number of candidates per query.
        apart: Columns of ``postings`` that partition the tokens so that no query spans partitions.

    Returns:
        ``question``, ``position``, ``holder``, ``n_shared`` and ``score``, the sum of the weights.
    """
    query_tokens, postings = stage_all(query_tokens, postings)
    keys = ["holder", *apart]
    sizes = postings.groupBy(*keys).count()
    oversized, n_oversized = stage_and_count(
        sizes.filter(F.col("count") > LARGEST_GATHERED).select(*keys)
    )
    scored = []
    if n_oversized:
        pairs = tiled_join(
            query_tokens, semi_join(postings, oversized, keys, unique=True), ["token"]
        )
        aggregates = F.expr("int(count(*)) AS n_shared"), F.expr("sum(weight) AS score")
        scored.append(pairs.groupBy("question", "holder").agg(*aggregates))
        postings = anti_join(postings, oversized, keys, unique=True)

    queries = query_tokens.groupBy("question").agg(
        F.expr("sort_array(collect_list(token)) AS rest")
    )
    candidates = postings.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(struct(token, weight))) AS rest")
    )
    empty_prefix = F.array().cast(queries.schema["rest"].dataType)
    scored += _generate_candidate_pairs(
        queries.withColumn("path", empty_prefix),
        candidates.select(
            "holder", "rest", empty_prefix.alias("path"), F.lit(0.0).alias("score")
        ),
        limit,
    )
    # Keep each pair's largest overlap, since a prefix that skips a shared token undercounts it.
    deduplicated = (
        union_tables(scored)
        .repartition("question")
        .groupBy("question", "holder")
        .agg(
            F.expr("max(n_shared) AS n_shared"),
            F.expr("max_by(score, n_shared) AS score"),
        )
    )
    ranked = _rank_pairs(deduplicated, ["question"], limit)
    return ranked.select("question", "position", "holder", "n_shared", "score")


def _generate_candidate_pairs(
    queries: DataFrame, candidates: DataFrame, limit: int
) -> Iterator[DataFrame]:
    """Yield the scored query-candidate pairs for each prefix length, starting at one token."""
    queries, candidates = stage_all(queries, candidates)
    queries = _extend_query_prefixes(queries)
    candidates = _extend_candidate_prefixes(candidates)
    for prefix_length in range(1, LONGEST_PATH + 1):
        hot_prefixes, n_hot = stage_and_count(
            _find_hot_prefixes(queries, candidates, limit)
        )
        # Force a sort-merge join, or Spark would broadcast based on the pre-explode file size.
        query_side = queries.withColumnRenamed("rest", "wanted").hint("merge")
        if not n_hot:
            yield _score_pairs(join(query_side, candidates, "path"))
            return
        if prefix_length == LONGEST_PATH:
            # Pairs are unique within a prefix, so each task only needs to emit its local top k.
            pairs = _score_pairs(tiled_join(query_side, candidates, ["path"]), "path")
            yield _rank_pairs(pairs, ["question", "path"], limit).drop(
                "path", "position"
            )
            return
        non_hot = anti_join(candidates, hot_prefixes, "path", unique=True)
        queries = semi_join(queries, hot_prefixes, "path", unique=True)
        candidates = semi_join(candidates, hot_prefixes, "path", unique=True)
        top_k = top_per_group(
            candidates, ["path"], [F.round("score", 6).desc(), "holder"], limit
        )
        yield _score_pairs(
            join(query_side, non_hot.unionByName(top_k.drop("position")), "path")
        )

        queries = _extend_query_prefixes(stage(queries.filter("size(rest) > 0")))
        # Prune candidate prefixes that no query uses; more hot prefixes produce more of them.
        candidates = stage(
            sieve(
                _extend_candidate_prefixes(candidates), queries.select("path"), "path"
            )
        )


def _extend_query_prefixes(queries: DataFrame) -> DataFrame:
    return queries.selectExpr("*", _EXPLODE_TOKENS_EXPR).selectExpr(
        "question", "concat(path, array(next)) AS path", _REMAINING_TOKENS_EXPR
    )


def _extend_candidate_prefixes(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr("*", _EXPLODE_TOKENS_EXPR).selectExpr(
        "holder",
        "concat(path, array(next.token)) AS path",
        _REMAINING_TOKENS_EXPR,
        "score + next.weight AS score",
    )


def _find_hot_prefixes(
    queries: DataFrame, candidates: DataFrame, limit: int
) -> DataFrame:
    """Return the prefixes where the pairs saved by top-k pruning outweigh the cost of extending."""
    extension_cost = "bigint(size(rest)) * (size(rest) + 1) / 2 AS onward"
    combined = queries.selectExpr("path", extension_cost, "true AS asks").union(
        candidates.selectExpr("path", extension_cost, "false")
    )
    pairs_saved = f"double(count_if(asks)) * (count_if(NOT asks) - {limit})"
    flagged = combined.groupBy("path").agg(
        F.expr(f"{pairs_saved} > sum(onward) AS crowded")
    )
    return flagged.filter("crowded").select("path")


def _score_pairs(pairs: DataFrame, *kept: str) -> DataFrame:
    suffix_overlap = F.expr("filter(rest, held -> array_contains(wanted, held.token))")
    return pairs.withColumn("further", suffix_overlap).selectExpr(
        "question",
        "holder",
        *kept,
        "size(path) + size(further) AS n_shared",
        "aggregate(further, score, (total, held) -> total + held.weight) AS score",
    )


def _rank_pairs(scored: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    order_by = [F.desc("n_shared"), F.round("score", 6).desc(), "holder"]
    return top_per_group(scored, keys, order_by, limit)
