"""Suggest parents for a concept based on its name.

A specific name usually prepends words to a broader one, so candidates are generated from its token
suffixes. Each suffix yields two kinds of candidate: concepts whose name equals the suffix, and
parents of other concepts that share the suffix. A candidate's score is the smoothed precision of
the rule that generated it.

Concepts are hashed into folds, and each concept is scored using only the links from other folds.
Its own links never leak into its scores, so the hit rate is a held-out metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import strip_semantic_tag, tokenize
from termloom.model import SYNONYM
from termloom.operators.joins import join, flag_matches, semi_join, union_tables
from termloom.operators.parallel import stage_all
from termloom.operators.ranking import top_per_group
from termloom.operators.staging import stage
from termloom.plans.edition import Edition

N_FOLDS = 10


def get_named_concepts(edition: Edition) -> DataFrame:
    """Return the active concepts that have a ``full_name``."""
    return edition.live_concepts.join(edition.full_names, "concept_id")


def get_known_parents(edition: Edition) -> DataFrame:
    """Return links between named concepts as (``concept_id``, ``parent_id``), excluding self-loops."""
    concept_ids = get_named_concepts(edition).select("concept_id")
    links = edition.links.filter("child_id <> parent_id")
    subgraph_links = semi_join(
        semi_join(links, concept_ids, "child_id"), concept_ids, "parent_id"
    )
    return subgraph_links.selectExpr("child_id AS concept_id", "parent_id")


def suggest_parents(
    edition: Edition, known_parents: DataFrame, n_suggestions: int = 5
) -> DataFrame:
    """Return each named concept's top candidate parents, ranked by ``position``.

    Scores are learned from ``known_parents``, and each candidate takes its maximum score across
    rules. A concept's top candidates are therefore among the top candidates of its suffixes, so
    only those are joined, which bounds the join fan-out for common suffixes.
    """
    concepts = stage(
        get_named_concepts(edition).select(
            "concept_id",
            tokenize(strip_semantic_tag("full_name")).alias("words"),
            F.expr(f"int(pmod(xxhash64(concept_id), {N_FOLDS})) AS fold"),
        )
    )
    suffixes = concepts.selectExpr(
        "concept_id",
        "fold",
        "posexplode(transform(words, (word, i) -> xxhash64(slice(words, i + 1, size(words)))))"
        " AS (n_dropped, ending)",
    )
    # Keep one extra candidate, because a concept may be suggested as its own parent.
    top_k = n_suggestions + 1
    name_index, sibling_parents = stage_all(
        _build_name_index(edition, concepts),
        _score_sibling_parent_candidates(suffixes, known_parents, top_k),
    )
    name_matches = _score_name_match_candidates(
        suffixes, name_index, known_parents, top_k
    )
    candidates = union_tables(
        [name_matches, join(suffixes, sibling_parents, ["ending", "fold"])]
    )
    scores = (
        candidates.filter("parent_id <> concept_id")
        .groupBy("concept_id", "parent_id")
        .agg(F.max("score").alias("score"))
    )
    top_candidates = top_per_group(
        scores, ["concept_id"], [F.desc("score"), "parent_id"], n_suggestions
    )
    return top_candidates.select("concept_id", "position", "parent_id")


def _count_by_fold(condition: str) -> str:
    return f"array({', '.join(f'count_if(fold = {n} AND {condition})' for n in range(N_FOLDS))})"


def _sum_out_of_fold(counts_col: str) -> str:
    return f"({' + '.join(f'{counts_col}[{n}]' for n in range(N_FOLDS))} - {counts_col}[fold])"


def _build_name_index(edition: Edition, concepts: DataFrame) -> DataFrame:
    """Map each name hash (``ending``) to the concepts (``parent_id``) with that full name or synonym."""
    synonyms = semi_join(
        edition.english_names(SYNONYM), concepts.select("concept_id"), "concept_id"
    ).select(
        "concept_id",
        tokenize("term").alias("words"),
        F.lit(False).alias("by_full_name"),
    )
    return (
        union_tables([concepts.withColumn("by_full_name", F.lit(True)), synonyms])
        .groupBy(
            F.xxhash64("words").alias("ending"), F.col("concept_id").alias("parent_id")
        )
        .agg(F.bool_or("by_full_name").alias("by_full_name"))
    )


def compute_name_match_stats(
    suffixes: DataFrame, name_index: DataFrame, known_parents: DataFrame
) -> DataFrame:
    """Count all name matches (``tries``) and correct ones (``hits``) by match type and fold.

    Candidate pairs are never materialized: ``tries`` comes from the number of concepts per name,
    and ``hits`` from the known links.
    """
    candidate_counts = join(
        suffixes, name_index.groupBy("ending", "by_full_name").count(), "ending"
    )
    hits = join(
        join(suffixes, known_parents, "concept_id"), name_index, ["ending", "parent_id"]
    )
    fold_sums = ", ".join(
        f"sum(if(fold = {n}, zeroifnull(count), 0))" for n in range(N_FOLDS)
    )
    return (
        union_tables([candidate_counts, hits.withColumn("hit", F.lit(True))])
        .groupBy("n_dropped", "by_full_name")
        .agg(
            F.expr(f"array({fold_sums})").alias("tries"),
            F.expr(_count_by_fold("hit")).alias("hits"),
        )
    )


def _score_name_match_candidates(
    suffixes: DataFrame, name_index: DataFrame, known_parents: DataFrame, top_k: int
) -> DataFrame:
    """Score the candidate parents whose name matches one of a concept's suffixes."""
    # Candidates with the same name and name type tie on score, so only the smallest ids are needed.
    top_matches = top_per_group(
        name_index, ["ending", "by_full_name"], ["parent_id"], top_k
    )
    candidates = join(suffixes, top_matches.drop("position"), "ending")
    match_stats = stage(compute_name_match_stats(suffixes, name_index, known_parents))
    score_expr = (
        f"({_sum_out_of_fold('hits')} + 0.5D) / ({_sum_out_of_fold('tries')} + 1)"
    )
    return join(candidates, match_stats, ["n_dropped", "by_full_name"]).withColumn(
        "score", F.expr(score_expr)
    )


def _score_sibling_parent_candidates(
    suffixes: DataFrame, known_parents: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``top_k`` parents for each suffix and fold, scored by out-of-fold frequency."""
    flagged_suffixes = flag_matches(
        suffixes, known_parents.select("concept_id"), "concept_id", "placed"
    )
    suffix_counts = flagged_suffixes.groupBy("ending").agg(
        F.expr(_count_by_fold("placed")).alias("tries"),
        F.collect_set("fold").alias("folds"),
    )
    hit_counts = (
        join(suffixes, known_parents, "concept_id")
        .groupBy("ending", "parent_id")
        .agg(F.expr(_count_by_fold("true")).alias("hits"))
    )
    scores = (
        join(hit_counts, suffix_counts, "ending")
        .withColumn("fold", F.explode("folds"))
        .selectExpr(
            "ending",
            "fold",
            "parent_id",
            f"{_sum_out_of_fold('hits')} / ({_sum_out_of_fold('tries')} + 1) AS score",
        )
        .filter("score > 0")
    )
    order_by = [F.desc("score"), "parent_id"]
    return top_per_group(scores, ["ending", "fold"], order_by, top_k).drop("position")


def compute_hit_rate(suggestions: DataFrame, known_parents: DataFrame) -> float | None:
    """Return the fraction of concepts with known parents that have at least one correct suggestion."""
    join_keys = ["concept_id", "parent_id"]
    flagged_links = flag_matches(
        known_parents, suggestions.select(*join_keys), join_keys, "found"
    )
    concept_hits = flagged_links.groupBy("concept_id").agg(
        F.expr("int(bool_or(found)) AS hit")
    )
    return concept_hits.agg(F.avg("hit")).first()[0]
