"""Exact top-k inner-product search with vector-approximation files (Weber et al., 1998).

A *file* (VA-file) quantizes a few thousand vectors. It stores the cell index of each component and
the minimum and maximum value of each cell. A search has two phases:

1. Filter: blocks of queries scan only the VA-files to compute an upper bound (``best``) and a lower
   bound (``worst``) on each vector's score. A vector is a candidate only if its upper bound is at
   least the k-th largest lower bound.
2. Refine: candidates are scored exactly, in descending order of upper bound and in rounds of
   increasing size. A query is finished when its k-th exact score exceeds the upper bound of every
   remaining candidate.

If the negated score is treated as a distance, ``best`` corresponds to the usual lower bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from termloom.llm.batches import Batches, iter_rows
from termloom.llm.staging import checkpoint, checkpoint_and_count
from termloom.operators.joins import join
from termloom.operators.ranking import top_per_group

_FILE_SCHEMA = (
    "file_id bigint, ids binary, floors binary, ceilings binary, cells binary"
)
_BOUNDS_SCHEMA = "query_id bigint, leader bigint, best double, worst double"
_LONG_LIMIT = float(1 << 63)


@dataclass(frozen=True)
class VectorIndex:
    """Checkpointed index tables. Vectors are deduplicated under their smallest id (``leader``)."""

    files: DataFrame
    n_files: int
    vectors: DataFrame
    members: DataFrame


def build_index(
    vectors: DataFrame, bits: int = 7, file_rows: int = 2048
) -> VectorIndex:
    """Index rows of ``vec_id`` and ``vector`` (a numeric array) using ``bits`` per component.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    rows are indexed once. Shorter vectors are treated as zero-padded.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8")
    valid_vectors = _filter_valid_vectors(vectors, "vec_id")
    unique_vectors = checkpoint(
        valid_vectors.groupBy("vector").agg(F.min("vec_id").alias("leader"))
    )
    members = checkpoint(
        join(valid_vectors, unique_vectors, "vector")
        .select("leader", "vec_id")
        .distinct()
    )
    quantize = partial(_quantize_vectors, bits=bits, file_rows=file_rows)
    files, n_files = checkpoint_and_count(
        unique_vectors.mapInArrow(quantize, _FILE_SCHEMA)
    )
    return VectorIndex(files, n_files, unique_vectors, members)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    exclude_self: bool = False,
    block_queries: int = 512,
    block_files: int = 32,
) -> DataFrame:
    """Find up to ``k`` vectors with the highest inner product per query (``query_id``, ``vector``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id.
    ``exclude_self`` excludes the vector with the same id as the query. Query ids must be unique
    after duplicate rows are removed. Invalid queries are dropped, as in ``build_index``. Integer
    vectors give exact integer scores, which saturate at the bigint limits instead of overflowing.

    Each task processes about ``block_queries`` queries and ``block_files`` files. Nothing is
    broadcast.
    """
    queries, n_queries = checkpoint_and_count(
        _filter_valid_vectors(queries, "query_id").distinct()
    )
    integral = _is_integral(queries) and _is_integral(index.vectors)
    depth = k + exclude_self
    n_blocks = -(-n_queries // block_queries)
    n_shards = -(-index.n_files // block_files)
    scan = partial(
        _scan_candidates, depth=depth, limit=_LONG_LIMIT if integral else np.inf
    )
    bounds = checkpoint(
        _group_by_tile(queries, "query_id", ("block", n_blocks), ("shard", n_shards))
        .cogroup(
            _group_by_tile(
                index.files, "file_id", ("shard", n_shards), ("block", n_blocks)
            )
        )
        .applyInArrow(lambda block, files: scan(block, files), _BOUNDS_SCHEMA)
    )
    scored = _refine_candidates(
        bounds, index.vectors, queries, depth, _inner_product(integral)
    )

    top_members = top_per_group(index.members, ["leader"], ["vec_id"], depth).drop(
        "position"
    )
    matches = join(scored, top_members, "leader").filter(
        "vec_id <> query_id" if exclude_self else "true"
    )
    ranked = top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _is_integral(df: DataFrame) -> bool:
    return isinstance(df.schema["vector"].dataType.elementType, IntegralType)


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    vector = F.col("vector").cast(
        "array<bigint>" if _is_integral(df) else "array<double>"
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    typed = df.select(F.col(id_column).cast("bigint"), vector.alias("vector"))
    return typed.filter(F.col(id_column).isNotNull() & is_finite)


def _group_by_tile(
    df: DataFrame, key: str, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> GroupedData:
    """Hash-partition rows along one grid axis (name, size) and replicate them along the other."""
    return (
        df.withColumn(hash_axis[0], F.pmod(F.hash(key), F.lit(max(hash_axis[1], 1))))
        .withColumn(
            replica_axis[0],
            F.explode(F.sequence(F.lit(0), F.lit(max(replica_axis[1], 1) - 1))),
        )
        .groupBy("block", "shard")
    )


def _inner_product(integral: bool) -> Column:
    def sum_products(data_type: str) -> Column:
        def multiply(left: Column, right: Column) -> Column:
            return F.try_multiply(
                F.zeroifnull(left).cast(data_type), F.zeroifnull(right)
            )

        products = F.zip_with("query", "vector", multiply)
        return F.aggregate(
            products, F.lit(0).cast(data_type), lambda acc, x: F.try_add(acc, x)
        )

    return (
        F.coalesce(sum_products("bigint"), F.floor(sum_products("double")))
        if integral
        else sum_products("double")
    )


def _prune_candidates(
    candidates: DataFrame, scores: DataFrame, score_column: str, depth: int
) -> DataFrame:
    """Drop candidates whose upper bound is below their query's ``depth``-th largest known score."""
    kth_scores = top_per_group(
        scores, ["query_id"], [F.desc(score_column)], depth
    ).filter(f"position = {depth}")
    thresholds = kth_scores.select(
        "query_id", F.col(score_column).cast("double").alias("bar")
    )
    with_thresholds = join(candidates, thresholds, "query_id", "left")
    return with_thresholds.filter("bar IS NULL OR best >= bar").drop("bar")


def _refine_candidates(
    bounds: DataFrame, vectors: DataFrame, queries: DataFrame, depth: int, score: Column
) -> DataFrame:
    """Return the top ``depth`` distinct vectors for each query, with their exact scores."""
    key_columns = ["query_id", "leader"]
    pending = checkpoint(_prune_candidates(bounds, bounds, "worst", depth))
    scored, batch_size = None, 2 * depth
    while True:
        batch = top_per_group(
            pending, ["query_id"], [F.desc("best"), "leader"], batch_size
        ).select(*key_columns)
        pairs = join(
            join(batch, vectors, "leader"),
            queries.toDF("query_id", "query"),
            "query_id",
        )
        pairs = checkpoint(pairs.select(*key_columns, score.alias("score")))
        scored = pairs if scored is None else scored.union(pairs)
        remaining = pending.join(pairs, key_columns, "left_anti")
        pending, n_pending = checkpoint_and_count(
            _prune_candidates(remaining, scored, "score", depth)
        )
        if not n_pending:
            order_by = [F.desc("score"), "leader"]
            return top_per_group(scored, ["query_id"], order_by, depth).drop("position")
        batch_size *= 8


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _quantize_vectors(
    batches: Batches, bits: int, file_rows: int
) -> Iterator[pa.RecordBatch]:
    """Quantize vectors into VA-files, using equal-frequency cells per file and dimension."""
    for batch in batches:
        for start in range(0, len(batch), file_rows):
            chunk = batch.slice(start, file_rows)
            components = _to_matrix(chunk["vector"]).T
            ids = chunk["leader"].to_numpy()
            edges = np.unique(np.arange((1 << bits) + 1) * len(chunk) >> bits)
            order = np.argsort(components, axis=1)
            sorted_components = np.take_along_axis(components, order, axis=1)
            cells = np.empty(components.shape, np.uint8)
            np.put_along_axis(
                cells, order, np.repeat(np.arange(len(edges) - 1), np.diff(edges)), 1
            )
            yield pa.record_batch(
                {
                    "file_id": ids[:1],
                    "ids": [ids.tobytes()],
                    "floors": [sorted_components[:, edges[:-1]].tobytes()],
                    "ceilings": [sorted_components[:, edges[1:] - 1].tobytes()],
                    "cells": [cells.tobytes()],
                }
            )


def _score_bounds(
    queries: np.ndarray, cell_min: np.ndarray, cell_max: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return upper and lower score bounds per query and bounding box, widened for rounding error."""
    n_dims = min(queries.shape[1], len(cell_min))
    queries = queries[:, :n_dims]
    cell_min = cell_min[:n_dims]
    cell_max = cell_max[:n_dims]
    radii = (cell_max - cell_min) / 2 + 1e-11 * (np.abs(cell_min) + np.abs(cell_max))
    midpoint_scores = queries @ ((cell_min + cell_max) / 2)
    max_error = np.abs(queries) @ radii
    return midpoint_scores + max_error, midpoint_scores - max_error


def _scan_candidates(
    block: pa.Table, files: pa.Table, depth: int, limit: float
) -> pa.Table:
    """Scan VA-files for a block of queries and return the candidates with their score bounds."""
    queries = _to_matrix(block["vector"].combine_chunks())
    top_lower_bounds = np.full((len(queries), depth), -np.inf)
    results = [(np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
    file_batches = files.select(["ids", "floors", "ceilings", "cells"]).to_batches()
    for ids, *edges, cells in iter_rows(file_batches):
        ids = np.frombuffer(ids, np.int64)
        cells = np.frombuffer(cells, np.uint8).reshape(-1, len(ids))
        edges = (np.frombuffer(edge).reshape(len(cells), -1) for edge in edges)
        cell_bounds = (np.take_along_axis(edge, cells, axis=1) for edge in edges)
        upper, lower = (
            np.clip(bound, -limit, limit)
            for bound in _score_bounds(queries, *cell_bounds)
        )
        top_lower_bounds = np.partition(np.hstack((top_lower_bounds, lower)), -depth)[
            :, -depth:
        ]
        is_candidate = upper >= top_lower_bounds[:, :1]
        # An all-zero query scores every vector equally, so keep only the smallest ids (tie-break).
        is_candidate[~queries.any(axis=1)] &= ids <= np.sort(ids)[:depth][-1]
        rows, columns = np.nonzero(is_candidate)
        results.append((rows, ids[columns], upper[rows, columns], lower[rows, columns]))

    rows, leader_ids, upper, lower = map(np.concatenate, zip(*results))
    query_ids = block["query_id"].to_numpy()[rows]
    candidates = pa.table(
        {"query_id": query_ids, "leader": leader_ids, "best": upper, "worst": lower}
    )
    return candidates.filter(upper >= top_lower_bounds[rows, 0])
