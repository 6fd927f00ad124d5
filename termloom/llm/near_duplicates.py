"""Near-duplicate detection with circulant MinHash, LSH banding and exact Jaccard verification.

A skewed bucket may hold a third of the corpus, so its candidate pairs are never enumerated. The
following steps still connect every pair of similar documents that share a bucket:

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each document is verified against one *hub*, the document that most often has the smallest id in
   its buckets. These edges already connect most groups.
3. Only buckets that still span multiple components can yield new edges. They are pooled by their
   smallest component, the *owner*, so a text is shuffled once per pool instead of once per band.
4. Documents with too many shingles that are unique within their pool cannot match and are pruned.
   This removes large clusters of documents that only share boilerplate.
5. The rest are compared in block pairs of bounded size, which emit only edges between components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    iter_rows,
)
from termloom.llm.minhash import CirculantMinHash, compute_shingle_sets
from termloom.llm.staging import (
    checkpoint,
    checkpoint_and_count,
    get_shuffle_partitions,
)
from termloom.operators.components import connected_components
from termloom.operators.joins import anti_join, join, with_group_aggregates

_SIGNATURE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_hash binary, buckets array<bigint>"
)
_EDGE_SCHEMA = "source bigint, target bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and MinHash LSH parameters for candidate generation.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_size) **
    n_bands``. By default that is five in a million at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 40
    band_size: int = 6
    seed: int = 1

    def links(self, n_common: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold, given each pair's intersection size and sum of set sizes."""
        return (n_common > 0) & (
            100 * n_common >= self.min_percent * (size_sum - n_common)
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 4 << 20,
    links_per_task: int = 1_000_000,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row. ``component_id``
    is the smallest id in the component, and that document is kept. Texts that are null or have no
    words never match. Rows with a null id are kept and have no component. Rows with a duplicate id
    each get a result, and their candidates are verified against the minimum text for that id.
    ``block_bytes`` and ``links_per_task`` limit task memory and do not affect the result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signatures = checkpoint(
        docs.mapInArrow(
            partial(_compute_signatures, similarity=similarity), _SIGNATURE_SCHEMA
        )
    )
    by_set_hash = signatures.filter("set_hash IS NOT NULL").groupBy("set_hash")
    min_id = F.min("doc_id").alias("node")
    members = checkpoint(
        _find_shared_buckets(
            by_set_hash.agg(min_id, F.first("buckets").alias("buckets"))
        )
    )
    texts = checkpoint(
        docs.toDF("node", "text")
        .join(members.select("node").distinct(), "node", "left_semi")
        .groupBy("node")
        .agg(F.min("text").alias("text"))
    )

    components = find_connected_components(
        _build_hub_edges(members, texts, similarity), links_per_task
    )
    pools = checkpoint(join(_find_unresolved_pools(members, components), texts, "node"))
    pools = checkpoint(
        anti_join(
            pools,
            _find_isolated_nodes(pools, similarity),
            ["owner", "node"],
            unique=True,
        )
    )
    block_edges = _build_block_pairs(pools, block_bytes).mapInArrow(
        partial(_find_block_pair_edges, similarity=similarity), _EDGE_SCHEMA
    )
    components = find_connected_components(
        block_edges.union(components), links_per_task
    )

    representatives = by_set_hash.agg(min_id).join(components, "node", "left")
    return (
        join(signatures.drop("buckets"), representatives, "set_hash", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, node, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by ``group_near_duplicates``, deduplicated by non-null id."""
    dropped_ids = checkpoint(
        group_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    retained_docs = docs.filter("doc_id IS NOT NULL").join(
        dropped_ids, "doc_id", "left_anti"
    )
    row = F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    deduplicated = retained_docs.groupBy("doc_id").agg(row).select("row.*")
    return docs.filter("doc_id IS NULL").unionByName(deduplicated)


def find_connected_components(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Label each connected ``node`` with ``component``, the smallest node id in its component.

    Graphs with at most ``links_per_task`` edges are solved in a single task. Larger graphs use
    distributed graph contraction.
    """
    edges, n_edges = checkpoint_and_count(edges.filter("source <> target"))
    if n_edges <= links_per_task:
        return checkpoint(
            edges.coalesce(1).mapInArrow(
                _find_local_components, "node bigint, component bigint"
            )
        )
    components = checkpoint(connected_components(edges))
    with_min_node = with_group_aggregates(
        components, "component", F.min("node").alias("smallest")
    )
    return checkpoint(with_min_node.selectExpr("node", "smallest AS component"))


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's smallest node as ``hub``."""
    members = representatives.select("node", F.explode("buckets").alias("bucket"))
    bounds = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    return join(members, bounds.filter("hub < last").drop("last"), "bucket")


def _build_hub_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    most_common_hub = F.mode("hub", deterministic=True).alias("hub")
    pairs = (
        members.filter("node <> hub")
        .groupBy("node")
        .agg(most_common_hub)
        .join(texts, "node")
    )
    pairs = join(pairs, texts.toDF("hub", "hub_text"), "hub")
    return pairs.mapInArrow(partial(_verify_pairs, similarity=similarity), _EDGE_SCHEMA)


def _find_unresolved_pools(members: DataFrame, components: DataFrame) -> DataFrame:
    labeled_members = members.join(components, "node", "left").selectExpr(
        "bucket", "node", "coalesce(component, node) AS component"
    )
    bounds = labeled_members.groupBy("bucket").agg(
        F.min("component").alias("owner"), F.max("component").alias("last")
    )
    unresolved = join(labeled_members, bounds.filter("owner < last"), "bucket")
    return unresolved.select("owner", "node", "component").distinct()


def _find_isolated_nodes(pools: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``owner`` and ``node`` for documents sharing too few shingles with their pool."""
    shingles = pools.mapInArrow(
        partial(_explode_shingles, size=similarity.shingle_words),
        "owner bigint, node bigint, n_shingles bigint, shingle bigint",
    )
    doc_aggs = [F.min(name).alias(name) for name in ("node", "n_shingles")]
    return (
        shingles.groupBy("owner", "shingle")
        .agg(F.count("*").alias("n_bearers"), *doc_aggs)
        .filter("n_bearers = 1")
        .groupBy("owner", "node", "n_shingles")
        .agg(F.count("*").alias("n_own"))
        .filter(f"100 * (n_shingles - n_own) < {similarity.min_percent} * n_shingles")
        .select("owner", "node")
    )


def _build_block_pairs(pools: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each pool into blocks and co-locate block pairs that could yield a new edge.

    Documents in the owner component are already connected, so their blocks are not paired with each
    other. The block size is reduced below ``block_bytes`` if a single pool of all the texts would
    not produce a block pair for every task.
    """
    n_bytes = pools.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_bytes = min(block_bytes, n_bytes // isqrt(get_shuffle_partitions(pools)) + 1)

    def block_count_expr(condition: str) -> str:
        return f"ceil(sum(if({condition}, octet_length(text), 0)) / {block_bytes})"

    block_counts = pools.groupBy("owner").agg(
        F.expr(f"{block_count_expr('component <> owner')} AS n_outer"),
        F.expr(f"greatest(1, {block_count_expr('component = owner')}) AS n_inner"),
        F.expr("min(component) < max(component) AS is_split"),
    )
    block_expr = (
        "if(component = owner, n_outer + pmod(xxhash64(node), n_inner),"
        " pmod(xxhash64(node), n_outer))"
    )
    partners_expr = "sequence(0, if(component = owner, n_outer, n_outer + n_inner) - 1)"
    partition_keys = ["owner", "low", "high"]
    return (
        join(pools, block_counts.filter("is_split"), "owner")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "partner", F.explode(F.expr(f"array_remove({partners_expr}, block)"))
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*partition_keys, "component", "text")
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
    )


def _compute_signatures(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    minhash = CirculantMinHash(
        similarity.n_bands, similarity.band_size, similarity.seed
    )
    for batch in split_batches(batches, "text"):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        set_hashes = [
            (
                xxhash.xxh3_128_digest(shingles.tobytes())
                if has_id and len(shingles)
                else None
            )
            for shingles, has_id in zip(
                shingle_sets, batch["doc_id"].is_valid().to_pylist()
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_hash": pa.array(set_hashes, pa.binary()),
                "buckets": pa.array(
                    map(minhash.buckets, shingle_sets), pa.list_(pa.int64())
                ),
            }
        )


def _verify_pairs(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        shingle_sets = [
            compute_shingle_sets(batch[c], similarity.shingle_words)
            for c in ("text", "hub_text")
        ]
        counts = [
            (
                len(np.intersect1d(left, right, assume_unique=True)),
                len(left) + len(right),
            )
            for left, right in zip(*shingle_sets)
        ]
        pairs = pa.record_batch({"source": batch["node"], "target": batch["hub"]})
        yield pairs.filter(similarity.links(*np.array(counts).T))


def _explode_shingles(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 1 << 20):
        shingle_sets = compute_shingle_sets(batch["text"], size)
        set_sizes = np.array([len(shingles) for shingles in shingle_sets])
        yield pa.record_batch(
            {
                "owner": np.repeat(batch["owner"].to_numpy(), set_sizes),
                "node": np.repeat(batch["node"].to_numpy(), set_sizes),
                "n_shingles": np.repeat(set_sizes, set_sizes),
                "shingle": np.concatenate(shingle_sets).view(np.int64),
            }
        )


def _find_block_pair_edges(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield enough edges to merge all components with similar documents in each block pair.

    If two documents end up in different components, at least one is outside the block pair's
    largest component. So only documents still outside it need to be compared with all the others.
    """
    for _, rows in groupby(iter_rows(batches), key=lambda row: row[:3]):
        *_, components, texts = zip(*rows)
        component_ids, old_labels = np.unique(components, return_inverse=True)
        if len(component_ids) == 1:
            continue
        shingle_sets = compute_shingle_sets(
            pa.array(texts, pa.string()), similarity.shingle_words
        )
        set_sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = lengths_to_offsets(set_sizes)
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        postings = np.repeat(np.arange(len(shingle_sets)), set_sizes)[
            np.argsort(shingle_ids)
        ]
        posting_offsets = lengths_to_offsets(doc_freqs)

        labels = old_labels.copy()
        anchor = np.argmax(old_labels == np.bincount(old_labels).argmax())
        for probe in range(len(shingle_sets)):
            if labels[probe] != labels[anchor]:
                probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
                candidates = postings[
                    concat_ranges(
                        posting_offsets[probe_shingles], doc_freqs[probe_shingles]
                    )
                ]
                n_common = np.bincount(candidates, minlength=len(shingle_sets))
                is_similar = similarity.links(n_common, set_sizes + set_sizes[probe])
                labels[np.isin(labels, labels[is_similar])] = labels[probe]
        sources, targets = np.unique([old_labels, labels], axis=1)
        yield pa.record_batch(
            {"source": component_ids[sources], "target": component_ids[targets]}
        )


def _find_local_components(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Find connected components in memory with union-find, attaching each root to a smaller one."""
    edges = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edges:
        return
    nodes, edges = np.unique(np.concatenate(edges), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(-1, 2)
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
