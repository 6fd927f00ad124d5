"""Exact substring deduplication with sharded suffix arrays.

1. Each task packs its texts into shards and builds their suffix arrays. Common prefixes identify
   duplicate windows within a shard, and only one copy of each window moves to the next step.
2. Comparing all pairs of shards would be quadratic. Equal windows have equal *anchors*, so a *span*
   of windows with one anchor only needs comparing to other spans with that anchor. Spans that share
   an anchor are *candidates* (the ``suspects`` column), and only their bytes, the *excerpts*, are
   shuffled.
3. Identical excerpts are pre-aggregated before the shuffle, and anchors still skewed are split.
4. Co-located excerpts are indexed into shards again, and these are merged by binary search. A
   candidate window with no duplicate is confirmed unique (the ``cleared`` column).

Hashes are only used for partitioning. Every match is verified against the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import (
    Batches,
    batch_by_size,
    split_batches,
    iter_rows,
    find_true_runs,
)
from termloom.llm.staging import checkpoint, checkpoint_and_count
from termloom.llm.suffix_array import MAX_SHARD_BYTES, Shard, find_anchors
from termloom.operators.joins import anti_join, semi_join, union_tables

# A text's spans as flattened (start, n_windows) pairs.
Spans = list[int] | None

# Texts are keyed by both id and hash to distinguish rows with null or duplicate ids.
_TEXT_KEY = ["text_id", "text_hash"]
_SPAN_SCHEMA = "text_id bigint, text_hash int, start int, n_windows int"
_EXCERPT_SCHEMA = (
    "anchor bigint, excerpt binary, lead int, text_id bigint, text_hash int, start int"
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start int, end int>>, kept binary"
_SPLIT_FACTOR = 6


class _Excerpt(NamedTuple):
    anchor: int
    excerpt: bytes
    copies: int
    text_id: int
    text_hash: int
    start: int


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 200,
    shard_bytes: int = 1 << 18,
    max_group: int = 4096,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``window``-byte substring that has a duplicate.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges (``start`` and exclusive
    ``end``) and the ``kept`` bytes for each row. ``kept`` is binary because a range boundary may
    fall inside a multi-byte character. All occurrences are removed, including overlapping ones and
    those within a single text.

    Null text is treated as empty, and texts shorter than the window are kept. Every row counts as a
    separate document regardless of its id, so duplicate rows match each other. Long texts span
    several shards. No task compares more than ``max_group`` excerpts per anchor. Neither
    ``max_group`` nor ``shard_bytes`` affects the result.
    """
    if not 0 < 4 * window <= shard_bytes <= MAX_SHARD_BYTES // 4 or max_group < 2:
        raise ValueError("window, shard_bytes or max_group is out of range")
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("text_id"),
        F.hash("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
        F.col("doc_id").cast("bigint"),
    )
    indexable = texts.drop("doc_id").filter(F.length("bytes") >= window)
    index_partition = partial(_index_shards, window=window, shard_bytes=shard_bytes)
    spans = checkpoint(
        indexable.mapInArrow(
            index_partition, f"{_SPAN_SCHEMA}, anchor bigint, lead int"
        )
    )

    candidates = checkpoint(_find_candidate_spans(spans.filter("anchor IS NOT NULL")))
    excerpts = indexable.join(candidates, _TEXT_KEY).mapInArrow(
        partial(_extract_excerpts, window=window), _EXCERPT_SCHEMA
    )
    unique_spans = checkpoint(
        _split_skewed_groups(excerpts.withColumn("copies", F.lit(1)), window, max_group)
        .select(*_Excerpt._fields)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_merge_shards, window=window, shard_bytes=shard_bytes), _SPAN_SCHEMA
        )
        .groupBy(*_TEXT_KEY)
        .agg(_collect_flattened("start", "n_windows").alias("cleared"))
    )
    repeated_spans = spans.filter("anchor IS NULL").groupBy(*_TEXT_KEY)
    return (
        texts.join(candidates.select(*_TEXT_KEY, "suspects"), _TEXT_KEY, "left")
        .join(unique_spans, _TEXT_KEY, "left")
        .join(
            repeated_spans.agg(
                _collect_flattened("start", "n_windows").alias("repeated")
            ),
            _TEXT_KEY,
            "left",
        )
        .select("doc_id", "bytes", "suspects", "cleared", "repeated")
        .mapInArrow(partial(_remove_ranges, window=window), _RESULT_SCHEMA)
    )


def _collect_flattened(*columns: str) -> Column:
    """Collect a group's values of ``columns`` into a flat array in row-major order."""
    return F.flatten(F.collect_list(F.array(*columns)))


def _find_candidate_spans(spans: DataFrame) -> DataFrame:
    """Return, for each text, the spans that share an anchor with at least one other span."""
    shared_anchors = (
        spans.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return (
        semi_join(spans, shared_anchors, "anchor", unique=True)
        .groupBy(*_TEXT_KEY)
        .agg(
            F.collect_list(F.struct("start", "n_windows", "anchor", "lead")).alias(
                "found"
            )
        )
        .selectExpr(
            *_TEXT_KEY,
            "flatten(transform(found, s -> array(s.start, s.n_windows))) AS suspects",
            "found.anchor AS anchors",
            "found.lead AS leads",
        )
    )


def _split_skewed_groups(excerpts: DataFrame, window: int, max_group: int) -> DataFrame:
    """Count identical excerpts and split anchors until none has more than ``max_group`` excerpts.

    Each excerpt keeps one source location. This is sufficient because only an excerpt that occurs
    once can contain unique windows.
    """
    groups, width = [], window
    while True:
        source_aggs = [F.first(name).alias(name) for name in (*_TEXT_KEY, "start")]
        grouped = excerpts.groupBy("anchor", "excerpt", "lead")
        excerpts = checkpoint(
            grouped.agg(F.sum("copies").alias("copies"), *source_aggs)
        )
        sizes = excerpts.groupBy("anchor").count()
        skewed_anchors, n_skewed = checkpoint_and_count(
            sizes.filter(f"count > {max_group}").select("anchor")
        )
        if not n_skewed:
            return union_tables([*groups, excerpts])
        groups.append(anti_join(excerpts, skewed_anchors, "anchor", unique=True))
        width = max(1, width // _SPLIT_FACTOR)
        excerpts = _split_excerpts(
            semi_join(excerpts, skewed_anchors, "anchor", unique=True), window, width
        )


def _split_excerpts(excerpts: DataFrame, window: int, width: int) -> DataFrame:
    """Split excerpts into chunks of at most ``width`` windows, each with a more selective anchor.

    ``lead`` is the offset from an excerpt's start to its original anchor. Equal windows have the
    same offset to that anchor, so they fall in the same cell of a grid aligned to it. The new anchor
    hashes the bytes common to all windows in a cell; at a width of 1 that is the whole window.
    """
    last_window = f"length(excerpt) - {window}"
    cells = f"sequence((lead - ({last_window})) div {width}, lead div {width})"
    return (
        excerpts.withColumn("cell", F.explode(F.expr(cells)))
        .withColumn("top", F.expr(f"int(lead - cell * {width})"))
        .withColumn("low", F.expr(f"greatest(0, top - {width - 1})"))
        .selectExpr(
            f"xxhash64(substring(excerpt, top + 1, {window - width + 1})) AS anchor",
            f"substring(excerpt, low + 1, least(top, {last_window}) - low + {window}) AS excerpt",
            "lead - low AS lead",
            *_TEXT_KEY,
            "start + low AS start",
            "copies",
        )
    )


def _build_span_columns(
    shard: Shard, sources: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert shard ranges to span columns; ``sources`` holds each text's key and start offset."""
    text_indices, local_offsets = shard.locate(starts)
    return {
        "text_id": sources[text_indices, 0],
        "text_hash": sources[text_indices, 1].astype(np.int32),
        "start": (sources[text_indices, 2] + local_offsets).astype(np.int32),
        "n_windows": (ends - starts).astype(np.int32),
    }


def _find_runs_within_texts(
    shard: Shard, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.union1d(np.concatenate(find_true_runs(mask)), shard.offsets)
    is_selected = mask[bounds[:-1]]
    return bounds[:-1][is_selected], bounds[1:][is_selected]


def _index_shards(
    batches: Batches, window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's spans of distinct windows, and its repeated spans with a null anchor."""
    segments = (
        ((text_id, text_hash, start), text[start : start + shard_bytes])
        for text_id, text_hash, text in iter_rows(batches)
        for start in range(0, len(text) - window + 1, shard_bytes - window + 1)
    )
    for shard_segments in batch_by_size(
        segments, lambda segment: len(segment[1]), shard_bytes
    ):
        sources = np.array([source for source, _ in shard_segments])
        shard = Shard([text for _, text in shard_segments], window)

        repeated_spans = _build_span_columns(
            shard, sources, *_find_runs_within_texts(shard, shard.repeated)
        )
        nulls = partial(pa.nulls, len(repeated_spans["start"]))
        yield pa.record_batch(
            {**repeated_spans, "anchor": nulls(pa.int64()), "lead": nulls(pa.int32())}
        )

        anchor_starts, hashes = find_anchors(shard.data, window)
        is_distinct = np.zeros(len(shard.data), bool)
        is_distinct[shard.distinct] = True
        anchor_changes = np.flatnonzero(anchor_starts[1:] != anchor_starts[:-1]) + 1
        bounds = np.union1d(
            np.concatenate(_find_runs_within_texts(shard, shard.is_window)),
            anchor_changes,
        )
        has_distinct = np.logical_or.reduceat(is_distinct, bounds[:-1])
        starts = bounds[:-1][has_distinct]
        ends = bounds[1:][has_distinct]
        yield pa.record_batch(
            {
                **_build_span_columns(shard, sources, starts, ends),
                "anchor": hashes[anchor_starts[starts]],
                "lead": (anchor_starts[starts] - starts).astype(np.int32),
            }
        )


def _extract_excerpts(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by each candidate span."""
    for batch in split_batches(batches, "bytes"):
        spans = batch["suspects"].flatten().to_numpy().reshape(-1, 2)
        row_indices = np.repeat(np.arange(len(batch)), batch["anchors"].value_lengths())
        texts = batch["bytes"].to_pylist()
        excerpts = [
            texts[row_index][start : start + n_windows + window - 1]
            for row_index, (start, n_windows) in zip(
                row_indices.tolist(), spans.tolist()
            )
        ]
        yield pa.record_batch(
            {
                "anchor": batch["anchors"].flatten(),
                "excerpt": pa.array(excerpts, pa.binary()),
                "lead": batch["leads"].flatten(),
                **{name: batch[name].take(row_indices) for name in _TEXT_KEY},
                "start": spans[:, 0].copy(),
            }
        )


def _merge_shards(
    batches: Batches, window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that occur only once. Input excerpts must be sorted by anchor."""

    def count_bytes(excerpts: list[_Excerpt]) -> int:
        return sum(len(row.excerpt) for row in excerpts)

    by_anchor = groupby(
        map(_Excerpt._make, iter_rows(batches)), key=lambda row: row.anchor
    )
    groups = (list(rows) for _, rows in by_anchor)
    unresolved_groups = (
        group for group in groups if any(row.copies == 1 for row in group)
    )
    for group_batch in batch_by_size(unresolved_groups, count_bytes, 2 * shard_bytes):
        excerpts = [row for group in group_batch for row in group]
        n_shards = -(-count_bytes(excerpts) // shard_bytes)
        rows_by_shard = [excerpts[i::n_shards] for i in range(n_shards)]
        shards = [
            Shard([row.excerpt for row in shard_rows], window)
            for shard_rows in rows_by_shard
        ]
        for left, right in combinations(shards, 2):
            left.merge(right)
        for shard_rows, shard in zip(rows_by_shard, shards):
            is_singleton = np.repeat(
                [row.copies == 1 for row in shard_rows], np.diff(shard.offsets)
            )
            unique_runs = _find_runs_within_texts(
                shard, is_singleton & shard.is_window & ~shard.repeated
            )
            sources = np.array(
                [(row.text_id, row.text_hash, row.start) for row in shard_rows]
            )
            yield pa.record_batch(_build_span_columns(shard, sources, *unique_runs))


def _compute_removed_ranges(
    n_bytes: int,
    window: int,
    candidate_spans: Spans,
    unique_spans: Spans,
    repeated_spans: Spans,
) -> list[tuple[int, int]]:
    """Return the merged byte ranges covered by duplicate windows.

    A window is a duplicate if it is a candidate not confirmed unique, or repeats within its shard.
    """
    if not (candidate_spans or repeated_spans):
        return []
    is_repeated = np.zeros(n_bytes, bool)
    for spans, value in (
        (candidate_spans, True),
        (unique_spans, False),
        (repeated_spans, True),
    ):
        span_iter = iter(spans or ())
        for start, n_windows in zip(span_iter, span_iter):
            is_repeated[start : start + n_windows] = value
    ranges: list[tuple[int, int]] = []
    for start, end in zip(*(bounds.tolist() for bounds in find_true_runs(is_repeated))):
        extends_previous = ranges and start <= ranges[-1][1]
        ranges.append(
            (ranges.pop()[0] if extends_previous else start, end + window - 1)
        )
    return ranges


def _remove_ranges(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    range_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    for batch in split_batches(batches, "bytes"):
        sizes, removed, kept = [], [], []
        for _, text, *span_lists in iter_rows([batch]):
            ranges = _compute_removed_ranges(len(text), window, *span_lists)
            bounds = iter([0, *(bound for pair in ranges for bound in pair), len(text)])
            sizes.append(len(text))
            removed.append(ranges)
            kept.append(b"".join(text[start:end] for start, end in zip(bounds, bounds)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(sizes, pa.int64()),
                "removed": pa.array(removed, pa.list_(range_type)),
                "kept": pa.array(kept, pa.binary()),
            }
        )
