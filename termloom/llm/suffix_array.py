"""Suffix array for one shard: a size-limited batch of texts that a task indexes in memory.

A *window* is a fixed-length substring contained entirely within one text. It is identified by
its start position.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from termloom.llm.batches import lengths_to_offsets, mix64

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_INITIAL_DEPTH = 5

MAX_SHARD_BYTES = _POSITION_MASK


def _uint64_windows(data: bytes, byte_order: str) -> np.ndarray:
    """Read eight bytes as a uint64 at each position from 0 to ``len(data)``, padding with zeros."""
    strided_view = np.ndarray(
        len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,)
    )
    return strided_view.astype(np.uint64)


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes are grouped by their first ``depth`` bytes. Sorting a group by the ranks of the
    suffixes ``depth`` bytes ahead doubles the depth. A suffix in a singleton group has its final
    rank and is skipped in later iterations.
    """
    size = len(data)
    keys = (
        _uint64_windows(data, ">")[:size] >> np.uint64(64 - 8 * _INITIAL_DEPTH)
    ).view(np.int64)
    keys <<= 3
    # Include the length to distinguish a short suffix from one that continues with zero bytes.
    keys |= np.minimum(np.arange(size, 0, -1), _INITIAL_DEPTH)

    ranks = np.zeros(size + 1, np.int32)
    suffixes = np.arange(size)
    sort_positions = np.arange(1, size + 1, dtype=np.int32)
    depth = _INITIAL_DEPTH
    while len(suffixes):
        keys <<= _POSITION_BITS
        keys |= suffixes
        keys.view(np.uint64).sort()
        suffixes = keys & _POSITION_MASK
        keys >>= _POSITION_BITS
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        group_ranks = np.maximum.accumulate(sort_positions * is_group_start[:-1])
        ranks[suffixes] = group_ranks

        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        suffixes = suffixes[unsorted]
        sort_positions = sort_positions[unsorted]
        keys = group_ranks[unsorted].astype(np.int64) << _POSITION_BITS
        keys |= ranks[suffixes + depth]
        depth *= 2

    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks[:size] - 1] = np.arange(size)
    return suffix_array


def build_lcp_array(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Kasai's algorithm scans the text from left to right and reuses each match at the next position,
    one byte shorter. Bytes are compared only at irreducible positions, where the previous match
    cannot be reused. A running maximum of the match end positions fills in the rest.
    """
    size = len(data)
    text = np.frombuffer(data + bytes(1), np.uint8)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]

    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessors) == 1) & (
        text[:size] == text[predecessors]
    )[:-1]
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _compute_match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    """Count the trailing (least significant) zero bytes of each value."""
    return np.bitwise_count(~values & (values - np.uint64(1))) >> 3


def _compute_match_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair. The stride grows as fewer pairs still match."""
    chunks = _uint64_windows(data, "<")
    max_lengths = len(data) - np.maximum(left, right)
    lengths = _count_trailing_zero_bytes(chunks[left] ^ chunks[right]).astype(np.int64)
    matching, stride = np.flatnonzero(lengths == 8), 1
    while len(matching):
        offsets = lengths[matching] + 8 * np.arange(stride)[:, None]
        diffs = chunks.take(left[matching] + offsets, mode="clip")
        diffs ^= chunks.take(right[matching] + offsets, mode="clip")
        step = (diffs != 0).argmax(axis=0)
        first_diff = diffs[step, np.arange(len(matching))]
        lengths[matching] += np.where(
            first_diff, 8 * step + _count_trailing_zero_bytes(first_diff), 8 * stride
        )
        matching = matching[
            (first_diff == 0) & (lengths[matching] < max_lengths[matching])
        ]
        stride = min(2 * stride, 1 + len(data) // (1 + len(matching)))
    return np.minimum(lengths, max_lengths)


def find_anchors(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position and the candidate anchor hash at every position.

    The anchor (minimizer) is the substring with the smallest hash, and is a quarter to half of the
    window length. Identical windows have identical anchors, and adjacent windows usually share one.
    """
    anchor_length = 1 << max(0, window.bit_length() - 2)
    span = min(anchor_length, 8)
    hashes = mix64(_uint64_windows(data, ">") >> np.uint64(64 - 8 * span))
    while span < anchor_length:
        hashes = mix64(hashes[:-span]) + hashes[span:]
        span *= 2
    hashes = hashes.view(np.int64)

    min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes))
    span, n_candidates = 1, window - anchor_length + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span += step
    return min_keys & _POSITION_MASK, hashes


class Shard:
    """Concatenated texts indexed with a suffix array.

    ``repeated`` is a mask of the windows known to have duplicates. ``distinct`` holds one position
    per distinct window value, sorted by value in ascending order.
    """

    def __init__(self, texts: Sequence[bytes], window: int) -> None:
        self.data = b"".join(texts)
        self.offsets = lengths_to_offsets([len(text) for text in texts])
        self.window = window
        if len(self.data) > MAX_SHARD_BYTES:
            raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")

        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        self.is_window = np.arange(window, len(self.data) + window) <= text_ends

        suffix_array = build_suffix_array(self.data)
        group_ids = np.cumsum(
            build_lcp_array(self.data, suffix_array) < window, dtype=np.int32
        )
        is_full_window = self.is_window[suffix_array]
        suffix_array = suffix_array[is_full_window]
        group_ids = group_ids[is_full_window]
        is_group_start = np.diff(group_ids, prepend=-1, append=-1) != 0

        self.distinct = (
            suffix_array[is_group_start[:-1]] if len(suffix_array) else suffix_array
        )
        self.repeated = np.zeros(len(self.data), bool)
        self.repeated[suffix_array[~(is_group_start[:-1] & is_group_start[1:])]] = True

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each shard position to a text index and an offset within that text."""
        text_indices = np.searchsorted(self.offsets, positions, side="right") - 1
        return text_indices, positions - self.offsets[text_indices]

    def merge(self, other: Shard) -> None:
        """Mark shared windows as repeated in both shards, using binary search on ``other``."""
        values = self._distinct_values()
        other_values = other._distinct_values()
        if len(other_values):
            indices = np.minimum(
                np.searchsorted(other_values, values), len(other_values) - 1
            )
            is_match = other_values[indices] == values
            self.repeated[self.distinct[is_match]] = True
            other.repeated[other.distinct[indices[is_match]]] = True

    def _distinct_values(self) -> np.ndarray:
        padded = self.data + bytes(self.window)
        return np.ndarray(len(self.data), f"S{self.window}", padded, strides=(1,))[
            self.distinct
        ]
