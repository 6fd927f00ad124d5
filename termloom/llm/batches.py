"""Utilities for processing a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Item = TypeVar("Item")
Batches = Iterable[pa.RecordBatch]

_ROWS_PER_CHUNK = 1024
_CHUNK_BYTES = 4 << 20


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers, for chaining hashes."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of the batches as tuples of Python values."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            columns = batch.slice(start, _ROWS_PER_CHUNK).columns
            yield from zip(*(column.to_pylist() for column in columns))


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Batch items in order up to a total size of ``limit``; oversized items are yielded alone."""
    batch, total_size = [], 0
    for item in items:
        if batch and total_size + size(item) > limit:
            yield batch
            batch, total_size = [], 0
        batch.append(item)
        total_size += size(item)
    if batch:
        yield batch


def iter_text_slices(texts: pa.Array, n_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices covering ``texts``, each at most ``n_bytes`` plus one text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // n_bytes, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def split_batches(
    batches: Batches, column: str, n_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of a text column, using ``iter_text_slices``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[column], n_bytes)
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts; the words of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, treating nulls as empty."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = ids != pc.index(encoded.dictionary, "").as_py()
    token_offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    return TokenizedTexts(
        encoded.dictionary, ids[is_word], lengths_to_offsets(is_word)[token_offsets]
    )
