"""Shingle sets and circulant MinHash signatures for a batch of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from termloom.llm.batches import mix64, split_words

_UNIVERSE_BITS = 22
_SHINGLES_PER_CHUNK = 2048


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct ``size``-word shingles as sorted 64-bit fingerprints.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``size`` words produces a single shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        words.ids
    ]
    shingles = hashes
    for position in range(1, size):
        shingles = mix64(shingles[:-1]) + hashes[position:]

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < size:
            fallback = (
                [xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())]
                if end > start
                else []
            )
            return np.array(fallback, np.uint64)
        sorted_shingles = np.sort(shingles[start : end - size + 1])
        return sorted_shingles[
            np.concatenate(([True], sorted_shingles[1:] != sorted_shingles[:-1]))
        ]

    return [
        get_distinct_shingles(start, end)
        for start, end in pairwise(words.offsets.tolist())
    ]


def _permute(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Permute the hash universe. Multiplying by an odd number and xorshift are both bijective."""
    for multiplier, increment in keys:
        values = (values * (multiplier | 1) + increment) & ((1 << _UNIVERSE_BITS) - 1)
        values ^= values >> (_UNIVERSE_BITS // 2)
    return values


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which derives a full signature from two permutations.

    The first permutation shuffles the input set within the hash universe. Signature element ``k``
    is the minimum over that set of the second permutation, circularly shifted by ``k``. All hash
    values of a shingle are therefore a contiguous slice of a lookup table, which avoids rehashing.
    """

    def __init__(self, n_bands: int, band_size: int, seed: int) -> None:
        rng = np.random.RandomState(seed)
        self._scatter_keys, circulant_keys = rng.randint(
            1 << 32, size=(2, 4, 2), dtype=np.uint32
        )
        self._band_weights = rng.randint(
            1 << 64, size=(n_bands, band_size), dtype=np.uint64
        )
        lookup = _permute(
            np.arange(1 << _UNIVERSE_BITS, dtype=np.uint32), circulant_keys
        )
        n_hashes = n_bands * band_size
        self._shifts = sliding_window_view(
            np.concatenate((lookup, lookup[:n_hashes])), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        indices = (shingles >> np.uint64(64 - _UNIVERSE_BITS)).astype(np.uint32)
        indices = _permute(indices, self._scatter_keys)
        starts = range(0, len(indices), _SHINGLES_PER_CHUNK)
        minima = [
            self._shifts[indices[i : i + _SHINGLES_PER_CHUNK]].min(axis=0)
            for i in starts
        ]
        return np.minimum.reduce(minima)

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or an empty array for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bands = self.signature(shingles).reshape(self._band_weights.shape) + 1
        return (bands * self._band_weights).sum(axis=1).view(np.int64)
