"""Passage splitting and numeric feature extraction."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm.batches import lengths_to_offsets, mix64, split_words

# One feature per byte class. Unlisted bytes fall into an additional class for symbols.
_BYTE_CLASSES = (
    ascii_lowercase.encode(),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,;:",
    b"!?",
    b"'\"()-",
    bytes(range(128, 256)),
)
_SHORT_WORD, _LONG_WORD = 3, 24


@dataclass(frozen=True)
class PassageFeatures:
    """Extracts orthographic and repetition features from passages of up to ``passage_words`` words.

    The last feature columns hold the relative frequency of each word in ``common_words``.
    """

    passage_words: int
    common_words: tuple[str, ...]

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature matrix with one row per passage, and the row offsets of each text.

        Text ``i`` spans rows ``offsets[i]:offsets[i + 1]``. Its passages cover all its words and
        are nearly equal in length. A text with no words produces a single all-zero row.
        """
        vocabulary, word_ids, word_offsets = split_words(texts)
        n_words = np.diff(word_offsets)
        n_passages = np.maximum(1, -(-n_words // self.passage_words))
        offsets = lengths_to_offsets(n_passages)

        text_ids = np.repeat(np.arange(len(n_words)), n_words)
        positions = np.arange(len(word_ids)) - word_offsets[text_ids]
        passage_ids = (
            offsets[text_ids] + positions * n_passages[text_ids] // n_words[text_ids]
        )

        def sum_by_passage(values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(passage_ids, values, offsets[-1])

        passage_lengths = sum_by_passage()
        byte_counts = np.column_stack(
            [
                sum_by_passage(counts[word_ids])
                for counts in _count_byte_classes(vocabulary)
            ]
        )
        n_bytes = byte_counts.sum(axis=1, keepdims=True)
        word_counts = np.column_stack(
            [
                *(
                    sum_by_passage(flags[word_ids])
                    for flags in _extract_word_shapes(vocabulary)
                ),
                *(
                    sum_by_passage(flags)
                    for flags in _flag_repetitions(word_ids, text_ids, positions)
                ),
                self._common_word_counts(
                    vocabulary, word_ids, passage_ids, offsets[-1]
                ),
            ]
        )
        inverse_lengths = 1 / np.maximum(passage_lengths, 1)[:, None]
        features = [
            np.log1p(passage_lengths),
            np.log1p(n_bytes * inverse_lengths),
            byte_counts / np.maximum(n_bytes, 1),
            word_counts * inverse_lengths,
        ]
        return np.column_stack(features).astype(np.float32), offsets

    def _common_word_counts(
        self,
        vocabulary: pa.Array,
        word_ids: np.ndarray,
        passage_ids: np.ndarray,
        n_passages: int,
    ) -> np.ndarray:
        n_cols = len(self.common_words) + 1
        col_indices = pc.index_in(
            pc.utf8_lower(vocabulary), pa.array(self.common_words, vocabulary.type)
        )
        flat_indices = (
            passage_ids * n_cols
            + col_indices.fill_null(n_cols - 1).to_numpy()[word_ids]
        )
        return np.bincount(flat_indices, minlength=n_passages * n_cols).reshape(
            -1, n_cols
        )[:, :-1]


def _count_byte_classes(vocabulary: pa.Array) -> np.ndarray:
    """Return byte counts with one row per byte class and one column per vocabulary word."""
    byte_to_class = np.full(256, len(_BYTE_CLASSES))
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    vocab_bytes = b"".join(vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False))
    word_ids = np.repeat(
        np.arange(len(vocabulary)), pc.binary_length(vocabulary).to_numpy()
    )
    shape = (len(_BYTE_CLASSES) + 1, len(vocabulary))
    flat_indices = (
        byte_to_class[np.frombuffer(vocab_bytes, np.uint8)] * shape[1] + word_ids
    )
    return (
        np.bincount(flat_indices, minlength=shape[0] * shape[1])
        .reshape(shape)
        .astype(float)
    )


def _extract_word_shapes(vocabulary: pa.Array) -> list[np.ndarray]:
    lengths = pc.utf8_length(vocabulary)
    shapes = (
        pc.match_substring_regex(vocabulary, r"\pL"),
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_title(vocabulary),
        pc.ends_with(vocabulary, "."),
        pc.less_equal(lengths, _SHORT_WORD),
        pc.greater_equal(lengths, _LONG_WORD),
    )
    return [shape.to_numpy(zero_copy_only=False).astype(float) for shape in shapes]


def _flag_repetitions(
    word_ids: np.ndarray, text_ids: np.ndarray, positions: np.ndarray
) -> list[np.ndarray]:
    """Flag words that repeat the previous word, and words that end a trigram seen earlier in the text."""
    word_ids = word_ids.astype(np.uint64)
    is_repeated_word = (word_ids == np.roll(word_ids, 1)) & (positions > 0)

    hashes = text_ids.astype(np.uint64)
    for lag in range(3):
        hashes = mix64(
            mix64(hashes) + (np.roll(word_ids, lag) + 1) * (positions >= lag)
        )
    index_bits = np.uint64(len(word_ids).bit_length())
    sorted_keys = np.sort(
        hashes << index_bits | np.arange(len(word_ids), dtype=np.uint64)
    )
    hashes = sorted_keys >> index_bits
    is_repeated_trigram = np.zeros(len(word_ids), bool)
    is_repeated_trigram[
        (sorted_keys - (hashes << index_bits))[1:][hashes[1:] == hashes[:-1]]
    ] = True
    return [is_repeated_word, is_repeated_trigram]
