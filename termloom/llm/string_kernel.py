"""A word-level support vector machine with a subsequence kernel and Nyström approximation.

The kernel (Lodhi et al., 2002) compares two words by their common subsequences. Each gap decays an
occurrence's weight without discarding it, so ``idi0ot`` remains similar to ``idiot``. Words are
padded with start and end markers, which count as characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from termloom.llm.batches import concat_ranges, mix64

# Each occurrence is bit-packed into one sort key: word index, subsequence hash, then gap count.
_WORD_BITS, _CODE_BITS, _GAP_BITS = 9, 52, 3
_WORDS_PER_CHUNK = 1 << _WORD_BITS
_FILTER_BITS = 20


class SparseFeatures(NamedTuple):
    """A sparse word-by-subsequence matrix, sorted by word. Each row has an L2 norm of 1 or 0."""

    word: np.ndarray
    code: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences of the given ``lengths``, skipping up to ``max_gaps`` characters."""

    lengths: tuple[int, ...] = (3, 5)
    max_gaps: int = 2
    decay: float = 0.8

    def features(self, words: Sequence[str]) -> Iterator[tuple[slice, SparseFeatures]]:
        """Yield the slice and kernel feature vectors for each chunk of ``words``."""
        for start in range(0, len(words), _WORDS_PER_CHUNK):
            chunk = slice(start, min(start + _WORDS_PER_CHUNK, len(words)))
            keys = np.sort(np.concatenate(list(self._occurrences(words[chunk])))).view(
                np.int64
            )
            weights = (self.decay ** np.arange(1 << _GAP_BITS))[
                keys & (1 << _GAP_BITS) - 1
            ]
            keys >>= _GAP_BITS
            group_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
            keys = keys[group_starts]
            values = np.add.reduceat(weights, group_starts)
            word_ids = keys >> _CODE_BITS & _WORDS_PER_CHUNK - 1
            values /= np.sqrt(np.bincount(word_ids, values * values))[word_ids]
            yield chunk, SparseFeatures(word_ids, keys & (1 << _CODE_BITS) - 1, values)

    def by_subsequence(self, words: Sequence[str]) -> SparseFeatures:
        """Return the features of a small set of words as one matrix, sorted by subsequence."""
        chunks = [
            (f.word + chunk.start, f.code, f.value)
            for chunk, f in self.features(words or [""])
        ]
        word_ids, codes, values = map(np.concatenate, zip(*chunks))
        order = np.argsort(codes, kind="stable")
        return SparseFeatures(word_ids[order], codes[order], values[order])

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix: 1 for equal words, 0 for unrelated ones."""
        postings = self.by_subsequence(landmarks)
        result = np.zeros((len(words), len(landmarks)))
        for chunk, features in self.features(words):
            starts = np.searchsorted(postings.code, features.code)
            counts = (
                np.searchsorted(postings.code, features.code, side="right") - starts
            )
            feature_indices = np.repeat(np.arange(len(counts)), counts)
            posting_indices = concat_ranges(starts, counts)
            flat_indices = (
                features.word[feature_indices] * len(landmarks)
                + postings.word[posting_indices]
            )
            products = features.value[feature_indices] * postings.value[posting_indices]
            result[chunk].flat = np.bincount(flat_indices, products, result[chunk].size)
        return result

    def _occurrences(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        word_lengths = np.array([len(word) + 2 for word in words])
        n_chars = word_lengths.sum()
        padding = "\0" * (max(self.lengths) + self.max_gaps)
        text = "".join(f"\x02{word}\x03" for word in words) + padding
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        remaining_chars = np.repeat(np.cumsum(word_lengths), word_lengths) - np.arange(
            n_chars
        )
        word_bits = np.repeat(
            np.arange(len(words), dtype=np.uint64) << 64 - _WORD_BITS, word_lengths
        )

        # For each gap pattern, hash the subsequence that starts at each position.
        patterns = [(0, mix64(code_points[:n_chars]))]
        for length in range(2, max(self.lengths) + 1):
            patterns = [
                (gaps, mix64(hashes + code_points[length - 1 + gaps :][:n_chars]))
                for previous_gaps, hashes in patterns
                for gaps in range(previous_gaps, self.max_gaps + 1)
            ]
            for gaps, hashes in patterns if length in self.lengths else ():
                keys = word_bits | hashes >> 64 - _CODE_BITS << _GAP_BITS | gaps
                yield keys[remaining_chars >= length + gaps]


class WordSVM:
    """An SVM with the decision function ``bias + sum(coefficient * kernel(word, landmark))``.

    The sum is precomputed as one weight per landmark subsequence, so the cost of scoring a word
    does not depend on the number of landmarks.
    """

    def __init__(
        self,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        coefficients: np.ndarray,
        bias: float,
    ) -> None:
        self.kernel, self.bias = kernel, bias
        postings = kernel.by_subsequence(landmarks)
        codes, code_indices = np.unique(postings.code, return_inverse=True)
        self._codes = np.append(codes, 1 << _CODE_BITS)
        weights = postings.value * coefficients[postings.word]
        self._weights = np.bincount(code_indices, weights, len(self._codes))

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return the decision value of each word; positive values predict label 1."""
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[self._codes[:-1] >> _CODE_BITS - _FILTER_BITS] = True
        result = np.full(len(words), self.bias)
        for chunk, features in self.kernel.features(words):
            candidates = np.flatnonzero(
                prefix_filter[features.code >> _CODE_BITS - _FILTER_BITS]
            )
            word_ids, codes, values = (column[candidates] for column in features)
            code_indices = np.searchsorted(self._codes, codes)
            terms = (
                values
                * self._weights[code_indices]
                * (self._codes[code_indices] == codes)
            )
            result[chunk] += np.bincount(word_ids, terms, chunk.stop - chunk.start)
        return result


def fit_svm(
    kernel: SubsequenceKernel,
    landmarks: Sequence[str],
    words: Sequence[str],
    targets: np.ndarray,
    costs: np.ndarray,
) -> WordSVM:
    """Minimise ``|w|^2 / 2 + sum(cost * hinge^2)`` in the subspace spanned by the landmarks.

    The Nyström feature map makes this a linear problem, solved in the primal by Newton's method.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    above_tolerance = eigenvalues > 1e-6
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = np.column_stack(
        [kernel.matrix(words, landmarks) @ whitening, np.ones(len(words))]
    )
    penalty = np.append(np.ones(whitening.shape[1]), 1e-3)

    def objective(weights: np.ndarray) -> float:
        return (
            penalty @ weights**2 / 2
            + costs @ np.maximum(0, 1 - targets * (features @ weights)) ** 2
        )

    weights, improvement = np.zeros(features.shape[1]), np.inf
    while improvement > 1e-4 * objective(weights):
        is_support = targets * (features @ weights) < 1
        weighted_features = features[is_support].T * (2 * costs[is_support])
        hessian = weighted_features @ features[is_support] + np.diag(penalty)
        newton_weights = np.linalg.solve(
            hessian, weighted_features @ targets[is_support]
        )
        best_weights = min(
            (weights + (newton_weights - weights) / 2**n for n in range(6)),
            key=objective,
        )
        weights, improvement = best_weights, objective(weights) - objective(
            best_weights
        )
    return WordSVM(kernel, landmarks, whitening @ weights[:-1], float(weights[-1]))
