"""A gap-weighted subsequence kernel for words, and a support vector machine on its Nyström approximation.

The similarity of two words is based on their shared subsequences, each down-weighted for every character
it skips, so "idiot" is close to "idiiot", "idxiot" and "idot". See Lodhi et al. (2002), "Text classification
using string kernels", and Williams and Seeger (2001), "Using the Nyström method to speed up kernel machines".
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from rowmend.llm.arrays import (
    sizes_to_offsets,
    chain,
    list_parent_indices,
    concat_ranges,
    is_run_start,
)

_WORD_BATCH_SIZE = 512
_GAP_BITS, _CODE_BITS = 4, 48


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity of two words' weighted subsequence counts, including start and end markers.

    Subsequences have ``length`` characters and skip at most ``max_gap``. Each skip scales the weight by ``decay``.
    """

    length: int = 3
    max_gap: int = 2
    decay: float = 0.7
    start_mark: str = "\x02"
    end_mark: str = "\x03"

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors in coordinate format: word indices, subsequence codes and weights."""
        batches = [
            (word_ids + start, codes, weights)
            for start, _, word_ids, codes, weights in self.feature_blocks(words)
        ]
        return tuple(np.concatenate(column) for column in zip(*batches))

    def feature_blocks(
        self, words: Sequence[str]
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start index, word count and `features` of each batch of words."""
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            occurrences = np.sort(np.concatenate(list(self._occurrences(batch))))
            keys = occurrences >> _GAP_BITS
            gaps = occurrences & (2**_GAP_BITS - 1)
            run_starts = np.flatnonzero(is_run_start(keys))
            weights = np.add.reduceat(
                (self.decay ** np.arange(self.max_gap + 1))[gaps], run_starts
            )
            word_ids = keys[run_starts] >> _CODE_BITS
            codes = keys[run_starts] & (2**_CODE_BITS - 1)
            yield start, len(batch), word_ids, codes, weights / np.sqrt(
                np.bincount(word_ids, weights**2)
            )[word_ids]

    def _occurrences(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield subsequence occurrences as bit-packed integers of word index, subsequence code and gap."""
        marked_text = (
            self.start_mark
            + (self.end_mark + self.start_mark).join(words)
            + self.end_mark
        )
        offsets = sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 2
        )
        word_ids = list_parent_indices(offsets)
        remaining_chars = offsets[word_ids + 1] - np.arange(len(marked_text))
        for end, codes in self.subsequences(marked_text):
            yield (
                (word_ids << _CODE_BITS | codes) << _GAP_BITS | end + 1 - self.length
            )[remaining_chars > end]

    def subsequences(self, marked_text: str) -> Iterator[tuple[int, np.ndarray]]:
        """For each gap pattern, yield the offset of its last character and the subsequence code at every position."""
        characters = np.frombuffer(marked_text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        padded = np.append(characters, np.zeros(self.length + self.max_gap, np.uint64))
        prefixes = [(0, characters)]
        for length in range(2, self.length + 1):
            prefixes = [
                (end, chain(hashes, padded[end : end + len(characters)]))
                for prev_end, hashes in prefixes
                for end in range(prev_end + 1, length + self.max_gap)
            ]
        for end, hashes in prefixes:
            yield end, (hashes >> np.uint64(64 - _CODE_BITS)).view(np.int64)


@dataclass(frozen=True)
class WordScorer:
    """A weighted sum of kernel similarities to landmark words, precomputed as one weight per subsequence."""

    kernel: SubsequenceKernel
    codes: pd.Index
    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        margins = np.full(len(words), self.bias)
        weights = np.append(self.weights, 0)
        for start, count, word_ids, codes, values in self.kernel.feature_blocks(words):
            margins[start : start + count] += np.bincount(
                word_ids, values * weights[self.codes.get_indexer(codes)], count
            )
        return margins

    def ceilings(
        self, marked_text: str
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that upper-bounds the margin of any ``marked_text[start:end]``, markers included, in O(1).

        The bound treats all subsequences in a span as distinct, which can only reduce the norm it divides by.
        """
        weights = np.append(self.weights, 0)
        prefix_sums = []
        for end_offset, codes in self.kernel.subsequences(marked_text):
            prefix_sums.append(
                (
                    end_offset,
                    np.append(0, np.cumsum(weights[self.codes.get_indexer(codes)])),
                )
            )

        def compute_upper_bounds(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            dot_products, squared_norms = np.zeros((2, len(starts)))
            for end_offset, sums in prefix_sums:
                factor = self.kernel.decay ** (end_offset + 1 - self.kernel.length)
                stops = np.maximum(ends - end_offset, starts)
                dot_products += factor * (sums[stops] - sums[starts])
                squared_norms += factor**2 * (stops - starts)
            return self.bias + np.maximum(dot_products, 0) / np.sqrt(
                np.maximum(squared_norms, 1)
            )

        return compute_upper_bounds


class NystromMap:
    """A feature map onto the span of a few ``landmarks``, where dot products approximate the kernel."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: Sequence[str]):
        self._kernel, self._size = kernel, len(landmarks)
        landmark_ids, codes, weights = kernel.features(landmarks)
        order = np.argsort(codes, kind="stable")
        self._landmark = landmark_ids[order]
        self._weight = weights[order]
        unique_codes, counts = np.unique(codes, return_counts=True)
        self._codes = pd.Index(unique_codes)
        self._bounds = sizes_to_offsets(counts)
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(landmarks))
        is_significant = eigenvalues > 1e-6
        self._whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between ``words`` and the landmarks."""
        kernel_matrix = np.zeros((len(words), self._size))
        for start, count, word_ids, codes, weights in self._kernel.feature_blocks(
            words
        ):
            code_indices = self._codes.get_indexer(codes)
            sizes = np.where(code_indices >= 0, np.diff(self._bounds)[code_indices], 0)
            entries = concat_ranges(self._bounds[code_indices], sizes)
            flat_indices = (
                np.repeat(word_ids * self._size, sizes) + self._landmark[entries]
            )
            products = np.repeat(weights, sizes) * self._weight[entries]
            kernel_matrix[start : start + count] = np.bincount(
                flat_indices, products, count * self._size
            ).reshape(count, -1)
        return kernel_matrix

    def coordinates(self, words: Sequence[str]) -> np.ndarray:
        return (self.similarities(words) @ self._whitening).astype(np.float32)

    def scorer(self, coef: np.ndarray, bias: float) -> WordScorer:
        """Build a scorer for ``coordinates(words) @ coef + bias`` whose cost is independent of the landmark count."""
        landmark_weights = self._whitening @ coef
        weights = np.add.reduceat(
            landmark_weights[self._landmark] * self._weight, self._bounds[:-1]
        )
        return WordScorer(self._kernel, self._codes, weights, bias)


def fit_svm(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    max_iter: int = 30,
) -> tuple[np.ndarray, float]:
    """Fit an SVM with squared hinge loss by Newton's method in the primal, and return its coefficients and bias."""
    features = np.column_stack([features, np.ones(len(features), features.dtype)])
    penalty = np.diag(np.append(np.ones(features.shape[1] - 1), 1e-3))

    def hinge_loss(coef: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ coef.astype(features.dtype)), 0)

    def objective(coef: np.ndarray) -> float:
        return coef @ penalty @ coef + sample_weights @ hinge_loss(coef) ** 2

    coef = np.zeros(features.shape[1])
    for _ in range(max_iter):
        is_support = hinge_loss(coef) > 0
        sqrt_weights = np.sqrt(sample_weights[is_support]).astype(features.dtype)
        weighted = features[is_support] * sqrt_weights[:, None]
        newton_coef = np.linalg.solve(
            penalty + weighted.T @ weighted,
            weighted.T @ (sqrt_weights * labels[is_support]),
        )
        # Use a line search, because a full Newton step can overshoot and cycle.
        coef = min(
            (coef + (newton_coef - coef) / 2**halvings for halvings in range(6)),
            key=objective,
        )
        if np.array_equal(is_support, hinge_loss(newton_coef) > 0):
            break
    return coef[:-1], float(coef[-1])
