"""Support vector machine with a gapped subsequence kernel (Lodhi et al., 2002).

Two words are similar if they share subsequences of three or four symbols. Gaps in a subsequence
only decay its weight, which makes the kernel robust to inserted characters. Training uses the
Nystrom approximation over a set of landmark words (Williams and Seeger, 2001).
"""

import collections
import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from footfall.llm.arrays import lengths_to_offsets, ranges

ORDERS = (3, 4)

# Symbol ids: 0 pads shorter subsequences and 1 marks both word boundaries. The most frequent
# characters get dedicated ids, and all others are hashed into the last few.
_SYMBOLS = 56
_SHARED_SYMBOLS = 8
_WORD_END = 1
_BLOCK_CELLS = 1 << 18


class SubsequenceKernel:
    """Normalised subsequence kernel with an alphabet built from the given words."""

    def __init__(self, words: Iterable[str], decay: float):
        counts = collections.Counter(itertools.chain.from_iterable(words))
        top_letters = counts.most_common(_SYMBOLS - _SHARED_SYMBOLS - 2)
        self._letters = np.array(
            sorted(ord(letter) for letter, _ in top_letters) or [0]
        )
        self.decay = decay

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_patterns"
        }

    @cached_property
    def _patterns(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        return {}

    def features(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, subsequences, weights and norms for each block of equal-length words.

        Subsequences are encoded as integers below `size`. Each combination of symbol positions has
        one column and a corresponding weight.
        """
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        indices = np.minimum(
            self._letters.searchsorted(code_points), len(self._letters) - 1
        )
        hashed_ids = _SYMBOLS - 1 - code_points % _SHARED_SYMBOLS
        symbols = np.where(
            self._letters[indices] == code_points, indices + 2, hashed_ids
        ).astype(np.float32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = lengths_to_offsets(lengths)
        for length in np.unique(lengths).tolist():
            place_values, weights = self._pattern(length + 2)
            matching_rows = np.flatnonzero(lengths == length)
            block_size = _BLOCK_CELLS // (len(weights) + 64) + 1
            for rows in np.split(
                matching_rows, range(block_size, len(matching_rows), block_size)
            ):
                block = np.full((len(rows), length + 2), _WORD_END, np.float32)
                block[:, 1:-1] = symbols[starts[rows, None] + np.arange(length)]
                yield rows, (block @ place_values).astype(
                    np.intp
                ), weights, self._norms(block)

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the words-by-landmarks kernel matrix using an inverted index."""
        keys, values = [], []
        for rows, subsequences, weights, norms in self.features(landmarks):
            keys.append((subsequences * len(landmarks) + rows[:, None]).ravel())
            values.append((weights / norms[:, None]).ravel())
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        values = np.bincount(inverse, np.concatenate(values))
        indexed_subsequences, columns = np.divmod(keys, len(landmarks))

        result = np.zeros((len(words), len(landmarks)))
        for rows, subsequences, weights, norms in self.features(words):
            starts = indexed_subsequences.searchsorted(subsequences)
            counts = indexed_subsequences.searchsorted(subsequences, "right") - starts
            for row, start, count, norm in zip(rows, starts, counts, norms):
                hits = ranges(start, count)
                products = values[hits] * np.repeat(weights, count)
                result[row] = (
                    np.bincount(columns[hits], products, len(landmarks)) / norm
                )
        return result

    @property
    def size(self) -> int:
        """The number of possible subsequence ids."""
        return _SYMBOLS ** max(ORDERS)

    def _pattern(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the cached subsequence encoding matrix and gap weights for a word length."""
        if length not in self._patterns:
            combos = [
                combo
                for n in ORDERS
                for combo in itertools.combinations(range(length), n)
            ]
            place_values = np.zeros((length, len(combos)), np.float32)
            for column, combo in enumerate(combos):
                place_values[combo, column] = [
                    _SYMBOLS**power for power in range(len(combo))
                ]
            gaps = np.array([combo[-1] - combo[0] + 1 - len(combo) for combo in combos])
            self._patterns[length] = place_values, (self.decay**gaps).astype(np.float32)
        return self._patterns[length]

    def _norms(self, block: np.ndarray) -> np.ndarray:
        """Compute each word's norm, ``sqrt(K(word, word))``, by dynamic programming."""
        positions = np.arange(block.shape[1])
        gaps = np.abs(positions[:, None] - positions) - 1
        decay_matrix = np.tril(self.decay**gaps, -1).astype(np.float32)
        matches = (block[:, :, None] == block[:, None, :]).astype(np.float32)
        suffix_kernel, total = matches, 0
        for order in range(2, max(ORDERS) + 1):
            suffix_kernel = matches * (decay_matrix @ suffix_kernel @ decay_matrix.T)
            if order in ORDERS:
                total += suffix_kernel.sum(axis=(1, 2))
        return np.sqrt(total)


@dataclass
class KernelMachine:
    """Kernel SVM whose margin is ``K(word, landmarks) @ coefficients + bias``."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: list[str],
        words: Sequence[str],
        signed_labels: np.ndarray,
        costs: np.ndarray,
    ) -> "KernelMachine":
        """Minimise the squared hinge loss on the words' Nystrom features by Newton's method."""
        eigvals, eigvecs = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        features = np.ones((len(words), whitening.shape[1] + 1))
        np.matmul(kernel.matrix(words, landmarks), whitening, out=features[:, :-1])
        features *= signed_labels[:, None]

        def loss(weights: np.ndarray) -> float:
            return (
                weights @ weights + costs @ np.maximum(1 - features @ weights, 0) ** 2
            )

        weights = np.zeros(features.shape[1])
        for _ in range(50):
            active_costs = costs * (features @ weights < 1)
            hessian = (features.T * active_costs) @ features + np.eye(len(weights))
            step = np.linalg.solve(hessian, active_costs @ features) - weights
            next_weights = min(
                (weights + step / 2**halvings for halvings in range(8)), key=loss
            )
            if loss(next_weights) > loss(weights) * (1 - 1e-4):
                break
            weights = next_weights
        return cls(kernel, landmarks, whitening @ weights[:-1], float(weights[-1]))

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_weights"}

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Compute the margin of each non-empty word. The cost is O(n^4) in the word's length."""
        margins = np.empty(len(words))
        for rows, subsequences, weights, norms in self.kernel.features(words):
            margins[rows] = (
                np.einsum("ij,j->i", self._weights.take(subsequences), weights) / norms
            )
        return margins + self.bias

    @cached_property
    def _weights(self) -> np.ndarray:
        """Subsequence weights summed over landmarks, so scoring cost is independent of their count."""
        table = np.zeros(self.kernel.size, np.float32)
        for rows, subsequences, weights, norms in self.kernel.features(self.landmarks):
            contributions = np.outer(self.coefficients[rows] / norms, weights).astype(
                np.float32
            )
            np.add.at(table, subsequences.ravel(), contributions.ravel())
        return table
