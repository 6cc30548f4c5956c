"""An SVM for short strings, using a subsequence kernel and the Nystroem approximation."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latentframe.llm.arrays import (
    generate_odd_multipliers,
    owners,
    expand_ranges,
    find_run_offsets,
)
from latentframe.llm.texts import chunks, to_code_points

CHUNK_BYTES = 96 * 1024
MATRIX_CHUNK_BYTES = 8 * 1024
FEATURE_BITS = 46
GAP_BITS = 4
NEWTON_STEPS = 30
MIN_EIGENVALUE = 1e-6


@dataclass(frozen=True)
class SubsequenceKernel:
    """The gap-weighted subsequence kernel (Lodhi et al., 2002), normalized to 1 for equal strings.

    Similarity is based on shared subsequences of the given `lengths`. Each skipped character
    multiplies an occurrence's weight by `decay`, with at most `max_gap` skipped in total.
    Start and end markers are added to each string and count as characters.
    """

    lengths: tuple[int, ...] = (3, 4)
    decay: float = 0.6
    max_gap: int = 2

    def features(
        self, strings: pa.Array, chunk_bytes: int = CHUNK_BYTES
    ) -> Iterator[tuple]:
        """Yield each chunk's slice and its sparse features as row, feature and weight arrays."""
        delimited = pc.binary_join_element_wise("^", strings.cast(pa.string()), "$", "")
        for chunk in chunks(delimited, chunk_bytes):
            packed = np.sort(np.concatenate(list(self._occurrences(delimited[chunk]))))
            gaps = packed & (2**GAP_BITS - 1)
            packed = packed >> GAP_BITS
            run_starts = find_run_offsets(packed)[:-1]
            weights = np.add.reduceat(
                (self.decay ** np.arange(2**GAP_BITS))[gaps], run_starts
            )
            row_ids, feature_ids = np.divmod(packed[run_starts], 2**FEATURE_BITS)
            yield chunk, row_ids, feature_ids, weights / np.sqrt(
                np.bincount(row_ids, weights**2)
            )[row_ids]

    def _occurrences(self, strings: pa.Array) -> Iterator[np.ndarray]:
        """Yield subsequence occurrences as bit-packed integers of row id, feature hash and gap."""
        code_points, offsets = to_code_points(strings)
        row_ids = owners(offsets)
        n_remaining = offsets[1:][row_ids] - np.arange(len(row_ids))
        padded = np.pad(code_points, (0, max(self.lengths) + self.max_gap))
        terms = generate_odd_multipliers(max(self.lengths), seed=4)[:, None] * padded
        row_bits = row_ids << FEATURE_BITS + GAP_BITS
        for length in self.lengths:
            for shifts in combinations(range(1, length + self.max_gap), length - 1):
                hashes = sum(
                    term[shift : shift + len(n_remaining)]
                    for term, shift in zip(terms, (0, *shifts))
                )
                feature_ids = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
                yield (row_bits | feature_ids << GAP_BITS | shifts[-1] + 1 - length)[
                    n_remaining > shifts[-1]
                ]


@dataclass(frozen=True)
class StringSvm:
    """A kernel SVM whose weighted sum over landmarks is expanded into one weight per feature."""

    kernel: SubsequenceKernel
    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        strings: pa.Array,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "StringSvm":
        """Minimize the weighted squared hinge loss for +1/-1 labels in the span of the landmarks."""
        index = _LandmarkIndex(kernel, landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(index.kernel_matrix(landmarks))
        is_significant = eigenvalues > MIN_EIGENVALUE
        whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )
        *coefficients, bias = _minimize_squared_hinge(
            index.kernel_matrix(strings) @ whitening, labels, sample_weights
        )
        return cls(kernel, *index.combine(whitening @ coefficients), bias)

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return each string's decision value: roughly >= 1 for one class, <= -1 for the other."""
        margins = np.full(len(strings), self.bias)
        vocabulary = pa.array(self.features)
        weights = np.append(self.weights, 0.0)
        for chunk, row_ids, feature_ids, values in self.kernel.features(strings):
            indices = pc.index_in(feature_ids, vocabulary).fill_null(-1).to_numpy()
            margins[chunk] += np.bincount(
                row_ids, values * weights[indices], chunk.stop - chunk.start
            )
        return margins


class _LandmarkIndex:
    """An inverted index from features to the landmarks that contain them."""

    def __init__(self, kernel: SubsequenceKernel, strings: pa.Array):
        self._kernel, self._count = kernel, len(strings)
        batches = [
            (chunk.start + row_ids, *rest)
            for chunk, row_ids, *rest in kernel.features(strings)
        ]
        columns = [np.concatenate(column) for column in zip(*batches)]
        order = np.argsort(columns[1], kind="stable")
        self._landmark, self._feature, self._weight = (
            column[order] for column in columns
        )

    def kernel_matrix(self, strings: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(strings), self._count))
        for chunk, row_ids, feature_ids, weights in self._kernel.features(
            strings, MATRIX_CHUNK_BYTES
        ):
            starts = np.searchsorted(self._feature, feature_ids)
            counts = np.searchsorted(self._feature, feature_ids, "right") - starts
            postings = expand_ranges(starts, counts)
            flat_indices = (
                np.repeat(row_ids, counts) * self._count + self._landmark[postings]
            )
            products = np.repeat(weights, counts) * self._weight[postings]
            matrix[chunk] = np.bincount(
                flat_indices, products, matrix[chunk].size
            ).reshape(-1, self._count)
        return matrix

    def combine(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run_starts = find_run_offsets(self._feature)[:-1]
        weights = np.add.reduceat(
            self._weight * coefficients[self._landmark], run_starts
        )
        return self._feature[run_starts], weights


def _minimize_squared_hinge(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Solve the primal SVM with Newton steps on the support vectors (Chapelle, 2007).

    Returns the coefficients followed by the bias.
    """
    features = np.column_stack([features, np.ones(len(features))])
    is_support = np.ones(len(features), bool)
    for _ in range(NEWTON_STEPS):
        scale = np.sqrt(sample_weights[is_support])
        support = features[is_support] * scale[:, None]
        hessian = support.T @ support + np.eye(features.shape[1])
        solution = np.linalg.solve(hessian, support.T @ (labels[is_support] * scale))
        was_support = is_support
        is_support = labels * (features @ solution) < 1
        if (was_support == is_support).all():
            break
    return solution
