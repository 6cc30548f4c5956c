"""Vector normalization and spherical k-means for samples that fit in memory."""

import numpy as np

from latentframe.llm.arrays import find_run_offsets

ROWS_PER_BATCH = 1024


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row of a matrix. All-zero rows are left unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def spherical_kmeans(vectors: np.ndarray, k: int, n_iterations: int = 8) -> np.ndarray:
    """Fit up to `k` unit-norm centroids to pre-shuffled unit vectors using cosine similarity."""
    centroids = vectors[:k]
    for _ in range(n_iterations):
        batches = np.split(vectors, range(ROWS_PER_BATCH, len(vectors), ROWS_PER_BATCH))
        assignments = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        order = np.argsort(assignments, kind="stable")
        clusters = np.split(order, find_run_offsets(assignments[order])[1:-1])
        centroids = normalize_rows(
            np.stack([vectors[members].sum(axis=0) for members in clusters])
        )
    return centroids
