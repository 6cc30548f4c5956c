"""K-means primitives for an in-memory matrix, such as a task's block or a bounded sample."""

import numpy as np

N_SEED_TRIALS = 4
SEED_REFINEMENTS = 30


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index.

    A single matrix product assigns most points. Near-ties are resolved with direct distances.
    """
    squared_norms = np.square(centres).sum(1)
    shifted_dists = squared_norms[:, None] - 2 * (centres @ points.T)
    labels = shifted_dists.argmin(0)
    tolerance = 1e-12 * (np.einsum("ij,ij->i", points, points) + squared_norms[labels])
    near_ties = np.flatnonzero(
        (shifted_dists <= shifted_dists.min(0) + tolerance).sum(0) > 1
    )
    if len(near_ties):
        direct_dists = [
            squared_distances(points[near_ties], centre) for centre in centres
        ]
        labels[near_ties] = np.argmin(direct_dists, axis=0)
    return labels


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to a single vector or its matching row of `targets`."""
    return np.square(points - targets).sum(1)


def cluster_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one row per centre: the count of its assigned points, followed by their sum."""
    labels = nearest_centre(points, centres)
    membership = (labels == np.arange(len(centres))[:, None]).astype(np.float64)
    return np.column_stack([membership.sum(1), membership @ points])


def update_centres(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Recompute each centre as its cluster's mean. Empty clusters keep their current centre."""
    counts = sums[:, :1]
    return np.where(counts > 0, sums[:, 1:] / np.maximum(counts, 1), centres)


def seed_centres(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Return up to `k` distinct initial centres from the lowest-cost k-means trial on a sample."""

    def compute_cost(centres: np.ndarray) -> float:
        return squared_distances(sample, centres[nearest_centre(sample, centres)]).sum()

    rng = np.random.default_rng(seed)
    inits = (_init_kmeans_plus_plus(sample, k, rng) for _ in range(N_SEED_TRIALS))
    return min(
        (refine_centres(sample, init, SEED_REFINEMENTS) for init in inits),
        key=compute_cost,
    )


def refine_centres(
    sample: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Refine the centres with Lloyd's algorithm on a sample, stopping early on convergence."""
    for _ in range(max_iterations):
        previous = centres
        centres = update_centres(centres, cluster_sums(sample, centres))
        if np.array_equal(previous, centres):
            break
    return centres


def _init_kmeans_plus_plus(
    sample: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centres with k-means++, weighting by squared distance to the nearest chosen centre."""
    centres = [sample[rng.integers(len(sample))]]
    min_sq_dists = squared_distances(sample, centres[0])
    while len(centres) < k and min_sq_dists.any():
        centres.append(
            sample[rng.choice(len(sample), p=min_sq_dists / min_sq_dists.sum())]
        )
        min_sq_dists = np.minimum(min_sq_dists, squared_distances(sample, centres[-1]))
    return np.array(centres)
