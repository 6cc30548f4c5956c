"""The plainest single-machine versions of what the jobs compute, to compare them with."""

import hashlib

import numpy as np

from latentframe.operators.als_blocks import build_initial_message
from latentframe.sources.image_formats import decode_image
from tests.helpers import SQL_STATEMENTS, to_column_arrays, query_duckdb


def load_valid_ratings(folder: str) -> list[np.ndarray]:
    """line_no, user_id, movie_id and rating."""
    statement = "FROM ratings WHERE user_id NOT NULL AND movie_id NOT NULL AND rating BETWEEN 1 AND 5"
    return to_column_arrays(
        query_duckdb(folder, statement), "line_no", "user_id", "movie_id", "rating"
    )


def load_valid_vectors(folder: str, side: str) -> list[np.ndarray]:
    statement = f"""
        SELECT {side}_id AS id, features::DOUBLE[] AS features FROM {side}_vectors
        WHERE len(features) = 50 AND len([x FOR x IN features IF isfinite(x)]) = 50
    """
    return to_column_arrays(query_duckdb(folder, statement), "id", "features")


def examples(folder: str) -> list[np.ndarray]:
    """line_no, category, label and features."""
    statement = f"FROM ({SQL_STATEMENTS['load_labeled_pages']}) WHERE status = 'ok'"
    return to_column_arrays(
        query_duckdb(folder, statement), "line_no", "category", "label", "features"
    )


def load_images(folder: str) -> dict[str, np.ndarray]:
    files = query_duckdb(
        folder, "SELECT file_path, file_bytes FROM face_files ORDER BY 1"
    ).to_pylist()
    decoded = {row["file_path"]: decode_image(row["file_bytes"]) for row in files}
    return {path: image for path, image in decoded.items() if image is not None}


def resized(image: np.ndarray, side: int) -> np.ndarray:
    rows, columns = (
        [(2 * at + 1) * old // (2 * side) for at in range(side)]
        for old in image.shape[:2]
    )
    return image[np.ix_(rows, columns)]


def gray(image: np.ndarray) -> np.ndarray:
    samples = np.broadcast_to(image[:, :, :3], (*image.shape[:2], 3)).astype(int)
    return (samples @ [29, 150, 77] + 128) // 256


def pixel_matrix(folder: str, side: int = 50) -> np.ndarray:
    return np.array(
        [gray(resized(image, side)).ravel() for image in load_images(folder).values()],
        float,
    )


def principal_components(
    rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The centred rows, singular values and sign-fixed components."""
    centred = rows - rows.mean(0)
    _, values, vectors = np.linalg.svd(centred, full_matrices=False)
    k = min(k, (values > 1e-4 * values[0]).sum())
    signed = [
        vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors[:k]
    ]
    return centred, values[:k], np.array(signed)


def is_train(keys: np.ndarray) -> np.ndarray:
    digests = (hashlib.md5(f"123:{key}".encode()).hexdigest() for key in keys)
    return np.array([int(digest[:8], 16) / 2**32 < 0.6 for digest in digests])


def standardize(rows: np.ndarray, like: np.ndarray) -> np.ndarray:
    deviation = np.where(np.ptp(like, axis=0) == 0, np.inf, like.std(0, ddof=1))
    return (rows - like.mean(0)) / deviation


def gradient_descent(
    rows: np.ndarray, labels: np.ndarray, l2: float = 0, hinge: bool = False
) -> np.ndarray:
    weights = np.zeros(rows.shape[1])
    signs = 2 * labels - 1
    for t in range(1, 11):
        margins = rows @ weights
        slopes = (
            -signs * (signs * margins < 1)
            if hinge
            else (1 + np.tanh(margins / 2)) / 2 - labels
        )
        update = (slopes @ rows / len(rows) + l2 * weights) / t**0.5
        weights = weights - update
        if t > 1 and np.linalg.norm(update) < 0.001 * max(np.linalg.norm(weights), 1):
            break
    return weights


def solve_als_factors(
    owners: np.ndarray,
    partners: np.ndarray,
    ratings: np.ndarray,
    fixed: dict,
    penalty: float,
) -> dict[int, np.ndarray]:
    known = np.isin(partners, list(fixed))
    solved = {}
    for owner in np.unique(owners[known]):
        own = known & (owners == owner)
        inputs = np.array([fixed[partner] for partner in partners[own]])
        gram = inputs.T @ inputs + penalty * len(inputs) * np.eye(inputs.shape[1])
        solved[owner] = np.linalg.solve(gram, inputs.T @ ratings[own])
    return solved


def factorize(
    users: np.ndarray,
    movies: np.ndarray,
    ratings: np.ndarray,
    penalty: float,
    rank: int,
    iterations: int,
) -> tuple[dict, dict]:
    ids, (start,) = build_initial_message(np.unique(users), 1, rank, seed=0)
    by_user = dict(zip(ids, start.astype(float)))
    for _ in range(iterations):
        by_movie = solve_als_factors(movies, users, ratings, by_user, penalty)
        by_user = solve_als_factors(users, movies, ratings, by_movie, penalty)
    return by_user, by_movie


def rmse(misses: np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(misses))))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centres).sum(2)


def lloyd_kmeans(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    for _ in range(100):
        nearest, previous = squared_distances(points, centres).argmin(1), centres
        centres = np.array(
            [
                points[nearest == n].mean(0) if n in nearest else old
                for n, old in enumerate(previous)
            ]
        )
        if np.linalg.norm(centres - previous, axis=1).max() <= 1e-4:
            break
    return centres
