"""Predictions and recommendations from fitted or externally supplied factor tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import BinaryType, DoubleType

from latentframe.frames import union_with_label, total
from latentframe.functions.arrow import to_matrix, pack_matrix
from latentframe.operators.joins import LookupStrategy, can_broadcast, lookup_join
from latentframe.operators.neighbours import most_similar, top_matches
from latentframe.operators.ordering import with_row_number
from latentframe.storage import materialize


@dataclass(frozen=True)
class Factors:
    """Factor tables `users` (user_id, features) and `movies` (movie_id, features), unique by id."""

    users: DataFrame
    movies: DataFrame

    def by_key(self) -> dict[str, DataFrame]:
        """Return both tables, keyed by id column name."""
        return {"user_id": self.users, "movie_id": self.movies}

    def stacked(self) -> DataFrame:
        """Union both tables, adding `side` ('user' or 'movie') and renaming ids to `entity_id`."""
        users = self.users.withColumnRenamed("user_id", "entity_id")
        movies = self.movies.withColumnRenamed("movie_id", "entity_id")
        return union_with_label("side", {"user": users, "movie": movies})


def get_factor_vector(df: DataFrame, key: str, value: object) -> list[float] | None:
    """Return `features` for the row where `key` equals `value`, or None if there is no match."""
    rows = df.filter(col(key) == value).select("features").collect()
    return rows[0].features if rows else None


def predict_pairs(
    pairs: DataFrame,
    factors: Factors,
    keep_unknown: bool = False,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Add `prediction`, the unclipped dot product of each row's user and movie vectors.

    Rows whose user or movie has no vector are dropped, or get a null prediction if `keep_unknown`
    is set. `extra_keys` lists additional join keys for tables that hold multiple models.
    """
    sides = [
        PackedVectors.of(df, [*extra_keys, key]) for key, df in factors.by_key().items()
    ]
    return _join_and_predict(pairs, sides, "left" if keep_unknown else "inner")


def build_pair_predictor(factors: Factors) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable predictor for fixed factors, like `predict_pairs` with `keep_unknown`.

    The tables are read and sized once, up front. If both are small, they are broadcast only once.
    """
    sides = [PackedVectors.of(df, [key]) for key, df in factors.by_key().items()]
    if not all(side.is_small for side in sides):
        sides = [replace(side, rows=materialize(side.rows)) for side in sides]
        return lambda pairs: _join_and_predict(pairs, sides, "left")

    tables = [side.rows.dropna().toArrow().sort_by(*side.keys) for side in sides]
    bc_tables = factors.users.sparkSession.sparkContext.broadcast(
        [(table[0].to_numpy(), table[1].combine_chunks()) for table in tables]
    )
    value_types = [side.value_type for side in sides]

    @arrow_udf(DoubleType())
    def predict(users: pa.Array, movies: pa.Array) -> pa.Array:
        vectors = [
            _lookup_vectors(ids, *table)
            for ids, table in zip((users, movies), bc_tables.value)
        ]
        return _serialized_dot_product(*vectors, *value_types)

    return lambda pairs: pairs.withColumn("prediction", predict("user_id", "movie_id"))


def recommend(
    factors: Factors, k: int, seen: DataFrame | None = None, recall: float | None = None
) -> DataFrame:
    """Recommend the top `k` movies per user by score, excluding `seen` (user_id, movie_id) pairs.

    Returns user_id, rank, movie_id, score and rounded_score; see `top_matches`.
    """
    renames = {"user_id": "query_id", "movie_id": "candidate_id"}
    users = factors.users.withColumnsRenamed(renames)
    movies = factors.movies.withColumnsRenamed(renames)
    excluded = (
        None
        if seen is None
        else seen.select(*renames).dropna().withColumnsRenamed(renames)
    )
    top_k = top_matches(users, movies, k, excluded, recall=recall)
    return top_k.withColumnsRenamed({"query_id": "user_id", "candidate_id": "movie_id"})


def recommend_popular(factors: Factors, k: int, seen: DataFrame) -> DataFrame:
    """Recommend the top `k` movies per user by `n_ratings`, excluding the pairs in `seen`.

    All users share a global ranking. A user's `n`-th movie is at position `n` plus the number of
    seen movies with fewer than `n` unseen movies above them. Returns user_id, rank and movie_id.
    """
    counts = factors.movies.select("movie_id", "n_ratings")
    ranking = with_row_number(counts, "place", [-col("n_ratings"), "movie_id"])
    ranking = materialize(ranking.select("movie_id", "place"))
    history = lookup_join(
        seen.select("user_id", "movie_id"), ranking, ["movie_id"], "inner"
    )
    history = with_row_number(
        materialize(history.distinct()), "nth", ["place"], by=["user_id"]
    )
    offsets = history.select(
        "user_id", (col("place") - col("nth")).alias("unseen_above")
    )
    offsets = (
        offsets.filter(col("unseen_above") < k)
        .groupBy("user_id", "unseen_above")
        .count()
    )
    seen_runs = collect_list(struct("unseen_above", "count")).alias("seen_runs")
    offsets = offsets.groupBy("user_id").agg(seen_runs)

    def add_offset(acc: Column, seen_run: Column) -> Column:
        return acc + seen_run["count"] * (seen_run["unseen_above"] < col("rank")).cast(
            "long"
        )

    recs = factors.users.select("user_id").join(offsets, "user_id", "left")
    recs = recs.withColumn("rank", explode(sequence(lit(1), lit(k))))
    position = coalesce(
        aggregate("seen_runs", col("rank").cast("long"), add_offset), "rank"
    )
    recs = materialize(recs.select("user_id", "rank", position.alias("place")))
    return lookup_join(recs, ranking, ["place"], "inner").drop("place")


def find_similar_movies(
    movies: DataFrame, k: int, include_self: bool = True, recall: float | None = None
) -> DataFrame:
    """Find each movie's `k` nearest neighbours by cosine similarity.

    Returns movie_id, rank, neighbour_id, score and rounded_score.
    """
    nearest = most_similar(movies, "movie_id", k, include_self, recall)
    return nearest.withColumnsRenamed(
        {"query_id": "movie_id", "candidate_id": "neighbour_id"}
    )


@dataclass(frozen=True)
class PackedVectors:
    """A factor table with vectors serialized to bytes, downcast to float32 when lossless."""

    rows: DataFrame
    keys: list[str]
    value_type: type
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: list[str]) -> "PackedVectors":
        vectors = df.select(*keys, "features")
        value_type = np.float64
        downcast = col("features").cast("array<float>")
        if not total(
            vectors, (downcast.cast("array<double>") != col("features")).cast("int")
        ):
            vectors = vectors.withColumn("features", downcast)
            value_type = np.float32
        packed = vectors.select(
            *keys, _serialize_vectors("features").alias(f"{keys[-1]}_vector")
        )
        return cls(packed, keys, value_type, can_broadcast(vectors))


def _join_and_predict(
    pairs: DataFrame, sides: Sequence[PackedVectors], how: str
) -> DataFrame:
    """Join the factor vectors onto `pairs` and add their dot product as `prediction`.

    Users are joined first so that rows are still narrow if only that join needs a shuffle.
    """
    joined = pairs
    value_types = [side.value_type for side in sides]
    for side in sides:
        joined = LookupStrategy.choose(pairs, side.keys, side.is_small).join(
            joined, side.rows, how
        )

    @arrow_udf(DoubleType())
    def dot(users: pa.Array, movies: pa.Array) -> pa.Array:
        return _serialized_dot_product(users, movies, *value_types)

    prediction = dot("user_id_vector", "movie_id_vector")
    return joined.select(*pairs.columns, prediction.alias("prediction"))


@arrow_udf(BinaryType())
def _serialize_vectors(vectors: pa.Array) -> pa.Array:
    """Serialize vectors to bytes.

    Binary columns are several times faster than arrays in joins and in transfers to Python.
    """
    return pack_matrix(to_matrix(vectors))


def _lookup_vectors(
    query_ids: pa.Array, sorted_ids: np.ndarray, vectors: pa.Array
) -> pa.Array:
    ids = query_ids.fill_null(0).to_numpy()
    start, end = (sorted_ids.searchsorted(ids, side) for side in ("left", "right"))
    return vectors.take(
        pa.array(start, mask=(start == end) | query_ids.is_null().to_numpy(False))
    )


def _serialized_dot_product(
    left: pa.Array, right: pa.Array, left_type: type, right_type: type
) -> pa.Array:
    is_valid = left.is_valid().to_numpy(False) & right.is_valid().to_numpy(False)
    if not is_valid.all():
        left = left.filter(is_valid)
        right = right.filter(is_valid)
    matrices = to_matrix(left, left_type), to_matrix(right, right_type)
    products = np.zeros(len(is_valid))
    products[is_valid] = np.multiply(*matrices, dtype=np.float64).sum(1)
    return pa.array(products, mask=~is_valid)
