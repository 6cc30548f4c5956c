"""Matrix factorization of ratings by alternating least squares (Zhou et al., 2008).

`pyspark.ml` processes all ratings of an id in one task, requires 32-bit ids and fits one model at a
time. To handle skewed rating logs, such as those with a shared guest account or a blockbuster, this job

- aggregates duplicate ratings of a user-movie pair into one weighted pair before any other shuffle,
- shards the pairs of a hot id (a "split id") across blocks and sums their normal equations,
- trains as many penalties or folds in the same passes as the block size limits allow.

Pairs are partitioned into blocks once per side and materialized. Each half-iteration is then one
shuffle, in which each block receives only the vectors it needs. Split ids add a second, smaller
shuffle. Each checkpoint cleans up earlier shuffle files, which bounds disk usage across iterations.
Tasks stream messages in and out in batches, so they hold only one copy of each received vector.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    spark_partition_id,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from latentframe.frames import create_local_dataframe, get_parallelism, union_with_label
from latentframe.functions.arrow import (
    ColumnBuffer,
    serialize_cell,
    unpack_slices,
    downcast_if_lossless,
    deserialize_cells,
    to_batch,
    to_matrix,
    pack_slices,
)
from latentframe.limits import BLOCK_BYTES, BLOCK_PAIRS, BLOCK_VECTORS
from latentframe.operators.als_blocks import (
    Message,
    compute_error_sums,
    build_initial_message,
    build_block_layout,
    solve_block,
    solve_split_owners,
)
from latentframe.operators.blocks import Batches, Parts
from latentframe.operators.factors import Factors, PackedVectors
from latentframe.storage import Scratch, cleanup_shuffles, materialize_step, persisted
from latentframe.workers import release_freed_memory, freeze_gc_once

USER, MOVIE = "user_id", "movie_id"
PARTNER = {USER: MOVIE, MOVIE: USER}
MIN_BLOCK_PAIRS = 10_000
MAX_SPLIT_IDS = 1_000_000
SPLIT_IDS_PER_MESSAGE = 32
ROUTED_BYTES = 4 * 1024 * 1024
# Small iterations share a checkpoint, up to this many iterations and shuffled bytes.
# An iteration over the byte limit is checkpointed after each half-iteration.
CHECKPOINT_ITERATIONS = 3
CHECKPOINT_BYTES = 512 * 1024 * 1024
# Fraction of the pairs-per-block limit used for a single solve. Large blocks reduce shuffle
# traffic in every iteration, so a single solve gains little from them.
SINGLE_SOLVE_SHARE = 0.25

# Post-processes solutions within the solve step. A separate step would start a second Python worker.
BatchTransform = Callable[[Batches], Batches]
# A block's layout and its received vectors, keyed by topic: 'partners' or (for split ids) 'owners'.
BlockInputs = tuple[SimpleNamespace, dict[str, Message]]

LAYOUTS_SCHEMA = pa.schema({"block": pa.int32(), "cell": pa.binary()})
MESSAGES_SCHEMA = pa.schema(
    {"block": pa.int32(), "ids": pa.binary(), "vectors": pa.binary()}
)
SOLUTIONS_SCHEMA = pa.schema({"split_id": pa.int64(), "cell": pa.binary()})
VECTOR_REQUESTS_SCHEMA = pa.schema({"block": pa.int32(), MOVIE: pa.int64()})
VECTORS_SCHEMA = pa.schema(
    {
        "variant": pa.int32(),
        "id": pa.int64(),
        "n_ratings": pa.int64(),
        "features": pa.list_(pa.float64()),
    }
)
ERRORS_SCHEMA = pa.schema(
    {
        "variant": pa.int32(),
        "part": pa.int32(),
        "n_scored": pa.int64(),
        "ratings": pa.float64(),
        "squared_ratings": pa.float64(),
        "squared_errors": pa.float64(),
    }
)


@dataclass(frozen=True)
class AlsConfig:
    """ALS hyperparameters: rank, number of iterations and initialization seed."""

    rank: int = 50
    iterations: int = 10
    seed: int = 0

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1:
            raise ValueError("rank and iterations must be at least 1")


@dataclass(frozen=True)
class Variant:
    """One model in a joint fit, defined by its L2 penalty per rating and its training `parts`."""

    penalty: float
    parts: Parts = None

    def __post_init__(self):
        if self.penalty <= 0:
            raise ValueError(
                "the penalty must be positive, or sparse ids have no unique vector"
            )


def fit_factors(
    ratings: DataFrame, penalty: float, config: AlsConfig = AlsConfig()
) -> Factors:
    """Fit a factor vector for every user and movie in `ratings` (user_id, movie_id, rating).

    Rows with a missing id or rating are ignored.
    """
    factors = fit_variants(ratings, [Variant(penalty)], config)
    return Factors(factors.users.drop("variant"), factors.movies.drop("variant"))


def fit_variants(
    ratings: DataFrame, variants: Sequence[Variant], config: AlsConfig = AlsConfig()
) -> Factors:
    """Fit several models jointly. The `variant` column holds each model's index in `variants`."""
    with Factorizer.of(ratings, len(variants), config.rank) as factorizer:
        return factorizer.fit(variants, config)


@dataclass(frozen=True)
class Factorizer:
    """ALS trainer that partitions and materializes ratings once for reuse across fits."""

    by_user: "_Side"
    by_movie: "_Side"

    @classmethod
    @contextmanager
    def of(
        cls, ratings: DataFrame, n_models: int, rank: int = AlsConfig.rank
    ) -> Iterator["Factorizer"]:
        """Yield a factorizer sized for about `n_models` variants, fitting at least one of `rank` per block."""
        with _partition_ratings(
            ratings, (USER, MOVIE), n_models, _vector_bytes(rank)
        ) as sides:
            yield cls(*sides)

    def fit(self, variants: Sequence[Variant], config: AlsConfig) -> Factors:
        """Fit the factors of all variants, using single precision to halve the shuffle size.

        Users are solved last, so their vectors are optimal for the returned movie vectors.
        """
        user_tables, movie_tables = [], []
        for variant_group, variant_index in self._turns(variants, config):
            with Scratch() as scratch:
                movies = self._fit_movies(variant_group, config, scratch)
                users = self.by_user.fitting(variant_group).solve(
                    _build_messages(movies), _iter_vector_batches, VECTORS_SCHEMA
                )
                movies = movies.mapInArrow(
                    _iter_vector_batches, from_arrow_schema(VECTORS_SCHEMA)
                )
                user_tables.append(
                    _materialize_factors(users, USER).withColumn(
                        "variant", variant_index
                    )
                )
                movie_tables.append(
                    _materialize_factors(movies, MOVIE).withColumn(
                        "variant", variant_index
                    )
                )
        return Factors(
            reduce(DataFrame.union, user_tables), reduce(DataFrame.union, movie_tables)
        )

    def errors(self, variants: Sequence[Variant], config: AlsConfig) -> DataFrame:
        """Fit all variants and score the ratings within their blocks, without building factor tables.

        Returns one row per `variant` and `part`. `n_scored` counts the ratings whose user and movie
        the variant saw in training; `ratings`, `squared_ratings` and `squared_errors` sum over them.
        """
        tables = []
        aggregations = [F.sum(name).alias(name) for name in ERRORS_SCHEMA.names[2:]]
        for variant_group, variant_index in self._turns(variants, config):
            with Scratch() as scratch:
                error_sums = self.by_user.fitting(variant_group).score(
                    self._fit_movies(variant_group, config, scratch)
                )
                by_part = error_sums.groupBy(variant_index.alias("variant"), "part")
                tables.append(materialize_step(by_part.agg(*aggregations)))
        return reduce(DataFrame.union, tables)

    def _turns(
        self, variants: Sequence[Variant], config: AlsConfig
    ) -> Iterator[tuple[Sequence[Variant], Column]]:
        """Yield groups of variants that fit in a block, each with a column for the global variant index."""
        max_vectors = _max_vectors(self.by_user.layouts, _vector_bytes(config.rank))
        group_size = max(
            max_vectors // max(self.by_user.n_partners, self.by_movie.n_partners, 1), 1
        )
        for start in range(0, len(variants), group_size):
            yield variants[start : start + group_size], col("variant") + start

    def _fit_movies(
        self, variants: Sequence[Variant], config: AlsConfig, scratch: Scratch
    ) -> DataFrame:
        by_user = self.by_user.fitting(variants)
        by_movie = self.by_movie.fitting(variants)
        n_shuffled_vectors = sum(
            side.n_blocks * side.n_partners for side in (by_user, by_movie)
        )
        iteration_bytes = (
            max(n_shuffled_vectors, 1) * len(variants) * _vector_bytes(config.rank)
        )
        checkpoint_interval = min(
            max(CHECKPOINT_BYTES // iteration_bytes, 1), CHECKPOINT_ITERATIONS
        )
        movies = by_movie.solve_from_start(config)
        messages_to_users = by_movie.solve_from_start(
            config, _route_vectors, MESSAGES_SCHEMA
        )
        for n_completed in range(1, config.iterations, checkpoint_interval):
            if iteration_bytes > CHECKPOINT_BYTES:
                messages_to_movies = _build_messages(
                    scratch.replace(by_user.solve(messages_to_users))
                )
            else:
                messages_to_movies = by_user.relay(messages_to_users)
            for _ in range(
                1, min(checkpoint_interval, config.iterations - n_completed)
            ):
                messages_to_movies = by_user.relay(by_movie.relay(messages_to_movies))
            movies = scratch.replace(by_movie.solve(messages_to_movies))
            messages_to_users = _build_messages(movies)
        return movies


def solve_users(ratings: DataFrame, movies: DataFrame, penalty: float) -> DataFrame:
    """Solve for each user's optimal vector, holding `movies` (movie_id, features) fixed.

    Ratings of movies without a vector are ignored, and users with no remaining ratings are omitted.
    """
    vectors = movies.select(MOVIE, col("features").cast("array<double>"))
    rank = vectors.agg(F.max(array_size("features"))).first()[0] or 1
    packed = PackedVectors.of(vectors, [MOVIE])
    message_dtype = packed.value_type

    def build_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, layout in zip(
                batch["block"].to_pylist(), deserialize_cells(batch["cell"])
            ):
                blocks = np.full(len(layout.partners), block)
                yield to_batch(
                    {"block": blocks, MOVIE: layout.partners}, VECTOR_REQUESTS_SCHEMA
                )

    def to_messages(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            routes = np.array(
                [batch["blocks"].flatten(), pc.list_parent_indices(batch["blocks"])]
            )
            values = to_matrix(batch[f"{MOVIE}_vector"], message_dtype)
            yield from _iter_message_batches(
                routes[:, routes[0].argsort()], batch[MOVIE].to_numpy(), values
            )

    vector_bytes = _vector_bytes(rank, message_dtype)
    with _partition_ratings(ratings, (USER,), 1, vector_bytes, SINGLE_SOLVE_SHARE) as (
        by_user,
    ):
        requests = by_user.layouts.mapInArrow(
            build_requests, from_arrow_schema(VECTOR_REQUESTS_SCHEMA)
        )
        requests = requests.groupBy(MOVIE).agg(collect_list("block").alias("blocks"))
        requested_vectors = requests.join(packed.rows.hint("merge"), MOVIE)
        messages = requested_vectors.mapInArrow(
            to_messages, from_arrow_schema(MESSAGES_SCHEMA)
        )
        side = replace(
            by_user,
            variants=[Variant(penalty)],
            sent_as=message_dtype,
            solved_as=np.float64,
        )
        users = side.solve(
            messages,
            lambda solved: _iter_vector_batches(solved, np.float64),
            VECTORS_SCHEMA,
        )
        return _materialize_factors(users, USER).drop("variant")


@dataclass(frozen=True)
class _Side:
    """Rating pairs grouped by user or by movie, with one materialized block layout per partition.

    Each block receives about `n_partners` vectors per model.
    """

    layouts: DataFrame
    n_blocks: int
    n_split_ids: int
    n_partners: int
    variants: Sequence[Variant] = ()
    sent_as: type = np.float32
    solved_as: type = np.float32

    def fitting(self, variants: Sequence[Variant]) -> "_Side":
        """Return a copy that solves for `variants` over the same blocks."""
        return replace(self, variants=variants)

    def solve(
        self,
        messages: DataFrame,
        postprocess: BatchTransform = iter,
        schema: pa.Schema = SOLUTIONS_SCHEMA,
    ) -> DataFrame:
        """Run one half-iteration, solving each block against the vectors it receives."""
        if self.n_split_ids:
            return self._finish(
                self._step(messages, iter, SOLUTIONS_SCHEMA), postprocess, schema
            )
        return self._step(messages, postprocess, schema)

    def relay(self, messages: DataFrame) -> DataFrame:
        """Run one half-iteration and return its solutions as messages to the other side."""
        return self.solve(messages, _route_vectors, MESSAGES_SCHEMA)

    def solve_from_start(
        self,
        config: AlsConfig,
        postprocess: BatchTransform = iter,
        schema: pa.Schema = SOLUTIONS_SCHEMA,
    ) -> DataFrame:
        """Run the first half-iteration against seeded vectors that each block generates locally."""
        solver = self._solver()
        n_models = len(self.variants)
        rank = config.rank
        seed = config.seed

        def solve_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            for layout in _cells(batches):
                yield solver(
                    layout, build_initial_message(layout.partners, n_models, rank, seed)
                )

        if self.n_split_ids:
            solved = _map_block(self.layouts, solve_partition, SOLUTIONS_SCHEMA)
            return self._finish(solved, postprocess, schema)
        return _map_block(
            self.layouts, lambda batches: postprocess(solve_partition(batches)), schema
        )

    def score(self, partner_solutions: DataFrame) -> DataFrame:
        """Run the last half-iteration and return each block's error sums, discarding the vectors."""
        penalties = self._penalties
        parts = self._parts
        receive = self._receiver()

        def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            for layout, received in receive(batches):
                ids, vectors = received["partners"]
                is_seen = ~np.isnan(vectors[:, :, 0])
                vectors[~is_seen] = 0
                owner_vectors = _marked(
                    solve_block(layout, (ids, vectors), penalties, parts)[0]
                )
                vectors[~is_seen] = np.nan
                if layout.is_split.any():
                    split_ids, split_vectors = received["owners"]
                    _, owner_indices, split_indices = np.intersect1d(
                        layout.owners, split_ids, return_indices=True
                    )
                    owner_vectors[:, owner_indices] = split_vectors[:, split_indices]
                error_sums = compute_error_sums(layout, (ids, vectors), owner_vectors)
                yield to_batch(
                    dict(zip(ERRORS_SCHEMA.names, zip(*error_sums))), ERRORS_SCHEMA
                )

        messages = {"partners": _build_messages(partner_solutions, _marked)}
        if self.n_split_ids:
            solved = self._step(
                _build_messages(partner_solutions), iter, SOLUTIONS_SCHEMA
            )
            messages["owners"] = _build_messages(
                self._finish(solved.dropna(subset="split_id")), _marked
            )
        return self._deliver(messages, score_partition, ERRORS_SCHEMA)

    @property
    def _penalties(self) -> np.ndarray:
        return np.array([variant.penalty for variant in self.variants])

    @property
    def _parts(self) -> list[Parts]:
        return [variant.parts for variant in self.variants]

    def _step(
        self, messages: DataFrame, postprocess: BatchTransform, schema: pa.Schema
    ) -> DataFrame:
        solver, receive = self._solver(), self._receiver()

        def solve_partition(batches: Batches) -> Batches:
            return postprocess(
                [
                    solver(layout, received["partners"])
                    for layout, received in receive(batches)
                ]
            )

        return self._deliver({"partners": messages}, solve_partition, schema)

    def _deliver(
        self,
        messages: Mapping[str, DataFrame],
        partition_fn: Callable,
        schema: pa.Schema,
    ) -> DataFrame:
        """Stream each block's layout and messages, labelled by topic, through one task.

        A cogroup would pass them as a single batch, buffered by both the executor and its Python worker.
        """
        combined = union_with_label("topic", {"layout": self.layouts, **messages})
        return _map_block(
            combined.repartitionById(self.n_blocks, "block"), partition_fn, schema
        )

    def _receiver(self) -> Callable[[Batches], Iterator[BlockInputs]]:
        n_models = len(self.variants)
        precision = self.sent_as
        n_partners = self.n_partners

        def receive(batches: Batches) -> Iterator[BlockInputs]:
            layout = None
            buffers = {"partners": ColumnBuffer(n_partners), "owners": ColumnBuffer()}
            messages = {}
            for batch in batches:
                layout = next(deserialize_cells(batch["cell"].drop_null()), layout)
                for topic in buffers.keys() & batch["topic"].unique().to_pylist():
                    rows = pa.table(batch).filter(pc.equal(batch["topic"], topic))
                    ids = unpack_slices(rows["ids"], np.int64)
                    vectors = unpack_slices(rows["vectors"], precision)
                    buffers[topic].add(ids, vectors.reshape(len(ids), n_models, -1))
            for topic, buffer in buffers.items():
                if buffer.columns:
                    ids, vectors = buffer.columns
                    messages[topic] = ids, vectors.swapaxes(0, 1)
            if layout and messages:
                yield layout, messages

        return receive

    def _solver(self) -> Callable[..., pa.RecordBatch]:
        penalties = self._penalties
        parts = self._parts
        precision = self.solved_as

        def solve_and_serialize(
            layout: SimpleNamespace, message: Message
        ) -> pa.RecordBatch:
            freeze_gc_once()
            solution, equations = solve_block(
                layout, message, penalties, parts, precision
            )
            cells = [serialize_cell(value) for value in (solution, *equations.values())]
            return to_batch(
                {"split_id": [None, *equations], "cell": cells}, SOLUTIONS_SCHEMA
            )

        return solve_and_serialize

    def _finish(
        self,
        solved: DataFrame,
        postprocess: BatchTransform = iter,
        schema: pa.Schema = SOLUTIONS_SCHEMA,
    ) -> DataFrame:
        """Replace the partial normal equations of split ids with their solutions.

        Split ids are solved in groups, and each group is sent to each block as one message. Solutions
        of unsplit ids pass through the same shuffle, so `solved` is read once and need not be persisted.
        """
        if not self.n_split_ids:
            return solved
        penalties = self._penalties
        n_blocks = self.n_blocks

        def solve_split_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
            equations = {}
            for batch in batches:
                yield batch.filter(batch["split_id"].is_null())
                shards = batch.drop_null()
                for split_id, shard in zip(
                    shards["split_id"].to_pylist(), deserialize_cells(shards["cell"])
                ):
                    equations[split_id] = equations.get(split_id, 0) + shard
            if equations:
                solution = solve_split_owners(equations, penalties, n_blocks)
                yield to_batch(
                    {"split_id": [None], "cell": [serialize_cell(solution)]},
                    SOLUTIONS_SCHEMA,
                )

        n_groups = math.ceil(self.n_split_ids / SPLIT_IDS_PER_MESSAGE)
        group_id = pmod(xxhash64("split_id"), lit(n_groups)).cast("int")
        partition_id = when(col("split_id").isNull(), spark_partition_id()).otherwise(
            group_id
        )
        repartitioned = (
            solved.withColumn("task", partition_id)
            .repartitionById(n_blocks, "task")
            .drop("task")
        )
        return repartitioned.mapInArrow(
            lambda batches: postprocess(solve_split_ids(batches)),
            from_arrow_schema(schema),
        )


@contextmanager
def _partition_ratings(
    ratings: DataFrame,
    owners: Sequence[str],
    n_models: int,
    vector_bytes: int,
    share: float = 1,
) -> Iterator[list[_Side]]:
    """Aggregate duplicate pairs and materialize them in bounded blocks, once per column in `owners`.

    `share` is the fraction of the pairs-per-block limit to use.
    """
    part = col("part") if "part" in ratings.columns else lit(0)
    valid_ratings = ratings.dropna(subset=[USER, MOVIE, "rating"])
    pairs = valid_ratings.groupBy(USER, MOVIE, part.cast("smallint").alias("part")).agg(
        count("*").alias("weight"),
        avg("rating").alias("rating"),
        var_pop("rating").cast("float").alias("variance"),
    )
    with Scratch() as scratch:
        with persisted(pairs):
            blocking = _Blocking.of(pairs, owners, n_models, vector_bytes, share)
            assigned_pairs = blocking.place(blocking.place(pairs, USER), MOVIE)
            lazy_layouts = [
                _build_layouts(assigned_pairs, owner_col, blocking)
                for owner_col in owners
            ]
            layouts = [scratch.store(df) for df in lazy_layouts]
        # The aggregation's shuffle files can only be removed after the pairs are unpersisted.
        cleanup_shuffles(lazy_layouts[0])
        n_blocks = blocking.n_blocks
        shards = blocking.shards
        n_partners = blocking.n_partners
        yield [
            _Side(layout, n_blocks, len(shards[owner_col]), n_partners[owner_col])
            for owner_col, layout in zip(owners, layouts)
        ]


@dataclass(frozen=True)
class _Blocking:
    """Partitioning plan: pair and block counts, plus each side's split ids and vectors received per block.

    `shards` lists each side's split ids as (id, number of shards).
    """

    n_pairs: int
    n_blocks: int
    shards: dict[str, list[tuple[int, int]]]
    n_partners: dict[str, int]

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        owners: Sequence[str],
        n_models: int,
        vector_bytes: int,
        share: float,
    ) -> "_Blocking":
        """Plan as few blocks as the limits allow, since each block needs its own copy of a vector."""
        n_pairs = pairs.count()
        max_vectors = _max_vectors(pairs, vector_bytes)
        max_degree = max(max_vectors // 2, n_pairs // MAX_SPLIT_IDS)
        shards = {USER: [], MOVIE: []}
        # Skip counting degrees for small inputs, which fit even if every pair has a distinct partner.
        ids_by_degree = {side: {1: n_pairs} for side in shards}
        if n_pairs * n_models > max_degree:
            ids_by_degree = {side: {} for side in shards}
            degrees = (
                pairs.unpivot([], [USER, MOVIE], "side", "id")
                .groupBy("side", "id")
                .count()
            )
            split_ids_agg = collect_list(when(col("count") > max_degree, col("id")))
            histogram = degrees.groupBy("side", "count").agg(count("*"), split_ids_agg)
            for side, degree, n_ids, split_ids in materialize_step(histogram).collect():
                ids_by_degree[side][degree] = n_ids
                shards[side] += [
                    (split_id, math.ceil(degree / max_degree)) for split_id in split_ids
                ]

        n_cores = get_parallelism(pairs)
        n_usable_cores = min(n_pairs * n_models // MIN_BLOCK_PAIRS, n_cores)
        n_blocks = max(
            math.ceil(n_pairs / (share * BLOCK_PAIRS.of(pairs))), n_usable_cores, 2
        )
        while True:
            n_blocks = (
                n_blocks
                if n_blocks < n_cores
                else math.ceil(n_blocks / n_cores) * n_cores
            )
            n_partners = {
                side: _estimate_ids_per_block(ids_by_degree[PARTNER[side]], n_blocks)
                for side in owners
            }
            if max(n_partners.values()) <= max_vectors:
                return cls(n_pairs, n_blocks, shards, n_partners)
            n_blocks = math.ceil(n_blocks * max(n_partners.values()) / max_vectors)

    def place(self, pairs: DataFrame, owner_col: str) -> DataFrame:
        """Add columns for each pair's block on the `owner_col` side and whether that id is split."""
        n_shards = lit(1)
        if self.shards[owner_col]:
            shard_counts = create_local_dataframe(
                pairs.sparkSession,
                self.shards[owner_col],
                f"{owner_col} bigint, n_shards bigint",
            )
            pairs = pairs.join(broadcast(shard_counts), owner_col, "left")
            n_shards = coalesce("n_shards", n_shards)
        salt = pmod(xxhash64(PARTNER[owner_col]), n_shards)
        block = pmod(F.hash(owner_col) + salt, lit(self.n_blocks)).cast("int")
        block_columns = {
            f"{owner_col}_block": block,
            f"{owner_col}_is_split": n_shards > 1,
        }
        return pairs.withColumns(block_columns).drop("n_shards")


def _vector_bytes(rank: int, precision: type = np.float32) -> int:
    return rank * np.dtype(precision).itemsize


def _max_vectors(df: DataFrame, vector_bytes: int) -> int:
    return max(min(BLOCK_VECTORS.of(df), BLOCK_BYTES.of(df) // vector_bytes), 2)


def _estimate_ids_per_block(ids_by_degree: Mapping[int, int], n_blocks: int) -> int:
    """Estimate the number of distinct ids per block when their pairs are hash-partitioned."""
    miss_prob = 1 - 1 / n_blocks
    return math.ceil(
        sum(n_ids * (1 - miss_prob**degree) for degree, n_ids in ids_by_degree.items())
    )


def _build_layouts(
    assigned_pairs: DataFrame, owner_col: str, blocking: _Blocking
) -> DataFrame:
    partner_col = PARTNER[owner_col]
    pairs_per_block = blocking.n_pairs // blocking.n_blocks
    columns = [owner_col, f"{owner_col}_is_split", partner_col, f"{partner_col}_block"]
    columns += ["part", "weight", "rating", "variance"]

    def build_partition_layout(batches: Batches) -> Iterator[pa.RecordBatch]:
        block = None
        buffer = ColumnBuffer(pairs_per_block)
        for batch in batches:
            block = batch["block"][0].as_py()
            arrays = {
                name: batch[name].to_numpy(zero_copy_only=False) for name in columns
            }
            for name in (f"{partner_col}_block", "weight"):
                arrays[name] = arrays[name].astype(
                    np.min_scalar_type(arrays[name].max())
                )
            arrays["rating"] = downcast_if_lossless(arrays["rating"])
            buffer.add(*arrays.values())
        if block is not None:
            yield to_batch(
                {
                    "block": [block],
                    "cell": [serialize_cell(build_block_layout(*buffer.columns))],
                },
                LAYOUTS_SCHEMA,
            )

    blocks = assigned_pairs.select(col(f"{owner_col}_block").alias("block"), *columns)
    return _map_block(
        blocks.repartitionById(blocking.n_blocks, "block"),
        build_partition_layout,
        LAYOUTS_SCHEMA,
    )


def _map_block(df: DataFrame, partition_fn: Callable, schema: pa.Schema) -> DataFrame:
    """Apply `mapInArrow` for tasks that hold a whole block, releasing worker memory afterwards."""

    def map_and_release(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from partition_fn(batches)
        release_freed_memory()

    return df.mapInArrow(map_and_release, from_arrow_schema(schema))


def _marked(solution: SimpleNamespace) -> np.ndarray:
    """Return a solution's vectors, with NaN for ids that have no training ratings in a model."""
    return np.where(solution.counts[:, :, None] > 0, solution.vectors, np.nan)


def _build_messages(
    solved: DataFrame, content: Callable = attrgetter("vectors")
) -> DataFrame:
    return solved.mapInArrow(
        lambda batches: _route_vectors(batches, content),
        from_arrow_schema(MESSAGES_SCHEMA),
    )


def _route_vectors(
    solved: Batches, content: Callable = attrgetter("vectors")
) -> Iterator[pa.RecordBatch]:
    """Yield messages with the single-precision vectors that each block on the other side needs."""
    for solution in _cells(solved):
        vectors = content(solution).swapaxes(0, 1).astype(np.float32, "C", copy=False)
        yield from _iter_message_batches(solution.routes, solution.ids, vectors)


def _iter_message_batches(
    routes: np.ndarray, ids: np.ndarray, vectors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield messages in small batches. `routes` has two rows: destination blocks and vector indices."""
    batch_size = max(ROUTED_BYTES // vectors[0].nbytes, 1)
    for start in range(0, routes.shape[1], batch_size):
        blocks, indices = routes[:, start : start + batch_size]
        yield _build_message_batch(blocks, ids[indices], vectors.take(indices, axis=0))


def _build_message_batch(
    blocks: np.ndarray, ids: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    """Build one row per run of equal block ids, slicing flat buffers to avoid per-row Python overhead."""
    offsets = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
    cells = {
        "ids": pack_slices(ids.astype(np.int64), offsets),
        "vectors": pack_slices(vectors, offsets),
    }
    return to_batch({"block": blocks[offsets[:-1]], **cells}, MESSAGES_SCHEMA)


def _iter_vector_batches(
    solved: Batches, precision: type = np.float32
) -> Iterator[pa.RecordBatch]:
    """Flatten solutions into batches with one row per (model, id) that has ratings."""
    for solution in _cells(solved):
        rated_indices = np.argwhere(solution.counts)
        batch_size = max(ROUTED_BYTES // solution.vectors[0, 0].nbytes, 1)
        for start in range(0, len(rated_indices), batch_size):
            variant_indices, id_indices = rated_indices[start : start + batch_size].T
            columns = {
                "variant": variant_indices,
                "id": solution.ids[id_indices],
                "n_ratings": solution.counts[variant_indices, id_indices],
                "features": solution.vectors[variant_indices, id_indices].astype(
                    precision
                ),
            }
            yield to_batch(columns, VECTORS_SCHEMA)


def _materialize_factors(vectors: DataFrame, owner_col: str) -> DataFrame:
    return materialize_step(vectors.withColumnRenamed("id", owner_col))


def _cells(batches: Batches) -> Iterator:
    return (value for batch in batches for value in deserialize_cells(batch["cell"]))
