"""Per-task ALS computations on a single block of rating pairs.

An *owner* is an id whose factor vector the block solves for. Its *partners* are the ids on the
other side of its ratings, whose vectors are held fixed. A *split* owner spans multiple blocks.
Vectors for multiple models are stacked as (model, id, factor). Inputs may be float32, but sums
are always accumulated in float64, for both split and unsplit owners. Vectors are upcast one chunk
at a time, so a task needs little memory beyond its input.
"""

from collections.abc import Iterator, Mapping, Sequence
from types import SimpleNamespace

import numpy as np
import pandas as pd

from latentframe.operators.blocks import Parts

CHUNK_PAIRS = 2048
CHUNK_OWNERS = 128
# Normal equations for owners with more pairs than this are accumulated in slices of this size.
PAIRS_PER_SLICE = 16_384

# The (ids, factor vectors) sent to a block.
Message = tuple[np.ndarray, np.ndarray]
# Owners of similar degree, a padded matrix of their pair indices, and a mask of valid entries.
Chunk = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_block_layout(
    owner: np.ndarray,
    is_split: np.ndarray,
    partner: np.ndarray,
    partner_block: np.ndarray,
    part: np.ndarray,
    weight: np.ndarray,
    rating: np.ndarray,
    variance: np.ndarray,
) -> SimpleNamespace:
    """Index a block's pairs by owner and determine which blocks need each owner's vector.

    Each pair aggregates `weight` ratings with mean `rating` and the given `variance`. Distinct
    combinations of these values and `part` are stored once and referenced by a `kind` code.
    """
    owners, owner_slot = _dictionary_encode(owner)
    partners, partner_slot = _dictionary_encode(partner)
    kind, distinct_idx = _factorize_rows(part, weight, rating, variance)
    route_codes = np.unique(
        _combine_codes(partner_block, owner_slot, len(owners))[~is_split]
    )
    degrees = np.bincount(owner_slot)
    starts = np.cumsum(degrees) - degrees
    order = np.lexsort((part, _combine_codes(owner_slot, partner_slot, len(partners))))
    return SimpleNamespace(
        owners=owners,
        is_split=is_split[order[starts]],
        degrees=degrees,
        starts=starts,
        partners=partners,
        partner_slot=partner_slot[order],
        kind=kind[order],
        part=part[distinct_idx],
        weight=weight[distinct_idx].astype(np.int64),
        rating=rating[distinct_idx].astype(np.float64),
        variance=variance[distinct_idx].astype(np.float32),
        routes=np.array(np.divmod(route_codes, len(owners)), dtype=np.int32),
    )


def build_initial_message(
    ids: np.ndarray, n_models: int, rank: int, seed: int
) -> Message:
    """Generate pseudo-random positive unit vectors that depend only on the id and seed.

    Each task can generate its vectors locally, and the fit is independent of the number of blocks.
    """
    keys = (
        np.random.default_rng(seed).integers(2**64, size=(3, rank), dtype=np.uint64) | 1
    )
    vectors = np.empty((len(ids), rank), np.float32)
    for chunk in _iter_slices(0, len(ids), CHUNK_PAIRS):
        hashes = ids[chunk].astype(np.uint64)[:, None] + keys[0]
        for key in keys:
            hashes = (hashes ^ (hashes >> 31)) * key
        values = (hashes >> 11) + 1.0
        vectors[chunk] = values / np.linalg.norm(values, axis=1, keepdims=True)
    return ids, np.broadcast_to(vectors, (n_models, *vectors.shape))


def solve_block(
    layout: SimpleNamespace,
    message: Message,
    penalties: np.ndarray,
    model_parts: Sequence[Parts],
    dtype: type = np.float32,
) -> tuple[SimpleNamespace, dict[int, np.ndarray]]:
    """Return the solution for unsplit owners and the partial normal equations for split owners.

    Pairs whose partner is missing from the message are ignored. Vectors are returned as `dtype`.
    """
    partner_factors, (rows, is_known) = message[1], _find_partner_rows(
        layout, message[0]
    )
    is_light = layout.degrees <= PAIRS_PER_SLICE
    light, heavy = (
        np.flatnonzero(~layout.is_split & mask) for mask in (is_light, ~is_light)
    )
    counts, vectors, equations = [], [], []
    for partners, penalty, parts in zip(partner_factors, penalties, model_parts):
        weights = (
            layout.weight
            if parts is None
            else layout.weight * np.isin(layout.part, parts)
        )
        problem = _LeastSquaresProblem(layout, partners, rows, is_known, weights)
        counts.append(problem.counts * ~layout.is_split)
        vectors.append(problem.solve(light, heavy, penalty, dtype))
        equations.append(
            [problem.equations(owner) for owner in np.flatnonzero(layout.is_split)]
        )
    solution = SimpleNamespace(
        ids=layout.owners,
        counts=np.array(counts),
        vectors=np.array(vectors),
        routes=layout.routes,
    )
    split_ids = layout.owners[layout.is_split].tolist()
    return solution, dict(zip(split_ids, map(np.array, zip(*equations))))


def solve_split_owners(
    totals: Mapping[int, np.ndarray], penalties: np.ndarray, n_blocks: int
) -> SimpleNamespace:
    """Solve the summed normal equations of split owners and route the result to every block."""
    equations = np.stack(list(totals.values()), axis=1)
    return SimpleNamespace(
        ids=np.array(list(totals)),
        counts=equations[..., 0, -1].astype(np.int64),
        vectors=_solve_equations(equations, penalties[:, None]),
        routes=np.indices((n_blocks, len(totals)), np.int32).reshape(2, -1),
    )


def compute_error_sums(
    layout: SimpleNamespace, message: Message, owner_factors: np.ndarray
) -> Iterator[tuple[int, int, int, float, float, float]]:
    """Yield partial aggregates: (model, part, count, rating sum, sum of squares, squared error).

    A NaN vector marks an id that a model did not see in training. Its ratings are not scored.
    """
    rows, is_known = _find_partner_rows(layout, message[0])
    owner = np.repeat(np.arange(len(layout.owners), dtype=np.int32), layout.degrees)
    for chunk in _iter_slices(0, len(owner), PAIRS_PER_SLICE):
        kinds = layout.kind[chunk]
        slots = layout.partner_slot[chunk]
        parts = layout.part[kinds]
        for model, (left, right) in enumerate(zip(owner_factors, message[1])):
            predicted = np.einsum(
                "ij,ij->i", left[owner[chunk]], right[rows[slots]], dtype=float
            )
            for part in np.unique(parts).tolist():
                mask = is_known[slots] & ~np.isnan(predicted) & (parts == part)
                weight, rating = layout.weight[kinds[mask]], layout.rating[kinds[mask]]
                ss_within, errors = (
                    weight @ layout.variance[kinds[mask]],
                    predicted[mask] - rating,
                )
                squares = (
                    ss_within + weight @ np.square(values)
                    for values in (rating, errors)
                )
                yield model, part, weight.sum(), weight @ rating, *squares


class _LeastSquaresProblem:
    """Weighted least-squares problems for one model and block, with one weight per `kind` code.

    Partner `i` has the vector `partners[rows[i]]`. Its pairs are ignored unless `is_known[i]`.
    """

    def __init__(
        self,
        layout: SimpleNamespace,
        partners: np.ndarray,
        rows: np.ndarray,
        is_known: np.ndarray,
        weights: np.ndarray,
    ):
        self.layout = layout
        self.partners = np.ascontiguousarray(partners)
        self.rows = rows
        self.is_known = is_known
        self.scales = np.sqrt(weights)
        self.counts = np.empty(len(layout.owners), weights.dtype)
        for owners in _iter_slices(0, len(layout.owners), CHUNK_OWNERS):
            starts = layout.starts[owners]
            pairs = slice(starts[0], starts[-1] + layout.degrees[owners][-1])
            pair_weights = (
                weights[layout.kind[pairs]] * is_known[layout.partner_slot[pairs]]
            )
            self.counts[owners] = np.add.reduceat(pair_weights, starts - starts[0])

    def solve(
        self, light: np.ndarray, heavy: np.ndarray, penalty: float, dtype: type
    ) -> np.ndarray:
        """Solve for the `light` (low-degree) and `heavy` (high-degree) owners. Others get zeros."""
        vectors = np.zeros((len(self.counts), self.partners.shape[1]), dtype)
        chunks = _iter_padded_chunks(light, self.layout.starts, self.layout.degrees)
        for owners, pairs, is_valid in chunks:
            ridge = penalty * np.maximum(self.counts[owners], 1)
            vectors[owners] = _solve_ridge(*self._weighted(pairs, is_valid), ridge)
        for owner in heavy:
            vectors[owner] = _solve_equations(self.equations(owner), penalty)
        return vectors

    def equations(self, owner: int) -> np.ndarray:
        """Return an owner's Gram matrix with right-hand side and rating count columns appended."""
        start, sums = self.layout.starts[owner], 0
        for pairs in _iter_slices(
            start, start + self.layout.degrees[owner], PAIRS_PER_SLICE
        ):
            inputs, targets = self._weighted(pairs)
            sums += np.column_stack([inputs.T @ inputs, inputs.T @ targets])
        return np.column_stack([sums, np.full(len(sums), self.counts[owner])])

    def _weighted(
        self, pairs: np.ndarray | slice, is_valid: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the partner vectors and ratings for `pairs`, scaled by sqrt(weight)."""
        kinds = self.layout.kind[pairs]
        slots = self.layout.partner_slot[pairs]
        scales = self.scales.take(kinds) * (self.is_known.take(slots) & is_valid)
        inputs = self.partners.take(self.rows.take(slots), axis=0).astype(
            np.float64, copy=False
        )
        scaled_idx = np.nonzero(scales != 1)
        inputs[scaled_idx] *= scales[scaled_idx][:, None]
        return inputs, self.layout.rating.take(kinds) * scales


def _iter_slices(start: int, end: int, length: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + length, end)) for offset in range(start, end, length)
    )


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    codes, levels = pd.factorize(
        values, sort=True, use_na_sentinel=False, size_hint=CHUNK_PAIRS
    )
    return levels, codes.astype(np.min_scalar_type(len(levels)))


def _combine_codes(major: np.ndarray, minor: np.ndarray, n_minor: int) -> np.ndarray:
    """Build a composite key that sorts by `major` first, using the smallest dtype that fits."""
    codes = major.astype(np.min_scalar_type((int(major.max()) + 1) * n_minor))
    codes *= n_minor
    codes += minor
    return codes


def _factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a code per row, shared by duplicates, and a representative row index per code."""
    row_codes = np.zeros(len(columns[0]), np.uint8)
    for levels, codes in map(_dictionary_encode, columns):
        distinct_keys, row_codes = _dictionary_encode(
            _combine_codes(row_codes, codes, len(levels))
        )
    distinct_idx = np.empty(len(distinct_keys), np.int64)
    distinct_idx[row_codes] = np.arange(len(row_codes))
    return row_codes, distinct_idx


def _find_partner_rows(
    layout: SimpleNamespace, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each partner's row index in the received vectors and a mask of partners found."""
    order = np.argsort(ids)
    rows = order[
        np.minimum(ids.searchsorted(layout.partners, sorter=order), len(ids) - 1)
    ]
    return rows.astype(np.int32), ids[rows] == layout.partners


def _iter_padded_chunks(
    owners: np.ndarray, starts: np.ndarray, degrees: np.ndarray
) -> Iterator[Chunk]:
    owners = owners[np.argsort(-degrees[owners], kind="stable")]
    while len(owners):
        max_degree = degrees[owners[0]]
        size = min(max(CHUNK_PAIRS // max_degree, 1), CHUNK_OWNERS)
        chunk, owners = owners[:size], owners[size:]
        is_valid = np.arange(max_degree) < degrees[chunk, None]
        yield chunk, starts[chunk, None] + np.arange(max_degree) * is_valid, is_valid


def _solve_ridge(
    inputs: np.ndarray, targets: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Find the `x` minimizing `|inputs x - targets|^2 + ridge |x|^2` for a batch of problems.

    With fewer rows than unknowns, the dual form is used because it is the smaller system.
    """
    transposed = inputs.swapaxes(1, 2)
    targets = targets[:, :, None]
    if inputs.shape[1] < inputs.shape[2]:
        return (transposed @ _solve_penalized(inputs @ transposed, targets, ridge))[
            :, :, 0
        ]
    return _solve_penalized(transposed @ inputs, transposed @ targets, ridge)[:, :, 0]


def _solve_equations(equations: np.ndarray, penalty: np.ndarray | float) -> np.ndarray:
    """Solve a batch of normal equations as returned by `_LeastSquaresProblem.equations`."""
    ridge = penalty * np.maximum(equations[..., 0, -1], 1)
    return _solve_penalized(equations[..., :-2], equations[..., -2:-1], ridge)[..., 0]


def _solve_penalized(
    grams: np.ndarray, rhs: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    diagonal = np.arange(grams.shape[-1])
    grams[..., diagonal, diagonal] += ridge[..., None]
    return np.linalg.solve(grams, rhs)
