"""NumPy routines for scoring and training the two-tower model within a single task."""

import sys
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

MIN_NORM = 1e-6

# Adam's decay rates, and the epsilon added after the square root (Kingma and Ba, 2015).
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-8

# Matrix multiplication may round equal inputs differently, so round scores to detect ties.
_TIE_DECIMALS = 12
_CACHE_BLOCK_ROWS = 256
# For slots in more than this fraction of rows, a matrix product is faster than gather-and-sum.
_FREQUENT_SLOT_RATIO = 1 / 16


def _chunk_slices(length: int, size: int = _CACHE_BLOCK_ROWS) -> list[slice]:
    return [slice(start, start + size) for start in range(0, length, size)]


def random_uniform_rows(seeds: np.ndarray, width: int) -> np.ndarray:
    """Generate ``width`` uniform values in the open interval (-1, 1) for each seed.

    Uses SplitMix64 (Steele, Lea and Flood, 2014), vectorized across all seeds.
    """
    state = (
        seeds.view(np.uint64)[:, None]
        + np.arange(width, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return ((state >> 42) + 0.5) / 2**21 - 1


def append_zero_row(weights: np.ndarray) -> np.ndarray:
    """Append a zero row so that slot -1 (an unknown value) maps to a zero vector."""
    return np.vstack([weights, np.zeros((1, weights.shape[1]), weights.dtype)])


def unique_known_slots(slots: np.ndarray) -> np.ndarray:
    """Return the distinct slots in ascending order, excluding -1."""
    sorted_slots = np.sort(slots, axis=None)
    return sorted_slots[np.diff(sorted_slots, prepend=np.int32(-1)) > 0]


def sum_embeddings(
    weights: np.ndarray, slots: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """Sum the embeddings for each row of ``slots``, like a linear layer on one-hot input."""
    sums = np.empty((len(slots), weights.shape[1]), dtype)
    for chunk in _chunk_slices(len(slots)):
        weights.take(slots[chunk].T, axis=0).sum(axis=0, dtype=dtype, out=sums[chunk])
    return sums


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt((vectors * vectors).sum(axis=1)), MIN_NORM)


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / norms(vectors)[:, None]


def cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise cosine similarity of two matrices. A zero vector scores 0."""
    return np.clip((left * right).sum(axis=1) / (norms(left) * norms(right)), -1, 1)


def score_pairs(
    weights: np.ndarray, user_slots: np.ndarray, flight_slots: np.ndarray
) -> np.ndarray:
    return cosine_similarity(
        sum_embeddings(weights, user_slots), sum_embeddings(weights, flight_slots)
    )


def cosine_similarity_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left @ right.T / np.outer(norms(left), norms(right))


def top_k_matches(
    left: np.ndarray, right: np.ndarray, right_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (left, right) indices of each left row's top ``k`` matches. The lower id wins ties."""
    id_order = np.argsort(right_ids)
    right, k = right[id_order], min(k, len(right))
    top_indices = []
    for chunk in _chunk_slices(len(left)):
        scores = cosine_similarity_matrix(left[chunk], right).round(_TIE_DECIMALS)
        threshold = np.partition(scores, -k, axis=1)[:, [-k]]
        is_above = scores > threshold
        is_tied = scores == threshold
        num_remaining = k - is_above.sum(axis=1, keepdims=True)
        top_indices.append(
            np.nonzero(
                is_above | (is_tied & (is_tied.cumsum(axis=1) <= num_remaining))
            )[1]
        )
    return np.repeat(np.arange(len(left)), k), id_order[np.concatenate(top_indices)]


def build_top_k_batch(
    user_ids: np.ndarray,
    users: np.ndarray,
    offer_ids: np.ndarray,
    offers: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Build a record batch of each user's top ``k`` offers and their scores."""
    user_idx, offer_idx = top_k_matches(users, offers, offer_ids, k)
    return pa.record_batch(
        [
            user_ids[user_idx],
            offer_ids[offer_idx],
            cosine_similarity(users[user_idx], offers[offer_idx]),
        ],
        names=["user_id", "itinerary_id", "score"],
    )


def _sum_by_slot(slots: np.ndarray, values: np.ndarray, sums: np.ndarray) -> None:
    """Sum the rows of ``values`` by slot into ``sums``, overwriting each known slot's row."""
    counts = np.bincount(slots.ravel() + 1)[1:]
    frequent_slots = np.flatnonzero(counts > _FREQUENT_SLOT_RATIO * len(slots))
    codes = np.full(len(counts) + 1, len(frequent_slots))
    codes[frequent_slots], codes[-1] = (
        np.arange(len(frequent_slots)),
        len(frequent_slots) + 1,
    )
    codes = codes.take(slots)
    one_hot = np.zeros((len(slots), len(frequent_slots) + 2), values.dtype)
    one_hot.ravel()[
        codes + np.arange(0, one_hot.size, len(frequent_slots) + 2)[:, None]
    ] = 1
    sums[frequent_slots] = one_hot[:, :-2].T @ values

    # Bucket the other slots by count and gather each bucket at once, padding with a zero row.
    rare_positions, counts[frequent_slots] = (
        np.flatnonzero(codes == len(frequent_slots)),
        0,
    )
    row_indices = np.sort(
        slots.take(rare_positions).astype(np.int64) << 32
        | rare_positions // slots.shape[1]
    )
    row_indices = np.append(row_indices & 0xFFFFFFFF, -1)
    values = append_zero_row(values)
    starts = counts.cumsum() - counts
    for power in range(int(counts.max(initial=0)).bit_length() + 1):
        bucket = np.flatnonzero((2**power // 2 < counts) & (counts <= 2**power))
        offsets = np.arange(2**power)[:, None]
        padded_indices = row_indices.take(
            np.where(offsets < counts[bucket], starts[bucket] + offsets, -1)
        )
        sums[bucket] = values.take(padded_indices, axis=0).sum(axis=0)


def _factorize_keys(*keys: np.ndarray) -> np.ndarray:
    """Assign a zero-based integer code to each distinct combination of key values."""
    order = np.lexsort(keys[::-1])
    codes = np.zeros(len(keys[0]), np.int64)
    sorted_keys = np.take(keys, order, axis=1)
    codes[order[1:]] = (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0).cumsum()
    return codes


def summed_scores(
    users: np.ndarray, flights: np.ndarray, _: Mapping
) -> tuple[np.ndarray, ...]:
    """Return the gradients of the summed cosine scores with respect to each row's unit vectors."""
    return flights, users


def summed_leads(
    users: np.ndarray, flights: np.ndarray, rows: Mapping
) -> tuple[np.ndarray, ...]:
    """Return the gradients of the summed score margins with respect to each row's unit vectors.

    Each positive example is compared with the negatives in the same ``tile`` that have a different
    ``trip``. Negatives have no user, and no row in ``users``. The sum is linear in each tower, so
    per-tile and per-trip totals replace the pairwise comparisons.
    """
    is_negative = rows["user_input"][:, 0] < 0
    positive_idx = np.flatnonzero(~is_negative)
    tile_ids = _factorize_keys(*rows["tile"].T)
    trip_ids = _factorize_keys(tile_ids, *rows["trip"].T) + tile_ids.max() + 1
    # Each tile and trip has an even group id for its positives and the next id for its negatives.
    group_ids = 2 * np.column_stack([tile_ids, trip_ids]) + is_negative[:, None]
    counts = np.bincount(group_ids.ravel(), minlength=group_ids.max() + 2).astype(
        flights.dtype
    )
    opposite_counts = counts.take(group_ids ^ 1)
    num_negatives = (opposite_counts[:, :1] - opposite_counts[:, 1:])[positive_idx]
    has_trip_overlap = opposite_counts[:, 1] > 0
    row_vectors = flights.copy()
    group_sums = np.zeros((len(counts), flights.shape[1]), flights.dtype)
    row_vectors[positive_idx] = users
    _sum_by_slot(np.where(opposite_counts > 0, group_ids, -1), row_vectors, group_sums)
    flight_grads = (-group_sums[: 2 * tile_ids.max() + 2]).take(
        group_ids[:, 0] ^ 1, axis=0
    )
    flight_grads[has_trip_overlap] += group_sums.take(
        group_ids[has_trip_overlap, 1] ^ 1, axis=0
    )
    user_grads = num_negatives * flights.take(positive_idx, axis=0) + flight_grads.take(
        positive_idx, axis=0
    )
    flight_grads[positive_idx] = num_negatives * users
    return user_grads, flight_grads


def compute_dense_gradient(
    weights: np.ndarray,
    user_slots: np.ndarray,
    flight_slots: np.ndarray,
    objective: Callable,
    rows: Mapping | None,
) -> tuple[float, np.ndarray]:
    """Return the objective's value on a batch and its gradient for every row of ``weights``."""
    tower_slots = (user_slots[user_slots[:, 0] >= 0], flight_slots)
    embeddings = [
        sum_embeddings(weights, slots, weights.dtype) for slots in tower_slots
    ]
    tower_norms = [
        np.maximum(np.sqrt(np.vecdot(x, x)), MIN_NORM)[:, None] for x in embeddings
    ]
    for embedding, norm in zip(embeddings, tower_norms):
        embedding /= norm
    gradient, totals = np.zeros_like(weights), []
    for slots, embedding, norm, upstream_grad in zip(
        tower_slots, embeddings, tower_norms, objective(*embeddings, rows)
    ):
        projection = np.vecdot(upstream_grad, embedding)[:, None]
        totals.append(float(projection.sum(dtype=np.float64)))
        # A norm clamped to MIN_NORM is constant, so it does not contribute to the derivative.
        embedding_grad = embedding * (-projection * (norm > MIN_NORM))
        embedding_grad += upstream_grad
        embedding_grad /= norm
        _sum_by_slot(slots, embedding_grad, gradient)
    return totals[0], gradient


def compute_sparse_gradient(
    weights: np.ndarray,
    user_slots: np.ndarray,
    flight_slots: np.ndarray,
    objective: Callable = summed_scores,
    rows: Mapping | None = None,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the objective's value on a batch, the slots the batch uses, and their gradients."""
    total, gradient = compute_dense_gradient(
        weights, user_slots, flight_slots, objective, rows
    )
    slots = unique_known_slots(np.hstack([user_slots, flight_slots]))
    return total, slots, gradient[slots]


def adam_update(
    weights: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    gradient: np.ndarray,
    step: int,
    learning_rate: float,
) -> None:
    """Apply one Adam update in place. ``step`` is 1-based."""
    for chunk in _chunk_slices(len(weights), 4 * _CACHE_BLOCK_ROWS):
        m = first_moment[chunk]
        v = second_moment[chunk]
        grad = gradient[chunk]
        m += (1 - ADAM_BETA1) * (grad - m)
        v += (1 - ADAM_BETA2) * (grad * grad - v)
        denominator = np.sqrt(v / (1 - ADAM_BETA2**step)) + ADAM_EPSILON
        weights[chunk] -= learning_rate / (1 - ADAM_BETA1**step) * m / denominator


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
