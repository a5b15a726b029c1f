"""Inner product bounds from per-segment means and standard deviations (Hwang et al., 2012).

Over a segment of `n` components, the inner product of two vectors is `n` times the sum of the
product of their means and their covariance. The absolute covariance is at most the product of the
standard deviations. Shorter segments give tighter bounds at a higher cost, so pairs are pruned from
the longest segments to the shortest, and only the remaining pairs are scored exactly.
"""

from dataclasses import dataclass

import numpy as np

_MIN_SEGMENT_LENGTH = 2
_REFINEMENT_FACTOR = 4

# Break-even density: a full matrix product costs as much as scoring this fraction pair by pair.
_DENSITY_THRESHOLD = 1 / 32


@dataclass(frozen=True)
class SummarisedVectors:
    """A matrix of equal-length integer vectors, one per row, and their row-aligned `summaries`."""

    vectors: np.ndarray
    summaries: np.ndarray


def segment_starts(dim: int) -> list[np.ndarray]:
    """Return the segment start offsets for each level, from the longest segments to the shortest."""
    lengths = [_MIN_SEGMENT_LENGTH]
    while lengths[-1] * _REFINEMENT_FACTOR < dim:
        lengths.append(lengths[-1] * _REFINEMENT_FACTOR)
    return [np.arange(0, dim, length) for length in reversed(lengths)]


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Return a row per vector: its norm, then each level's segment means and standard deviations.

    Both are scaled by the square root of the segment length, so dot products give the bounds.
    """
    values = vectors.astype(np.float64)
    dim = vectors.shape[1]
    columns = [np.linalg.norm(values, axis=1, keepdims=True)]
    for starts in segment_starts(dim):
        sizes = np.diff(starts, append=dim)
        means = np.add.reduceat(values, starts, axis=1) / sizes
        sum_squares = np.add.reduceat(
            (values - means.repeat(sizes, axis=1)) ** 2, starts, axis=1
        )
        columns += [means * np.sqrt(sizes), np.sqrt(sum_squares)]
    return np.hstack(columns).astype(np.float32)


def prune_candidate_pairs(
    queries: SummarisedVectors,
    candidates: SummarisedVectors,
    pair_mask: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Restrict `pair_mask` to pairs whose score may lie between their query's `low` and `high`.

    The mask is a boolean matrix with one row per query.
    """
    dim, offset = queries.vectors.shape[1], 1
    # Summaries are single precision, so widen the range by more than their worst-case rounding error.
    tolerance = (
        (dim + 8)
        * 2.0**-22
        * queries.summaries[:, :1]
        * candidates.summaries[:, 0].max()
    )
    low = np.float32(low[:, None] - tolerance)
    high = np.float32(high[:, None] + tolerance)
    for starts in segment_starts(dim):
        if not pair_mask.any():
            break
        mean_cols = slice(offset, offset + len(starts))
        std_cols = slice(mean_cols.stop, mean_cols.stop + len(starts))
        centre = _inner_products(
            queries.summaries[:, mean_cols],
            candidates.summaries[:, mean_cols],
            pair_mask,
        )
        radius = _inner_products(
            queries.summaries[:, std_cols], candidates.summaries[:, std_cols], pair_mask
        )
        pair_mask = pair_mask & (centre + radius >= low) & (centre - radius <= high)
        offset = std_cols.stop
    return pair_mask


def exact_scores(
    queries: SummarisedVectors, candidates: SummarisedVectors, pair_mask: np.ndarray
) -> np.ndarray:
    """Return a matrix containing the exact integer inner products of the pairs in `pair_mask`."""
    score_bound = float(queries.summaries[:, 0].max()) * float(
        candidates.summaries[:, 0].max()
    )
    # float64 multiplication is much faster than int64, and is exact below this limit.
    dtype = np.float64 if score_bound < 2**52 else np.int64
    scores = _inner_products(
        queries.vectors.astype(dtype), candidates.vectors.astype(dtype), pair_mask
    )
    return scores.astype(np.int64)


def _inner_products(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> np.ndarray:
    if np.count_nonzero(pair_mask) >= _DENSITY_THRESHOLD * pair_mask.size:
        return left @ right.T
    products, (left_indices, right_indices) = np.zeros(
        pair_mask.shape, left.dtype
    ), np.nonzero(pair_mask)
    products[left_indices, right_indices] = np.einsum(
        "ij,ij->i", left[left_indices], right[right_indices]
    )
    return products
