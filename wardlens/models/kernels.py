"""NumPy kernels that clustering tasks run on Arrow batches."""

import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Multiplied by the centre index and added to the squared distance, so that ties resolve to the
# lowest index despite floating-point noise.
TIE_MARGIN = 1e-13

# Points per block, which limits each distance matrix to a few megabytes.
_BLOCK_ROWS = 2048

# Points within this squared distance of a centre count as duplicates of it and are never sampled.
_SAME_POINT_TOLERANCE = 100 * TIE_MARGIN


class SeedRequest(NamedTuple):
    """A request to sample points far from `centres`. `stream` seeds an independent RNG stream."""

    centres: np.ndarray
    stream: tuple[int, ...]


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances with shape (n_points, n_centres)."""
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
    right = np.vstack([-2 * centres.T, np.ones(len(centres)), (centres**2).sum(axis=1)])
    distances = left @ right
    return np.maximum(distances, 0, out=distances)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    scores = points @ (-2 * centres.T)
    scores += (centres**2).sum(axis=1) + TIE_MARGIN * np.arange(len(centres))
    return scores.argmin(axis=1)


def race(
    draws: Sequence[SeedRequest], trials: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's inertia for each draw and sample one candidate point per trial.

    Uses weighted reservoir sampling: each point gets an exponential priority whose rate is its
    squared distance to the nearest centre, so taking the minimum samples with that weight.
    Priorities derive from the key hash in the last column, so they do not depend on partitioning.
    """
    seed_sequences = (np.random.SeedSequence(draw.stream) for draw in draws)
    salts = [
        seq.generate_state(trials, np.uint64)[:, None] | np.uint64(1)
        for seq in seed_sequences
    ]
    inertias = np.zeros(len(draws))
    min_priorities = np.full((len(draws), trials), np.inf)
    samples = np.zeros((*min_priorities.shape, draws[0].centres.shape[1]))
    for batch in batches:
        *coordinates, hashes = (column.to_numpy() for column in batch.columns)
        points = np.stack(coordinates)
        for i, (draw, salt) in enumerate(zip(draws, salts)):
            sq_distances = [
                ((points - centre[:, None]) ** 2).sum(axis=0) for centre in draw.centres
            ]
            weights = (
                np.min(sq_distances, axis=0) if sq_distances else np.ones(len(hashes))
            )
            inertias[i] += weights.sum()
            exp_variates = -np.log((hashes.view(np.uint64) * salt + 1.0) / 2.0**64)
            priorities = np.where(
                weights > _SAME_POINT_TOLERANCE,
                exp_variates / np.maximum(weights, _SAME_POINT_TOLERANCE),
                np.inf,
            )
            is_new_min = priorities.min(axis=1) < min_priorities[i]
            min_priorities[i, is_new_min] = priorities.min(axis=1)[is_new_min]
            samples[i, is_new_min] = points.T[priorities.argmin(axis=1)[is_new_min]]
    columns = [
        np.arange(min_priorities.size),
        inertias.repeat(trials),
        min_priorities.ravel(),
    ]
    point_column = pa.array(list(samples.reshape(min_priorities.size, -1)))
    yield pa.record_batch(
        [*columns, point_column], ["trial", "inertia", "time", "point"]
    )


def sum_cells(
    grids: Sequence[Sequence[np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into a count, sum of squares and coordinate sums per non-empty cell.

    A grid is a list of centre sets; a point's cell is given by its nearest centre in each set.
    """
    shapes = [[len(centres) for centres in grid] for grid in grids]
    num_moments = 2 + grids[0][0].shape[1]
    totals = [np.zeros((num_moments, math.prod(shape))) for shape in shapes]
    centre_sets = {id(centres): centres for grid in grids for centres in grid}
    for batch in batches:
        for points in _split_into_blocks(batch.columns[:-1]):
            moments = np.vstack(
                [np.ones(len(points)), (points**2).sum(axis=1), points.T]
            )
            labels = {
                set_id: nearest(points, centres)
                for set_id, centres in centre_sets.items()
            }
            for grid, shape, total in zip(grids, shapes, totals):
                cell_ids = np.ravel_multi_index(
                    [labels[id(centres)] for centres in grid], shape
                )
                total += [
                    np.bincount(cell_ids, moment, total.shape[1]) for moment in moments
                ]
    grid_ids = np.concatenate(
        [np.full(t.shape[1], grid_id) for grid_id, t in enumerate(totals)]
    )
    cell_ids = np.concatenate([np.arange(total.shape[1]) for total in totals])
    sums = np.hstack(totals)
    non_empty = sums[0] > 0
    columns = [column[non_empty] for column in (grid_ids, cell_ids, *sums)]
    yield pa.record_batch(
        columns, ["grid", "cell", *(f"m{i}" for i in range(num_moments))]
    )


def silhouettes(
    centroids: np.ndarray,
    variances: np.ndarray,
    members: np.ndarray,
    groups: pa.Array,
    *coordinates: pa.Array,
) -> pa.Array:
    """Return each point's silhouette `estimate` and an upper bound on its `error`.

    `members[cell, group]` is the point count per cell and cluster. The mean distance to a cell lies
    between the centroid distance d and sqrt(d**2 + variance). To second order, only the variance
    orthogonal to the direction of the centroid contributes, so the estimate omits one dimension.
    """
    variance_factors = (0, 1 - 1 / centroids.shape[1], 1)
    sq_distances = (
        squared_distances(points, centroids)
        for points in _split_into_blocks(coordinates, 256)
    )
    distance_sums = np.hstack(
        [
            [
                np.sqrt(block + factor * variances) @ members
                for factor in variance_factors
            ]
            for block in sq_distances
        ]
    )
    sizes = members.sum(axis=0)
    is_own_cluster = groups.to_numpy()[:, None] == np.arange(len(sizes))
    num_peers = is_own_cluster @ sizes - 1
    intra_dist = distance_sums[:, is_own_cluster] / np.maximum(num_peers, 1)
    # Reverse the bounds: the lowest intra- and highest inter-cluster distance give the upper bound.
    inter_dist = np.where(
        is_own_cluster | (sizes == 0),
        np.inf,
        distance_sums[::-1] / np.maximum(sizes, 1),
    ).min(axis=2)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (num_peers > 0) & (max_dist > 0)
    high, estimate, low = np.divide(
        inter_dist - intra_dist, max_dist, out=0 * max_dist, where=is_defined
    )
    error = np.maximum(high - estimate, estimate - low)
    return pa.StructArray.from_arrays([estimate, error], ["estimate", "error"])


def _split_into_blocks(
    columns: Sequence[pa.Array], block_size: int = _BLOCK_ROWS
) -> list[np.ndarray]:
    points = np.column_stack([column.to_numpy() for column in columns])
    return np.split(points, range(block_size, len(points), block_size))
