"""The inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector has its own codebook, and a pair of codewords defines a cell. A search
probes cells in order of distance using the multi-sequence algorithm, up to `slack` beyond the
nearest cell. The slack is calibrated to the smallest value that achieves a target recall for
neighbours exactly at the similarity threshold. Codewords are sorted to preserve locality, so each
square tile of the grid is a compact group of cells.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_LLOYD_ITERATIONS = 10
_CALIBRATION_PAIRS = 50_000
_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a search margin (`slack`), in squared distance beyond the nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        codewords: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "MultiIndex":
        """Train the codebooks on a sample of unit vectors and calibrate the slack on a holdout.

        The holdout avoids bias: training vectors lie deeper inside their cells than unseen ones.
        """
        rng = np.random.default_rng(seed)
        holdout_size = len(sample) // 5
        halves = np.array_split(sample[holdout_size:], 2, axis=1)
        index = cls(tuple(_fit_codebook(half, codewords, rng) for half in halves))
        required_slacks = [
            index._detours(
                *_sample_threshold_pairs(sample[: max(1, holdout_size)], threshold, rng)
            )
            for _ in range(0, _CALIBRATION_PAIRS, _BLOCK_ROWS)
        ]
        return replace(
            index,
            slack=float(np.quantile(np.concatenate(required_slacks), recall)) + 1e-9,
        )

    @property
    def width(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector index and cell id of every probe, each unit vector's own cell first."""
        probes = []
        for start in range(0, len(vectors), _BLOCK_ROWS):
            halves = map(
                self._within_slack, self._excess(vectors[start : start + _BLOCK_ROWS])
            )
            (rows, row_excess), (columns, column_excess) = halves
            query_ids, row_rank, column_rank = multi_sequence(
                row_excess, column_excess, self.slack
            )
            cells = (
                rows[query_ids, row_rank] * len(self.codebooks[1])
                + columns[query_ids, column_rank]
            )
            probes.append((query_ids + start, cells))
        return tuple(np.hstack(probes))

    def groups(self, cells: np.ndarray, tiles_per_side: np.ndarray) -> np.ndarray:
        """Return each cell's tile id, with the grid split into `tiles_per_side` tiles per axis."""
        height, width = map(len, self.codebooks)
        return (
            cells // width * tiles_per_side // height * tiles_per_side
            + cells % width * tiles_per_side // width
        )

    def _within_slack(self, excess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's k nearest codewords and their excess distances.

        k is the largest number of codewords within the slack for any vector in the batch.
        """
        k = (excess <= self.slack).sum(axis=1).max()
        nearest = np.argsort(excess, axis=1, kind="stable")[:, :k]
        return nearest, np.take_along_axis(excess, nearest, axis=1)

    def _excess(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, per half, each vector's squared distances to the codewords minus their minimum."""
        resized = np.zeros((len(vectors), self.width))
        resized[:, : vectors.shape[1]] = vectors[:, : self.width]
        distances = map(
            _shifted_squared_distances,
            np.array_split(resized, 2, axis=1),
            self.codebooks,
        )
        return [table - table.min(axis=1, keepdims=True) for table in distances]

    def _detours(self, queries: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return the minimum slack each query needs to probe its neighbour's cell."""
        halves = zip(self._excess(queries), self._excess(neighbours))
        return sum(
            query[np.arange(len(query)), neighbour.argmin(axis=1)]
            for query, neighbour in halves
        )


def multi_sequence(first: np.ndarray, second: np.ndarray, limit: float) -> np.ndarray:
    """For each pair of sorted rows, list the index pairs by ascending sum, up to `limit`.

    Returns three rows: the query index, the index into `first` and the index into `second`. All
    queries advance in lockstep, each popping the smallest sum from its frontier.
    """
    second = np.pad(second.astype(float), ((0, 0), (0, 1)), constant_values=np.inf)
    frontier = first + second[:, :1]
    next_column = np.zeros(first.shape, np.int64)
    query_ids, steps = np.arange(len(first)), []
    while len(query_ids):
        rows = frontier[query_ids].argmin(axis=1)
        within_limit = frontier[query_ids, rows] <= limit
        query_ids = query_ids[within_limit]
        rows = rows[within_limit]
        columns = next_column[query_ids, rows]
        steps.append((query_ids, rows, columns))
        next_column[query_ids, rows] = columns + 1
        frontier[query_ids, rows] = (
            first[query_ids, rows] + second[query_ids, columns + 1]
        )
    steps = np.hstack(steps)
    return steps[:, np.argsort(steps[0], kind="stable")]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero, finite rows to unit length without overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _shifted_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the squared distances to the codewords, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _fit_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    chunks = np.array_split(points, math.ceil(len(points) / _BLOCK_ROWS))
    for _ in range(_LLOYD_ITERATIONS):
        nearest = np.concatenate(
            [
                _shifted_squared_distances(chunk, codebook).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(nearest, minlength=len(codebook))
        np.add.at(sums, nearest, points)
        codebook = sums[counts > 0] / counts[counts > 0, None]
    return _sort_spatially(codebook)


def _sort_spatially(points: np.ndarray) -> np.ndarray:
    """Sort points by recursively splitting them at the median of their first principal component."""
    if len(points) < 3:
        return points
    axis = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)[2][0]
    halves = np.array_split(points[np.argsort(points @ axis, kind="stable")], 2)
    return np.vstack([_sort_spatially(half) for half in halves])


def _sample_threshold_pairs(
    sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample queries and pair each with a synthetic neighbour at cosine similarity `threshold`.

    Each neighbour is the query rotated towards another sampled vector.
    """
    queries, targets = sample[rng.integers(len(sample), size=(2, _BLOCK_ROWS))]
    targets = targets + rng.normal(scale=1e-6, size=targets.shape)
    orthogonal = targets - (targets * queries).sum(axis=1, keepdims=True) * queries
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return queries, threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
