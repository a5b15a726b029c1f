"""A distributed point set with sampling and aggregation operations for clustering."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.models import kernels


class Cells(NamedTuple):
    """Summary statistics for the non-empty cells of a grid, with one array row per cell."""

    labels: np.ndarray
    """The index of the cell's nearest centre in each of the grid's centre sets."""
    sizes: np.ndarray
    centroids: np.ndarray
    variances: np.ndarray
    """The mean squared distance of the cell's points to its centroid."""

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each point to its cell's centroid."""
        return float(self.sizes @ self.variances)

    def by_last_label(self) -> "Cells":
        """Merge cells that share a label in the grid's last centre set."""
        labels, inverse = np.unique(self.labels[:, -1], return_inverse=True)
        member_counts = (inverse == np.arange(len(labels))[:, None]) * self.sizes
        sizes = member_counts.sum(axis=1)
        centroids = member_counts @ self.centroids / sizes[:, None]
        mean_sq_distances = self.variances + (
            (self.centroids - centroids[inverse]) ** 2
        ).sum(axis=1)
        return Cells(
            labels[:, None], sizes, centroids, member_counts @ mean_sq_distances / sizes
        )


@dataclass(frozen=True, eq=False)
class PointCloud:
    """The rows of `table` as points, with standardized feature `columns` and a unique `key`."""

    table: DataFrame
    columns: Sequence[str]
    key: str
    seed: int = 42

    @cached_property
    def points(self) -> DataFrame:
        """The coordinates and a seeded hash of the key, the only columns that the kernels read."""
        return self.table.select(
            *self.columns, F.xxhash64(self.key, F.lit(self.seed)).alias("_hash")
        )

    def count_distinct(self) -> int:
        """Return the number of distinct points."""
        return self.table.select(*self.columns).distinct().count()

    def landmarks(self, count: int) -> np.ndarray:
        """Sample up to `count` distinct points to use as the centres of Voronoi cells.

        Sampling uses a hash of the key, so it does not depend on partitioning. Half of the weight is
        uniform and half is proportional to the squared distance from the mean, so outliers get their
        own cells (Bachem, Lucic and Krause, "Scalable k-Means Clustering via Lightweight
        Coresets", 2018).
        """
        uniform_sql = (
            f"(shiftrightunsigned(xxhash64({self.key}, {self.seed}), 11) + 1) / {2**53}"
        )
        weight_sql = " + ".join(f"1 + {name} * {name}" for name in self.columns)
        sample_df = (
            self.table.groupBy(*self.columns)
            .agg(F.expr(f"min(-ln({uniform_sql})) / ({weight_sql}) AS _draw"))
            .orderBy("_draw", *self.columns)
            .limit(count)
            .drop("_draw")
        )
        return np.array(sample_df.collect(), dtype=float).reshape(-1, len(self.columns))

    def draw(
        self, requests: Sequence[kernels.SeedRequest], trials: int
    ) -> list[tuple[float, np.ndarray]]:
        """Compute each request's inertia and sample `trials` k-means++ candidates in one pass.

        Nothing is sampled if every point coincides with a centre. Tasks shuffle one row per trial.
        """
        schema = "trial bigint, inertia double, time double, point array<double>"
        partials_df = self.points.mapInArrow(
            partial(kernels.race, requests, trials), schema
        )
        totals_df = partials_df.groupBy("trial").agg(
            F.sum("inertia"), F.min(F.struct("time", "point"))
        )
        inertias = [0.0] * len(requests)
        samples = [[] for _ in requests]
        for trial, inertia, (priority, point) in sorted(totals_df.collect()):
            inertias[trial // trials] = inertia
            samples[trial // trials] += [point] if priority < np.inf else []
        return list(
            zip(
                inertias,
                (np.reshape(sample, (-1, len(self.columns))) for sample in samples),
            )
        )

    def cells(self, grids: Sequence[Sequence[np.ndarray]]) -> list[Cells]:
        """Aggregate the points by cell for every grid in one pass (see `kernels.sum_cells`).

        Tasks shuffle one row per non-empty cell, so the result is bounded by the grid sizes.
        """
        moment_columns = [f"m{i}" for i in range(2 + len(self.columns))]
        schema = ", ".join(
            ["grid bigint", "cell bigint", *(f"{m} double" for m in moment_columns)]
        )
        partials_df = self.points.mapInArrow(partial(kernels.sum_cells, grids), schema)
        rows = np.array(
            sorted(partials_df.groupBy("grid", "cell").sum(*moment_columns).collect())
        )
        return [
            _rows_to_cells(rows[rows[:, 0] == grid_id], grid)
            for grid_id, grid in enumerate(grids)
        ]

    def nearest(self, centres: np.ndarray) -> Column:
        """Return a column with the index of each row's nearest centre, consistent with `cells`."""
        score_exprs = (
            f"({self._squared_distance(centre)} + {kernels.TIE_MARGIN * i}D, {i})"
            for i, centre in enumerate(centres)
        )
        candidates_sql = f"cast(array({', '.join(score_exprs)}) AS array<struct<score: double, number: int>>)"
        return F.expr(f"array_min({candidates_sql}).number")

    def distance_to_nearest(self, centres: np.ndarray) -> Column:
        """Return a column with each row's Euclidean distance to its nearest centre."""
        return F.expr(
            f"sqrt(array_min(array({', '.join(map(self._squared_distance, centres))})))"
        )

    def _squared_distance(self, centre: np.ndarray) -> str:
        return " + ".join(
            f"pow({name} - ({coord}D), 2)" for name, coord in zip(self.columns, centre)
        )


def _rows_to_cells(rows: np.ndarray, grid: Sequence[np.ndarray]) -> Cells:
    cell_ids = rows[:, 1].astype(int)
    sizes = rows[:, 2]
    sum_squares = rows[:, 3]
    sums = rows[:, 4:]
    labels = np.column_stack(
        np.unravel_index(cell_ids, [len(centres) for centres in grid])
    )
    centroids = sums / sizes[:, None]
    variances = np.maximum(sum_squares / sizes - (centroids**2).sum(axis=1), 0)
    return Cells(labels, sizes, centroids, variances)
