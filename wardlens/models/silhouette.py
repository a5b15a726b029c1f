"""Approximate Euclidean silhouette scores in linear time, with a guaranteed error bound.

The exact silhouette needs all pairwise distances, and MLlib's optimization only applies to squared
distance. Here one pass splits each cluster into cells, and a second scores each point against those
cells and bounds its error. The cells are refined until the mean error bound is within tolerance.
The number of cells needed depends on the distribution of the points, not on how many there are.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.models import kernels
from wardlens.models.kmeans import Clustering
from wardlens.models.point_cloud import Cells, PointCloud

MEAN_DIGITS = 4

_INITIAL_CELLS = 256
_REFINEMENT_FACTOR = 4


class SilhouetteResult(NamedTuple):
    """Per-row silhouette scores, their mean, and a bound on their mean absolute error."""

    column: Column
    mean: float | None
    error_bound: float


def compute_silhouettes(
    cloud: PointCloud, clusterings: Sequence[Clustering], max_error: float = 0.02
) -> list[SilhouetteResult]:
    """Score all clusterings in shared passes. Scores are null with fewer than two clusters."""
    results = [SilhouetteResult(F.lit(None).cast("double"), None, 0.0)] * len(
        clusterings
    )
    pending = {
        i: c.centres for i, c in enumerate(clusterings) if len(c.groups.sizes) > 1
    }
    target_cells = _INITIAL_CELLS
    while pending:
        landmarks = cloud.landmarks(target_cells)
        cell_stats = cloud.cells(
            [[centroids, landmarks] for centroids in pending.values()]
        )
        scores = [
            _silhouette_column(cloud, *pair)
            for pair in zip(pending.values(), cell_stats)
        ]
        mean_exprs = (
            F.array(
                F.round(F.avg(score["estimate"]), MEAN_DIGITS), F.avg(score["error"])
            )
            for score in scores
        )
        for i, score, (mean, error_bound) in zip(
            list(pending), scores, cloud.points.agg(*mean_exprs).first()
        ):
            results[i] = SilhouetteResult(score["estimate"], mean, error_bound)
            # With fewer landmarks than requested, each cell is one point and the result is exact.
            if error_bound <= max_error or len(landmarks) < target_cells:
                del pending[i]
        target_cells *= _REFINEMENT_FACTOR
    return results


def _silhouette_column(
    cloud: PointCloud, cluster_centroids: np.ndarray, cells: Cells
) -> Column:
    cell_centroids = cells.centroids
    variances = cells.variances
    kernel = kernels.silhouettes
    member_counts = (
        np.eye(len(cluster_centroids))[cells.labels[:, 0]] * cells.sizes[:, None]
    )

    @F.arrow_udf("estimate double, error double")
    def silhouette(*cluster_and_coordinates: pa.Array) -> pa.Array:
        return kernel(
            cell_centroids, variances, member_counts, *cluster_and_coordinates
        )

    return silhouette(cloud.nearest(cluster_centroids), *cloud.columns)
