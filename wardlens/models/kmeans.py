"""Distributed k-means that batches multiple restarts into shared passes over the data.

A model run needs 85 restarts. MLlib would fit them sequentially, with one Spark job per iteration
of each restart. Here all restarts advance together and each step is a single pass over all points:
one pass per centre for greedy k-means++ initialization, then one per Lloyd iteration until every
restart has converged.
"""

from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np

from wardlens.models.kernels import SeedRequest
from wardlens.models.point_cloud import Cells, PointCloud
from wardlens.runtime import cached

MAX_ITERATIONS = 300

# Convergence threshold on the fraction of points that are closer to another cluster's mean.
UNSETTLED_SHARE = 0.01

# Number of candidates that greedy k-means++ evaluates for each new centre.
_SEEDING_TRIALS = 3


class KMeansConfig(NamedTuple):
    """Parameters for one fit: the number of clusters `k` and the number of restarts `starts`."""

    k: int
    starts: int


class Clustering(NamedTuple):
    """Centres and the clusters formed by assigning each point to its nearest centre."""

    centres: np.ndarray
    groups: Cells

    @property
    def empty_groups(self) -> int:
        """The number of centres with no assigned points."""
        return len(self.centres) - len(self.groups.sizes)

    def means(self) -> np.ndarray:
        """Return the mean of each cluster. Empty clusters keep their current centre."""
        means = self.centres.copy()
        means[self.groups.labels[:, 0]] = self.groups.centroids
        return means


def fit_kmeans(cloud: PointCloud, configs: Sequence[KMeansConfig]) -> list[Clustering]:
    """Return the lowest-inertia clustering for each config, independent of the other configs.

    No cluster is empty. With fewer than `k` distinct points, each gets its own cluster.
    """
    with cached(cloud.points):
        initial_centres = _seed_centres(cloud, configs)
        if not len(initial_centres[0]):
            empty_cells = Cells(
                np.empty((0, 1), int), np.empty(0), initial_centres[0], np.empty(0)
            )
            return [Clustering(initial_centres[0], empty_cells) for _ in configs]
        converged = iter(_run_until_converged(cloud, initial_centres))
    return [
        _canonicalize_cluster_order(min(islice(converged, config.starts), key=_inertia))
        for config in configs
    ]


def run_lloyd(
    cloud: PointCloud,
    centres: np.ndarray,
    tolerance: float = 1e-4,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm from `centres` until their total squared shift is at most `tolerance`.

    Returns the final centres and the number of iterations, each of which is one pass over the data.
    """
    iterations, shift = 0, np.inf
    with cached(cloud.points):
        while len(centres) and shift > tolerance and iterations < max_iterations:
            means = Clustering(centres, *cloud.cells([[centres]])).means()
            shift = ((means - centres) ** 2).sum()
            centres, iterations = means, iterations + 1
    return centres, iterations


def _inertia(grouping: Clustering) -> float:
    # float32 rounds away summation noise, so equivalent restarts tie and the first is selected.
    return np.float32(grouping.groups.inertia)


def _seed_centres(
    cloud: PointCloud, configs: Sequence[KMeansConfig]
) -> list[np.ndarray]:
    """Initialize the centres of every restart with greedy k-means++.

    Each pass finds the candidate centre that most reduces a restart's inertia, and also samples
    the next round of candidates for each possible choice.
    """
    restarts = [(config.k, i) for config in configs for i in range(config.starts)]
    initial_centres = [np.empty((0, len(cloud.columns)))] * len(restarts)
    pending = {
        restart_id: [centres] for restart_id, centres in enumerate(initial_centres)
    }
    while pending:
        requests = [
            SeedRequest(centres, (*restarts[restart_id], len(centres)))
            for restart_id, centre_sets in pending.items()
            for centres in centre_sets
        ]
        results = iter(cloud.draw(requests, _SEEDING_TRIALS))
        next_pending = {}
        for restart_id, centre_sets in pending.items():
            inertias, candidates = zip(*islice(results, len(centre_sets)))
            best = np.argmin(np.float32(inertias))
            initial_centres[restart_id] = centre_sets[best]
            if len(centre_sets[best]) < restarts[restart_id][0] and len(
                candidates[best]
            ):
                next_pending[restart_id] = [
                    np.vstack([centre_sets[best], point]) for point in candidates[best]
                ]
        pending = next_pending
    return initial_centres


def _run_until_converged(
    cloud: PointCloud, starts: Sequence[np.ndarray]
) -> list[Clustering]:
    """Run Lloyd iterations for all restarts in shared passes until few points would be reassigned."""
    clusterings = list(
        map(Clustering, starts, cloud.cells([[centres] for centres in starts]))
    )
    active = dict(enumerate(clusterings))
    for _ in range(MAX_ITERATIONS):
        grids = {
            i: [previous.centres, _update_centres(cloud, previous)]
            for i, previous in active.items()
        }
        for (i, (_, centres)), transitions in zip(
            grids.items(), cloud.cells(list(grids.values()))
        ):
            reassigned_fraction = np.average(
                np.not_equal(*transitions.labels.T), weights=transitions.sizes
            )
            if (
                reassigned_fraction < UNSETTLED_SHARE
                and not clusterings[i].empty_groups
            ):
                del active[i]
            else:
                clusterings[i] = active[i] = Clustering(
                    centres, transitions.by_last_label()
                )
        if not active:
            return clusterings
    raise RuntimeError(f"k-means has not settled after {MAX_ITERATIONS} steps")


def _update_centres(cloud: PointCloud, grouping: Clustering) -> np.ndarray:
    """Return the cluster means, reinitializing empty clusters by k-means++ sampling."""
    centres = grouping.groups.centroids
    for cluster_id in np.setdiff1d(
        np.arange(len(grouping.centres)), grouping.groups.labels
    ):
        ((_, new_centre),) = cloud.draw([SeedRequest(centres, (cluster_id,))], 1)
        centres = np.vstack([centres[:cluster_id], new_centre, centres[cluster_id:]])
    return centres


def _canonicalize_cluster_order(grouping: Clustering) -> Clustering:
    """Sort clusters by centroid, so restarts that find the same clusters label them identically."""
    labels, *cluster_stats = grouping.groups
    order = np.lexsort(grouping.groups.centroids.round(9).T[::-1])
    return Clustering(
        grouping.centres[order], Cells(labels, *(stat[order] for stat in cluster_stats))
    )
