"""Inverted file (IVF) index over offers: assign vectors to cells and select cells to probe."""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

_MAX_SCORES_PER_BATCH = 2**20
_BISECTION_STEPS = 14


def _normal_survival(z_scores: np.ndarray) -> np.ndarray:
    """Approximate the normal survival function with the logistic fit of Bowling et al. (2009)."""
    z = z_scores.clip(-7, 7)
    return 1 / (1 + np.exp(z * (1.5976 + 0.07056 * z * z)))


@dataclass(frozen=True)
class IvfCells:
    """IVF cells over unit vectors.

    ``centres`` holds the centroids, ``sizes`` the cell sizes and ``scatter`` the within-cell
    covariance. The ``metric`` matrix defines the distance between vectors.
    """

    metric: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray | None = None
    scatter: np.ndarray | None = None

    def _portions(self, num_rows: int) -> list[np.ndarray]:
        return np.array_split(
            np.arange(num_rows),
            1 + num_rows * len(self.centres) // _MAX_SCORES_PER_BATCH,
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        projected_centroids = self.centres @ self.metric
        offsets = (projected_centroids * self.centres).sum(axis=1) / 2
        batches = self._portions(len(vectors))
        return np.concatenate(
            [
                (vectors[indices] @ projected_centroids.T - offsets).argmax(axis=1)
                for indices in batches
            ]
        )

    def worth_searching(
        self, user_vectors: np.ndarray, k: int, recall: float
    ) -> np.ndarray:
        """Select the cells to probe to reach the target ``recall`` of each user's top ``k`` offers.

        Returns an array with one (user, cell) index pair per column.

        A user's scores within a cell are modelled as normally distributed around the centroid's
        score. This gives an estimate of the ``k``-th highest score and of how many offers exceed it
        in each cell. The higher a user's within-cell score variance, the more cells are probed.
        """
        probes = []
        for indices in self._portions(len(user_vectors)):
            user_batch = user_vectors[indices]
            means = (user_batch @ self.centres.T).astype(np.float32)
            std = np.sqrt(
                (user_batch @ self.scatter * user_batch)
                .sum(axis=1, keepdims=True)
                .clip(1e-7)
            )
            std = std.astype(np.float32)
            threshold = np.zeros((len(indices), 1), np.float32)
            for step in range(_BISECTION_STEPS):
                expected_hits = _normal_survival((threshold - means) / std) * self.sizes
                threshold += (
                    np.sign(expected_hits.sum(axis=1, keepdims=True) - k) / 2**step
                )
            order = np.argsort(-means, axis=1, kind="stable")
            expected_hits = np.take_along_axis(expected_hits, order, axis=1)
            sizes = self.sizes[order]
            target_hits = recall * expected_hits.sum(axis=1, keepdims=True)
            should_probe = expected_hits.cumsum(axis=1) - expected_hits < target_hits
            should_probe |= sizes.cumsum(axis=1) - sizes < k
            probes.append([indices[np.nonzero(should_probe)[0]], order[should_probe]])
        return np.hstack(probes)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
