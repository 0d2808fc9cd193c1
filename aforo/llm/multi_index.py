"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector has its own codebook. A cell pairs one centroid from each, so ``k`` centroids
per half form a grid of ``k * k`` cells, and a vector's distance to a cell is the sum of two
distances. The multi-sequence algorithm yields cells in order of increasing distance without
evaluating the whole grid.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 12
_DISTANCES_PER_BATCH = 2**21


class MultiIndex(NamedTuple):
    """Equal-sized codebooks of centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, rng: np.random.Generator
    ) -> "MultiIndex":
        halves = np.hsplit(sample, [sample.shape[1] // 2])
        return cls(*(_fit_kmeans(half, num_centroids, rng) for half in halves))

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def nearest_cells(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's ``num_probes`` nearest cells, starting with its assigned cell."""
        batches = np.array_split(
            vectors, len(vectors) * len(self.first) // _DISTANCES_PER_BATCH + 1
        )
        return np.vstack(
            [
                np.column_stack([*islice(self.traverse(batch), num_probes)])
                for batch in batches
            ]
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one cell per vector at each step, in order of increasing distance."""
        k = len(self.first)
        vector_ids = np.arange(len(vectors))
        halves = np.hsplit(vectors, [self.first.shape[1]])
        distances = [
            _relative_squared_distances(half, centroids)
            for half, centroids in zip(halves, self)
        ]
        rows, columns = (np.argsort(half, axis=1, kind="stable") for half in distances)
        row_dists, column_dists = (np.sort(half, axis=1) for half in distances)
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)

        # Track the next unvisited cell in each row of the sorted grid, and pick the nearest.
        next_column = np.zeros(rows.shape, np.int32)
        frontier = row_dists + column_dists[:, :1]
        for step in range(k * k):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[vector_ids, row]
            yield rows[vector_ids, row] * k + columns[vector_ids, column]
            next_column[vector_ids, row] += 1
            frontier[vector_ids, row] = (
                row_dists[vector_ids, row] + column_dists[vector_ids, column + 1]
            )

    def depth_for(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        """Return the number of cells to probe to reach ``recall`` on the given vector pairs.

        A pair is found when either vector probes the other's assigned cell.
        """
        found = np.zeros(len(left), bool)
        for num_probes, cells in enumerate(
            zip(self.traverse(left), self.traverse(right)), 1
        ):
            if num_probes == 1:
                assigned_cells = cells
            found |= (cells[0] == assigned_cells[1]) | (cells[1] == assigned_cells[0])
            if found.sum() >= recall * len(found):
                break
        return num_probes


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which preserves the ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = _init_kmeans_plus_plus(points, k, rng)
    batches = np.array_split(points, len(points) * k // _DISTANCES_PER_BATCH + 1)
    for _ in range(_LLOYD_ITERATIONS):
        labels = np.concatenate(
            [
                _relative_squared_distances(batch, centroids).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=k)
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _init_kmeans_plus_plus(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise centroids with k-means++, so a cluster of near-duplicates gets only one."""
    indices = []
    min_distances = np.full(len(points), 4.0)
    squared_norms = (points**2).sum(axis=1)
    for _ in range(k):
        indices.append(rng.choice(len(points), p=min_distances / min_distances.sum()))
        min_distances = np.clip(
            squared_norms
            + _relative_squared_distances(points, points[indices[-1:]])[:, 0],
            1e-12,
            min_distances,
        )
    return points[indices]
