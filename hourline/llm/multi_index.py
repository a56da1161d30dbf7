"""The quantiser of an inverted multi-index (Babenko and Lempitsky 2012), for inner products."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_STEPS = 15


@dataclass(frozen=True)
class Quantiser:
    """A codebook for each half of a vector. A cell is a pair of centroids, one from each."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int, seed: int) -> Quantiser:
        """Run k-means on each half of the sampled vectors."""
        random = np.random.default_rng(seed)
        return cls(*(_kmeans(half, centroids, random) for half in np.hsplit(sample, 2)))

    @property
    def n_cells(self) -> int:
        """The number of centroid pairs."""
        return len(self.front) * len(self.back)

    @property
    def dimensions(self) -> int:
        """The even length to which vectors are padded."""
        return 2 * self.front.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        front, back = np.hsplit(vectors, 2)
        return _nearest(front, self.front) * len(self.back) + _nearest(back, self.back)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """The cells by rising sum of their halves' distances, the negated inner products.

        Both codebooks are sorted by distance. The heap holds the frontier of that grid, at most
        one pair per row, so only the cells that are asked for are ever looked at.
        """
        halves = zip((self.front, self.back), np.split(query, 2))
        (rows, down), (columns, across) = (
            _ranked(-(book @ half)) for book, half in halves
        )
        frontier = [(down[0] + across[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier, (down[row] + across[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(frontier, (down[row + 1] + across[0], row + 1, 0))


def best_entries(
    queries: np.ndarray,
    entries: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, entry and exact score of each query's `k` best, ties to the smaller id.

    `scores` holds matrix products, or minus infinity where an entry is no candidate. Their last
    bits depend on the shape of the matrices, so those near the top are summed again in order.
    """
    place = max(scores.shape[1] - k, 0)
    rounding = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(entries, axis=1).max()
    )
    bar = np.partition(scores, place, axis=1)[:, place] - rounding
    query, entry = np.nonzero((scores >= bar[:, None]) & (scores > -np.inf))
    exact = np.zeros(len(query))
    for dimension in range(queries.shape[1]):
        exact += queries[query, dimension] * entries[entry, dimension]
    order = np.lexsort((ids[entry], -exact, query))
    best = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
    return query[best], entry[best], exact[best]


def _ranked(distances: np.ndarray) -> tuple[list[int], list[float]]:
    order = np.argsort(distances, kind="stable")
    return order.tolist(), distances[order].tolist()


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    lengths = (centroids**2).sum(axis=1)
    parts = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [(lengths - 2 * part @ centroids.T).argmin(axis=1) for part in parts]
    )


def _kmeans(points: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    centroids = points[
        random.choice(len(points), min(count, len(points)), replace=False)
    ]
    for _ in range(_KMEANS_STEPS):
        owner = _nearest(points, centroids)
        sizes = np.bincount(owner, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(owner, axis, len(centroids)) for axis in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
