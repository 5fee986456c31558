"""The in-memory part of a vector index: balanced centroids and a nearest-neighbour graph for searching them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerflow.llm.arrays import concat_ranges, run_offsets

# A cluster with more centroids than the graph degree has no k-NN edge to another, so it needs its own entry points.
ENTRY_SPACING = 8
_MIN_ENTRY_POINTS = 16
_GRAPH_DEGREE = 16
_BEAM_WIDTH = 16
_CELLS_PER_BATCH = 1 << 21
_SPLIT_ROUNDS = 8


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of two matrices."""
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def fit_balanced_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the centroids of ``n_clusters`` equal-sized clusters, using bisecting k-means with fixed split sizes."""
    if n_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    n_left = len(points) * (n_clusters // 2) // n_clusters
    direction = points[0] - points[-1]
    for _ in range(_SPLIT_ROUNDS):
        left, right = np.split(np.argsort(points @ direction, kind="stable"), [n_left])
        direction = points[right].mean(axis=0) - points[left].mean(axis=0)
    splits = (np.sort(left), n_clusters // 2), (
        np.sort(right),
        n_clusters - n_clusters // 2,
    )
    return np.concatenate(
        [
            fit_balanced_centroids(points[rows], n_subclusters)
            for rows, n_subclusters in splits
        ]
    )


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    indices = []
    distances = []
    for batch in np.array_split(
        points, 1 + len(points) * len(centroids) // _CELLS_PER_BATCH
    ):
        pairwise = squared_distances(batch, centroids)
        nearest = np.argpartition(pairwise, k - 1, axis=1)[:, :k]
        nearest = np.take_along_axis(
            nearest,
            np.take_along_axis(pairwise, nearest, axis=1).argsort(axis=1),
            axis=1,
        )
        indices.append(nearest)
        distances.append(np.take_along_axis(pairwise, nearest, axis=1))
    return np.concatenate(indices), np.concatenate(distances)


@dataclass(frozen=True)
class CentroidGraph:
    """A k-NN graph of centroids. ``neighbours`` also includes a ring edge, which keeps the graph connected."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        ring = np.roll(np.arange(len(centroids)), -1)
        return cls(
            centroids,
            np.column_stack(
                [nearest_centroids(centroids, centroids, _GRAPH_DEGREE + 1)[0], ring]
            ),
        )

    def lists_of(
        self, points: np.ndarray, max_replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign points to posting lists and return the (point, list) index pairs.

        Each point is assigned to its nearest centroid, and boundary points are replicated to centroids within
        ``ratio`` times that squared distance. A centroid is skipped if it is closer to an already selected
        centroid than to the point, since those two lists would be searched together anyway.
        """
        nearest, distances = nearest_centroids(points, self.centroids, 2 * max_replicas)
        selected = distances <= ratio * distances[:, :1]
        for rank in range(1, nearest.shape[1]):
            for prev in range(rank):
                separation = (
                    (
                        self.centroids[nearest[:, rank]]
                        - self.centroids[nearest[:, prev]]
                    )
                    ** 2
                ).sum(axis=1)
                selected[:, rank] &= ~selected[:, prev] | (
                    separation >= distances[:, rank]
                )
        selected &= selected.cumsum(axis=1) <= max_replicas
        return np.nonzero(selected)[0], nearest[selected]

    def search(
        self, queries: np.ndarray, ratio: float, spacing: int = ENTRY_SPACING
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, list) index pairs whose centroid is within ``ratio`` times the best squared distance found.

        One in every ``spacing`` centroids is an entry point, so a spacing of 1 makes the search exhaustive.
        """
        n_batches = 1 + len(queries) * self.neighbours.size // _CELLS_PER_BATCH
        matches = []
        for rows in np.array_split(np.arange(len(queries)), n_batches):
            query_ids, centroid_ids = self._walk(queries[rows], ratio, spacing)
            matches.append([rows[query_ids], centroid_ids])
        return tuple(np.concatenate(matches, axis=1))

    def _walk(
        self, queries: np.ndarray, ratio: float, spacing: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search for all queries at once, expanding centroids that are within the ratio or in the beam."""
        n = len(self.centroids)
        entry_points = np.unique(
            np.linspace(0, n - 1, max(n // spacing, _MIN_ENTRY_POINTS)).astype(np.int64)
        )
        visited = np.zeros(len(queries) * n, bool)
        frontier = (np.arange(len(queries))[:, None] * n + entry_points).ravel()
        candidates = frontier[:0]
        distances = np.empty(0, np.float32)
        within_ratio = np.empty(0, bool)
        while len(frontier):
            visited[frontier] = True
            in_frontier = np.arange(len(candidates) + len(frontier)) >= len(candidates)
            candidates = np.append(candidates, frontier)
            distances = np.append(
                distances, self._distances(queries, *divmod(frontier, n))
            )
            within_ratio, keep_mask = _candidate_masks(
                candidates // n, distances, len(queries), ratio
            )
            query_ids, centroid_ids = divmod(candidates[keep_mask & in_frontier], n)
            candidates = candidates[keep_mask]
            distances = distances[keep_mask]
            within_ratio = within_ratio[keep_mask]
            reached = np.zeros_like(visited)
            reached[query_ids[:, None] * n + self.neighbours[centroid_ids]] = True
            frontier = np.flatnonzero(reached & ~visited)
        return divmod(candidates[within_ratio], n)

    def _distances(
        self, queries: np.ndarray, query_ids: np.ndarray, centroid_ids: np.ndarray
    ) -> np.ndarray:
        batches = np.array_split(
            np.arange(len(query_ids)),
            1 + len(query_ids) * queries.shape[1] // _CELLS_PER_BATCH,
        )
        diffs = (
            queries[query_ids[batch]] - self.centroids[centroid_ids[batch]]
            for batch in batches
        )
        return np.concatenate([np.einsum("ij,ij->i", diff, diff) for diff in diffs])


def _candidate_masks(
    query_ids: np.ndarray, distances: np.ndarray, n_queries: int, ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: candidates within ``ratio`` times their query's minimum distance, and those plus the beam.

    Ties for the beam are broken by input order.
    """
    min_distances = np.full(n_queries, np.inf, distances.dtype)
    np.minimum.at(min_distances, query_ids, distances)
    within_ratio = distances / np.maximum(min_distances, 1e-12)[query_ids] <= ratio
    # Only rank queries with too few candidates within the ratio; for the rest, those already cover the beam.
    needs_ranking = (
        np.bincount(query_ids[within_ratio], minlength=n_queries) < _BEAM_WIDTH
    )
    ranked = np.flatnonzero(needs_ranking[query_ids])
    ranked = ranked[np.lexsort((distances[ranked], query_ids[ranked]))]
    offsets = run_offsets(query_ids[ranked])
    keep_mask = within_ratio.copy()
    keep_mask[
        ranked[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), _BEAM_WIDTH))]
    ] = True
    return within_ratio, keep_mask
