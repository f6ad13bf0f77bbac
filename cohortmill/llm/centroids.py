"""The in-memory part of a posting-list index: balanced centroids and their neighbour graph."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cohortmill.llm.arrays import lengths_to_offsets, chunk_slices, concat_ranges

SPLIT_PASSES = 4
REFINING_PASSES = 4
GRAPH_DEGREE = 24
# Minimum number of nearest visited centroids that a search expands.
BEAM_WIDTH = 32
# Number of top candidates that also probe centroids 2, 4, 8, ... positions away in hierarchy
# order, to escape local minima.
NUM_ENTRY_POINTS = 3
DISTANCE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class CentroidGraph:
    """An undirected nearest-neighbour graph of centroids.

    Centroids adjacent in hierarchy order are also linked, which keeps the graph connected
    regardless of how the data is clustered.
    """

    centroids: np.ndarray
    _link_offsets: np.ndarray
    _links: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_centroids: int, seed: int) -> CentroidGraph:
        """Fit a graph of up to ``num_centroids`` distinct centroids with similar cluster sizes."""
        centroids = np.array(
            _fit_balanced_centroids(points, num_centroids, np.random.default_rng(seed))
        )
        for _ in range(REFINING_PASSES):
            labels = find_nearest_centroids(points, centroids, 1)[0][:, 0]
            sizes = np.bincount(labels)
            sums = np.column_stack(
                [np.bincount(labels, component) for component in points.T]
            )
            centroids = sums[sizes > 0] / sizes[sizes > 0, None]

        nodes = np.arange(len(centroids))
        nearest, _ = find_nearest_centroids(centroids, centroids, GRAPH_DEGREE)
        neighbours = np.column_stack([nearest, np.roll(nodes, 1)])
        edges = np.stack([np.repeat(nodes, neighbours.shape[1]), neighbours.ravel()])
        sources, targets = np.unique(np.hstack([edges, edges[::-1]]), axis=1)
        return cls(centroids, lengths_to_offsets(np.bincount(sources)), targets)

    def assign(
        self, points: np.ndarray, max_replicas: int, closure_ratio: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each posting's point index, its list id, and whether that list is the nearest.

        Boundary points are replicated to lists whose centroids are within ``closure_ratio`` times
        the nearest distance. A list is pruned if its centroid is occluded by one already selected,
        since any query that reaches it would also reach the selected one.
        """
        list_ids, distances = find_nearest_centroids(
            points, self.centroids, max_replicas
        )
        is_selected = distances <= closure_ratio**2 * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            for closer_rank in range(rank):
                delta = (
                    self.centroids[list_ids[:, rank]]
                    - self.centroids[list_ids[:, closer_rank]]
                )
                is_occluded = (
                    distances[:, closer_rank] + (delta**2).sum(axis=1)
                    <= distances[:, rank]
                )
                is_selected[:, rank] &= ~(is_selected[:, closer_rank] & is_occluded)
        rows, ranks = np.nonzero(is_selected)
        return rows, list_ids[rows, ranks], ranks == 0

    def search(
        self, query: np.ndarray, ratio: float, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search for ``query``, returning visited centroids and distances, nearest first.

        The search starts from evenly spaced centroids. It expands the ``beam_width`` nearest, plus
        any within ``ratio`` times the best distance, until none remain to be expanded.
        """
        num_centroids = len(self.centroids)
        is_visited = np.zeros(num_centroids, bool)
        visited = np.empty(0, np.int64)
        distances = np.empty(0)
        is_expanded = np.empty(0, bool)
        candidates = np.arange(0, num_centroids, int(num_centroids**0.5) // 2 + 1)
        skip_offsets = np.outer(
            [2, -2], 1 << np.arange(num_centroids.bit_length() - 1)
        ).ravel()
        while True:
            is_visited[candidates] = True
            deltas = self.centroids[candidates] - query
            distances = np.concatenate(
                [distances, np.sqrt(np.einsum("ij,ij->i", deltas, deltas))]
            )
            order = np.argsort(distances, kind="stable")
            visited = np.concatenate([visited, candidates])[order]
            distances = distances[order]
            is_expanded = np.concatenate(
                [is_expanded, np.zeros(len(candidates), bool)]
            )[order]
            # Expand the top candidates before widening the beam, to focus work near the best match.
            num_within_ratio = np.searchsorted(
                distances, ratio * distances[0], side="right"
            )
            for width in (
                NUM_ENTRY_POINTS,
                max(beam_width, BEAM_WIDTH),
                num_within_ratio,
            ):
                if len(frontier := visited[:width][~is_expanded[:width]]):
                    break
            else:
                return visited, distances
            is_expanded[:width] = True
            starts = self._link_offsets[frontier]
            neighbours = self._links[
                concat_ranges(starts, self._link_offsets[frontier + 1] - starts)
            ]
            neighbours = np.concatenate(
                [
                    neighbours,
                    (visited[:NUM_ENTRY_POINTS, None] + skip_offsets).ravel()
                    % num_centroids,
                ]
            )
            candidates = np.unique(neighbours[~is_visited[neighbours]])


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest centroid indices and squared distances, nearest first."""
    k = min(k, len(centroids))
    indices = np.empty((len(points), k), np.int64)
    distances = np.empty((len(points), k))
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    for row_slice in chunk_slices(
        np.full(len(points), len(centroids)), DISTANCE_BATCH_SIZE
    ):
        distance_scores = half_squared_norms - points[row_slice] @ centroids.T
        rows = np.arange(len(distance_scores))
        for rank in range(k):
            indices[row_slice, rank] = nearest = distance_scores.argmin(axis=1)
            distances[row_slice, rank] = (
                (points[row_slice] - centroids[nearest]) ** 2
            ).sum(axis=1)
            distance_scores[rows, nearest] = np.inf
    return indices, distances


def _fit_balanced_centroids(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> list:
    """Return centroids of equal-sized clusters, using bisecting k-means with fixed split ratios."""
    if num_centroids == 1:
        return [points.mean(axis=0)]
    num_left = num_centroids // 2
    split_index = len(points) * num_left // num_centroids
    direction = rng.standard_normal(points.shape[1])
    for _ in range(SPLIT_PASSES):
        points = points[np.argsort(points @ direction, kind="stable")]
        direction = points[split_index:].mean(axis=0) - points[:split_index].mean(
            axis=0
        )
    left_centroids = _fit_balanced_centroids(points[:split_index], num_left, rng)
    return left_centroids + _fit_balanced_centroids(
        points[split_index:], num_centroids - num_left, rng
    )
