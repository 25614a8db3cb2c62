"""The in-memory part of the vector index: centroids of balanced clusters, and a graph for searching them."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from chartcoder.llm.arrays import ranks_in_runs, run_start_mask

_SPLIT_ITERATIONS = 6
_KMEANS_ITERATIONS = 6
_GRAPH_DEGREE = 24
_BEAM_WIDTH = 16
_MAX_MATRIX_CELLS = 2**22


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + np.square(others).sum(axis=1)
    )


def _split_row_blocks(points: np.ndarray, n_columns: int) -> list[np.ndarray]:
    return np.array_split(points, -(-len(points) * n_columns // _MAX_MATRIX_CELLS))


def _bisect_clusters(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the means of equal-sized clusters, found by size-constrained bisecting k-means."""
    if n_clusters == 1:
        return [points.mean(axis=0)]
    n_left = n_clusters // 2
    split_index = len(points) * n_left // n_clusters
    direction = rng.normal(size=points.shape[1]).astype(points.dtype)
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect_clusters(left, n_left, rng) + _bisect_clusters(
        right, n_clusters - n_left, rng
    )


def _l2_normalise(points: np.ndarray) -> np.ndarray:
    return points / np.maximum(
        np.linalg.norm(points, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit roughly balanced unit-norm centroids to unit vectors: balanced bisection, then a few k-means iterations."""
    centroids = _l2_normalise(np.array(_bisect_clusters(points, n_clusters, rng)))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                (block @ centroids.T).argmax(axis=1)
                for block in _split_row_blocks(points, n_clusters)
            ]
        )
        np.add.at(centroids, assignments, points)
        centroids = _l2_normalise(centroids)
    return centroids


class CentroidMatches(NamedTuple):
    """Point-to-centroid matches, sorted by point and then by squared distance."""

    point: np.ndarray
    centroid: np.ndarray
    distance: np.ndarray

    def take(self, selection: np.ndarray) -> Self:
        return CentroidMatches(*(values[selection] for values in self))

    def nearest(self) -> np.ndarray:
        """Return, for each match, the index of the nearest match for the same point."""
        return np.arange(len(self.point)) - ranks_in_runs(self.point)

    def ratios(self) -> np.ndarray:
        """Return each distance divided by the distance to the point's nearest centroid."""
        return self.distance / self.distance[self.nearest()]


def _select_diverse_neighbours(
    centroids: np.ndarray, candidates: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidates kept by relative neighbourhood pruning. Each row must be sorted nearest first.

    A candidate is pruned if it is closer to an already selected candidate than to the query point.
    """
    is_selected = np.isfinite(distances)
    vectors = centroids[candidates]
    for rank in range(1, candidates.shape[1]):
        pair_distances = np.square(vectors[:, :rank] - vectors[:, rank, None]).sum(
            axis=2
        )
        is_selected[:, rank] &= ~(
            is_selected[:, :rank] & (pair_distances < distances[:, rank, None])
        ).any(axis=1)
    return is_selected


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph that connects each centroid to nearby centroids in diverse directions.

    ``floor`` is added to all squared distances. It approximates the spread of a typical cluster and keeps distance
    ratios finite when a point coincides with a centroid.
    """

    centroids: np.ndarray
    edges: np.ndarray
    floor: float

    @classmethod
    def build(cls, centroids: np.ndarray) -> Self:
        """Build the graph, preferring relative neighbourhood edges. A ring over all centroids ensures connectivity."""
        n_centroids, dimensions = centroids.shape
        edge_blocks, nearest_distances = [], []
        for block in _split_row_blocks(
            centroids, n_centroids + 2 * _GRAPH_DEGREE * dimensions
        ):
            distances = squared_distances(block, centroids)
            neighbours = np.argsort(distances, axis=1, kind="stable")[
                :, 1 : 2 * _GRAPH_DEGREE + 1
            ]
            distances = np.take_along_axis(distances, neighbours, axis=1)
            preferred = np.argsort(
                ~_select_diverse_neighbours(centroids, neighbours, distances),
                axis=1,
                kind="stable",
            )[:, :_GRAPH_DEGREE]
            edge_blocks.append(np.take_along_axis(neighbours, preferred, axis=1))
            nearest_distances.append(distances.min(axis=1, initial=4))
        ring = np.roll(np.arange(n_centroids), 1)
        floor = max(float(np.median(np.concatenate(nearest_distances))), 1e-6)
        return cls(
            centroids,
            np.column_stack([np.vstack(edge_blocks), ring]).astype(np.int32),
            floor,
        )

    @property
    def points_at_once(self) -> int:
        """The maximum search batch size that fits within a fixed memory budget."""
        return max(_MAX_MATRIX_CELLS // (len(self.centroids) * self.edges.shape[1]), 1)

    def _measure(self, points: np.ndarray, pair_ids: np.ndarray) -> CentroidMatches:
        point_ids, centroid_ids = np.divmod(pair_ids, len(self.centroids))
        blocks = zip(
            _split_row_blocks(point_ids, points.shape[1]),
            _split_row_blocks(centroid_ids, points.shape[1]),
        )
        dot_products = np.concatenate(
            [np.einsum("ij,ij->i", points[p], self.centroids[c]) for p, c in blocks]
        )
        return CentroidMatches(
            point_ids, centroid_ids, np.maximum(2 - 2 * dot_products, 0) + self.floor
        )

    def search(
        self,
        points: np.ndarray,
        max_ratio: float,
        list_sizes: np.ndarray | None = None,
        min_candidates: int = 0,
    ) -> CentroidMatches:
        """Run a batched beam search for the centroids within ``max_ratio`` of each unit vector's nearest distance.

        Given the posting ``list_sizes``, farther centroids are added until a point has ``min_candidates`` vectors.
        The search expands every centroid that is selected or within the point's beam.
        """

        def selection_mask(candidates: CentroidMatches) -> np.ndarray:
            if list_sizes is None:
                return candidates.ratios() <= max_ratio
            n_preceding = (
                np.cumsum(list_sizes[candidates.centroid])
                - list_sizes[candidates.centroid]
            )
            return (candidates.ratios() <= max_ratio) | (
                n_preceding - n_preceding[candidates.nearest()] < min_candidates
            )

        n_centroids = len(self.centroids)
        entry_nodes = np.unique(
            np.linspace(0, n_centroids - 1, _BEAM_WIDTH).astype(np.int64)
        )
        pair_ids = (np.arange(len(points))[:, None] * n_centroids + entry_nodes).ravel()
        visited = np.zeros(len(points) * n_centroids, bool)
        matches = CentroidMatches(pair_ids[:0], pair_ids[:0], np.empty(0, np.float32))
        while len(pair_ids):
            visited[pair_ids] = True
            n_previous = len(matches.point)
            matches = CentroidMatches(
                *map(np.concatenate, zip(matches, self._measure(points, pair_ids)))
            )
            order = np.lexsort((matches.distance, matches.point))
            matches = matches.take(order)
            keep_mask = (ranks_in_runs(matches.point) < _BEAM_WIDTH) | selection_mask(
                matches
            )
            frontier = matches.take(keep_mask & (order >= n_previous))
            matches = matches.take(keep_mask)
            pair_ids = (
                frontier.point[:, None] * n_centroids + self.edges[frontier.centroid]
            ).ravel()
            pair_ids = np.sort(pair_ids[~visited[pair_ids]])
            pair_ids = pair_ids[run_start_mask(pair_ids)]
        return matches.take(selection_mask(matches))

    def assign(
        self, points: np.ndarray, max_ratio: float, max_replicas: int
    ) -> CentroidMatches:
        """Assign each point to its nearest centroid, replicating boundary points to centroids in other directions."""
        matches = self.search(points, max_ratio)
        matches = matches.take(ranks_in_runs(matches.point) < _BEAM_WIDTH)
        ranks = ranks_in_runs(matches.point)
        candidates = np.zeros((len(points), ranks.max() + 1), np.int64)
        distances = np.full(candidates.shape, np.inf)
        candidates[matches.point, ranks], distances[matches.point, ranks] = (
            matches.centroid,
            matches.distance - self.floor,
        )
        matches = matches.take(
            _select_diverse_neighbours(self.centroids, candidates, distances)[
                matches.point, ranks
            ]
        )
        return matches.take(ranks_in_runs(matches.point) < max_replicas)
