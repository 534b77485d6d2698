"""A kd-tree with incremental nearest neighbor search (Hjaltason and Samet, 1999)."""

import copy
from collections.abc import Iterator

import numpy as np


class KdTree:
    """A complete tree of median splits on the highest-variance axis. Node ``n`` has children 2n and 2n + 1."""

    def __init__(self, points: np.ndarray, depth: int):
        self._points, self._depth = points, depth
        n_leaves = 1 << depth
        self._axes = np.zeros(n_leaves, int)
        self._splits = np.zeros(n_leaves)
        low, high = (
            np.full((2 * n_leaves, points.shape[1]), bound)
            for bound in (-np.inf, np.inf)
        )
        members = {1: np.arange(len(points))}
        for node in range(1, n_leaves):
            rows = members.pop(node)
            if len(rows):
                self._axes[node] = axis = points[rows].var(axis=0).argmax()
                rows = rows[np.argsort(points[rows, axis], kind="stable")]
                self._splits[node] = points[rows[len(rows) // 2], axis]
            left, right = 2 * node, 2 * node + 1
            members[left], members[right] = np.split(rows, [len(rows) // 2])
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, self._axes[node]] = low[right, self._axes[node]] = self._splits[
                node
            ]
        self._members = list(members.values())
        self._low = low[n_leaves:]
        self._high = high[n_leaves:]

    def without_points(self) -> "KdTree":
        """Return a copy with the same bounding boxes but no points, which is enough to assign new points to leaves."""
        empty_tree = copy.copy(self)
        empty_tree._points, empty_tree._members = self._points[:0], [
            rows[:0] for rows in self._members
        ]
        return empty_tree

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf whose bounding box contains each point. The boxes partition the whole space."""
        nodes = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(self._depth):
            nodes = 2 * nodes + (points[rows, self._axes[nodes]] >= self._splits[nodes])
        return nodes - (1 << self._depth)

    def box_distances(self, query: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``query`` to each leaf's bounding box."""
        return np.square(np.clip(query, self._low, self._high) - query).sum(axis=1)

    def nearest_first(
        self, query: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and squared distances, nearest first, in batches that grow from ``batch_size``.

        Leaves are visited lazily in order of distance: a point is yielded once no unvisited leaf can be nearer.
        """
        lower_bounds = self.box_distances(query)
        unvisited = np.argsort(lower_bounds, kind="stable")
        rows, distances, step = np.empty(0, int), np.empty(0), 1
        while len(unvisited):
            new_rows = np.concatenate(
                [self._members[leaf] for leaf in unvisited[:step]]
            )
            unvisited, step = unvisited[step:], 2 * step
            deltas = self._points.take(new_rows, axis=0) - query
            rows = np.concatenate([rows, new_rows])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", deltas, deltas)]
            )
            is_ready = distances <= (
                lower_bounds[unvisited[0]] if len(unvisited) else np.inf
            )
            ready_indices = is_ready.nonzero()[0][np.argsort(distances[is_ready])]
            while len(ready_indices):
                yield rows[ready_indices[:batch_size]], distances[
                    ready_indices[:batch_size]
                ]
                ready_indices = ready_indices[batch_size:]
                batch_size = batch_size + batch_size // 2 + 1
            rows = rows[~is_ready]
            distances = distances[~is_ready]
