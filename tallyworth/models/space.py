"""Nearest-neighbour primitives: a k-d tree that partitions customers across tasks, and the search within each task."""

from dataclasses import dataclass

import numpy as np

# Blocks of up to this many queries are compared with their candidate points by brute force.
_BLOCK_SIZE = 48


@dataclass(frozen=True)
class Cells:
    """A k-d tree whose leaves are the cells.

    Node i splits at ``cuts[i]`` along ``axes[i]`` into children ``lower[i]`` and ``lower[i] + 1``.
    ``lower[i] == 0`` marks a leaf.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lower: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, max_points: int) -> "Cells":
        """Build a tree by bisecting the widest axis until no cell has more than ``max_points`` sample points.

        Splits fall between distinct values, so identical points always share a cell.
        """
        nodes, queue = [], [sample]
        for node_points in queue:
            widths = (
                np.ptp(node_points, axis=0)
                if len(node_points) > max_points
                else np.zeros(1)
            )
            if not widths.any():
                nodes.append((0, 0.0, 0))
                continue
            axis = widths.argmax()
            values = np.sort(node_points[:, axis])
            split_candidates = np.flatnonzero(values[1:] > values[:-1])
            split_index = split_candidates[
                np.abs(split_candidates - len(values) // 2).argmin()
            ]
            threshold = min(
                (values[split_index] + values[split_index + 1]) / 2,
                np.nextafter(values[split_index + 1], -np.inf),
            )
            nodes.append((axis, threshold, len(queue)))
            is_upper = node_points[:, axis] > threshold
            queue += [node_points[~is_upper], node_points[is_upper]]
        return cls(*map(np.array, zip(*nodes)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        return self.reached(points, np.zeros(len(points)))[1]

    def reached(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point indices and ids of cells that may overlap each point's radius, sorted by point index."""
        indices = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        matches = [(indices[:0], nodes[:0])]
        while len(indices):
            is_leaf = self.lower[nodes] == 0
            matches.append((indices[is_leaf], nodes[is_leaf]))
            indices = indices[~is_leaf]
            nodes = nodes[~is_leaf]
            offsets = points[indices, self.axes[nodes]] - self.cuts[nodes]
            visit_lower = offsets <= radii[indices]
            visit_upper = offsets > -radii[indices]
            indices = np.append(indices[visit_lower], indices[visit_upper])
            nodes = np.append(
                self.lower[nodes[visit_lower]], self.lower[nodes[visit_upper]] + 1
            )
        indices, nodes = map(np.concatenate, zip(*matches))
        order = np.argsort(indices, kind="stable")
        return indices[order], nodes[order]


def nearest(queries: np.ndarray, points: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each query's ``count`` nearest points, nearest first. Requires at least ``count`` points.

    Points that cannot be a nearest neighbour of anything in the queries' bounding box are pruned. The queries
    are then split in half recursively, shrinking the box, until few enough remain for a brute-force search.
    """
    low = queries.min(axis=0)
    high = queries.max(axis=0)
    min_sq_distances = np.square(points - points.clip(low, high)).sum(axis=1)
    max_sq_distances = np.square(np.maximum(points - low, high - points)).sum(axis=1)
    candidate_indices = np.flatnonzero(
        min_sq_distances <= np.partition(max_sq_distances, count - 1)[count - 1]
    )
    points = points[candidate_indices]

    if len(queries) <= _BLOCK_SIZE:
        sq_distances = sum(
            np.square(queries[:, [axis]] - points[:, axis]) for axis in range(len(low))
        )
        neighbours = np.argpartition(sq_distances, count - 1)[:, :count]
        return candidate_indices[
            np.take_along_axis(
                neighbours, np.take_along_axis(sq_distances, neighbours, 1).argsort(), 1
            )
        ]
    neighbours = np.empty((len(queries), count), dtype=np.int64)
    for query_indices in np.array_split(queries[:, (high - low).argmax()].argsort(), 2):
        neighbours[query_indices] = nearest(queries[query_indices], points, count)
    return candidate_indices[neighbours]
