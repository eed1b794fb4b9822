"""NumPy kernels for nearest-neighbour search: partitioning space into cells and searching within a cell."""

import sys
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

LEAF_SIZE = 192
NO_POINT = np.iinfo(np.int64).max

# Rounding error in the incremental distance bound must never prune a cell that contains an exact tie.
_BOUND_MARGIN = 1 + 1e-9

# Pickle this module by value so executors need only NumPy installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Cells(NamedTuple):
    """A k-d tree stored in flat arrays. A node's children are ``child`` and ``child + 1``; cells are the leaves."""

    axis: np.ndarray
    threshold: np.ndarray
    child: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, cell_size: int) -> "Cells":
        """Split at the median of the highest-variance axis until no cell has more than ``cell_size`` points."""
        partitions, nodes = [np.arange(len(points))], []
        while len(nodes) < len(partitions):
            indices, partitions[len(nodes)] = partitions[len(nodes)], None
            node_points = points[indices]
            axis_varies = (node_points != node_points[:1]).any(axis=0)
            if len(indices) <= cell_size or not axis_varies.any():
                nodes.append((0, 0.0, 0))
                continue
            axis = int(np.where(axis_varies, node_points.var(axis=0), -1).argmax())
            values = node_points[:, axis]
            threshold = min(np.median(values), np.nextafter(values.max(), -np.inf))
            nodes.append((axis, threshold, len(partitions)))
            partitions += [indices[values <= threshold], indices[values > threshold]]
        return cls(*(np.array(field) for field in zip(*nodes)))

    def subdivided(self, subtrees: Mapping[int, "Cells"]) -> "Cells":
        """Return a copy of the tree with the given cells replaced by subtrees."""
        parts = [Cells(*map(np.copy, self))]
        node_count = len(self.child)
        for cell, subtree in subtrees.items():
            reindexed = subtree._replace(
                child=np.where(subtree.child > 0, subtree.child + node_count - 1, 0)
            )
            for base_field, subtree_field in zip(parts[0], reindexed):
                base_field[cell] = subtree_field[0]
            parts.append(Cells(*(field[1:] for field in reindexed)))
            node_count += len(reindexed.child) - 1
        return Cells(*map(np.concatenate, zip(*parts)))

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each vector."""
        node = np.zeros(len(vectors), dtype=np.int64)
        while (active := np.flatnonzero(self.child[node])).size:
            current = node[active]
            node[active] = self.child[current] + (
                vectors[active, self.axis[current]] > self.threshold[current]
            )
        return node

    def near(
        self, vectors: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the vectors whose squared distance to it is within ``squared_radii``."""
        stack = (
            [(0, np.arange(len(vectors)), np.zeros(len(vectors)), {})]
            if len(vectors)
            else []
        )
        while stack:
            node, rows, lower_bound, box = stack.pop()
            if not self.child[node]:
                yield node, rows
                continue
            axis = self.axis[node]
            threshold = self.threshold[node]
            low, high = box.get(axis, (-np.inf, np.inf))
            values = vectors[rows, axis]
            other_axes_distance = lower_bound - (values - values.clip(low, high)) ** 2
            for side, span in enumerate([(low, threshold), (threshold, high)]):
                distance = other_axes_distance + (values - values.clip(*span)) ** 2
                in_range = distance <= squared_radii[rows] * _BOUND_MARGIN
                if in_range.any():
                    stack.append(
                        (
                            self.child[node] + side,
                            rows[in_range],
                            distance[in_range],
                            box | {axis: span},
                        )
                    )


def search(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    squared_radii: np.ndarray,
    slack: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and indices of each query's ``k`` nearest points within ``squared_radii``.

    Ties are broken by lowest index. Unused slots hold :data:`NO_POINT`, with the squared radius as their distance.
    """
    distances = np.repeat(squared_radii[:, None], k, axis=1)
    indices = np.full(distances.shape, NO_POINT)
    tree = Cells.fit(points, LEAF_SIZE)
    indices_by_leaf = _group_rows_by_value(tree.locate(points))
    query_leaves = tree.locate(queries)

    def scan_leaf(leaf: int, rows: np.ndarray) -> None:
        if leaf not in indices_by_leaf:
            return
        leaf_distances = np.zeros((len(rows), len(indices_by_leaf[leaf])))
        for query_values, point_values in zip(
            queries[rows].T, points[indices_by_leaf[leaf]].T
        ):
            leaf_distances += (query_values[:, None] - point_values) ** 2
        has_candidate = leaf_distances.min(axis=1) <= distances[rows, -1]
        rows = rows[has_candidate]
        leaf_distances = leaf_distances[has_candidate]
        all_distances = np.hstack([distances[rows], leaf_distances])
        all_indices = np.hstack(
            [
                indices[rows],
                np.broadcast_to(indices_by_leaf[leaf], leaf_distances.shape),
            ]
        )
        top_k = np.lexsort((all_indices, all_distances))[:, :k]
        distances[rows] = np.take_along_axis(all_distances, top_k, axis=1)
        indices[rows] = np.take_along_axis(all_indices, top_k, axis=1)

    for leaf, rows in _group_rows_by_value(query_leaves).items():
        scan_leaf(leaf, rows)
    for leaf, rows in tree.near(queries, distances[:, -1] / slack**2):
        scan_leaf(leaf, rows[query_leaves[rows] != leaf])
    return distances, indices


def _group_rows_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct, np.split(order, starts[1:])))
