"""Cover trees over integer vectors, and dual-tree maximum inner product search."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# The factor by which the covering radius shrinks from one level to the next.
_SCALE_BASE = 1.3
_MAX_EXACT_DOUBLE_INT = 2.0**53
_INT64_INFO = np.iinfo(np.int64)
_NO_SCORE = _INT64_INFO.min


@dataclass
class Node:
    """A cover tree node whose ``members`` all lie within ``radius`` of the point ``centre``."""

    centre: int
    members: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """A cover tree in which each node's children form an epsilon-net of its points.

    Each point is within the child scale of its child's centre (covering), the centres are further
    apart than that scale (separation), and the first centre is the parent's own (nesting).

    Small children are merged into leaves around the parent's centre, nearest points first, so that
    each search step is one reasonably large matrix multiplication.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self.ids = ids
        self.points = points
        self._leaf_size = leaf_size
        self.norms = np.linalg.norm(points, axis=1)
        self.root = self._node(0, np.arange(len(points)))
        stack = [self.root]
        while stack:
            node = stack.pop()
            if len(node.members) > leaf_size:
                node.children = self._children(node)
                stack += node.children

    def _distances(self, centre: int, members: np.ndarray) -> np.ndarray:
        offsets = self.points[members] - self.points[centre]
        return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))

    def _node(self, centre: int, members: np.ndarray) -> Node:
        return Node(centre, members, float(self._distances(centre, members).max()))

    def _children(self, node: Node) -> list[Node]:
        children, small_clusters = [], [node.members[:0]]
        centre, uncovered = node.centre, node.members
        while node.radius and len(uncovered) > self._leaf_size // 4:
            in_radius = self._distances(centre, uncovered) <= node.radius / _SCALE_BASE
            if in_radius.sum() > self._leaf_size // 4:
                children.append(self._node(centre, uncovered[in_radius]))
            else:
                small_clusters.append(uncovered[in_radius])
            uncovered = uncovered[~in_radius]
            centre = uncovered[0] if len(uncovered) else None
        remaining = np.concatenate([*small_clusters, uncovered])
        remaining = remaining[np.argsort(self._distances(node.centre, remaining))]
        leaf_starts = range(0, len(remaining), self._leaf_size)
        return children + [
            self._node(node.centre, remaining[i : i + self._leaf_size])
            for i in leaf_starts
        ]


class DualTreeSearch:
    """Top-``k`` inner product search per query, excluding its own id. Ties go to the smaller id.

    For nodes with centres ``q`` and ``d`` and radii ``a`` and ``b``, no inner product exceeds
    ``q.d + a|d| + b|q| + ab``. A node pair is pruned when this upper bound is below the lowest
    kth-best score found so far among the query node's members.
    """

    def __init__(self, query_tree: CoverTree, data_tree: CoverTree, k: int):
        self._queries = query_tree
        self._data = data_tree
        self._k = k
        self._largest = float(query_tree.norms.max() * data_tree.norms.max())
        self._scores = np.full((len(query_tree.ids), k), _NO_SCORE)
        self._ids = np.zeros((len(query_tree.ids), k), np.int64)
        self.products = 0
        stack = [(np.inf, query_tree.root, data_tree.root)]
        while stack:
            upper_bound, query_node, data_node = stack.pop()
            if upper_bound < self._scores[query_node.members, -1].min():
                continue
            if query_node.children and (
                not data_node.children or query_node.radius >= data_node.radius
            ):
                pairs = [(child, data_node) for child in query_node.children]
            else:
                pairs = [(query_node, child) for child in data_node.children]
            if not pairs:
                self._compare(query_node.members, data_node.members)
            # Visit the pair with the highest bound first to raise the pruning threshold early.
            stack += sorted(
                ((self._bound(*pair), *pair) for pair in pairs), key=lambda p: p[0]
            )

    def _bound(self, query_node: Node, data_node: Node) -> float:
        centre_product = (
            self._queries.points[query_node.centre]
            @ self._data.points[data_node.centre]
        )
        margin = query_node.radius * (
            self._data.norms[data_node.centre] + data_node.radius
        )
        margin += data_node.radius * self._queries.norms[query_node.centre]
        return max(centre_product + margin + 1e-9 * self._largest, float(_NO_SCORE))

    def _products(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        left = self._queries.points[query_rows]
        right = self._data.points[data_rows].T
        if (
            self._queries.norms[query_rows].max() * self._data.norms[data_rows].max()
            < _MAX_EXACT_DOUBLE_INT
        ):
            return (left @ right).astype(np.int64)
        to_python_int = np.frompyfunc(int, 1, 1)
        return (
            (to_python_int(left) @ to_python_int(right))
            .clip(_INT64_INFO.min + 1, _INT64_INFO.max)
            .astype(np.int64)
        )

    def _compare(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        scores = self._products(query_rows, data_rows)
        ids = self._data.ids[data_rows]
        self.products += scores.size
        scores[self._queries.ids[query_rows, None] == ids] = _NO_SCORE
        is_candidate = scores >= self._scores[query_rows, -1:]
        query_mask = is_candidate.any(axis=1)
        data_mask = is_candidate.any(axis=0)
        query_rows = query_rows[query_mask]
        scores = np.hstack([self._scores[query_rows], scores[query_mask][:, data_mask]])
        ids = np.hstack(
            [self._ids[query_rows], np.tile(ids[data_mask], (len(query_rows), 1))]
        )
        top_k = np.lexsort((ids, ~scores))[:, : self._k]
        self._scores[query_rows] = np.take_along_axis(scores, top_k, 1)
        self._ids[query_rows] = np.take_along_axis(ids, top_k, 1)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of query ids, data ids and scores."""
        rows, ranks = np.nonzero(self._scores != _NO_SCORE)
        return (
            self._queries.ids[rows],
            self._ids[rows, ranks],
            self._scores[rows, ranks],
        )
