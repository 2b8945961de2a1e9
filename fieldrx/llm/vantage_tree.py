"""A vantage-point tree for batched maximum inner product search (MIPS).

The inner product is not a metric, so vectors are scaled into the unit ball and projected onto the
unit sphere by adding one coordinate. That coordinate is zero for queries, so a larger inner product
corresponds to a smaller Euclidean distance.
"""

from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

LEAF_VECTORS = 64

# Floating-point tolerance for distances on the sphere, so that pruning is exact at relaxation 1.
DISTANCE_TOLERANCE = 1e-6


class VantageTree(NamedTuple):
    """A complete binary tree whose leaves are contiguous vector ranges of nearly equal size.

    Node n has children 2n + 1 (the half within ``radii[n]`` of ``vantages[n]``) and 2n + 2.
    A query is compared only with vectors that have the same ``kinds`` label.
    """

    ids: np.ndarray
    vectors: np.ndarray
    kinds: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        kinds: ArrayLike = 0,
        leaf: int = LEAF_VECTORS,
    ) -> "VantageTree":
        projected = _project_to_unit_sphere(
            vectors, np.linalg.norm(vectors, axis=1).max()
        )
        order, vantages, radii = _split(projected, np.argsort(ids), leaf)
        kinds = np.broadcast_to(kinds, ids.shape)
        return cls(ids[order], vectors[order], kinds[order], vantages[:, :-1], radii)


class Regions:
    """The top levels of a tree, fitted on a ``sample`` of vectors with norm at most ``scale``.

    The leaves partition the whole space, each holding about ``capacity`` sampled vectors.
    """

    def __init__(self, sample: np.ndarray, scale: float, capacity: int) -> None:
        projected = _project_to_unit_sphere(sample, scale)
        _, self.vantages, self.radii = _split(
            projected, np.arange(len(sample)), capacity
        )
        self.scale, self.depth = scale, len(self.radii).bit_length()

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        projected = _project_to_unit_sphere(vectors, self.scale)
        nodes = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            is_outside = (
                np.linalg.norm(projected - self.vantages[nodes], axis=1)
                >= self.radii[nodes]
            )
            nodes = 2 * nodes + 1 + is_outside
        return nodes - len(self.radii)

    def reached(
        self, queries: np.ndarray, min_scores: np.ndarray, relaxation: ArrayLike
    ) -> np.ndarray:
        """Return a per-query mask of the regions ``TreeSearch`` would visit given ``min_scores``."""
        norms = np.linalg.norm(queries, axis=1)
        bounds = np.zeros((1, len(queries)))
        margins = (
            _cosine_to_euclidean(self.vantages[:, :-1] @ queries.T / norms)
            - self.radii[:, None]
        )
        for level in range(self.depth):
            level_margins = margins[2**level - 1 : 2 ** (level + 1) - 1]
            bounds = np.maximum(
                bounds[:, None], np.stack([level_margins, -level_margins], 1)
            ).reshape(-1, len(queries))
        return (
            bounds * relaxation
            <= _cosine_to_euclidean(min_scores / (norms * self.scale))
            + DISTANCE_TOLERANCE
        ).T


class TreeSearch:
    """Find the top ``k`` ``scores`` and their ``ids`` for each query. Missing results score -inf.

    By the triangle inequality, a query's distance to a node's boundary is a lower bound on its
    distance to any vector on the other side. That subtree is pruned if ``relaxation`` times the
    bound exceeds the current k-th best distance. A relaxation of 1 is exact, larger values are
    faster but approximate, and 0 is exhaustive. If a query already has k results from another
    search, pass their lowest score in ``min_scores``.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: ArrayLike,
        min_scores: ArrayLike = -np.inf,
        kinds: ArrayLike = 0,
    ) -> None:
        self.tree = tree
        self.query_ids = ids
        self.queries = queries
        self.relaxation, self.floors, self.kinds = (
            np.broadcast_to(value, ids.shape)
            for value in (relaxation, min_scores, kinds)
        )
        self.scale = (
            np.linalg.norm(queries, axis=1) * np.linalg.norm(tree.vectors, axis=1).max()
        )
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.zeros((len(ids), k), np.int64)

        self.home = np.zeros(len(ids), np.int64)
        while self.home[0] < len(tree.radii):
            products = (queries * tree.vantages[self.home]).sum(axis=1)
            is_outside = (
                _cosine_to_euclidean(products / np.linalg.norm(queries, axis=1))
                > tree.radii[self.home]
            )
            self.home = 2 * self.home + 1 + is_outside
        for leaf in np.unique(self.home).tolist():
            self._scan(leaf, np.flatnonzero(self.home == leaf))
        self._visit(0, np.arange(len(ids)), np.zeros(len(ids)))

    def _visit(self, node: int, active: np.ndarray, bound: np.ndarray) -> None:
        search_radius = _cosine_to_euclidean(self._to_beat(active) / self.scale[active])
        should_visit = (
            bound * self.relaxation[active] <= search_radius + DISTANCE_TOLERANCE
        ) & (self.home[active] != node)
        active = active[should_visit]
        bound = bound[should_visit]
        if not len(active):
            return
        if node >= len(self.tree.radii):
            return self._scan(node, active)
        queries = self.queries[active]
        cosines = queries @ self.tree.vantages[node] / np.linalg.norm(queries, axis=1)
        margins = _cosine_to_euclidean(cosines) - self.tree.radii[node]
        self._visit(2 * node + 1, active, np.maximum(bound, margins))
        self._visit(2 * node + 2, active, np.maximum(bound, -margins))

    def _scan(self, leaf: int, active: np.ndarray) -> None:
        """Update the top k from a leaf. Candidates are selected by matrix multiplication, then
        rescored in a fixed summation order so that equal vectors tie exactly in any position.
        """
        leaf_slice = _node_slice(leaf, len(self.tree.ids))
        ids = self.tree.ids[leaf_slice]
        vectors = self.tree.vectors[leaf_slice]
        threshold = self._to_beat(active) - DISTANCE_TOLERANCE * self.scale[active]
        is_candidate = self.queries[active] @ vectors.T >= threshold[:, None]
        is_candidate &= self.kinds[active, None] == self.tree.kinds[leaf_slice]
        rows, columns = np.nonzero(is_candidate & (self.query_ids[active, None] != ids))
        exact_scores = np.zeros(len(rows))
        for query_coords, vector_coords in zip(self.queries[active].T, vectors.T):
            exact_scores += query_coords[rows] * vector_coords[columns]

        to_update = active[np.unique(rows)]
        k = self.scores.shape[1]
        query_indices = np.append(np.repeat(to_update, k), active[rows])
        scores = np.append(self.scores[to_update], exact_scores)
        candidate_ids = np.append(self.ids[to_update], ids[columns])
        order = np.lexsort((candidate_ids, -scores, query_indices))
        top_k = order[
            query_indices[order].searchsorted(to_update)[:, None] + np.arange(k)
        ]
        self.scores[to_update], self.ids[to_update] = (
            scores[top_k],
            candidate_ids[top_k],
        )

    def _to_beat(self, active: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[active, -1], self.floors[active])


def _project_to_unit_sphere(vectors: np.ndarray, scale: float) -> np.ndarray:
    scaled = vectors / scale
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _split(
    projected: np.ndarray, order: np.ndarray, leaf: int
) -> tuple[np.ndarray, ...]:
    """Partition ``order`` into leaves in place; return it with each node's vantage point and radius."""
    vantages, radii = [], []
    for node in range(2 ** (max(len(order) - 1, 0) // max(leaf, 2)).bit_length() - 1):
        indices = order[_node_slice(node, len(order))]
        points = projected[indices]
        vantage_point = points[np.argmin(points @ points.mean(axis=0))]
        distances = np.linalg.norm(points - vantage_point, axis=1)
        distance_order = np.argsort(distances, kind="stable")
        indices[:] = indices[distance_order]
        inner_slice = _node_slice(2 * node + 1, len(order))
        vantages.append(vantage_point)
        radii.append(distances[distance_order[inner_slice.stop - inner_slice.start]])
    return order, np.reshape(vantages, (-1, projected.shape[1])), np.array(radii)


def _node_slice(node: int, size: int) -> slice:
    level = (node + 1).bit_length() - 1
    position = node + 1 - 2**level
    return slice(position * size >> level, (position + 1) * size >> level)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
