"""An R-tree of labelled integer vectors, bulk-loaded with Sort-Tile-Recursive (STR).

A query has a ``vector``, a ``label``, its own ``vec_id`` and one or more score windows from
``floor`` to ``ceiling``. Each coordinate of a bounding box bounds one term of the inner product,
so summing those bounds gives an interval containing the score of every vector in the box.
"""

import math
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

from fieldrx.llm.forest import Arrays, Matches

LEAF_VECTORS = 256
FAN_OUT = 16

NO_SCORE = np.iinfo(np.int64).min


class Tiling:
    """Sorts points along one axis, splits them into slabs and recurses on the remaining axes.

    Every tile except the last has ``capacity`` points. Axes are ordered by decreasing standard
    deviation, because only the first few are ever split in high dimensions.
    """

    def __init__(self, points: np.ndarray, capacity: int) -> None:
        self.tiles: list[np.ndarray] = []
        stddevs = points.std(axis=0) if len(points) else np.zeros(1)
        self._root = self._cut(
            points, np.arange(len(points)), np.argsort(-stddevs), capacity
        )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the tile containing each point."""
        tile_ids = np.zeros(len(points), np.int64)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                tile_ids[rows] = node
            elif len(rows):
                axis, splits, slabs = node
                slab_ids = splits.searchsorted(points[rows, axis], "right")
                stack += [(slab, rows[slab_ids == i]) for i, slab in enumerate(slabs)]
        return tile_ids

    def _cut(
        self, points: np.ndarray, indices: np.ndarray, axes: np.ndarray, capacity: int
    ) -> int | tuple:
        n_tiles = math.ceil(len(indices) / capacity)
        if n_tiles <= 1:
            self.tiles.append(indices)
            return len(self.tiles) - 1
        slab_size = (
            math.ceil(n_tiles / math.ceil(n_tiles ** (1 / len(axes)))) * capacity
        )
        sorted_indices = indices[np.argsort(points[indices, axes[0]], kind="stable")]
        slabs = np.split(
            sorted_indices, range(slab_size, len(sorted_indices), slab_size)
        )
        splits = points[sorted_indices[slab_size::slab_size], axes[0]]
        return (
            axes[0],
            splits,
            [self._cut(points, slab, axes[1:], capacity) for slab in slabs],
        )


class Boxes(NamedTuple):
    """Minimum bounding boxes, one per row. The last coordinate is the label."""

    low: np.ndarray
    high: np.ndarray

    def around(self, groups: list[np.ndarray]) -> "Boxes":
        return Boxes(
            np.array([self.low[group].min(axis=0) for group in groups]),
            np.array([self.high[group].max(axis=0) for group in groups]),
        )

    def best_scores(self, queries: Arrays, same_label: bool) -> np.ndarray:
        """Return an upper bound on in-window scores per query and box, or -inf if none match."""
        vectors = queries["vector"].astype(np.float64)
        low, high = (corner[:, :-1].T.astype(np.float64) for corner in self)
        midpoint = vectors @ (low + high) / 2
        radius = np.abs(vectors) @ (high - low) / 2
        # Widen the interval to cover floating-point rounding error on very large scores.
        radius += np.abs(vectors) @ np.maximum(-low, high) * 2.0**-32
        lower = midpoint - radius
        upper = midpoint + radius
        best = np.full(midpoint.shape, -np.inf)
        for floor, ceiling in zip(
            *(bounds.T[:, :, None] for bounds in _windows(queries))
        ):
            clipped_upper = np.minimum(upper, ceiling)
            np.maximum(
                best,
                clipped_upper,
                out=best,
                where=np.maximum(lower, floor) <= clipped_upper,
            )

        label = queries["label"][:, None]
        min_label = self.low[:, -1]
        max_label = self.high[:, -1]
        if same_label:
            label_mask = (min_label <= label) & (label <= max_label)
        else:
            label_mask = (min_label != label) | (max_label != label)
        return np.where(label_mask, best, -np.inf)


class RTree(NamedTuple):
    """Array-backed R-tree in which node n has the bounding box ``low[n]`` to ``high[n]``.

    A node's ``entries`` start at ``offsets[n]``. They are row indices for the first ``leaves``
    nodes and child node indices for the rest.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    entries: np.ndarray
    offsets: np.ndarray
    leaves: int

    @classmethod
    def pack(cls, rows: Arrays, leaf_vectors: int = LEAF_VECTORS) -> "RTree":
        """Bulk-load by tiling vectors into leaves, then each level's box centres into parents."""
        points = np.column_stack([rows["vector"], rows["label"]])
        nodes = Tiling(rows["vector"], leaf_vectors).tiles
        levels = [Boxes(points, points).around(nodes)]
        n_leaves = len(nodes)
        while len((boxes := levels[-1]).low) > 1:
            tiles = Tiling(boxes.low[:, :-1] + boxes.high[:, :-1], FAN_OUT).tiles
            nodes += [tile + len(nodes) - len(boxes.low) for tile in tiles]
            levels.append(boxes.around(tiles))

        downcast = rows["vector"].astype(
            np.min_scalar_type(~int(np.abs(points[:, :-1]).max()))
        )
        low, high = map(np.concatenate, zip(*levels))
        entries = np.concatenate(nodes)
        offsets = np.cumsum([0, *map(len, nodes)])
        return cls(
            rows["vec_id"],
            rows["label"],
            downcast,
            low,
            high,
            entries,
            offsets,
            n_leaves,
        )

    @property
    def root(self) -> int:
        return len(self.low) - 1

    def below(self, node: int) -> np.ndarray:
        return self.entries[self.offsets[node] : self.offsets[node + 1]]


class WindowSearch:
    """Finds the top ``k`` vectors per query and score window, with the same or a different label.

    A batch of queries shares one priority queue, ordered by highest upper bound. A query visits a
    box only if its score interval overlaps a window, whose floor rises to the k-th best score so
    far. Boxes that could tie that score are still visited, because the smaller id wins ties. Each
    vector is scored once per query, regardless of the number of windows.
    """

    def __init__(self, tree: RTree, queries: Arrays, k: int, same_label: bool) -> None:
        floors, ceilings = _windows(queries)
        self.tree = tree
        self.same_label = same_label
        self.compared = 0
        self.floors = floors.copy()
        self.queries = {name: queries[name] for name in ("vec_id", "label", "vector")}
        self.queries |= {"floor": self.floors, "ceiling": ceilings}
        self.scores = np.full((floors.size, k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)

        queue = [
            (-np.inf, tree.root, np.arange(len(floors)), np.full(len(floors), np.inf))
        ]
        while queue:
            _, node, active, bounds = heappop(queue)
            active, entries = active[
                bounds >= self.floors[active].min(axis=1)
            ], tree.below(node)
            active_queries = {
                name: column[active] for name, column in self.queries.items()
            }
            if node < tree.leaves:
                self._scan(entries, active, active_queries)
                continue
            boxes = Boxes(tree.low[entries], tree.high[entries])
            for child, best in zip(
                entries.tolist(), boxes.best_scores(active_queries, same_label).T
            ):
                if (overlaps := best > -np.inf).any():
                    heappush(
                        queue, (-best.max(), child, active[overlaps], best[overlaps])
                    )

    def matches(self) -> Matches:
        """Return each query's top-k matches from all windows, deduplicated across windows."""
        hits = np.nonzero(self.scores > NO_SCORE)
        triples = [hits[0] // self.floors.shape[1], self.ids[hits], self.scores[hits]]
        ordered = np.stack(triples)[:, np.lexsort(triples[:2])]
        return tuple(ordered[:, np.diff(ordered, prepend=-1).any(axis=0)])

    def _scan(self, leaf: np.ndarray, active: np.ndarray, queries: Arrays) -> None:
        products = _exact_products(queries["vector"], self.tree.vectors[leaf])
        self.compared += products.size
        floors, ceilings = _windows(queries)
        meets_floor = products >= floors.min(axis=1, keepdims=True)
        rows, columns = np.divmod(np.flatnonzero(meets_floor), len(leaf))
        scores = products[rows, columns]
        candidates = leaf[columns]

        is_eligible = (
            queries["label"][rows] == self.tree.labels[candidates]
        ) == self.same_label
        is_eligible &= queries["vec_id"][rows] != self.tree.ids[candidates]
        rows = rows[is_eligible]
        scores = scores[is_eligible]
        candidates = candidates[is_eligible]
        in_window = (floors[rows] <= scores[:, None]) & (
            scores[:, None] <= ceilings[rows]
        )
        hits, windows = np.nonzero(in_window)
        slots = active[rows[hits]] * floors.shape[1] + windows
        self._keep_best(slots, scores[hits], self.tree.ids[candidates[hits]])

    def _keep_best(
        self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into each window's top k. ``slots`` are flat (query, window) indices."""
        changed = np.unique(slots)
        k = self.scores.shape[1]
        all_slots = np.append(np.repeat(changed, k), slots)
        scores = np.append(self.scores[changed], scores)
        ids = np.append(self.ids[changed], ids)
        order = np.lexsort((ids, ~scores, all_slots))
        top_k = order[all_slots[order].searchsorted(changed)[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = scores[top_k], ids[top_k]
        self.floors.flat[changed] = np.maximum(
            self.floors.flat[changed], self.scores[changed, -1]
        )


def _windows(queries: Arrays) -> list[np.ndarray]:
    """Return the floor and ceiling arrays, each with shape (queries, windows)."""
    return [np.column_stack([queries[bound]]) for bound in ("floor", "ceiling")]


def _exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using float64 where it is safe.

    Float multiplication is much faster than integer, and is exact while sums stay below 2**53.
    """
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max() < 2**52:
        return (left @ right.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T
