"""Cover trees over blocks of vectors, and dual-tree maximum inner product search.

The node-pair bound comes from Curtin and Ram, "Dual-tree fast exact max-kernel search", 2014. Each
level's scale adapts to the data: a node's radius is halved if a limited number of centres can cover
it at that radius, and otherwise reduced as far as the limit allows. The nesting, covering and
separation invariants still hold, and high-dimensional nodes do not degenerate into singletons.
"""

import heapq
import io
from typing import NamedTuple

import numpy as np

_FANOUT = 16
# Absorbs floating-point error in the bounds so that no true result is pruned.
_BOUND_TOLERANCE = 1e-9


def _farthest_first_partition(
    points: np.ndarray, distances: np.ndarray, max_centres: int
) -> list[np.ndarray]:
    """Partition points by farthest-first traversal. Each partition starts with its centre. The
    first point is the initial centre, and ``distances`` holds each point's distance to it.
    """
    target_radius = distances.max() / 2
    assignments = np.zeros(len(points), int)
    centres = [0]
    while len(centres) < max_centres and distances.max() > target_radius:
        centres.append(distances.argmax())
        centre_distances = np.linalg.norm(points - points[centres[-1]], axis=1)
        assignments[centre_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, centre_distances)
    assignments[centres] = -1
    return [
        np.append(centre, np.flatnonzero(assignments == i))
        for i, centre in enumerate(centres)
    ]


class CoverTree(NamedTuple):
    """Array-backed cover tree rooted at node 0.

    Node ``n`` covers ``vectors[starts[n]:stops[n]]``, all within ``radii[n]`` of the first vector.
    Its children are the nodes in ``range(children[n], children[n + 1])``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "CoverTree":
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        radii = []
        children = [1]
        while len(radii) < len(spans):
            start, stop = spans[len(radii)]
            points = vectors[order[start:stop]].astype(float)
            distances = np.linalg.norm(points - points[0], axis=1)
            radii.append(distances.max())
            if len(points) > leaf_size and radii[-1] > 0:
                parts = _farthest_first_partition(
                    points, distances, min(_FANOUT, len(points) // leaf_size + 1)
                )
                order[start:stop] = order[start:stop][np.concatenate(parts)]
                ends = start + np.cumsum([len(part) for part in parts])
                spans.extend(zip([start, *ends[:-1]], ends))
            children.append(len(spans))
        starts, stops = np.array(spans).T
        return cls(
            ids[order],
            vectors[order],
            starts,
            stops,
            np.array(radii),
            np.array(children),
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CoverTree":
        return cls(**np.load(io.BytesIO(serialized)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def below(self, node: int) -> np.ndarray:
        return np.arange(self.children[node], self.children[node + 1])

    def points(self, node: int) -> slice:
        return slice(self.starts[node], self.stops[node])


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using the much faster float matmul for integers if exact."""
    max_product = float(np.abs(left).max(initial=0)) * float(
        np.abs(right).max(initial=0)
    )
    if left.dtype.kind == "i" and max_product * left.shape[1] < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


class DualTreeSearch:
    """Find the top ``k`` vectors for each query, excluding those with the query's own ID.

    Results are ordered by ``scores`` descending, then ``ids`` ascending.

    :ivar filled: mask of which of each query's ``k`` slots hold a result
    :ivar scored: number of inner products computed after pruning
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self._queries, self._data = queries, data
        is_integer = data.vectors.dtype.kind == "i"
        self._nothing = -np.iinfo(np.int64).max if is_integer else -np.inf
        self.scores = np.full((len(queries.ids), k), self._nothing)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.scored = 0
        self._traverse()
        self.filled = self.scores != self._nothing

    def _bounds(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the scores within each (query node, data node) pair."""
        left = self._queries.vectors[self._queries.starts[query_nodes]].astype(float)
        right = self._data.vectors[self._data.starts[data_nodes]].astype(float)
        left_norm = np.linalg.norm(left, axis=1)
        right_norm = np.linalg.norm(right, axis=1)
        left_max_norm = left_norm + self._queries.radii[query_nodes]
        right_max_norm = right_norm + self._data.radii[data_nodes]
        margin = (
            left_max_norm * right_max_norm * (1 + _BOUND_TOLERANCE)
            - left_norm * right_norm
        )
        return (left * right).sum(axis=1) + margin

    def _traverse(self) -> None:
        queries, data = self._queries, self._data
        heap = [(-np.inf, 0, 0)]
        while heap:
            neg_bound, query_node, data_node = heapq.heappop(heap)
            if -neg_bound < self.scores[queries.points(query_node), -1].min():
                continue
            left = queries.below(query_node)
            right = data.below(data_node)
            if len(left) and (
                not len(right) or queries.radii[query_node] > data.radii[data_node]
            ):
                right = np.full(len(left), data_node)
            elif len(right):
                left = np.full(len(right), query_node)
            else:
                self._score(queries.points(query_node), data.points(data_node))
                continue
            for pair in zip(
                (-self._bounds(left, right)).tolist(), left.tolist(), right.tolist()
            ):
                heapq.heappush(heap, pair)

    def _score(self, rows: slice, columns: slice) -> None:
        """Score a pair of leaves in chunks, since a leaf of duplicate vectors can be large."""
        ids = self._data.ids[columns]
        k = self.scores.shape[1]
        chunk_size = max(1, (1 << 18) // len(ids))
        for start in range(rows.start, rows.stop, chunk_size):
            chunk = slice(start, min(start + chunk_size, rows.stop))
            scores = _inner_products(
                self._queries.vectors[chunk], self._data.vectors[columns]
            )
            self.scored += scores.size
            is_candidate = (scores >= self.scores[chunk, -1:]) & (
                ids != self._queries.ids[chunk, None]
            )
            row, column = np.nonzero(is_candidate)
            updated_rows = np.flatnonzero(is_candidate.any(axis=1)) + start
            query_rows = np.concatenate([np.repeat(updated_rows, k), row + start])
            all_scores = np.concatenate(
                [self.scores[updated_rows].ravel(), scores[row, column]]
            )
            all_ids = np.concatenate([self.ids[updated_rows].ravel(), ids[column]])
            order = np.lexsort((all_ids, -all_scores, query_rows))
            top_k = order[
                np.searchsorted(query_rows[order], updated_rows)[:, None] + np.arange(k)
            ]
            self.scores[updated_rows], self.ids[updated_rows] = (
                all_scores[top_k],
                all_ids[top_k],
            )
