"""A cover tree over a block of vectors, and dual-tree maximum inner product search.

See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006), and Curtin and Ram, "Dual-Tree Fast Exact
Max-Kernel Search" (2014).
"""

from dataclasses import dataclass

import numpy as np

# The covering radius shrinks by this factor from a node to its children.
EXPANSION = 1.3

# For nodes with at most this many vectors, brute-force scoring is cheaper than further traversal.
LEAF_SIZE = 32

# Maximum (queries, data vectors) per matrix multiplication when scoring a pair of leaves.
TILE_SHAPE = (256, 4096)

# Relative tolerance added to floating-point bounds, so rounding error never prunes a valid result.
EPSILON = 1e-9

NO_SCORE = np.iinfo(np.int64).min


def _distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = vectors - centre
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _build_epsilon_net(
    vectors: np.ndarray, distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray] | None:
    """Build an epsilon-net and return each vector's nearest centre and its distance to that centre.

    Centres are more than ``radius`` apart and cover every vector within ``radius``. The first vector, from which
    ``distances`` are measured, is always a centre. Return None if too many centres are needed, since children
    with only one or two vectors prune nothing.
    """
    assignments = np.zeros(len(vectors), np.int64)
    min_distances = distances.copy()
    for centre in range(1, min(len(vectors) // 2, 8 * int(len(vectors) ** 0.5)) + 2):
        if min_distances.max() <= radius:
            return assignments, min_distances
        new_distances = _distances(vectors, vectors[min_distances.argmax()])
        assignments[new_distances < min_distances] = centre
        np.minimum(min_distances, new_distances, out=min_distances)
    return None


@dataclass
class CoverTree:
    """An array-backed cover tree. Each node spans the vectors ``start:stop``, the first of which is its centre.

    All of a node's vectors are within its ``radius`` of the centre. Its children are the nodes
    ``first_child[node]:first_child[node + 1]``, and the first child shares its parent's centre.
    """

    ids: np.ndarray
    vectors: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first_child: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> "CoverTree":
        """Build a tree breadth-first from at least one vector. Duplicate vectors share a leaf, in input order."""
        points = vectors.astype(float)
        order = np.arange(len(ids))
        distances = _distances(points, points[0])
        ranges = [(0, len(ids))]
        first_child = []
        radii = []
        for start, stop in ranges:
            first_child.append(len(ranges))
            radii.append(distances[start:stop].max())
            if stop - start <= leaf_size or not radii[-1]:
                continue
            if net := _build_epsilon_net(
                points[order[start:stop]], distances[start:stop], radii[-1] / EXPANSION
            ):
                assignments, min_distances = net
                child_order = np.lexsort((min_distances, assignments))
                order[start:stop], distances[start:stop] = (
                    order[start:stop][child_order],
                    min_distances[child_order],
                )
                boundaries = [start, *(start + np.cumsum(np.bincount(assignments)))]
                ranges.extend(zip(boundaries, boundaries[1:]))
        starts, stops = np.array(ranges).T
        return cls(
            ids[order],
            vectors[order],
            starts,
            stops,
            np.array([*first_child, len(ranges)]),
            np.array(radii),
        )

    def children(self, node: int) -> np.ndarray:
        """Return the indices of a node's children, or an empty array for a leaf."""
        return np.arange(self.first_child[node], self.first_child[node + 1])

    def slabs(self, node: int, batch_size: int) -> list[slice]:
        """Split the node's range into slices of at most ``batch_size`` vectors."""
        stop = self.stop[node]
        return [
            slice(start, min(start + batch_size, stop))
            for start in range(self.start[node], stop, batch_size)
        ]


class DualTreeSearch:
    """Top-``k`` inner product search that excludes each query's own id and breaks ties by the smaller id.

    After ``run``, row ``i`` of ``scores`` and ``ids`` holds the results for ``queries.ids[i]``, with scores in
    descending order and padded with ``NO_SCORE``. ``products`` counts the inner products that weren't pruned.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self.queries = queries
        self.data = data
        self.k = k
        self.products = 0
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        # Truncate to the smaller dimension: missing components are zeros and don't affect the inner product.
        n_dims = min(queries.vectors.shape[1], data.vectors.shape[1])
        self._points = [
            tree.vectors[:, :n_dims].astype(float) for tree in (queries, data)
        ]
        self._norms = [np.linalg.norm(points, axis=1) for points in self._points]
        score_bound = self._norms[0].max() * self._norms[1].max()
        if score_bound >= 2**63:
            raise OverflowError(
                "The inner products of these vectors may not fit in 64 bits."
            )
        # Floating point is faster, and is exact as long as every sum fits in the mantissa.
        self._factors = (
            self._points
            if score_bound < 2**52
            else [tree.vectors[:, :n_dims] for tree in (queries, data)]
        )

    def run(self) -> "DualTreeSearch":
        """Traverse both trees depth-first, visiting node pairs with higher score bounds first."""
        stack = [(np.inf, 0, 0)]
        while stack:
            bound, query_node, data_node = stack.pop()
            if (
                bound
                < self.scores[
                    self.queries.start[query_node] : self.queries.stop[query_node], -1
                ].min()
            ):
                continue
            query_nodes = self.queries.children(query_node)
            data_nodes = self.data.children(data_node)
            if len(data_nodes) and (
                not len(query_nodes)
                or self.data.radius[data_node] > self.queries.radius[query_node]
            ):
                query_nodes = np.full_like(data_nodes, query_node)
            elif len(query_nodes):
                data_nodes = np.full_like(query_nodes, data_node)
            else:
                for rows in self.queries.slabs(query_node, TILE_SHAPE[0]):
                    for columns in self.data.slabs(data_node, TILE_SHAPE[1]):
                        self._multiply(rows, columns)
                continue
            stack.extend(
                sorted(
                    zip(
                        self._bounds(query_nodes, data_nodes).tolist(),
                        query_nodes.tolist(),
                        data_nodes.tolist(),
                    )
                )
            )
        return self

    def _bounds(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each pair of query and data nodes."""
        query_idx = self.queries.start[query_nodes]
        data_idx = self.data.start[data_nodes]
        query_norm = self._norms[0][query_idx]
        data_norm = self._norms[1][data_idx]
        max_norm_product = (query_norm + self.queries.radius[query_nodes]) * (
            data_norm + self.data.radius[data_nodes]
        )
        centre_scores = np.einsum(
            "ij,ij->i", self._points[0][query_idx], self._points[1][data_idx]
        )
        return centre_scores + max_norm_product * (1 + EPSILON) - query_norm * data_norm

    def _multiply(self, rows: slice, columns: slice) -> None:
        """Score a tile of queries against data vectors and merge any better matches into each query's top k."""
        scores = (self._factors[0][rows] @ self._factors[1][columns].T).astype(np.int64)
        ids = self.data.ids[columns]
        best_scores = self.scores[rows]
        best_ids = self.ids[rows]
        self.products += scores.size
        scores[self.queries.ids[rows, None] == ids] = NO_SCORE
        is_better = (scores > best_scores[:, -1:]) | (
            (scores == best_scores[:, -1:]) & (ids < best_ids[:, -1:])
        )
        if not is_better.any():
            return
        if is_better.sum() > best_scores.size:
            is_better &= (
                scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
            )
        row, column = np.nonzero(is_better)
        query_idx = np.concatenate([np.repeat(np.arange(len(scores)), self.k), row])
        all_scores = np.concatenate([best_scores.ravel(), scores[row, column]])
        all_ids = np.concatenate([best_ids.ravel(), ids[column]])
        order = np.lexsort((all_ids, ~all_scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], np.arange(len(scores)))[:, None]
            + np.arange(self.k)
        ]
        self.scores[rows], self.ids[rows] = all_scores[top_k], all_ids[top_k]
