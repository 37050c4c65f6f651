"""A random projection forest for approximate maximum inner product search (MIPS).

Indexed vectors are scaled to at most unit norm and augmented with one coordinate that brings their
norm to exactly 1; queries use zero for that coordinate. This reduces MIPS to finding the smallest
angle, which suits hyperplane splits.
"""

import heapq
from collections.abc import Iterator

import numpy as np


class ProjectionForest:
    """Complete binary trees fitted to a sample. Node n has children 2n and 2n + 1.

    Each node projects its sample points onto the line through two randomly chosen ones and splits
    at the median. Leaf ids are unique across trees and contiguous within each subtree.
    """

    def __init__(self, sample: np.ndarray, max_norm: float, trees: int, leaf_size: int):
        self.trees, self._longest = trees, max_norm
        self.depth = max(0, (len(sample) // leaf_size).bit_length() - 1)
        self.width = 1 << self.depth
        points = self._lift(sample[: len(sample) // self.width * self.width])
        self._directions = np.zeros((trees, self.width, points.shape[1]), np.float32)
        self._medians = np.zeros((trees, self.width), np.float32)
        rng = np.random.default_rng(0)
        for directions, medians in zip(self._directions, self._medians):
            for level in range(self.depth):
                nodes = slice(1 << level, 2 << level)
                points = points.reshape(1 << level, -1, points.shape[-1])
                directions[nodes], medians[nodes], points = _split(points, rng)
        leaf_counts = np.bincount(
            self.leaves(sample).ravel(), minlength=trees * self.width
        )
        self._sample_sizes = leaf_counts.tolist()

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points, leaf_ids = self._lift(vectors), []
        for tree, (directions, medians) in enumerate(
            zip(self._directions, self._medians)
        ):
            node = np.ones(len(points), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (
                    np.einsum("ij,ij->i", points, directions[node]) > medians[node]
                )
            leaf_ids.append((tree - 1) * self.width + node)
        return np.stack(leaf_ids, axis=1)

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue across all trees.

        A branch's cost is the sum of squared margins at the splits where the query falls on the
        opposite side.
        """
        unit_query = (query / (np.hypot.reduce(query, initial=0) or 1)).astype(
            np.float32
        )
        margins = (self._directions[:, :, :-1] @ unit_query - self._medians).tolist()
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        width = self.width
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < width:
                margin = margins[tree][node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * width + node

    def search(self, query: np.ndarray, min_leaves: int, min_vectors: int) -> list[int]:
        """Return the top `min_leaves` leaves, plus any needed to guarantee `min_vectors` vectors."""
        leaf_ids, sample_count = [], 0
        for leaf in self.visit(query):
            leaf_ids.append(leaf)
            sample_count += self._sample_sizes[leaf]
            if len(leaf_ids) >= min_leaves and sample_count >= min_vectors * self.trees:
                break
        return leaf_ids

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._longest
        extra_coord = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        return np.column_stack([scaled, extra_coord]).astype(np.float32)


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Return each node's split direction, median projection and points sorted by projection."""
    n_nodes, n_points, _ = points.shape
    node = np.arange(n_nodes)
    first_idx = rng.integers(n_points, size=n_nodes)
    second_idx = (first_idx + rng.integers(1, n_points, size=n_nodes)) % n_points
    directions = points[node, first_idx] - points[node, second_idx]
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-30)
    projections = np.einsum("nij,nj->ni", points, directions)
    sorted_points = points[node[:, None], np.argsort(projections, axis=1)]
    return directions, np.median(projections, axis=1), sorted_points
