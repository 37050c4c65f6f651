"""Vectorized BK-trees over 64-bit fingerprints, stored in flat arrays and processed in batches.

A node's children are keyed by their Hamming distance to it, and a child's whole subtree is at that
same distance. By the triangle inequality, a search with radius r for a query at distance d from a
node only needs to follow the edges keyed d - r to d + r.
"""

from collections.abc import Iterator

import numpy as np

from marketlake.llm.arrays import Ragged, slice_by_size, ranges

_NUM_DISTANCES = 65
_VISITS_PER_BATCH = 1 << 17


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(trees: Ragged) -> Ragged:
    """Insert each tree's fingerprints in order and return their parent indices (-1 for roots)."""
    values = trees.values
    roots = np.repeat(trees.offsets[:-1], trees.sizes)
    parents = roots - 1
    pending = np.flatnonzero(roots != np.arange(len(values)))
    current = roots[pending]
    while len(pending):
        edge_keys = current * _NUM_DISTANCES + hamming_distance(
            values[pending], values[current]
        )
        _, first_idx, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parents[pending[first_idx]] = current[first_idx]
        current = pending[first_idx][inverse]
        pending, current = pending[pending != current], current[pending != current]
    return Ragged((parents - roots).astype(np.int32), trees.offsets)


def search(
    trees: Ragged, parents: Ragged, queries: Ragged, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tree's queries paired with its fingerprints at a distance of 1 to `radius`."""
    values, roots = trees.values, trees.offsets[:-1]
    children = np.flatnonzero(parents.values >= 0)
    parent_nodes = (parents.values + np.repeat(roots, trees.sizes))[children]
    edge_keys = parent_nodes * _NUM_DISTANCES + hamming_distance(
        values[children], values[parent_nodes]
    )
    order = np.argsort(edge_keys)
    children = children[order]
    edge_keys = edge_keys[order]

    # Each stack entry holds a batch of queries and, for each, a range of `nodes` still to visit.
    nodes = np.concatenate([children, roots])
    starts = len(children) + np.repeat(np.arange(len(roots)), queries.sizes)
    stack = [(queries.values, starts, np.ones_like(starts))]
    while stack:
        batch, starts, counts = stack.pop()
        if counts.sum() > _VISITS_PER_BATCH:
            parts = slice_by_size(counts, _VISITS_PER_BATCH)
            stack += [(batch[part], starts[part], counts[part]) for part in parts]
            continue
        batch, current = np.repeat(batch, counts), nodes[ranges(starts, counts)]
        distance = hamming_distance(batch, values[current])
        is_match = (distance > 0) & (distance <= radius)
        yield batch[is_match], values[current[is_match]]
        starts = edge_keys.searchsorted(
            current * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        ends = edge_keys.searchsorted(
            current * _NUM_DISTANCES + np.minimum(distance + radius + 1, _NUM_DISTANCES)
        )
        if (has_candidates := ends > starts).any():
            stack.append(
                (
                    batch[has_candidates],
                    starts[has_candidates],
                    (ends - starts)[has_candidates],
                )
            )
