"""A double-array trie with vectorized state transitions."""

import numpy as np

from marketlake.llm.arrays import Ragged, sizes_to_offsets, run_offsets

DEAD, ROOT = 0, 1

_ALPHABET_SIZE = 256
_FREE_CELL = -1

# Nodes with at least this many children rarely interleave with others, so they get their own range.
_WIDE_NODE_THRESHOLD = 8
_CELLS_PER_CHILD = 3


class DoubleArray:
    """A trie over distinct byte-string keys.

    On byte c, state s transitions to t = base[s] + c if check[t] == s, and otherwise to the sink
    state `DEAD`. `accepts[s]` is the 1-based index of the key that ends at s, or zero if none does.
    """

    def __init__(self, keys: Ragged):
        parent, byte, terminal_nodes = _build_trie_edges(keys)
        bases = _assign_bases(parent, byte)
        state = np.append(ROOT, bases[parent] + byte)
        size = state.max() + _ALPHABET_SIZE
        self.base = np.zeros(size, np.int32)
        self.accepts = np.zeros(size, np.int32)
        self.check = np.full(size, _FREE_CELL, np.int32)
        self.base[state] = bases
        self.check[state[1:]] = state[parent]
        self.accepts[state[terminal_nodes]] = np.arange(len(terminal_nodes)) + 1

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the next state for each pair of current state and input byte."""
        targets = self.base.take(states) + next_bytes
        return targets * (self.check.take(targets) == states)


def _build_trie_edges(keys: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parent and byte of nodes 1..n, sorted by both, and each key's terminal node."""
    sizes = keys.sizes
    node = np.zeros(len(keys.sizes), np.int64)
    edges, num_nodes = [np.empty(0, np.int64)], 1
    for depth in range(sizes.max(initial=0)):
        active_keys = np.flatnonzero(sizes > depth)
        transitions = (
            node[active_keys] * _ALPHABET_SIZE
            + keys.values[keys.offsets[active_keys] + depth]
        )
        distinct, inverse = np.unique(transitions, return_inverse=True)
        node[active_keys], num_nodes = num_nodes + inverse, num_nodes + len(distinct)
        edges.append(distinct)
    return *np.divmod(np.concatenate(edges), _ALPHABET_SIZE), node


def _assign_bases(parent: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Assign each node a base so that no children collide or occupy the reserved leading cells.

    Wide nodes are laid out contiguously. Nodes with a few children probe random bases in vectorized
    rounds until each finds free cells. Nodes with a single child then fill the remaining gaps.
    """
    bases = np.zeros(len(parent) + 1, np.int64)
    fanout = np.bincount(parent)[parent]
    is_wide = fanout >= _WIDE_NODE_THRESHOLD
    is_narrow = (fanout > 1) & (fanout < _WIDE_NODE_THRESHOLD)
    is_single = fanout == 1

    child_offsets = run_offsets(parent[is_wide])
    min_byte = byte[is_wide][child_offsets[:-1]]
    max_byte = byte[is_wide][child_offsets[1:] - 1]
    starts = _ALPHABET_SIZE + sizes_to_offsets(max_byte - min_byte + 1)
    bases[parent[is_wide][child_offsets[:-1]]] = starts[:-1] - min_byte

    base_limit = starts[-1] + _CELLS_PER_CHILD * is_narrow.sum() + _ALPHABET_SIZE
    occupied = np.zeros(base_limit + _ALPHABET_SIZE + is_single.sum(), bool)
    occupied[:_ALPHABET_SIZE] = occupied[bases[parent[is_wide]] + byte[is_wide]] = True
    cell_owner = np.empty(len(occupied), np.int32)
    rng = np.random.default_rng(0)
    nodes = parent[is_narrow]
    edge_bytes = byte[is_narrow]
    while len(nodes):
        child_offsets = run_offsets(nodes)
        group_starts = child_offsets[:-1]
        counts = np.diff(child_offsets)
        bases[nodes[group_starts]] = rng.integers(base_limit, size=len(group_starts))
        cells = bases[nodes] + edge_bytes
        cell_owner[cells] = nodes
        is_free = ~occupied[cells] & (cell_owner[cells] == nodes)
        is_placed = np.repeat(np.logical_and.reduceat(is_free, group_starts), counts)
        occupied[cells[is_placed]] = True
        nodes = nodes[~is_placed]
        edge_bytes = edge_bytes[~is_placed]

    bases[parent[is_single]] = (
        np.flatnonzero(~occupied)[: is_single.sum()] - byte[is_single]
    )
    return bases
