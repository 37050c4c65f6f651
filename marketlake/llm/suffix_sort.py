"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes. Groups that remain tied share long
prefixes that quicksort would rescan repeatedly, so they are sorted with a blind trie, which needs
about one full comparison per suffix. Each step processes all unsorted groups as array operations.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marketlake.llm.arrays import sizes_to_offsets, segment_ids, ranges

SHALLOW_DEPTH = 16

_WORD_BYTES = 8
_STRIDE = 208
_PAIR_BATCH_SIZE = 2048
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])
_LEAF = np.iinfo(np.int64).max


class Suffixes:
    """Suffixes of `data` at offsets `starts`, each truncated to its length in `depths`."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, depths: np.ndarray):
        self._data = np.concatenate([data, np.zeros(_STRIDE, np.uint8)])
        self._words = np.ndarray(len(data) + 1, ">u8", self._data, strides=(1,))
        self._strides = sliding_window_view(self._data, _STRIDE)
        self._starts, self._depths = starts, depths

    def sort(self, bucket_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated suffix arrays and longest common prefix (LCP) arrays.

        Each bucket is a run of consecutive suffixes with the same depth and is sorted separately.
        The first array holds suffix indices. The second holds each suffix's LCP in bytes with the
        previous suffix, or zero at the start of a bucket.
        """
        order, group_starts, sizes = self._multikey_quicksort(bucket_sizes)
        tied = ranges(group_starts, sizes)
        order[tied] = self._blind_sort(order[tied], sizes)
        lcp = np.zeros(len(order), np.int64)
        non_first = ranges(
            sizes_to_offsets(bucket_sizes)[:-1] + 1, np.maximum(bucket_sizes - 1, 0)
        )
        lcp[non_first] = self._common_prefix(order[non_first - 1], order[non_first])
        return order, lcp

    def _multikey_quicksort(
        self, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the order by the first `SHALLOW_DEPTH` bytes, and tied group starts and sizes."""
        suffixes = np.arange(len(self._starts))
        words = np.concatenate(
            [self._word(offset) for offset in range(0, SHALLOW_DEPTH, _WORD_BYTES)]
        )
        order = np.empty_like(suffixes)
        tied_groups = [np.empty((2, 0), np.int64)]
        group_starts = sizes_to_offsets(sizes)[:-1]
        level = np.zeros(len(sizes), np.int64)
        while len(suffixes):
            done = (sizes < 2) | (level == SHALLOW_DEPTH // _WORD_BYTES)
            suffix_done = np.repeat(done, sizes)
            order[ranges(group_starts[done], sizes[done])] = suffixes[suffix_done]
            tied_groups.append(np.stack([group_starts, sizes])[:, done & (sizes > 1)])
            suffixes = suffixes[~suffix_done]
            group_starts = group_starts[~done]
            sizes = sizes[~done]
            level = level[~done]

            keys = words[np.repeat(level * len(order), sizes) + suffixes]
            offsets = sizes_to_offsets(sizes)[:-1]
            a = keys[offsets]
            b = keys[offsets + sizes // 2]
            c = keys[offsets + sizes - 1]
            pivots = np.repeat(np.clip(a, np.minimum(b, c), np.maximum(b, c)), sizes)
            less, greater = keys < pivots, keys > pivots
            n_less, n_greater = (
                np.add.reduceat(mask, offsets, dtype=np.int64)
                for mask in (less, greater)
            )
            partition_masks = (less, ~(less | greater), greater)
            suffixes = np.concatenate(
                [suffixes.compress(mask) for mask in partition_masks]
            )
            group_starts = np.concatenate(
                [group_starts, group_starts + n_less, group_starts + sizes - n_greater]
            )
            sizes = np.concatenate([n_less, sizes - n_less - n_greater, n_greater])
            level = np.concatenate([level, level + 1, level])
        return order, *np.concatenate(tied_groups, axis=1)

    def _blind_sort(self, suffixes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sort each group of `suffixes` by inserting them into a binary blind trie.

        An internal node stores only the critical bit: the position at which its subtrees differ.
        Insertion follows the critical bits to a leaf, compares the suffix with that leaf, and adds
        a branch at the first differing bit. Element i is leaf i and owns internal node `count + i`,
        whose children are in slots 2i and 2i + 1. The roots are stored after all child slots.
        """
        count = len(suffixes)
        trie_ids = segment_ids(sizes)
        group_starts = sizes_to_offsets(sizes)[:-1]
        slots = np.concatenate([np.zeros(2 * count, np.int64), group_starts])
        crit_bits = np.full(2 * count, _LEAF)
        leaf_ids = np.arange(count)

        def descend(indices: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
            slot = 2 * count + trie_ids[indices]
            active = np.arange(len(indices))
            while len(
                active := active[crit_bits[slots[slot[active]]] < stop_bits[active]]
            ):
                node = slots[slot[active]]
                side = self._bit(suffixes[indices[active]], crit_bits[node])
                slot[active] = 2 * (node - count) + side
            return slot

        # At most double each trie's enqueued suffixes per round, so few inserts contend for a slot.
        pending = np.empty(0, np.int64)
        n_enqueued = np.ones_like(sizes)
        while len(pending) or (n_enqueued < sizes).any():
            batch_sizes = np.minimum(n_enqueued, sizes - n_enqueued)
            pending = np.concatenate(
                [pending, ranges(group_starts + n_enqueued, batch_sizes)]
            )
            n_enqueued = n_enqueued + batch_sizes
            leaves = slots[descend(pending, np.full(len(pending), _LEAF))]
            bits = self._first_differing_bit(suffixes[pending], suffixes[leaves])
            is_equal = bits == _LEAF
            leaf_ids[pending[is_equal]] = leaves[is_equal]
            pending = pending[~is_equal]
            bits = bits[~is_equal]
            slot, selected = np.unique(descend(pending, bits), return_index=True)
            new_leaves = pending[selected]
            bits = bits[selected]
            side = self._bit(suffixes[new_leaves], bits)
            slots[2 * new_leaves + side], slots[2 * new_leaves + 1 - side] = (
                new_leaves,
                slots[slot],
            )
            slots[slot], crit_bits[count + new_leaves] = count + new_leaves, bits
            pending = np.delete(pending, selected)

        nodes = slots[2 * count :]
        while (is_internal := nodes >= count).any():
            children = slots[: 2 * count].reshape(-1, 2)[nodes[is_internal] - count]
            nodes = np.repeat(nodes, 1 + is_internal)
            nodes[nodes >= count] = children.ravel()
        leaf_ranks = np.empty(count, np.int64)
        leaf_ranks[nodes] = np.arange(len(nodes))
        return suffixes[np.argsort(leaf_ranks[leaf_ids], kind="stable")]

    def _word(self, offset: int) -> np.ndarray:
        """Read each suffix's eight bytes at `offset` as an integer, dropping any past its depth."""
        offset = np.minimum(offset, self._depths)
        excess_bytes = np.maximum(offset + _WORD_BYTES - self._depths, 0).astype(
            np.uint64
        )
        return self._words[self._starts + offset] >> (8 * excess_bytes)

    def _bit(self, suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffixes] + (positions >> 3)]
            >> (7 - (positions & 7))
        ) & 1

    def _first_differing_bit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self._common_prefix(left, right)
        left_byte, right_byte = (
            self._data[self._starts[side] + lcp] for side in (left, right)
        )
        bits = 8 * lcp + _LEADING_ZEROS[left_byte ^ right_byte]
        return np.where(lcp < self._depths[left], bits, _LEAF)

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        depths = self._depths[left]
        lcp = np.zeros(len(left), np.int64)
        left = self._starts[left]
        right = self._starts[right]
        for pairs in np.array_split(
            np.arange(len(left)), len(left) // _PAIR_BATCH_SIZE + 1
        ):
            while len(pairs):
                offset = lcp[pairs]
                mismatches = (
                    self._strides[left[pairs] + offset]
                    != self._strides[right[pairs] + offset]
                )
                first_mismatch = mismatches.argmax(axis=1)
                has_mismatch = mismatches[np.arange(len(pairs)), first_mismatch]
                lcp[pairs] += np.where(has_mismatch, first_mismatch, _STRIDE)
                pairs = pairs[~has_mismatch & (lcp[pairs] < depths[pairs])]
        return np.minimum(lcp, depths)
