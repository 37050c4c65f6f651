"""Best-fit decreasing bin packing, improved by local search over the bins that are not full.

An exchange moves one item, swaps one for one, or swaps two for one in either direction. It is
applied only if it increases the load of the fuller bin. That increases the sum of squared loads,
so the search terminates, and it concentrates free space in the lightest bins until they are empty.

Sets of sizes are stored as integer bitsets, so the best fit can be found with a shift.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

# A bin is a list of item sizes, and an item subset is up to two items from one bin.
Bin = list[int]
ItemSubset = tuple[int, ...]

# (items removed, items added) for the fuller bin in each type of exchange.
_EXCHANGES = ((0, 1), (2, 1), (1, 1), (1, 2))


def pack_bins(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items into a small number of bins. Each size must be between 1 and `capacity`."""
    return improve_packing(best_fit_decreasing(sizes, capacity), capacity)


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, in descending size order, into the fullest bin that can hold it."""
    bins, free_space_index = [], _BinSizeIndex()
    for size in sorted(sizes, reverse=True):
        if fit_mask := free_space_index.sizes >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = free_space_index.latest(free_space)
            free_space_index.remove(free_space, bin_id)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(size)
        free_space_index.add(free_space - size, bin_id)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Apply exchanges until none remain or the bin count reaches its lower bound."""
    min_bins = -(-sum(map(sum, bins)) // capacity)
    bins = [list(items) for items in bins]
    # When two bins have equal loads, a pass only fills the first, so try both orders.
    while len(bins) > min_bins and any(
        _ExchangePass(bins[::step], capacity).run() for step in (1, -1)
    ):
        bins = [items for items in bins if items]
    return bins


class _BinSizeIndex:
    """Index of bin ids by size. Bit s of `sizes` is set if any bin is indexed under size s."""

    def __init__(self):
        self.sizes, self._filed = 0, defaultdict(dict)

    def add(self, size: int, bin_id: int) -> None:
        self._filed[size][bin_id] = None
        self.sizes |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._filed[size][bin_id]
        if not self._filed[size]:
            self.sizes ^= 1 << size

    def latest(self, size: int) -> int:
        return next(reversed(self._filed[size]))


class _ExchangePass:
    """One local search pass that fills each underfull bin from lighter ones, fullest bin first.

    A bin's item subsets stay indexed until the bin itself is processed, so every candidate comes
    from a bin with an equal or lower load and bins never need pairwise comparison.
    """

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._offers = {1: _BinSizeIndex(), 2: _BinSizeIndex()}
        self._offered = {}
        loads = map(sum, bins)
        self._turns = sorted(
            (-load, i) for i, load in enumerate(loads) if load < capacity
        )
        for _, bin_id in self._turns:
            self._offer(bin_id)

    def run(self) -> bool:
        """Update the bins in place and return whether any exchange was applied."""
        changed = False
        while self._turns:
            negated_load, bin_id = heapq.heappop(self._turns)
            # Skip stale heap entries: a bin whose load dropped was requeued with its new load.
            if bin_id in self._offered and sum(self._bins[bin_id]) == -negated_load:
                self._withdraw(bin_id)
                while self._gain(self._bins[bin_id]):
                    changed = True
        return changed

    def _gain(self, target: Bin) -> bool:
        """Apply the exchange that adds the most load to `target`; return False if none exists."""
        free_space = self._capacity - sum(target)
        target_subsets = _subsets_by_size(target)
        fit_mask = (1 << free_space) - 1
        best_gain = 0
        best_exchange = None
        for num_out, num_in in _EXCHANGES:
            for size, subset in target_subsets[num_out].items():
                gain = (
                    self._offers[num_in].sizes >> (size + 1) & fit_mask
                ).bit_length()
                if gain > best_gain:
                    best_gain = gain
                    best_exchange = (subset, num_in, size + gain)
        if best_exchange is None:
            return False
        outgoing, num_in, size = best_exchange
        source_id = self._offers[num_in].latest(size)
        incoming = self._withdraw(source_id)[num_in][size]
        source = self._bins[source_id]
        _swap_items(target, outgoing, incoming)
        _swap_items(source, incoming, outgoing)
        if source:
            self._offer(source_id)
            heapq.heappush(self._turns, (-sum(source), source_id))
        return True

    def _offer(self, bin_id: int) -> None:
        self._offered[bin_id] = subsets = _subsets_by_size(self._bins[bin_id])
        for num_items, index in self._offers.items():
            for size in subsets[num_items]:
                index.add(size, bin_id)

    def _withdraw(self, bin_id: int) -> list[dict[int, ItemSubset]]:
        subsets = self._offered.pop(bin_id)
        for num_items, index in self._offers.items():
            for size in subsets[num_items]:
                index.remove(size, bin_id)
        return subsets


def _subsets_by_size(items: Bin) -> list[dict[int, ItemSubset]]:
    """For subsets of zero, one and two items, map each possible total size to one such subset."""
    counts = Counter(items)
    pairs = [
        *combinations(counts, 2),
        *((size, size) for size in counts if counts[size] > 1),
    ]
    return [
        {0: ()},
        {size: (size,) for size in counts},
        {sum(pair): pair for pair in pairs},
    ]


def _swap_items(items: Bin, outgoing: ItemSubset, incoming: ItemSubset) -> None:
    for size in outgoing:
        items.remove(size)
    items += incoming
