"""Bin packing using best-fit decreasing, followed by a swap-based local search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations
from typing import Generic, TypeVar

Entry = TypeVar("Entry")


@dataclass(eq=False, slots=True)
class Bin:
    """The indices of the items in a bin, and their total size."""

    items: set[int] = field(default_factory=set)
    fill: int = 0


class _SizeBuckets(Generic[Entry]):
    """Stacks keyed by a small integer size, with a bitset for finding the nearest non-empty stack."""

    def __init__(self) -> None:
        self._stacks: dict[int, list[Entry]] = defaultdict(list)
        self._present = 0

    def push(self, size: int, entry: Entry) -> None:
        self._stacks[size].append(entry)
        self._present |= 1 << size

    def top(self, size: int) -> Entry:
        return self._stacks[size][-1]

    def pop(self, size: int) -> Entry:
        if len(self._stacks[size]) == 1:
            self._present ^= 1 << size
        return self._stacks[size].pop()

    def smallest_from(self, size: int) -> int | None:
        upper_bits = self._present >> size
        return (
            size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )

    def largest_up_to(self, size: int) -> int:
        """Return the largest key up to ``size`` with a non-empty stack, or -1 if there is none."""
        return (self._present & (2 << size) - 1).bit_length() - 1


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins, bins_by_free_space = [], _SizeBuckets[Bin]()
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        free_space = bins_by_free_space.smallest_from(sizes[item])
        if free_space is None:
            bins.append(Bin())
        target = bins[-1] if free_space is None else bins_by_free_space.pop(free_space)
        target.items.add(item)
        target.fill += sizes[item]
        bins_by_free_space.push(capacity - target.fill, target)
    return bins


def improve_by_local_search(
    bins: list[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Swap items between underfull bins, and return the bins that remain non-empty.

    A swap moves one item, or exchanges one for one or two for one. Each increases the sum of squared
    fill levels, so fuller bins gain and the least full are emptied. The search stops when a pass
    finds no swap, or when the bin count reaches its lower bound.
    """
    min_bins = -(-sum(sizes) // capacity)
    while len(bins) > min_bins and _LocalSearchPass(bins, sizes, capacity).run():
        bins = [bin_ for bin_ in bins if bin_.items]
    return bins


class _LocalSearchPass:
    """One pass that fills each underfull bin, fullest first, from the emptiest bins with suitable items."""

    def __init__(self, bins: list[Bin], sizes: Sequence[int], capacity: int):
        self._sizes = sizes
        self._capacity = capacity
        self._underfull = sorted(
            (bin_ for bin_ in bins if bin_.fill < capacity), key=lambda bin_: -bin_.fill
        )
        self._singles = _SizeBuckets[tuple[Bin, tuple[int, ...]]]()
        self._pairs = _SizeBuckets[tuple[Bin, tuple[int, ...]]]()
        for source in self._underfull:
            self._offer(source)

    def run(self) -> bool:
        """Run the pass and return whether any swap was applied."""
        improved = False
        for target in self._underfull:
            while 0 < target.fill < self._capacity and self._trade(target):
                improved = True
        return improved

    def _lots(self, bin_: Bin) -> list[tuple[int, tuple[int, ...]]]:
        """Return a bin's swap candidates: one item per distinct size and one pair per total size."""
        items_by_size = defaultdict(list)
        for item in bin_.items:
            items_by_size[self._sizes[item]].append(item)
        representatives = [
            item for items in items_by_size.values() for item in items[:2]
        ]
        pairs = {
            self._sizes[a] + self._sizes[b]: (a, b)
            for a, b in combinations(representatives, 2)
        }
        return [
            *((size, (items[0],)) for size, items in items_by_size.items()),
            *pairs.items(),
        ]

    def _offer(self, source: Bin) -> None:
        for size, items in self._lots(source):
            (self._singles if len(items) == 1 else self._pairs).push(
                size, (source, items)
            )

    def _trade(self, target: Bin) -> bool:
        """Apply the swap that fills ``target`` the most, and return whether one was found."""
        free_space = self._capacity - target.fill
        best_gain = 0
        best_swap = None
        for out_size, out_items in [(0, ()), *self._lots(target)]:
            for candidates in (
                (self._singles, self._pairs)
                if len(out_items) == 1
                else (self._singles,)
            ):
                while (
                    in_size := candidates.largest_up_to(out_size + free_space)
                ) - out_size > best_gain:
                    source, in_items = candidates.top(in_size)
                    improves_objective = source.fill < target.fill + in_size - out_size
                    if (
                        improves_objective
                        and source is not target
                        and source.items.issuperset(in_items)
                    ):
                        best_gain = in_size - out_size
                        best_swap = (source, in_items, out_items)
                    else:
                        candidates.pop(in_size)
        if best_swap is None:
            return False
        source, in_items, out_items = best_swap
        for bin_, gain in ((target, best_gain), (source, -best_gain)):
            bin_.items.symmetric_difference_update((*in_items, *out_items))
            bin_.fill += gain
        self._offer(source)
        return True
