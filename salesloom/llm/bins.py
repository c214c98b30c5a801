"""Bin packing for a bounded pool of item lengths: best-fit decreasing followed by exchange-based local search.

Bin count is a poor search objective because most exchanges leave it unchanged. The search maximizes the sum of squared
loads instead. This increases whenever load moves to a fuller bin, concentrating free space in a few bins until they are
empty (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import combinations, count
from typing import NamedTuple

# Number of items (removed from, added to) the fuller bin: a move, a 1-for-1 swap, and 2-for-1 swaps in both directions.
EXCHANGES = ((0, 1), (1, 1), (2, 1), (1, 2))


class Bin:
    """A bin with its item ``lengths`` and remaining capacity (``room``)."""

    def __init__(self, capacity: int, lengths: Iterable[int] = ()):
        self.lengths = list(lengths)
        self.room = capacity - sum(self.lengths)

    def exchange(self, outgoing: tuple[int, ...], incoming: tuple[int, ...]) -> None:
        for length in outgoing:
            self.lengths.remove(length)
        self.lengths += incoming
        self.room += sum(outgoing) - sum(incoming)

    def parcels(self) -> list[dict[int, tuple[int, ...]]]:
        """For subset sizes 0, 1 and 2, map each achievable total length to one subset of items with that total."""
        # Using at most two copies of each length keeps the number of pairs linear in the bin capacity.
        candidates = [
            length
            for length, copies in Counter(self.lengths).items()
            for _ in range(min(copies, 2))
        ]
        return [
            {sum(subset): subset for subset in combinations(candidates, size)}
            for size in range(3)
        ]


class _Exchange(NamedTuple):
    """A candidate exchange adding ``gain`` to the fuller bin's load. Any gain increases the sum of squared loads."""

    gain: int
    given: tuple[int, ...]
    taken: tuple[int, ...]
    donor: Bin


class _DonorIndex:
    """Item subsets available from donor bins, stored in one heap per total length with the emptiest donor first.

    A donor's load only decreases, so an entry is stale once its donor's remaining capacity has changed.
    """

    def __init__(self) -> None:
        self._heaps = defaultdict(list)
        self._totals_in_use = 0
        self._serial = count()

    def add(self, donor: Bin, subsets: dict[int, tuple[int, ...]]) -> None:
        for total, subset in subsets.items():
            heappush(
                self._heaps[total], (-donor.room, next(self._serial), donor, subset)
            )
            self._totals_in_use |= 1 << total

    def best_for(self, outgoing: tuple[int, ...], free_space: int) -> _Exchange | None:
        """Return the highest-gain exchange for ``outgoing`` that fits in ``free_space``, or None if there is none."""
        outgoing_total = sum(outgoing)
        while gain := (
            self._totals_in_use >> outgoing_total + 1 & (1 << free_space) - 1
        ).bit_length():
            heap = self._heaps[outgoing_total + gain]
            while heap:
                neg_free_space, _, donor, subset = heap[0]
                if donor.room == -neg_free_space:
                    return _Exchange(gain, outgoing, subset, donor)
                heappop(heap)
            self._totals_in_use ^= 1 << outgoing_total + gain
        return None


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items in descending order of length, placing each in the fullest bin that can hold it."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        if feasible_mask := free_space_mask >> length:
            free_space = length + (feasible_mask & -feasible_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            bins.append(best_bin := Bin(capacity))
        best_bin.exchange((), (length,))
        bins_by_free_space[best_bin.room].append(best_bin)
        free_space_mask |= 1 << best_bin.room
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins until a local optimum is reached, then return the non-empty bins."""
    while _run_exchange_pass(
        [bin_ for bin_ in bins if 0 < bin_.room < capacity], capacity
    ):
        pass
    return [bin_ for bin_ in bins if bin_.lengths]


def _run_exchange_pass(underfull_bins: list[Bin], capacity: int) -> int:
    """Visit bins from emptiest to fullest, filling each from earlier bins. Return the number of exchanges."""
    donor_indexes = {1: _DonorIndex(), 2: _DonorIndex()}
    n_exchanges = 0

    def register_donor(donor: Bin) -> None:
        subsets = donor.parcels()
        for size, index in donor_indexes.items():
            index.add(donor, subsets[size])

    def find_best_exchange(receiver: Bin) -> _Exchange | None:
        subsets = receiver.parcels()
        candidates = (
            donor_indexes[n_in].best_for(outgoing, receiver.room)
            for n_out, n_in in EXCHANGES
            for outgoing in subsets[n_out].values()
        )
        return max(
            filter(None, candidates),
            key=lambda exchange: (exchange.gain, exchange.donor.room),
            default=None,
        )

    for receiver in sorted(underfull_bins, key=lambda bin_: -bin_.room):
        while receiver.room and (best := find_best_exchange(receiver)):
            receiver.exchange(best.given, best.taken)
            best.donor.exchange(best.taken, best.given)
            register_donor(best.donor)
            n_exchanges += 1
        if receiver.room:
            register_donor(receiver)
    return n_exchanges
