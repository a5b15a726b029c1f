"""The two sweeps of induced suffix sorting, with common prefixes (Fischer, 2011).

The forward sweep starts from the sorted valleys and induces the large suffixes; the backward sweep
starts from those and induces the small ones. Each tuple that leaves the priority queue pushes the
suffix before it, with the length of the prefix that it will share with its neighbour there.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardlens.llm.arrays import find_run_starts
from wardlens.llm.spill import (
    RecordReader,
    PriorityQueue,
    Tape,
    Workspace,
    concat_records,
)

# How many of the symbols before it a tuple can carry.
CARRIED_SYMBOLS = 7


@dataclass(frozen=True)
class Alphabet:
    """Symbols in groups that start at `firsts`.

    A group is a `single` symbol, or else so few suffixes start with it that they fit a block.
    """

    firsts: np.ndarray
    single: np.ndarray

    def groups_of(self, symbols: np.ndarray) -> np.ndarray:
        if symbols.dtype == np.uint8:
            return (self.firsts.searchsorted(np.arange(256), "right") - 1).take(symbols)
        return np.searchsorted(self.firsts, symbols, "right") - 1

    def tuple_type(self, symbol: np.dtype, index: np.dtype) -> np.dtype:
        """A suffix that starts with a `run` of one `symbol`, and has `left` symbols `before` it.

        If it is `relayed`, these run out at a `split`: a sample within a stretch that is longer
        than a tuple can carry, which hands it further symbols.
        """
        numbers = [(name, index) for name in ("position", "shared", "run")]
        symbols = [("symbol", symbol), ("before", symbol, CARRIED_SYMBOLS)]
        flags = [("left", np.int8), ("small", bool), ("split", bool), ("relayed", bool)]
        priority = ("priority", np.min_scalar_type(len(self.firsts) - 1))
        return np.dtype([*numbers, *symbols, priority, *flags], align=True)


class SortedBlock:
    """Some of the tuples of a sorted stream, with the prefixes that they share among themselves."""

    def __init__(self, alphabet: Alphabet, space: Workspace, dtype: np.dtype) -> None:
        self.alphabet = alphabet
        self.tape = Tape(space, dtype)
        self.counts = np.zeros(len(alphabet.firsts), np.int64)
        self._since = 0

    def append(self, tuples: np.ndarray, chosen: np.ndarray) -> None:
        """Keep the `chosen` of the stream's next `tuples`."""
        chosen = np.flatnonzero(chosen)
        least = np.minimum.reduceat(
            _append_sentinel(tuples["shared"]), np.append(0, chosen + 1)
        )
        least[0] = min(least[0], self._since)
        kept, self._since = tuples.take(chosen), least[-1]
        kept["shared"] = least[:-1]
        self.counts += np.bincount(
            self.alphabet.groups_of(kept["symbol"]), None, len(self.counts)
        )
        self.tape.append(kept)

    def replayed(self) -> RecordReader:
        return RecordReader(self.tape.forward(), self.tape.dtype)

    def turned(self) -> RecordReader:
        """The tuples in reverse order, with the prefixes shared in that order."""

        def parts() -> Iterator[np.ndarray]:
            carried = 0
            for part in self.tape.backward():
                tuples = concat_records([part], part.dtype)
                tuples["shared"] = np.append(carried, part["shared"][:-1])
                carried = part["shared"][-1]
                yield tuples

        return RecordReader(parts(), self.tape.dtype)


def induce_suffix_order(
    end: np.ndarray,
    valleys: SortedBlock,
    large_splits: SortedBlock,
    small_splits: SortedBlock,
) -> Iterator[np.ndarray]:
    """All suffixes in descending order, from the empty one and the samples in descending order."""
    large = SortedBlock(valleys.alphabet, valleys.tape.space, valleys.tape.dtype)
    sweep = _InductionPass(valleys, large_splits, backward=False)
    sweep.push_predecessors(end)
    for tuples in sweep.run():
        large.append(tuples, ~tuples["small"])
    return _InductionPass(large, small_splits, backward=True).run()


class _InductionPass:
    """Goes through the groups of symbols. In each, the induced suffixes come before the `seeds`."""

    def __init__(self, seeds: SortedBlock, splits: SortedBlock, backward: bool) -> None:
        self.alphabet = seeds.alphabet
        self.space = seeds.tape.space
        self.backward = backward
        self.seeds = seeds.turned()
        self.seed_counts = seeds.counts
        self.relays = splits.replayed() if backward else splits.turned()
        self.relay_counts = splits.counts
        self.queue = PriorityQueue(self.space, seeds.tape.dtype)
        turns = np.arange(len(seeds.counts))[:: -1 if backward else 1]
        self.turns = turns.astype(self.queue.dtype["priority"])
        # The shortest shared prefix that has passed since each group last got a suffix.
        self.since = np.full(len(self.turns), -1)

    def run(self) -> Iterator[np.ndarray]:
        for turn, group in enumerate(self.turns):
            if self.alphabet.single[group]:
                for tuples in self._one_symbol(turn, group):
                    self.push_predecessors(tuples)
                    yield tuples
            elif len(tuples := self._many_symbols(turn, group)):
                self.push_predecessors(tuples, after_turn=turn)
                yield tuples

    def push_predecessors(self, tuples: np.ndarray, after_turn: int = -1) -> None:
        """Each is queued with the least prefix that was shared since its group's last one."""
        at, symbols, turns = self._inducing(tuples)
        order = turns.argsort(kind="stable")[np.count_nonzero(turns <= after_turn) :]
        at = at[order]
        turns = turns[order]
        shared = _append_sentinel(tuples["shared"])
        firsts = find_run_starts(turns)
        # Each group cuts the whole block after each of its tuples, and then returns to the start.
        heads = np.concatenate([firsts, [len(at)]]) + 2 * np.arange(len(firsts) + 1)
        cuts = np.zeros(heads[-1], np.intp)
        is_own = np.ones(heads[-1], bool)
        is_own[heads[:-1]] = is_own[heads[1:] - 1] = False
        cuts[is_own], cuts[heads[1:] - 1] = at + 1, len(tuples)
        least = np.minimum.reduceat(shared, cuts)
        least[heads[:-1]] = np.minimum(least[heads[:-1]], self.since[turns[firsts]])
        self.since = np.minimum(self.since, shared.min())
        self.since[turns[firsts]] = least[heads[1:] - 2]
        predecessors = self._stepped_back(tuples.take(at), symbols[order], turns)
        predecessors["shared"] = least[:-1][is_own[1:]]
        self.queue.push(predecessors)

    def _inducing(
        self, tuples: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which tuples follow a suffix that this sweep induces, and its symbol and turn."""
        own, left, is_small = (
            tuples[field].copy() for field in ("symbol", "left", "small")
        )
        # With the block read as one row of symbols, a plain lookup finds each tuple's next.
        row = tuples.view(own.dtype)
        first = tuples.dtype.fields["before"][1] // own.itemsize
        symbols = row.take(
            np.arange(first, len(row), tuples.itemsize // own.itemsize) + (left - 1)
        )
        small = (symbols < own) | ((symbols == own) & is_small)
        (at,) = ((small == self.backward) & (left > 0)).nonzero()
        symbols = symbols[at]
        return at, symbols, self.turns.take(self.alphabet.groups_of(symbols))

    def _one_symbol(self, turn: int, group: int) -> Iterator[np.ndarray]:
        """The induced suffixes of a symbol as they arrive, and then its seeds."""
        last_run = 0
        for tuples in self.queue.drain(turn):
            tuples["shared"] += 1
            if len(spent := _find_exhausted(tuples)):
                _refill_exhausted(tuples, spent, self.relays.take(len(spent)))
            last_run = tuples["run"][-1]
            yield tuples
        for start, stop in self.space.blocks(self.seed_counts[group]):
            tuples = self.seeds.take(stop - start)
            if start == 0:
                # A large and a small suffix agree only for as long as both repeat their symbol.
                tuples["shared"][0] = min(last_run, tuples["run"][0])
            yield tuples

    def _many_symbols(self, turn: int, group: int) -> np.ndarray:
        """All suffixes of a group in one block, with those that they induce within the group."""
        dtype = self.queue.dtype
        queued = concat_records(self.queue.drain(turn), dtype)
        given = concat_records(
            [queued, self.seeds.take(self.seed_counts[group])], dtype
        )
        relays = self.relays.take(self.relay_counts[group])
        relays = relays.take(np.argsort(relays["position"]))
        found = [given]
        parents = [np.arange(len(given))]
        size = 0
        while len(newest := found[-1]):
            if len(spent := _find_exhausted(newest)):
                places = np.searchsorted(relays["position"], newest["position"][spent])
                _refill_exhausted(newest, spent, relays.take(places))
            at, symbols, turns = self._inducing(newest)
            inside = turns == turn
            found.append(
                self._stepped_back(newest.take(at[inside]), symbols[inside], turn)
            )
            parents.append(size + at[inside])
            size += len(newest)
        tuples = concat_records(found, dtype)

        # Within a symbol come the queued suffixes, then those induced here, then the seeds.
        numbers = np.arange(size)
        origin = np.searchsorted([len(queued), len(given)], numbers, "right")
        place = np.where(numbers < len(given), numbers + origin, len(queued))
        symbols = tuples["symbol"].astype(np.int64) * (-1 if self.backward else 1)
        order, alike, one, other = _sort_by_ancestors(
            symbols * (size + 1) + place, np.hstack(parents)
        )

        rest = np.minimum(tuples["run"][one], tuples["run"][other])
        rest[symbols[one] != symbols[other]] = 0
        peers = np.flatnonzero((rest > 0) & (origin[one] == origin[other]))
        between = _range_minima(given["shared"], one[peers] + 1, other[peers] + 1)
        rest[peers] = between + (one[peers] < len(queued))
        tuples = tuples.take(order)
        tuples["shared"][:1], tuples["shared"][1:] = 0, alike + rest
        return tuples

    def _stepped_back(
        self, tuples: np.ndarray, symbols: np.ndarray, turns: np.ndarray | int
    ) -> np.ndarray:
        tuples["run"] = tuples["run"] * (symbols == tuples["symbol"]) + 1
        tuples["symbol"], tuples["priority"], tuples["small"] = (
            symbols,
            turns,
            self.backward,
        )
        tuples["position"] -= 1
        tuples["left"] -= 1
        return tuples


def _find_exhausted(tuples: np.ndarray) -> np.ndarray:
    return np.flatnonzero(tuples["relayed"] & (tuples["left"] == 0))


def _refill_exhausted(
    tuples: np.ndarray, spent: np.ndarray, splits: np.ndarray
) -> None:
    for field in ("before", "left", "relayed"):
        tuples[field][spent] = splits[field]


def _append_sentinel(shared: np.ndarray) -> np.ndarray:
    """With one more value that lowers no minimum, so that a range after the last is not empty."""
    extended = np.empty(len(shared) + 1, shared.dtype)
    extended[:-1], extended[-1] = shared, (1 << 8 * shared.itemsize - 1) - 1
    return extended


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """The least of each non-empty range, from two that overlap and are a power of two long."""
    powers = (np.frexp(stops - starts)[1] - 1).astype(np.int8)
    minima = np.empty(len(starts), values.dtype)
    for power in range(powers.max(initial=-1) + 1):
        at = np.flatnonzero(powers == power)
        reach = 1 << power
        minima[at] = np.minimum(values[starts[at]], values[stops[at] - reach])
        values = np.minimum(values[:-reach], values[reach:])
    return minima


def _sort_by_ancestors(keys: np.ndarray, parent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort by key, then by the parent's key, and so on, by doubling the reach of `parent`.

    Returns the order and, for each two neighbours in it, for how many generations their keys agree
    and the first two ancestors that differ.
    """
    order, history = np.argsort(keys), []
    tied = np.arange(len(order))
    keys = keys[order]
    rank = np.empty(len(order), np.int64)
    while True:
        starts = find_run_starts(keys)
        sizes = np.diff(starts, append=len(keys))
        rank[order[tied]] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        if len(tied) == 0:
            break
        history.append((rank.copy(), parent))
        members = order[tied]
        keys = rank[members] * len(order) + rank[parent[members]]
        by_key = np.argsort(keys)
        order[tied], keys, parent = members[by_key], keys[by_key], parent[parent]
    one, other = order[:-1].copy(), order[1:].copy()
    alike = np.zeros_like(one)
    for power, (rank, parent) in reversed(list(enumerate(history))):
        at = np.flatnonzero(rank[one] == rank[other])
        one[at], other[at] = parent[one[at]], parent[other[at]]
        alike[at] += 1 << power
    return order, alike, one, other
