"""Plan a bin packing from a histogram of item lengths, using linear grouping (de la Vega and Lueker, 1981).

1. Sort the large items by descending length, split them into groups of equal cardinality and round each up
   to the longest in its group, which leaves few distinct sizes.
2. Solve a linear program (LP) for how often to use each *configuration*: a way to fill one bin with those sizes.
3. Replace the rounded items with the actual ones, which frees some capacity.
4. Pack the small items, and any large ones left over from rounding the solution down, by best fit.

Bins with identical contents are run-length encoded, so the cost depends on the capacity, not on the number
of items.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# The LP solver stops once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 40


class Run(NamedTuple):
    """A run of `bins` identical bins, each holding items of the given `lengths` with `free` capacity remaining."""

    free: int
    bins: int
    lengths: tuple[int, ...]


class Slots(NamedTuple):
    """Placement of `count` items of one `length`: `per_bin` in each bin from `first_bin`, starting at `offset`."""

    length: int
    count: int
    first_bin: int
    per_bin: int
    offset: int


def plan_bins(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int = 200,
    small_shares: Sequence[float] = (1 / 3, 1 / 4, 1 / 5),
) -> list[Run]:
    """Pack `histogram[length]` items of each length into bins of the given capacity.

    Items up to a given fraction of the capacity count as small. A lower fraction passes more items to the LP but
    increases rounding loss, so each of `small_shares` is tried and the plan with the fewest bins is returned.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError("every length must lie between 1 and the capacity")
    plans = (
        _build_plan(histogram, capacity, num_groups, share) for share in small_shares
    )
    return min(plans, key=lambda runs: sum(run.bins for run in runs))


def _build_plan(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_share: float
) -> list[Run]:
    large_items = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    queues = _linear_groups(large_items, num_groups)
    runs = [
        run
        for sizes, num_bins in _solve_configuration_lp(
            {size: _total(queue) for size, queue in queues.items()}, capacity
        )
        for run in _fill_configuration(
            [_pop_pieces(queues[size], num_bins) for size in sizes], capacity
        )
    ]
    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_items
        }
    )
    for queue in queues.values():
        for length, count in queue:
            remaining[length] += count
    return _pack_best_fit(runs, remaining, capacity)


def runs_to_slots(runs: list[Run]) -> list[Slots]:
    """Convert a plan to slots, sorted by ascending length. Bins are numbered from 0."""
    slots, first_bin = [], 0
    for run in runs:
        offset = 0
        for length, group in groupby(run.lengths):
            per_bin = len(list(group))
            slots.append(Slots(length, run.bins * per_bin, first_bin, per_bin, offset))
            offset += per_bin * length
        first_bin += run.bins
    return sorted(slots)


type _Pieces = deque[tuple[int, int]]


def _total(queue: _Pieces) -> int:
    return sum(count for _, count in queue)


def _pop_pieces(queue: _Pieces, limit: int) -> _Pieces:
    """Remove and return up to `limit` items from the front of a queue of `(length, count)` pairs."""
    popped = deque()
    while queue and limit:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        popped.append((length, min(count, limit)))
        limit -= popped[-1][1]
    return popped


def _linear_groups(histogram: Mapping[int, int], num_groups: int) -> dict[int, _Pieces]:
    """Apply linear grouping and map each rounded size to its queue of original items."""
    queue = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-_total(queue) // num_groups)
    queues_by_size = {}
    while group := _pop_pieces(queue, cardinality):
        queues_by_size.setdefault(group[0][0], deque()).extend(group)
    return queues_by_size


def _solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield `(sizes, num_bins)` configurations that together never exceed the demand for any size.

    Uses the revised simplex method with column generation (Gilmore and Gomory, 1961): the entering column
    is the configuration with the highest value at the current dual prices.
    """
    sizes = np.array(list(demand), np.int64)
    remaining = np.array(list(demand.values()), np.int64)
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    solution = basis_inverse @ remaining
    candidates = np.zeros((1, len(sizes)))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        if (candidates @ dual_prices).max() <= 1 + _OPTIMALITY_GAP:
            candidates = _solve_knapsack(sizes, dual_prices, capacity)
        entering = candidates[np.argmax(candidates @ dual_prices)]
        if entering @ dual_prices <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inverse @ entering
        ratios = np.divide(
            solution,
            direction,
            out=np.full(len(solution), np.inf),
            where=direction > _TOLERANCE,
        )
        leaving = np.argmin(ratios)
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        solution = np.maximum(solution - ratios[leaving] * direction, 0)
        basis[leaving], basis_inverse[leaving], solution[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )

    for counts, amount in zip(basis, solution, strict=True):
        if num_bins := min(
            int(amount + _OPTIMALITY_GAP),
            int((remaining[counts > 0] // counts[counts > 0]).min()),
        ):
            remaining -= num_bins * counts
            yield np.repeat(sizes, counts).tolist(), num_bins


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack: for each size, return the item counts of the highest-value bin containing it."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index, (size, price) in enumerate(
        zip(sizes.tolist(), prices.tolist(), strict=True)
    ):
        for _ in range(capacity // size):
            candidate_values = best_values[:-size] + price
            last_item[size:][candidate_values > best_values[size:]] = index
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
    counts = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_capacity] >= 0)):
        item_indices = last_item[free_capacity[unfilled]]
        counts[unfilled, item_indices] += 1
        free_capacity[unfilled] -= sizes[item_indices]
    return counts


def _fill_configuration(slot_queues: list[_Pieces], capacity: int) -> Iterator[Run]:
    """Yield the runs of bins for one configuration, given a queue of actual items for each slot."""
    while slot_queues[0]:
        num_bins = min(queue[0][1] for queue in slot_queues)
        lengths = tuple(_pop_pieces(queue, num_bins)[0][0] for queue in slot_queues)
        yield Run(capacity - sum(lengths), num_bins, lengths)


def _pack_best_fit(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Pack by best-fit decreasing: place each item in the fullest bin it fits, or open a new bin."""
    runs = sorted(runs)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_index = bisect_left(runs, (length,))
            run = (
                runs.pop(best_index)
                if best_index < len(runs)
                else Run(capacity, count, ())
            )
            # The chosen bin remains the best fit for as long as another item of this length fits.
            per_bin = min(run.free // length, count)
            num_filled = min(run.bins, count // per_bin)
            insort(
                runs,
                Run(
                    run.free - per_bin * length,
                    num_filled,
                    run.lengths + (length,) * per_bin,
                ),
            )
            if run.lengths and num_filled < run.bins:
                insort(runs, run._replace(bins=run.bins - num_filled))
            count -= num_filled * per_bin
    return runs
