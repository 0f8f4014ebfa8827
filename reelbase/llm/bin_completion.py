"""Packing lengths into as few bins as possible, by bin completion.

Equal lengths are interchangeable, so a packing is planned on how many items
there are of each length. The plan has at most a few fillings for every distinct
length and takes the same work for a thousand items as for a billion.

Branch and bound: take the largest length left and list the fillings around it
that no other filling dominates. A filling is dominated when a free item could
stand in for some of its items without taking less room. Choose one, for as many
bins as it can be repeated, and go on with the rest. A branch ends when even the
least possible waste of the rest gives no better packing. Completing a branch by
best fit gives the packings to beat; the search ends when the best of them
reaches the lower bound, or after ``max_nodes`` branches.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np

MAX_NODES = 4000
MAX_FILLINGS = 8  # weighed at each branch, the least waste first

Items = tuple[tuple[int, int], ...]  # (length, how often in a bin), largest first
Filling = tuple[int, Items]  # number of bins filled like this


def n_bins(fillings: list[Filling]) -> int:
    return sum(times for times, _ in fillings)


def best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Largest items first, each where it leaves the least room; ``counts[n]`` items have length n."""
    bins: dict[int, list[Filling]] = {}  # by the room left in them
    rooms: list[int] = []

    def put(room: int, times: int, items: Items) -> None:
        if times:
            if room not in bins:
                bins[room] = []
                insort(rooms, room)
            bins[room].append((times, items))

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                room, times, items = capacity, -(-left // (capacity // size)), ()
            else:
                room = rooms[at]
                times, items = bins[room].pop()
                if not bins[room]:
                    del bins[room], rooms[at]
            most = room // size
            full = min(times, left // most)
            put(room - most * size, full, (*items, (size, most)))
            left, times = left - full * most, times - full
            if times and left:
                put(room - left * size, 1, (*items, (size, left)))
                left, times = 0, times - 1
            put(room, times, items)
    return [f for room in rooms for f in bins[room]]


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A lower bound: items that are too large to share a bin waste the room that no item can use."""
    size = np.arange(len(counts))
    number, total = np.cumsum(counts), np.cumsum(counts * size)
    half = capacity // 2
    large = int(number[-1] - number[half])
    least = np.arange(half + 1)  # items shorter than this are left out of account
    before = np.maximum(least - 1, 0)
    small = total[half] - total[before]
    fit = capacity - least  # items above this share with none of the others
    shared = number[fit] - number[half]
    room = shared * capacity - (total[fit] - total[half])
    more = np.maximum(0, -(-(small - room) // capacity))
    return large + int(more.max())


def _dominated(items: Items, counts: np.ndarray, free: int, room: int) -> bool:
    """Whether a free item can stand in for some of ``items`` and fill at least as much.

    ``free`` has a bit for every length that occurs, ``room`` is what the filling wastes.
    """
    one = several = 0  # sums of one and of more items, as bits
    for size, n in items:
        for _ in range(n):
            several |= (several | one) << size
            one |= 1 << size
        if counts[size] == n:
            free &= ~(1 << size)
    longer, width = (one | several) << 1, 1
    while width < room:  # the sums plus 1 to ``room``
        step = min(width, room - width)
        longer |= longer << step
        width += step
    return bool(free & (several | (longer if room else 0)))


def fillings(counts: np.ndarray, room: int, limit: int = MAX_FILLINGS) -> list[Items]:
    """Undominated ways to fill ``room``, by the waste they leave."""
    sizes = np.flatnonzero(counts[:room + 1]).tolist()
    free, found, steps = sum(1 << s for s in sizes), [], 64 * limit

    def fill(room: int, items: Items, upto: int) -> None:
        """Go on with sizes[:upto]."""
        nonlocal steps
        steps -= 1
        held = dict(items)
        if room and counts[room] > held.get(room, 0):
            # One item that fits exactly dominates all else. A larger one than the last is found elsewhere.
            if upto and room <= sizes[upto - 1]:
                found.append((*items, (room, 1)))
            return
        fitting = bisect_left(sizes, room + 1)
        for at in reversed(range(min(upto, fitting))):
            for n in range(min(room // sizes[at], int(counts[sizes[at]])), 0, -1):
                if len(found) >= limit or steps < 0:
                    return
                fill(room - n * sizes[at], (*items, (sizes[at], n)), at)
        if (all(counts[s] == held.get(s, 0) for s in sizes[:fitting])
                and not _dominated(items, counts, free, room)):
            found.append(items)

    fill(room, (), len(sizes))
    return sorted(found, key=lambda items: -sum(size * n for size, n in items)) or [()]


def _branches(counts: np.ndarray, capacity: int) -> Iterator[Filling]:
    """Fillings around the largest item: each as often as it goes first, then fewer times."""
    largest = int(np.flatnonzero(counts)[-1])
    around = counts.copy()
    around[largest] -= 1
    options = []
    for found in fillings(around, capacity - largest):
        shared = dict(found)
        items = ((largest, shared.pop(largest, 0) + 1), *shared.items())
        options.append((min(int(counts[s]) // n for s, n in items), items))
    yield from options
    for times, items in options:
        for fewer in range(times - 1, 0, -1):
            yield fewer, items


def pack(counts: np.ndarray, capacity: int, max_nodes: int = MAX_NODES) -> list[Filling]:
    """Fillings that hold all items; ``counts[n]`` is the number of items of length n, up to ``capacity``."""
    counts = np.asarray(counts, np.int64)
    bound, best, nodes = least_bins(counts, capacity), best_fit(counts, capacity), 0
    fewest = n_bins(best)
    stack = [(counts, [], 0, _branches(counts, capacity))] if fewest > bound else []
    while stack and fewest > bound and nodes < max_nodes:
        left, chosen, used, options = stack[-1]
        option = next(options, None)
        if option is None:
            stack.pop()
            continue
        nodes += 1
        rest, used = left.copy(), used + option[0]
        for size, n in option[1]:
            rest[size] -= n * option[0]
        if used + least_bins(rest, capacity) >= fewest:
            continue
        depth = len(stack)
        if depth & (depth - 1) == 0 or not rest.any():  # 1, 2, 4, ...: a completion costs as much as many branches
            completed = [*chosen, option, *best_fit(rest, capacity)]
            if n_bins(completed) < fewest:
                best, fewest = completed, n_bins(completed)
        if rest.any():
            stack.append((rest, [*chosen, option], used, _branches(rest, capacity)))
    return best
