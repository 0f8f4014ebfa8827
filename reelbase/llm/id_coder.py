"""Lossless coding of token ids: a context-mixing model drives a range coder.

Ids are cut into blocks that are coded and checked on their own. All blocks of a
chunk advance together, one id a step, in NumPy; the arithmetic that decoding
repeats is exact, so any machine decodes what another has coded.

For each id, the model names the id that most often follows the two ids before it
(order 2) and, for what that leaves over, the one that most often follows the id before
it (order 1). An id that neither names is coded by how often it occurs (order 0). A block
is too short to learn the habits of a large vocabulary, so all three are counted over the
blocks coded together and stored once beside them, as far as they save more than they take.
How likely a named id is to be right is mixed from two estimates: one for its context,
and one for the block as a whole. Ids are numbered by their place among those
that occur, so any unsigned 32-bit id can be coded.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

BLOCK_IDS = 1024
MAX_ID = (1 << 32) - 1

# Gathers use mode="clip": NumPy takes about half as long when it need not check the places first.
_U = np.uint64
_WORD, _FULL = _U(32), _U(1 << 32)
_CASE_BITS, _ID_BITS = 16, 24  # sums of frequencies, as powers of two
_SLOTS = 1 << 18  # contexts of an order; those that share a slot are counted as one
_WORTH = 48  # bits that a stored prediction has to save

# A prediction is place << _ODDS_BITS | odds: _EVEN and 64 times the binary logarithm of the odds that it
# is right, to which the block's luck is added. _NONE, whatever the luck, stands for no prediction.
_ODDS_BITS, _EVEN, _NONE, _LUCK = 11, 1280, 256, 255


def _misses() -> np.ndarray:
    """How likely predictions are to be wrong, in 1/65536, by operations that round alike everywhere."""
    step = 2.0
    for _ in range(6):
        step = float(np.sqrt(step))
    odds = [1 / 128]
    while len(odds) <= 14 * 64:
        odds.append(odds[-1] * step)
    known = [65536 - int(65536 * x / (1 + x)) for x in odds]
    low = _EVEN - 7 * 64
    misses = [65536] * (2 * _NONE) + [known[0]] * (low - 2 * _NONE) + known
    return np.array(misses + [known[-1]] * ((1 << _ODDS_BITS) - len(misses)), _U)


_MISSES = _misses()


def _shares(counts: np.ndarray) -> np.ndarray:
    """Where each id's share of the order-0 frequencies begins, and where the last one ends."""
    room = (1 << _ID_BITS) - len(counts)  # every id has a share of at least 1
    if room < len(counts):
        raise ValueError(f"more than {1 << _ID_BITS - 1} different ids")
    total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    return (total * room // max(total[-1], 1) + np.arange(len(total))).astype(_U)


def _slot2(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (before * 40503 + last) & (_SLOTS - 1)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted values."""
    return np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)[:len(values)]


def _predictions(slots: np.ndarray, places: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slots whose most frequent follower is worth storing, and the predictions.

    ``cost`` is how many bits each place takes at order 0.
    """
    pairs = slots.astype(np.int64)
    pairs <<= _ID_BITS
    pairs |= places
    pairs.sort()
    first = _starts(pairs)
    times, pairs = np.diff(first, append=len(pairs)), pairs[first]
    slot = pairs >> _ID_BITS
    start = _starts(slot)
    if not len(start):
        return start, start
    total = np.add.reduceat(times, start)
    best = np.maximum.reduceat(times << 32 | np.arange(len(times)), start) & MAX_ID
    right, place = times[best], pairs[best] & (1 << _ID_BITS) - 1
    share = (right + 0.4) / (total + 0.8)
    worth = right * (cost[place] + np.log2(share)) + (total - right) * np.log2(1 - share) > _WORTH
    odds = _EVEN + np.clip(np.rint(np.log2(share / (1 - share)) * 64), -448, 448).astype(np.int64)
    return slot[start][worth], (place << _ODDS_BITS | odds)[worth]


def _table(slots: np.ndarray, predictions: np.ndarray) -> np.ndarray:
    table = np.full(_SLOTS, -1 << _ODDS_BITS | _NONE)
    table[slots] = predictions
    return table


def _luck(named: np.ndarray, odds2: np.ndarray, odds1: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each block, how much better or worse than elsewhere its predictions are, to be added to their odds."""
    free = _MISSES.astype(np.float32) / 65536
    free = np.add.reduceat(free.take(odds2, mode="clip") * free.take(odds1, mode="clip"), starts)
    size = np.diff(starts, append=len(named))
    right = np.add.reduceat(named, starts, dtype=np.int64)
    odds = (right + 4) / (size - right + 4) * (free + 4) / (size - free + 4)
    return np.clip(np.rint(np.log2(odds) * 64), -_LUCK, _LUCK).astype(np.int64)


class _Writer:
    """Range coder of 64-bit state and 32-bit words, for many blocks at once."""

    def __init__(self, lanes: int, steps: int):
        self.low, self.range = np.zeros(lanes, _U), np.full(lanes, _U(0xFFFFFFFFFFFFFFFF))
        self.out, self.size = np.zeros((lanes, steps + 2), ">u4"), np.zeros(lanes, np.int64)

    def move(self, lanes: np.ndarray | slice, ahead: np.ndarray) -> None:
        low = self.low[lanes] + ahead
        self.low[lanes] = low
        for lane in np.arange(len(self.low))[lanes][low < ahead].tolist():  # carry into the words written before
            at = self.size[lane] - 1
            while self.out[lane, at] == MAX_ID:
                self.out[lane, at] = 0
                at -= 1
            self.out[lane, at] += 1

    def narrow(self, width: np.ndarray) -> None:
        """Set the ranges of the first blocks, and write words that no longer change them."""
        self.range[:len(width)] = width
        full = (width < _FULL).nonzero()[0]
        if len(full):
            self._word(full)
            self.range[full] = width.take(full, mode="clip") << _WORD

    def _word(self, lanes: np.ndarray) -> None:
        low, size = self.low.take(lanes, mode="clip"), self.size.take(lanes, mode="clip")
        self.out[lanes, size] = low >> _WORD
        self.size[lanes] = size + 1
        self.low[lanes] = low << _WORD

    def finish(self) -> list[bytes]:
        lanes = np.arange(len(self.low))
        self._word(lanes)
        self._word(lanes)
        return [row[:n].tobytes() for row, n in zip(self.out, self.size.tolist())]


class _Reader:
    """What ``_Writer`` has written; ``code`` is how far into its range each block is."""

    def __init__(self, blocks: list[bytes]):
        sizes = np.array([len(b) // 4 for b in blocks])
        self.words = np.frombuffer(b"".join(blocks), ">u4").astype(_U)
        self.at = np.cumsum(sizes) - sizes + 2
        self.code = self.words[self.at - 2] << _WORD | self.words[self.at - 1]
        self.range = np.full(len(blocks), _U(0xFFFFFFFFFFFFFFFF))

    def narrow(self, width: np.ndarray) -> None:
        self.range[:len(width)] = width
        full = (width < _FULL).nonzero()[0]
        if len(full):
            at = self.at.take(full, mode="clip")
            self.code[full] = self.code.take(full, mode="clip") << _WORD | self.words.take(at, mode="clip")
            self.range[full] = width.take(full, mode="clip") << _WORD
            self.at[full] = at + 1


def _longest_first(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """An order of the blocks, where each begins, and how many of them have an id left at each step."""
    order = np.argsort(-sizes, kind="stable")
    left = np.searchsorted(-sizes[order], -np.arange(sizes.max()), "left")
    return order, (np.cumsum(sizes) - sizes)[order], left.tolist()


def _write_free(places: np.ndarray, sizes: np.ndarray, shares: np.ndarray) -> list[bytes]:
    """Code places by their frequency; ``sizes`` says how many each block has."""
    order, at, left = _longest_first(sizes)
    coder, start, width = _Writer(len(sizes), len(left)), shares[:-1], np.diff(shares)
    for i, n in enumerate(left):
        now = places.take(at[:n] + i, mode="clip")
        unit = coder.range[:n] >> _U(_ID_BITS)
        coder.move(slice(n), start.take(now, mode="clip") * unit)
        coder.narrow(width.take(now, mode="clip") * unit)
    data = coder.finish()
    return [data[i] for i in np.argsort(order)]


def _read_free(blocks: list[bytes], sizes: np.ndarray, shares: np.ndarray) -> np.ndarray:
    order, at, left = _longest_first(sizes)
    coder, start, width = _Reader([blocks[i] for i in order]), shares[:-1], np.diff(shares)
    near = np.searchsorted(shares, np.arange(1 << 16, dtype=_U) << _U(_ID_BITS - 16), "right") - 1
    places = np.zeros(int(sizes.sum()) + 1, np.int64)
    for i, n in enumerate(left):
        unit = coder.range[:n] >> _U(_ID_BITS)
        value = coder.code[:n] // unit
        now = near.take((value >> _U(_ID_BITS - 16)).view(np.int64), mode="clip")
        far = (shares.take(now + 1, mode="clip") <= value).nonzero()[0]  # not the first id in its part of the shares
        if len(far):
            now[far] = np.minimum(np.searchsorted(shares, value.take(far, mode="clip"), "right") - 1, len(start) - 1)
        coder.code[:n] -= start.take(now, mode="clip") * unit
        coder.narrow(width.take(now, mode="clip") * unit)
        places[at[:n] + i] = now
    return places


def _write_cases(named: np.ndarray, odds2: np.ndarray, odds1: np.ndarray, luck: np.ndarray, last: int) -> list[bytes]:
    """Code which order named each id (0: none did), one row a step; the last block ends after ``last``."""
    lanes = len(luck)
    coder = _Writer(lanes, len(named))
    for i in range(len(named)):
        n = lanes if i < last else lanes - 1
        unit = coder.range[:n] >> _U(_CASE_BITS)
        miss = _MISSES.take(odds2[i, :n] + luck[:n], mode="clip")
        width = (miss * _MISSES.take(odds1[i, :n] + luck[:n], mode="clip") >> _U(16)) * unit
        hit = named[i, :n].nonzero()[0]
        if len(hit):
            by2, end0 = named[i].take(hit, mode="clip") == 2, width.take(hit, mode="clip")
            end1 = miss.take(hit, mode="clip") * unit.take(hit, mode="clip")
            start = np.where(by2, end1, end0)
            width[hit] = np.where(by2, coder.range.take(hit, mode="clip"), end1) - start
            coder.move(hit, start)
        coder.narrow(width)
    return coder.finish()


def encode_blocks(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> dict:
    """The ids as ``blocks`` of at most ``block_ids``: n, crc32 of the ids as unsigned 32-bit integers,
    luck of the predictions, n_free ids coded by frequency, data, of which those ids take the first ``cut`` bytes.

    Beside them, the ids that occur: ``gaps`` between one and the next larger, and their ``counts``
    where nothing names them; and the predictions of orders 1 and 2 with their contexts' slots.
    """
    if not len(ids):
        return {"gaps": [], "counts": [], "slots1": [], "next1": [], "slots2": [], "next2": [], "blocks": []}
    flat = np.ascontiguousarray(ids, "<u4")
    coded = pa.array(flat).dictionary_encode()
    known = coded.dictionary.to_numpy()
    order = np.argsort(known)
    places = np.argsort(order).astype(np.int32).take(coded.indices.to_numpy(), mode="clip")
    starts = np.arange(0, len(flat), block_ids)
    steps, last = min(block_ids, len(flat)), len(flat) - int(starts[-1])

    slot1, slot2 = np.zeros_like(places), np.zeros_like(places)
    slot1[1:], slot2[2:] = places[:-1], places[:-2]
    slot1[starts] = slot2[starts] = slot2[starts[starts + 1 < len(flat)] + 1] = 0
    slot2 = _slot2(slot2, slot1)
    slot1 &= _SLOTS - 1
    cost = np.log2(len(places) / np.bincount(places))
    named = np.zeros(len(places), np.int8)
    slots2, next2 = _predictions(slot2, places, cost)
    said = _table(slots2, next2).take(slot2, mode="clip")
    named[said >> _ODDS_BITS == places] = 2
    odds2 = (said & (1 << _ODDS_BITS) - 1).astype(np.int16)
    rest = named == 0
    slots1, next1 = _predictions(slot1[rest], places[rest], cost)
    said = _table(slots1, next1).take(slot1, mode="clip")
    named[(said >> _ODDS_BITS == places) & rest] = 1
    odds1 = (said & (1 << _ODDS_BITS) - 1).astype(np.int16)
    free = places[named == 0]
    counts = np.bincount(free, minlength=len(known))
    luck = _luck(named > 0, odds2, odds1, starts)

    def by_step(values: np.ndarray) -> np.ndarray:
        padded = np.zeros(len(starts) * block_ids, values.dtype)
        padded[:len(values)] = values
        return np.ascontiguousarray(padded.reshape(-1, block_ids)[:, :steps].T)

    named = by_step(named)
    n_free = np.diff(starts, append=len(flat)) - np.count_nonzero(named, axis=0)
    cases = _write_cases(named, by_step(odds2), by_step(odds1), luck, last)
    rest = _write_free(free, n_free, _shares(counts))
    parts = (flat[i:i + block_ids] for i in starts)
    return {"gaps": np.diff(known[order].astype(np.int64), prepend=0), "counts": counts,
            "slots1": slots1, "next1": next1, "slots2": slots2, "next2": next2,
            "blocks": [{"n": len(part), "crc32": zlib.crc32(part), "luck": x, "n_free": k, "cut": len(b), "data": b + a}
                       for part, x, k, a, b in zip(parts, luck.tolist(), n_free.tolist(), cases, rest)]}


def decode_blocks(coded: dict) -> np.ndarray:
    """The ids that ``encode_blocks`` was given. A block that fails its check raises ValueError."""
    blocks = coded["blocks"]
    if not blocks:
        return np.empty(0, "<u4")
    known, shares = np.cumsum(coded["gaps"]).astype("<u4"), _shares(np.asarray(coded["counts"]))
    table1, table2 = (_table(np.asarray(coded[s], np.int64), np.asarray(coded[p], np.int64))
                      for s, p in (("slots1", "next1"), ("slots2", "next2")))
    sizes, lanes = [b["n"] for b in blocks], len(blocks)
    n_free, luck = np.array([b["n_free"] for b in blocks]), np.array([b["luck"] for b in blocks])
    free = _read_free([b["data"][:b["cut"]] for b in blocks], n_free, shares)
    coder, odds = _Reader([b["data"][b["cut"]:] for b in blocks]), (1 << _ODDS_BITS) - 1
    at, out = np.cumsum(n_free) - n_free, np.zeros((sizes[0], lanes), "<u4")
    one = two = np.zeros(lanes, np.int64)
    for i in range(sizes[0]):
        n = lanes if i < sizes[-1] else lanes - 1
        said2, said1 = table2.take(_slot2(two[:n], one[:n]), mode="clip"), table1.take(one[:n] & (_SLOTS - 1), mode="clip")
        unit, code = coder.range[:n] >> _U(_CASE_BITS), coder.code[:n]
        miss = _MISSES.take((said2 & odds) + luck[:n], mode="clip")
        width = (miss * _MISSES.take((said1 & odds) + luck[:n], mode="clip") >> _U(16)) * unit
        now = free.take(at[:n], mode="clip")
        at[:n] += 1
        hit = (code >= width).nonzero()[0]
        if len(hit):
            end0, here = width.take(hit, mode="clip"), code.take(hit, mode="clip")
            end1 = miss.take(hit, mode="clip") * unit.take(hit, mode="clip")
            by2 = here >= end1
            start = np.where(by2, end1, end0)
            width[hit] = np.where(by2, coder.range.take(hit, mode="clip"), end1) - start
            code[hit] = here - start
            now[hit] = np.where(by2, said2.take(hit, mode="clip"), said1.take(hit, mode="clip")) >> _ODDS_BITS
            at[hit] -= 1
        coder.narrow(width)
        out[i, :n] = known.take(now, mode="clip")
        one, two = now, one
    ids = np.ascontiguousarray(out.T)
    parts = [ids[lane, :n] for lane, n in enumerate(sizes)]
    for number, (block, part) in enumerate(zip(blocks, parts)):
        if zlib.crc32(part) != block["crc32"]:
            raise ValueError(f"block {number} is damaged")
    return np.concatenate(parts)
