"""Two tokenizers' tokens over the same bytes, as fragments that can be joined in any order.

Places where tokens of both end cut the text into groups. A fragment of a text holds an
open start (the tokens up to the first such place), the closed groups, and an open end.
Joining two neighbours closes what stood open between them. Joining is associative, so a
long text can be aligned in pieces that are joined up a tree.

A pair of ids that share a byte is a link, written as first id * ``PAIR`` + second id.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAIR = 1 << 32


class Tokens(NamedTuple):
    """Ids of both tokenizers and the byte offset at which each token ends."""

    a: np.ndarray
    a_end: np.ndarray
    b: np.ndarray
    b_end: np.ndarray

    def then(self, other: Tokens) -> Tokens:
        return Tokens(*map(np.concatenate, zip(self, other)))

    def between(self, low: int, high: int) -> Tokens:
        """The tokens that end after ``low`` and not after ``high``."""
        (a, b), (c, d) = (np.searchsorted(x, [low, high], side="right") for x in (self.a_end, self.b_end))
        return Tokens(self.a[a:b], self.a_end[a:b], self.b[c:d], self.b_end[c:d])

    def common_ends(self) -> np.ndarray:
        return np.intersect1d(self.a_end, self.b_end, assume_unique=True)


NONE = Tokens(*[np.empty(0, np.int64)] * 4)


def links(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """All links of closed groups, and for each the place of its first token."""
    start = np.concatenate([[-1], tokens.a_end[:-1]]) if len(tokens.a) else tokens.a_end
    first = np.searchsorted(tokens.b_end, start, side="right")
    n = np.searchsorted(tokens.b_end, tokens.a_end) - first + 1
    place = np.repeat(np.arange(len(n)), n)
    other = np.arange(len(place)) - np.repeat(np.cumsum(n) - n - first, n)
    return tokens.a[place] * PAIR + tokens.b[other], place


def group_texts(tokens: Tokens, ends: np.ndarray) -> pa.Array:
    """Each closed group as ``a1,a2|b1``."""
    def ids(values: np.ndarray, at: np.ndarray) -> pa.Array:
        offsets = np.append(0, np.searchsorted(at, ends, side="right")).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(values).cast(pa.string())), ",")

    return pc.binary_join_element_wise(ids(tokens.a, tokens.a_end), ids(tokens.b, tokens.b_end), "|")


@dataclass
class Groups:
    """Closed groups in order: their text and number, the tokens in them, and their links."""

    text: str
    n_groups: int
    n_a: int
    n_b: int
    links: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens) -> Groups:
        ends = tokens.common_ends()
        return cls(";".join(group_texts(tokens, ends).to_pylist()), len(ends), len(tokens.a), len(tokens.b), links(tokens)[0])

    def then(self, other: Groups) -> Groups:
        text = f"{self.text};{other.text}" if self.text and other.text else self.text + other.text
        return Groups(text, self.n_groups + other.n_groups, self.n_a + other.n_a, self.n_b + other.n_b,
                      np.concatenate([self.links, other.links]))


@dataclass
class Fragment:
    """``groups`` is None while no place closes a group; all tokens are then in ``start``."""

    start: Tokens
    groups: Groups | None
    end: Tokens

    @classmethod
    def of(cls, tokens: Tokens) -> Fragment:
        ends = tokens.common_ends()
        if not len(ends):
            return cls(tokens, None, NONE)
        first, last = int(ends[0]), int(ends[-1])
        return cls(tokens.between(-1, first), Groups.of(tokens.between(first, last)), tokens.between(last, np.iinfo(np.int64).max))

    def then(self, other: Fragment) -> Fragment:
        if self.groups is None:
            middle = Fragment.of(self.start.then(other.start))
            if other.groups is None:
                return middle
            return Fragment(middle.start, middle.groups.then(other.groups), other.end)
        middle = Fragment.of(self.end.then(other.start))
        if middle.groups is None:
            return Fragment(self.start, self.groups, middle.start)
        groups = self.groups.then(Groups.of(middle.start)).then(middle.groups)
        return Fragment(self.start, groups, middle.end) if other.groups is None else Fragment(
            self.start, groups.then(other.groups), other.end)

    def whole(self) -> Groups:
        """The groups of a whole text, whose beginning and end close what stood open."""
        start = Groups.of(self.start)
        return start if self.groups is None else start.then(self.groups)
