"""Words and hashes of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are taken together up to about this many bytes, which bounds a task's memory.
CHUNK = 1 << 20
#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = x.astype(_U) + _U((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """1, b, b^2, ... modulo 2^64 of the base of :func:`sums`, or of its inverse."""
    held = _powers[inverse]
    if len(held) < n:
        held = np.full(max(n, 2 * len(held)), _U(pow(_BASE, -1, 2**64) if inverse else _BASE))
        held[0] = 1
        held = _powers[inverse] = np.multiply.accumulate(held)
    return held[:n]


_powers = {False: np.ones(1, _U), True: np.ones(1, _U)}


def sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every pair: equal for equal contents, wherever they are."""
    total = np.zeros(len(values) + 1, _U)
    np.cumsum(values * powers(len(values)), out=total[1:])
    return mixed((total[end] - total[start]) * powers(len(values) + 1, inverse=True)[start] + (end - start).astype(_U))


class Texts(NamedTuple):
    """Some consecutive rows: the bytes of their texts, and where each text begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def rows(self) -> int:
        return len(self.bounds) - 1


def chunks(column: pa.Array, limit: int = CHUNK) -> Iterator[Texts]:
    """The texts of a string column (null: empty) in pieces of at most ``limit`` bytes, or one longer text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield Texts(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


class Words(NamedTuple):
    """Words in reading order: the row of each (within its chunk), its place in the bytes, and its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def _table(kinds: dict[int, int]) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(kinds)] = list(kinds.values())
    return table


_IS_SPACE = _table(dict.fromkeys(SPACES, 1))
#: Letters (with all bytes beyond ASCII), digits and spaces; other characters are marks, each of a kind of its own.
_KIND = np.arange(256).astype(np.uint8)
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[list(range(48, 58))] = 2
_KIND[list(SPACES)] = 0
_EXACT = mixed(np.arange(256))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def words(texts: Texts, fold: bool = False, by_kind: bool = False) -> Words:
    """Words between white space; with ``by_kind``, runs of letters, of digits or of one mark.

    ``fold`` hashes A-Z as a-z.
    """
    kind = _KIND[texts.data] if by_kind else 1 - _IS_SPACE[texts.data]
    breaks = np.ones(len(kind) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=breaks[1:-1])
    breaks[texts.bounds] = True
    at = np.flatnonzero(breaks)
    full = kind[at[:-1]] != 0
    start, end = at[:-1][full], at[1:][full]
    row = np.searchsorted(texts.bounds, start, "right") - 1
    return Words(row, start, end, sums((_FOLDED if fold else _EXACT)[texts.data], start, end))
