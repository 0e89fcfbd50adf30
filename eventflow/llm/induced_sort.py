"""Sort the suffixes of a long byte string by induction, with their common prefixes.

Suffixes that are larger than their successor are derived from smaller
ones in one ascending pass, the others in one descending pass. A priority
queue by first symbol carries (place, common prefix) through each pass and
keeps what is beyond its memory in a temporary file, which goes when the
sort ends. Only the turning points between both kinds are sorted by
themselves: their stretches are named in order, and names are paired again
and again until they reach ``depth`` symbols.

Suffixes that agree in their first ``depth`` symbols may come in any order.
"""

from __future__ import annotations

import tempfile

import numpy as np

from eventflow.llm.words import mixed, sums

#: Queue entries held in memory by one sort.
MEMORY = 8_000_000


class SymbolQueue:
    """Entries by first symbol; those of one symbol leave in the order in which they came."""

    def __init__(self, symbols: int, memory: int = MEMORY):
        self.blocks: list[list] = [[] for _ in range(symbols)]
        self.memory, self.held, self.file = memory, 0, None

    def push(self, symbol: np.ndarray, place: np.ndarray, common: np.ndarray) -> None:
        """Add entries that are ordered by symbol."""
        ends = np.append(np.flatnonzero(np.diff(symbol)) + 1, len(symbol)).tolist()
        begin = 0
        for end in ends if len(symbol) else []:
            self.blocks[symbol[begin]].append((place[begin:end], common[begin:end]))
            begin = end
        self.held += len(symbol)
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        if self.file is None:
            self.file = tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for blocks in self.blocks:
            for k, block in enumerate(blocks):
                if isinstance(block, tuple):
                    blocks[k] = self.file.tell()
                    for part in block:
                        np.save(self.file, part)
        self.held = 0

    def pop(self, symbol: int) -> tuple[np.ndarray, np.ndarray] | None:
        """The oldest entries of ``symbol``, or None."""
        if not self.blocks[symbol]:
            return None
        blocks, self.blocks[symbol] = self.blocks[symbol], []
        block, rest = blocks[0], blocks[1:]
        if len(blocks) > 1 and all(isinstance(b, tuple) for b in blocks):
            block, rest = tuple(np.concatenate(parts) for parts in zip(*blocks)), []
        self.blocks[symbol] = rest
        if isinstance(block, int):
            self.file.seek(block)
            return np.load(self.file), np.load(self.file)
        self.held -= len(block[0])
        return block


def _pass(text: np.ndarray, takes: np.ndarray, seeds: np.ndarray, common: np.ndarray, depth: int, up: bool, compare: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Induce all suffixes marked in ``takes`` from ``seeds``, which are in the order of the pass.

    Returns suffixes and the prefix each has in common with the one before it. Going up, only
    induced ones are returned; going down, seeds too. Without ``compare``, only the order counts.
    """
    symbols = int(text.max()) + 1
    queue, since = SymbolQueue(symbols), np.full(symbols, -1, np.int16)
    run_end = np.append(np.flatnonzero(np.diff(text)), len(text) - 1)
    rising = text[seeds] if up else -text[seeds]
    ends = np.searchsorted(rising, np.arange(symbols + 1) if up else np.arange(1 - symbols, 2))
    places, commons = [], []

    def run(place: int) -> int:
        return int(run_end[np.searchsorted(run_end, place)]) - place + 1

    def visit(place: np.ndarray, shared: np.ndarray) -> None:
        nonlocal since
        before = place - 1
        own = np.flatnonzero((place > 0) & takes[before])
        symbol = text[before[own]]
        order = np.argsort(symbol, kind="stable")
        own, symbol = own[order], symbol[order]
        if not compare:
            queue.push(symbol, before[own], shared[own])
            return
        lowest = shared.min()
        if len(own):
            new = np.ones(len(own), bool)
            new[1:] = symbol[1:] != symbol[:-1]
            begin = np.zeros_like(own)
            np.add(own[:-1], 1, out=begin[1:], where=~new[1:])
            padded = np.append(shared, np.int16(depth))
            low = np.minimum.reduceat(padded, np.stack([begin, own + 1], 1).ravel())[::2]
            low[new] = np.minimum(low[new], since[symbol[new]])
            queue.push(symbol, before[own], np.minimum(low + 1, depth).astype(np.int16))
            since = np.minimum(since, lowest)
            last = np.append(np.flatnonzero(new)[1:], len(own)) - 1
            tail = np.minimum.reduceat(padded, own[last] + 1)
            since[symbol[last]] = tail
        else:
            since = np.minimum(since, lowest)

    for symbol in range(symbols) if up else range(symbols - 1, -1, -1):
        latest = None
        while (entries := queue.pop(symbol)) is not None:
            visit(*entries)
            places.append(entries[0])
            commons.append(entries[1])
            latest = entries[0][-1]
        a, b = (ends[symbol], ends[symbol + 1]) if up else (ends[symbols - 1 - symbol], ends[symbols - symbol])
        if a < b:
            own, shared = seeds[a:b], common[a:b].copy()
            # Both kinds of one symbol differ where the shorter run of it ends.
            shared[0] = 0 if latest is None else min(run(latest), run(own[0]), depth)
            visit(own, shared)
            if not up:
                places.append(own)
                commons.append(shared)
    return (np.concatenate(places), np.concatenate(commons)) if places else (np.zeros(0, np.int64), np.zeros(0, np.int16))


def _common(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Symbols that each suffix in ``order`` shares with the one before, up to ``depth``."""
    padded = np.append(text, np.zeros(depth, text.dtype))
    rows = np.lib.stride_tricks.sliding_window_view(padded, depth)
    result = np.zeros(len(order), np.int16)
    for a in range(1, len(order), 1 << 15):
        b = min(a + (1 << 15), len(order))
        differs = rows[order[a:b]] != rows[order[a - 1 : b - 1]]
        result[a:b] = np.where(differs.any(1), differs.argmax(1), depth)
    return result


def sorted_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of the bytes ``data`` from the largest down, and the prefix each shares with the one before.

    Both are exact up to ``depth`` bytes.
    """
    text = np.append(data.astype(np.int16) + 1, np.int16(0))
    n = len(text)
    # A suffix is small if it is less than its successor; equal symbols follow what comes after them.
    step = np.sign(np.diff(text))
    turn = np.where(step != 0, np.arange(n - 1), n)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    small = np.append(step[np.minimum(turn, n - 2)] > 0, True) if n > 1 else np.ones(1, bool)
    turns = np.flatnonzero(small & np.append(False, ~small[:-1]))
    if not len(turns):
        turns = np.array([n - 1])

    def induce(seeds: np.ndarray, common: np.ndarray, compare: bool = True) -> tuple[np.ndarray, np.ndarray]:
        large, shared = _pass(text, ~small, seeds, common, depth, True, compare)
        # Going down, each suffix shares with the next smaller one what that shared with it.
        return _pass(text, small, large[::-1], np.append(np.int16(0), shared[:0:-1]), depth, False, compare)

    first, _ = induce(turns[np.argsort(text[turns], kind="stable")], np.zeros(len(turns), np.int16), compare=False)
    is_turn = np.zeros(n, bool)
    is_turn[turns] = True
    by_stretch = first[is_turn[first]][::-1]
    missing = np.setdiff1d(turns, by_stretch, assume_unique=True)  # the end of the text has no successor
    by_stretch = np.concatenate([missing, by_stretch])
    # Name the stretches between turning points in order; equal stretches get equal names.
    number = np.searchsorted(turns, by_stretch)
    stretch = sums(mixed(text), turns, np.append(turns[1:] + 1, n))[number]
    rank = np.zeros(len(turns), np.int64)
    rank[number] = np.cumsum(np.append(True, stretch[1:] != stretch[:-1]))
    reach = 1  # every stretch has two symbols or more
    while 2 * reach <= depth + 2 and rank.max() < len(rank):
        later = np.append(rank[reach:], np.zeros(min(reach, len(rank)), np.int64))
        rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)[1] + 1
        reach *= 2
    seeds = turns[np.argsort(rank, kind="stable")]
    return induce(seeds, _common(text, seeds, depth))
