"""Wu-Manber search for many byte strings at once, over many places of a text at once.

Patterns are grouped by length. Within a group only the first ``reach`` bytes
of each pattern (the length of the shortest) steer the search. A block of text
that ends such a stretch says how far the next possible match is: the shift
table holds that distance for every hashed block. Where it is zero, the
stretch's last and first block select a bucket of patterns, and comparing the
bytes confirms them. The text is cut into sections whose cursors move
together, so each step is one numpy operation over all of them.

All tables are flat arrays, so that they can be built once and sent to many
processes: a bucket is a range of the patterns, sorted by a hash of both blocks.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Shortest pattern of each group, in bytes, and the block that is looked up there.
_GROUPS = ((24, 8), (12, 8), (8, 4), (3, 2), (1, 1))
_SECTION = 2048
_PAD = 8


class MultiPattern:
    """Finds every occurrence of ``patterns`` (different non-empty byte strings)."""

    def __init__(self, patterns: Iterable[bytes]) -> None:
        left = list(enumerate(patterns))
        self.lengths = np.array([len(p) for _, p in left], np.int64)
        self._groups = []
        for least, block in _GROUPS:
            chosen = [(k, p) for k, p in left if len(p) >= least]
            left = [(k, p) for k, p in left if len(p) < least]
            if chosen:
                self._groups.append(_Group(chosen, min(len(p) for _, p in chosen), block))

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all occurrences, and the number of the pattern found at each."""
        found = [group.find(text) for group in self._groups]
        starts = np.array([s for group in found for s, _ in group], np.int64)
        return starts, np.array([p for group in found for _, p in group], np.int64)


class _Group:
    def __init__(self, patterns: list[tuple[int, bytes]], reach: int, block: int) -> None:
        self.reach, self.block = reach, block
        heads = np.frombuffer(b"".join(p[:reach] for _, p in patterns) + bytes(_PAD), np.uint8)
        base = np.arange(len(patterns)) * reach
        blocks = np.sort(np.concatenate([self._blocks(heads, base + at) for at in range(reach - block + 1)]))
        different = 1 + int(np.count_nonzero(blocks[1:] != blocks[:-1]))
        # Blocks share table cells; four times as many cells as blocks keep most of the others empty.
        self.bits = max(10, (4 * different).bit_length())
        self.shift = np.full(1 << self.bits, reach - block + 1, np.int32)
        for at in range(reach - block + 1):
            np.minimum.at(self.shift, self._cell(self._blocks(heads, base + at)), reach - block - at)
        last, first = self._blocks(heads, base + reach - block), self._blocks(heads, base)
        self.ends = np.unique(last)
        buckets = self._bucket(last, first)
        order = np.argsort(buckets, kind="stable")
        self.buckets = buckets[order]
        self.numbers = np.array([k for k, _ in patterns], np.int64)[order]
        self.text = b"".join(patterns[k][1] for k in order.tolist())
        self.starts = np.concatenate([[0], np.cumsum(np.array([len(p) for _, p in patterns], np.int64)[order])])

    @staticmethod
    def _bucket(last: np.ndarray, first: np.ndarray) -> np.ndarray:
        return (last * np.uint64(0x9E3779B97F4A7C15)) ^ first

    def _blocks(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The blocks of ``data`` that start at the places ``at``, as numbers."""
        words = np.ndarray((len(data) - _PAD + 1,), "<u8", data, strides=(1,))[at]
        return words & np.uint64((1 << (8 * self.block)) - 1)

    def _cell(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, text: bytes) -> list[tuple[int, int]]:
        last = len(text) - self.reach
        data = np.frombuffer(text + bytes(_PAD), np.uint8)
        at = np.arange(0, last + 1, _SECTION)
        end = np.minimum(at + _SECTION, last + 1)
        possible = []
        while len(at):
            blocks = self._blocks(data, at + self.reach - self.block)
            step = self.shift[self._cell(blocks)]
            stop = np.flatnonzero(step == 0)
            if len(stop):
                near = np.minimum(np.searchsorted(self.ends, blocks[stop]), len(self.ends) - 1)
                possible.append(at[stop[self.ends[near] == blocks[stop]]])
            at = at + np.maximum(step, 1)
            more = at < end
            if not more.all():
                at, end = at[more], end[more]
        found = []
        places = np.concatenate(possible) if possible else np.zeros(0, np.int64)
        buckets = self._bucket(self._blocks(data, places + self.reach - self.block), self._blocks(data, places))
        low, high = np.searchsorted(self.buckets, buckets, "left"), np.searchsorted(self.buckets, buckets, "right")
        some = np.flatnonzero(high > low)
        for start, a, b in zip(places[some].tolist(), low[some].tolist(), high[some].tolist(), strict=True):
            for k in range(a, b):
                if text.startswith(self.text[self.starts[k] : self.starts[k + 1]], start):
                    found.append((start, int(self.numbers[k])))
        return found
