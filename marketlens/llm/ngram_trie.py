"""Trie of words and their contexts, with Elias-Fano coded levels.

Rising whole numbers are stored as their low bits, packed, and the gaps
between their high bits in unary. That takes about two bits more for each
number than the information in it, and any number is still found directly.
"""

from __future__ import annotations

import mmap

import numpy as np

#: Bits of a word's hash that tell it apart from other successors of one word.
SUCCESSOR_BITS = 40


def mapped(values: np.ndarray) -> np.ndarray:
    """A copy of an array in a memory map of its own, outside Python's heap."""
    space = mmap.mmap(-1, max(1, values.nbytes))
    out = np.frombuffer(space, values.dtype, len(values))
    out[:] = values
    return out


class EliasFano:
    """Ascending, distinct 64-bit numbers."""

    def __init__(self, values: np.ndarray, universe: int):
        n = len(values)
        self.count = n
        self.bits = max(0, (universe // max(1, n)).bit_length() - 1)
        self.bits = min(self.bits, 56)
        low = values & np.uint64((1 << self.bits) - 1)
        packed = np.zeros(n * self.bits // 8 + 16, np.uint8)
        if self.bits:
            flat = np.unpackbits(low.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :self.bits]
            tight = np.packbits(flat, bitorder="little")
            packed[:len(tight)] = tight
        self.low = mapped(packed)
        high = (values >> np.uint64(self.bits)).astype(np.int64)
        # a 1 for every number and a 0 behind each value of the high bits
        unary = np.zeros(n + (int(high[-1]) if n else 0) + 65, bool)
        unary[high + np.arange(n)] = True
        unary = np.packbits(np.pad(unary, (0, -len(unary) % 64)), bitorder="little").view(np.uint64)
        self.unary = mapped(unary)
        self.gaps = mapped(np.concatenate([[0], np.cumsum(64 - np.bitwise_count(unary).astype(np.int64))]))

    def _low_bits(self, at: np.ndarray) -> np.ndarray:
        place = at * self.bits
        words = np.lib.stride_tricks.as_strided(self.low.view(np.uint8)[:8].view(np.uint64), (len(self.low) - 7,), (1,))
        return (words[place >> 3] >> (place & 7).astype(np.uint64)) & np.uint64((1 << self.bits) - 1)

    def _behind_gap(self, k: np.ndarray) -> np.ndarray:
        """How many numbers stand before the k-th 0, counted from 1; for 0, none."""
        k = np.minimum(k, self.gaps[-1])
        word = np.maximum(np.searchsorted(self.gaps, k, "left") - 1, 0)
        left, bits, place = k - self.gaps[word], ~self.unary[word], np.zeros(len(k), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left > part
            left = left - part * beyond
            place += width * beyond
            bits = np.where(beyond, bits >> np.uint64(width), bits)
        return np.where(k > 0, word * 64 + place + 1 - k, 0)

    def value(self, k: np.ndarray) -> np.ndarray:
        """The k-th number, counted from 0."""
        ones = 64 * np.arange(len(self.gaps)) - self.gaps
        word = np.searchsorted(ones, k, "right") - 1
        left, bits, place = k + 1 - ones[word], self.unary[word], np.zeros(len(k), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left > part
            left = left - part * beyond
            place += width * beyond
            bits = np.where(beyond, bits >> np.uint64(width), bits)
        return (word * 64 + place - k) << self.bits | self._low_bits(k).astype(np.int64)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first number not below each target, and whether it equals it."""
        if not self.count:
            return np.zeros(len(targets), np.int64), np.zeros(len(targets), bool)
        high = (targets >> np.uint64(self.bits)).astype(np.int64)
        low = targets & np.uint64((1 << self.bits) - 1)
        at, end = (np.minimum(self._behind_gap(h), self.count) for h in (high, high + 1))
        stop = end.copy()
        while (open_ := np.flatnonzero(at < end)).size:
            middle = (at[open_] + end[open_]) >> 1
            less = self._low_bits(middle) < low[open_]
            at[open_] = np.where(less, middle + 1, at[open_])
            end[open_] = np.where(less, end[open_], middle)
        inside = at < stop
        return at, inside & (self._low_bits(np.where(inside, at, 0)) == low)


class PairTrie:
    """Counts of words after a context, which is one word or several.

    The first level has the contexts' hashes. The second has the hashes of each
    one's successors, which rise within a context; ``pointers`` say where these begin.
    """

    def __init__(self, first: np.ndarray, contexts: np.ndarray, successors: np.ndarray, counts: np.ndarray):
        """``first``: distinct sorted hashes; ``contexts`` and ``successors``: sorted pairs by number and hash."""
        self.first = EliasFano(first, 1 << 64)
        packed = np.ascontiguousarray(successors.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :SUCCESSOR_BITS // 8]
        self.second = mapped(np.append(packed.ravel(), np.zeros(8, np.uint8)))
        ends = np.searchsorted(contexts, np.arange(len(first) + 1)).astype(np.uint64)
        self.pointers = EliasFano(ends + np.arange(len(ends), dtype=np.uint64), len(contexts) + len(ends) + 1)
        self.counts = mapped(counts.astype(np.float32))

    def _successor(self, at: np.ndarray) -> np.ndarray:
        eight = np.lib.stride_tricks.as_strided(self.second[:8].view(np.uint64), (len(self.second) - 7,), (1,))
        return eight[at * (SUCCESSOR_BITS // 8)] & np.uint64((1 << SUCCESSOR_BITS) - 1)

    def find(self, words: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Counts of the pairs, 0 for those that aren't in the trie."""
        counts = np.zeros(len(words), np.float32)
        context, known = self.first.successor(words)
        asked = np.flatnonzero(known)
        context, wanted = context[asked], successors[asked]
        at, stop = self.pointers.value(context) - context, self.pointers.value(context + 1) - context - 1
        end = stop.copy()
        while (open_ := np.flatnonzero(at < end)).size:
            middle = (at[open_] + end[open_]) >> 1
            less = self._successor(middle) < wanted[open_]
            at[open_] = np.where(less, middle + 1, at[open_])
            end[open_] = np.where(less, end[open_], middle)
        same = np.flatnonzero(at < stop)
        same = same[self._successor(at[same]) == wanted[same]]
        counts[asked[same]] = self.counts[at[same]]
        return counts
