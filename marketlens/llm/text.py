"""Vectorised word and shingle hashing over Arrow text columns.

Words are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All of these are ASCII, so UTF-8
text is cut on its bytes and no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

#: Ends words at everything in ASCII that isn't a letter.
NOT_LETTER = np.arange(256) < 128
NOT_LETTER[[*range(65, 91), *range(97, 123)]] = False

_RNG = np.random.default_rng(7)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_PLACE = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_BASE = 0x9E3779B97F4A7C15
_LOW = 1 << 16


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_INVERSE = pow(_BASE, -1, 2**64)
_POWER = [(_powers(b, _LOW), _powers(pow(b, _LOW, 2**64), _LOW)) for b in (_BASE, _INVERSE)]


def _power(table: int, at: np.ndarray) -> np.ndarray:
    low, high = _POWER[table]
    return low[at & (_LOW - 1)] * high[at >> 16]


@cache
def _first_powers(table: int) -> np.ndarray:
    return _power(table, np.arange(1 << 20))


def _powers_to(table: int, count: int) -> np.ndarray:
    return _first_powers(table)[:count] if count <= 1 << 20 else _power(table, np.arange(count))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a text column; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_chunks(offsets: np.ndarray, most: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``most`` bytes each; a longer row stands alone."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, min(to, rows)
        at = to


def _segments(data: np.ndarray, separator: np.ndarray, most: int = 100_000) -> Iterator[tuple[int, int]]:
    """Ranges that end behind a separator, so that no word is cut."""
    at, n = 0, len(data)
    while at < n:
        to = min(at + most, n)
        while to < n:
            ahead = np.flatnonzero(separator[data[to - 1:to + most]])
            if len(ahead):
                to += int(ahead[0])
                break
            to = min(to + most, n)
        yield at, to
        at = to


def hash_words(data: np.ndarray, offsets: np.ndarray, fold: bool = True, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word, and each row's first word.

    ``fold`` treats A-Z as a-z; ``separator`` tells which bytes end a word. Row ``i`` owns words ``first[i]:first[i + 1]``.
    """
    table = _BYTE_FOLDED if fold else _BYTE
    starts, ends, hashes = [], [], []
    for lo, hi in _segments(data, separator):
        part = data[lo:hi]
        gap = separator[part]
        edge = np.zeros(hi - lo + 1, dtype=bool)
        edge[0] = edge[-1] = True
        inner = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)]
        edge[inner - lo] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= gap[:-1]
        after[:-1] |= gap[1:]
        s, e = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap) + 1
        total = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(table[part] * _powers_to(0, hi - lo), out=total[1:])
        hashes.append(mix((total[e] - total[s]) * _powers_to(1, hi - lo)[s]))
        starts.append(s + lo)
        ends.append(e + lo)
    if not starts:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    start = np.concatenate(starts)
    return start, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(start, offsets)


def _prefix(data: np.ndarray, at: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Polynomial hash of the bytes before each of the sorted positions."""
    found, total = np.zeros(len(at), np.uint64), np.uint64(0)
    for lo in range(0, len(data), 1_000_000):
        part = data[lo:lo + 1_000_000]
        sums = np.cumsum(table[part] * _power(0, np.arange(lo, lo + len(part))), dtype=np.uint64) + total
        a, b = np.searchsorted(at, (lo + 1, lo + len(part) + 1))
        found[a:b] = sums[at[a:b] - lo - 1]
        total = sums[-1]
    return found


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; both ends are in ascending order."""
    total = _prefix(data, end, _BYTE) - _prefix(data, start, _BYTE)
    return mix(total * _power(1, start) + (end - start).astype(np.uint64))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by its first word; too short a row has none."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = words[:len(words) - size + 1] * _PLACE[0]
    for k in range(1, size):
        total = total + words[k:len(words) - size + 1 + k] * _PLACE[k]
    return mix(total)


def hash_long_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by its first word, from running sums, so that long runs cost no more."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers_to(0, len(words)), out=total[1:])
    return mix((total[size:] - total[:-size]) * _powers_to(1, len(words) - size + 1))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct word shingles of each row.

    A row with fewer words than ``size`` has its whole sequence as the only
    shingle; a row without words has none.
    """
    _, _, words, first = hash_words(data, offsets)
    windows = hash_windows(words, size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            yield np.unique(windows[a:b - size + 1])
        elif b > a:
            yield mix(hash_windows(words[a:b], b - a) + np.uint64(b - a))
        else:
            yield words[:0]


def fold_number(key: Column, folds: int = 5) -> Column:
    """Stable fold of a row: CRC-32 of its key as text; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def extended(schema: StructType, ddl: str) -> StructType:
    """A schema with more fields, given as in a DDL statement."""
    return StructType([*schema.fields, *StructType.fromDDL(ddl).fields])
