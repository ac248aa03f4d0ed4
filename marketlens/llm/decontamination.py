"""Benchmark passages in documents, found under many small edits.

However a passage is edited, some stretch of it most likely stays as it was. So
every place of a text is looked up among the stretches of all places of the
benchmark items, with the longest stretch that an item of that size keeps
almost surely. Around each hit, 64 bytes of the item are compared with the text
by edit distance, many hits at a time. Where these are close enough, the whole
item is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import extended, row_chunks, utf8_column

#: Lengths in bytes of the stretches that are looked up, and the chance to accept that a copy keeps none.
LENGTHS, MISS = (12, 10, 8, 6, 5, 4, 3, 2, 1), 0.005
#: Bytes of an item that are compared around a hit, and of text before and behind them.
PIECE, MARGIN = 64, 8
#: Bytes of text that are looked up, and hits that are compared, at a time: few enough for the processor's cache.
SLICE, HITS = 32768, 8192
#: Bytes of the items that are looked for in one reading of the documents.
ITEM_BYTES = 500_000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_ONE = np.uint64(1)


def stretch_length(size: int, edits: float) -> int:
    """The longest of LENGTHS that an item of ``size`` bytes keeps unedited somewhere, but for a chance of MISS."""
    for length in LENGTHS:
        if length * (int(edits * size) + 1) <= size:
            return length  # too few edits to reach every stretch
        missed = [1.0] * length + [1 - (1 - edits) ** length]
        for at in range(length + 1, size + 1):
            missed.append(missed[-1] - edits * (1 - edits) ** length * missed[at - length - 1])
        if size >= length and missed[size] <= MISS:
            return length
    return 1


def stretches(data: np.ndarray, length: int) -> np.ndarray:
    """A number for the ``length`` bytes from each place of ``data``, which has 16 bytes more at its end."""
    eight = np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,))
    own = eight[:len(data) - 16]
    if length > 8:
        own = own * np.uint64(0xD6E8FEB86659FD93) ^ eight[length - 8:len(data) - 24 + length]
    elif length < 8:
        own = own & np.uint64((1 << 8 * length) - 1)
    return own * np.uint64(0x9E3779B97F4A7C15)


def edit_distance(item: bytes, text: bytes) -> tuple[int, int]:
    """Least edit distance of an item to any part of a text, and where that part ends.

    Each column of the distance table is two numbers, a bit for every row.
    """
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, high = (1 << len(item)) - 1, 1 << len(item) >> 1
    rises, falls, score = full, 0, len(item)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        level = ((same & rises) + rises ^ rises) | same
        more, less = falls | full & ~(level | rises), rises & level
        score += (more & high > 0) - (less & high > 0)
        more, less, same = more << 1 & full, less << 1 & full, same | falls
        rises, falls = less | full & ~(same | more), more & same
        if score < best[0]:
            best = score, end
    return best


def copies_in(item: bytes, text: bytes, most: int) -> list[tuple[int, int, int]]:
    """Start, end and edit distance of each copy of an item in a text, without overlaps."""
    if len(text) < len(item) - most:
        return []
    distance, end = edit_distance(item, text)
    if distance > most:
        return []
    start = end - edit_distance(item[::-1], text[:end][::-1])[1]
    behind = [(a + end, b + end, d) for a, b, d in copies_in(item, text[end:], most)]
    return [*copies_in(item, text[:start], most), (start, end, distance), *behind]


class ItemIndex:
    """Benchmark items, found by any stretch of them."""

    def __init__(self, items: list[tuple[int, str]], edits: float):
        self.ids = [i for i, _ in items]
        self.texts = [_FOLD[np.frombuffer(t.encode(), np.uint8)] for _, t in items]
        self.most = [int(edits * len(t)) for t in self.texts]
        sizes = np.array([len(t) for t in self.texts])
        # pieces start every half piece, and the last one ends with the item
        counts = np.maximum(-(-(sizes - PIECE) // (PIECE // 2)), 0) + 1
        first = np.cumsum(counts) - counts
        self.item = np.repeat(np.arange(len(items)), counts)
        self.start = np.minimum((np.arange(len(self.item)) - first[self.item]) * (PIECE // 2), np.maximum(sizes - PIECE, 0)[self.item])
        size = np.minimum(sizes, PIECE)[self.item]
        self.full = ~np.uint64(0) >> (64 - size).astype(np.uint64)
        # a piece may have more edits than its share of the item's
        self.limit = np.where(sizes[self.item] <= PIECE, np.array(self.most)[self.item], (edits * size + 2.5 * np.sqrt(edits * (1 - edits) * size)).astype(np.int64))
        data, bases = np.concatenate([np.pad(t, (0, PIECE)) for t in self.texts]), np.cumsum(sizes + PIECE) - sizes - PIECE
        self.masks = np.zeros((len(self.item), 64), np.uint64)
        for k in range(PIECE):
            own = np.flatnonzero(k < size)
            self.masks[own, data[bases[self.item[own]] + self.start[own] + k] & 63] |= np.uint64(1 << k)
        lengths = np.array([stretch_length(n, edits) for n in range(min(sizes.max(), 1000) + 1)])[np.minimum(sizes, 1000)]
        self.tables = []
        for length in np.unique(lengths).tolist():
            item = np.flatnonzero(lengths == length)
            places = sizes[item] - length + 1
            item, offset = np.repeat(item, places), np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places)
            keys = stretches(np.pad(data, (0, 16)), length)[bases[item] + offset]
            piece = first[item] + np.clip((offset + length // 2 - PIECE // 4) // (PIECE // 2), 0, counts[item] - 1)
            order = np.argsort(keys, kind="stable")
            known, begin, count = np.unique(keys[order], return_index=True, return_counts=True)
            slots = np.zeros(1 << 20, bool)
            slots[known >> np.uint64(44)] = True
            self.tables.append((length, slots, known, begin, count, piece[order], (offset - self.start[piece])[order]))

    def _hits(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Row, piece, and place in the text, in steps of MARGIN, where the piece would start."""
        for length, slots, known, begin, count, piece, offset in self.tables:
            places, found = [], []
            for a in range(0, len(data) - 16, SLICE):
                keys = stretches(data[a:a + SLICE + 16], length)
                here = np.flatnonzero(slots[(keys >> np.uint64(44)).view(np.int64)])
                places.append(here + a)
                found.append(keys[here])
            at, keys = np.concatenate(places), np.concatenate(found)
            place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            same = known[place] == keys
            at, place = at[same], place[same]
            ends = np.cumsum(count[place])
            low = 0
            while low < len(at):
                high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + 1_000_000, "right")))
                n = count[place[low:high]]
                entry = np.arange(n.sum()) + np.repeat(begin[place[low:high]] - np.cumsum(n) + n, n)
                text = np.repeat(at[low:high], n)
                row = np.searchsorted(offsets, text, "right") - 1
                start = (text - offset[entry]) // MARGIN + PIECE
                blocks = len(data) // MARGIN + 2 * PIECE
                hits = np.unique((row * len(self.item) + piece[entry]) * blocks + start)
                yield np.stack([hits // blocks // len(self.item), hits // blocks % len(self.item), (hits % blocks - PIECE) * MARGIN])
                low = high

    def _close(self, letters: np.ndarray, piece: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether each piece is within its limit of some part of the text around its place.

        ``letters`` has PIECE more bytes at the start, and twice as many at the end.
        """
        masks, base, full = self.masks.ravel(), piece * 64, self.full[piece]
        rises, falls = full.copy(), np.zeros(len(piece), np.uint64)
        best, at = np.full(len(piece), PIECE, np.int8), start + PIECE - MARGIN
        level, more, less = (np.empty_like(rises) for _ in range(3))
        for step in range(1, PIECE + 3 * MARGIN + 1):
            same = masks[base + letters[at]]
            at += 1
            np.bitwise_and(same, rises, out=level)
            level += rises
            level ^= rises
            level |= same
            same |= falls
            np.bitwise_and(rises, level, out=less)
            np.bitwise_or(level, rises, out=more)
            np.invert(more, out=more)
            more |= falls
            more <<= _ONE
            less <<= _ONE
            np.bitwise_and(more, same, out=falls)
            np.bitwise_or(same, more, out=rises)
            np.invert(rises, out=rises)
            rises |= less
            if step % 4 == 0:  # the distance changes by one a step at most
                np.minimum(best, np.bitwise_count(rises & full).astype(np.int8) - np.bitwise_count(falls & full).astype(np.int8), out=best)
        return best <= self.limit[piece] + 2

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int, int]]]:
        """For each row: item, start and end in characters, and edit distance of every copy."""
        found: list[list[tuple[int, int, int, int]]] = [[] for _ in offsets[1:]]
        if not len(data):
            return found
        data = _FOLD[data]
        letters = np.pad(data & 63, (2 * PIECE, 3 * PIECE))[PIECE:]
        near = [np.zeros((3, 0), np.int64)]
        for hits in self._hits(np.pad(data, (0, 16)), offsets):
            for k in range(0, hits.shape[1], HITS):
                row, piece, start = hits[:, k:k + HITS]
                close = self._close(letters, piece, start)
                near.append(np.stack([row, self.item[piece], start - self.start[piece]])[:, close])
        done: dict[tuple[int, int], tuple[int, int]] = {}
        for row, item, start in np.unique(np.concatenate(near, axis=1), axis=1).T.tolist():
            text, most = self.texts[item], self.most[item]
            reach, free = done.get((row, item), (-len(data) - len(text), 0))
            if start <= reach:
                continue  # within the part that was compared already
            low = max(offsets[row], free, start - most - 2 * MARGIN)
            high = min(offsets[row + 1], start + len(text) + 3 * most + 2 * MARGIN)
            for begin, end, distance in copies_in(text.tobytes(), data[low:high].tobytes(), most):
                place = [int(np.count_nonzero((data[offsets[row]:low + x] & 0xC0) != 0x80)) for x in (begin, end)]
                found[row].append((self.ids[item], *place, distance))
                free = int(low + end)
            done[row, item] = start + most, free
        return found


@lru_cache(2)
def _index(items: tuple[tuple[int, str], ...], edits: float) -> ItemIndex:
    return ItemIndex(list(items), edits)


def _with_copies(docs: DataFrame, items: tuple[tuple[int, str], ...], edits: float, text: str) -> DataFrame:
    """The documents with copies: item_id, start, end and distance of each item found."""
    shared = docs.sparkSession.sparkContext.broadcast((items, edits))
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "start", "end", "distance")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(*shared.value)
        for batch in batches:
            data, offsets = utf8_column(batch.column(batch.num_columns - 1))
            copies = [x for a, b in row_chunks(offsets) for x in index.search(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])]
            rows = [[dict(zip(("item_id", "start", "end", "distance"), c)) for c in x] for x in copies]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, kind)], [*batch.schema.names[:-1], "copies"])

    rows = docs.withColumn("_text", F.col(text).cast("string"))
    return rows.mapInArrow(run, extended(docs.schema, "copies array<struct<item_id:bigint,start:bigint,end:bigint,distance:bigint>>"))


def item_blocks(items: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items (item_id, text) in blocks of bounded size; those without text or id are left out."""
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(
        "item_id is not null and trim(text) <> ''")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield tuple(sorted({(r[0], r[1]) for r in rows}))


def find_copies(docs: DataFrame, items: DataFrame, edits: float = 0.2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Document and item ids of every copy, its start and end in characters, and its edit distance.

    A copy differs from the item by at most a share of ``edits`` of the item's
    bytes; A-Z count as a-z and all white space as spaces. Of copies with edits
    at random places, about 99 % are found even at the full 20 %, whatever the
    item's length; of those with fewer edits, nearly all. Null and empty texts
    have no copies.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    found = [_with_copies(rows, block, edits, "text").select("doc_id", F.inline("copies")) for block in item_blocks(items)]
    none = docs.sparkSession.createDataFrame([], rows.select("doc_id").schema.add("item_id", "long").add("start", "long").add("end", "long").add("distance", "long"))
    return reduce(DataFrame.union, found) if found else none


def without_copies(docs: DataFrame, items: DataFrame, edits: float = 0.2, text: str = "text") -> DataFrame:
    """The documents that have no copy of any item."""
    for block in item_blocks(items):
        docs = _with_copies(docs, block, edits, text).where(F.size("copies") == 0).drop("copies")
    return docs


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of a benchmark item in the documents."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
