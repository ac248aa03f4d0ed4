"""Removes passages that an earlier document already has.

A window is a run of 50 words. Windows of all documents meet by their
minimiser, the least hash of any five words in them. Neighbouring windows
mostly have the same one, so they travel together as one packed string, the
words of all of them, to the minimiser's bucket. There all windows are sorted,
and of equal ones only those of the least document stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.text import SEPARATOR, hash_long_windows, hash_words, row_chunks, utf8_column

#: Words whose hash can be a minimiser.
MINIMISER_WORDS = 5
#: Bytes of text that one bucket sorts, on average.
BUCKET_BYTES = 8_000_000
#: Windows that a task remembers as repeated.
REMEMBERED = 500_000

PACKED = "bucket long, doc_ids binary, text_ids binary, starts binary, counts binary, minimisers binary, sizes binary, words binary"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), np.iinfo(values.dtype).max, values.dtype)
    blocks.ravel()[:len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _runs(member: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of neighbours that are members and agree in ``same``."""
    at = np.flatnonzero(member)
    if not len(at):
        return at, at
    new = np.ones(len(at), dtype=bool)
    new[1:] = np.diff(at) > 1
    for values in same:
        new[1:] |= values[at[1:]] != values[at[:-1]]
    first = np.flatnonzero(new)
    return at[first], at[np.append(first[1:], len(at)) - 1]


def _least_document(windows: np.ndarray, minimisers: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least document of the windows equal to each one; then one place and the least document of each that several have.

    Windows are equal if both their own hash and their minimiser's are.
    """
    order = np.argsort(windows)
    new = np.ones(len(order), dtype=bool)
    new[1:] = (windows[order[1:]] != windows[order[:-1]]) | (minimisers[order[1:]] != minimisers[order[:-1]])
    first = np.flatnonzero(new)
    if not len(first):
        return doc_ids, order, doc_ids
    least, most = np.minimum.reduceat(doc_ids[order], first), np.maximum.reduceat(doc_ids[order], first)
    found = np.empty_like(doc_ids)
    found[order] = np.repeat(least, np.diff(np.append(first, len(order))))
    shared = least < most
    return found, order[first[shared]], least[shared]


class WindowPacker:
    """Cuts texts into packed runs of windows, and settles what one task can settle alone.

    Of equal windows in a task's texts only those of the least document travel;
    the others are repeats whatever other tasks find. Windows that have been
    repeated are remembered for the next texts, so a passage that very many
    documents share reaches its bucket only a few times from each task.
    """

    def __init__(self, window: int, buckets: int):
        self.window, self.buckets = window, buckets
        self.known = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def pack(self, data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, text_ids: np.ndarray, spare_bucket: int) -> Iterator[tuple]:
        """Rows of ``PACKED``; a row without words has repeats that are settled."""
        start, end, words, first = hash_words(data, offsets, fold=False)
        windows = hash_long_windows(words, self.window)
        if not len(windows):
            return
        row = np.repeat(np.arange(len(doc_ids)), np.diff(first))
        whole = row[:len(windows)] == row[self.window - 1:]
        places = np.flatnonzero(whole)
        least = _sliding_least(hash_long_windows(words, MINIMISER_WORDS), self.window - MINIMISER_WORDS + 1)
        own = doc_ids[row[places]]
        joined = [np.concatenate(x) for x in zip((windows[places], least[places], own), self.known)]
        found, shared, shared_least = _least_document(*joined)
        self.known = tuple(x[:REMEMBERED] for x in (joined[0][shared], joined[1][shared], shared_least))

        settled = np.zeros(len(windows), dtype=bool)
        settled[places] = found[:len(places)] < own
        a, b = _runs(settled, row)
        if len(a):
            yield (spare_bucket, doc_ids[row[a]].tobytes(), text_ids[row[a]].tobytes(), (a - first[row[a]]).tobytes(),
                   (b - a + 1).tobytes(), b"", b"", b"")

        a, b = _runs(whole & ~settled, row, least)
        # the least of many hashes is small, so another hash spreads them over the buckets
        bucket = (least[a] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        a, b, bucket = a[order], b[order], bucket[order].astype(np.int64)
        low, high = start[a], end[b + self.window - 1]
        text = memoryview(np.ascontiguousarray(data))
        cut = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist()
        for i, j in zip(cut, [*cut[1:], len(a)]):
            packed = b"".join([text[x:y] for x, y in zip(low[i:j].tolist(), high[i:j].tolist())])
            yield (int(bucket[i]), doc_ids[row[a[i:j]]].tobytes(), text_ids[row[a[i:j]]].tobytes(), (a[i:j] - first[row[a[i:j]]]).tobytes(),
                   b"", least[a[i:j]].tobytes(), (high[i:j] - low[i:j]).tobytes(), packed)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id.

    ``docs`` has the columns doc_id, text_id and text. Returns doc_id, text_id,
    ``start`` (first word of the run's first window) and ``stop`` (end of its last).
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(3 * total / BUCKET_BYTES) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = WindowPacker(window, buckets)
        spare = TaskContext.get().partitionId() % buckets
        for batch in batches:
            data, offsets = utf8_column(batch.column(2))
            doc_ids, text_ids = (batch.column(k).to_numpy() for k in (0, 1))
            for a, b in row_chunks(offsets, 4_000_000):
                rows = list(packer.pack(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], doc_ids[a:b], text_ids[a:b], spare))
                if rows:
                    bucket, *rest, words = zip(*rows)
                    words = [pa.compress(w, "zstd", asbytes=True) if w else w for w in words]
                    yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), *(pa.array(x, pa.binary()) for x in (*rest, words))],
                                                     [field.split()[0] for field in PACKED.split(", ")])

    def sort(table: pa.Table) -> pa.Table:
        settled = table.filter(pc.equal(pc.binary_length(table["words"]), 0))
        doc_ids, text_ids, starts, counts = (_joined(settled[c], np.int64) for c in ("doc_ids", "text_ids", "starts", "counts"))
        found = [(doc_ids, text_ids, starts, starts + counts - 1 + window)]

        table = table.filter(pc.greater(pc.binary_length(table["words"]), 0))
        doc_ids, text_ids, starts, sizes = (_joined(table[c], np.int64) for c in ("doc_ids", "text_ids", "starts", "sizes"))
        if len(doc_ids):
            length = [int(np.frombuffer(s, np.int64).sum()) for s in table["sizes"].to_pylist()]
            text = b"".join(pa.decompress(w, n, "zstd", asbytes=True) for w, n in zip(table["words"].to_pylist(), length))
            _, _, words, first = hash_words(np.frombuffer(text, np.uint8), np.concatenate([[0], np.cumsum(sizes)]), fold=False)
            del text
            run = np.repeat(np.arange(len(doc_ids)), np.diff(first))
            places = np.flatnonzero(run[:len(words) - window + 1] == run[window - 1:])
            run = run[places]
            own = doc_ids[run]
            repeated = np.zeros(len(words), dtype=bool)
            repeated[places] = _least_document(hash_long_windows(words, window)[places], _joined(table["minimisers"], np.uint64)[run], own)[0] < own
            a, b = _runs(repeated, np.repeat(np.arange(len(doc_ids)), np.diff(first)))
            run = np.searchsorted(first, a, side="right") - 1
            at = starts[run] - first[run]
            found.append((doc_ids[run], text_ids[run], a + at, b + at + window))
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["doc_id", "text_id", "start", "stop"])

    return docs.mapInArrow(pack, PACKED).groupBy("bucket").applyInArrow(sort, "doc_id long, text_id long, start long, stop long")


def _cut(text: pa.Array, spans: list[list[tuple[int, int]] | None]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words, removed words and what is left of each text, given the spans of words to remove."""
    # a blank behind each text, so that every word has one to keep
    data, offsets = utf8_column(pc.binary_join_element_wise(
        text.cast(pa.large_string()), *(pa.scalar(x, pa.large_string()) for x in ("", " "))))
    gap = SEPARATOR[data]
    before = np.concatenate([[True], gap[:-1]])
    start, end = np.flatnonzero(before & ~gap), np.flatnonzero(~before & gap)
    first = np.searchsorted(start, offsets)
    change = np.zeros(len(start) + 1, np.int64)
    for at, found in zip(first.tolist(), spans):
        for a, b in found or ():
            change[at + a] += 1
            change[at + b] -= 1
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    upto = np.searchsorted(kept, first)
    mark = np.zeros(len(data) + 1, np.int8)
    mark[start[kept]] += 1
    mark[end[kept] + 1] -= 1
    mark = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
    mark[end[kept[upto[1:][np.diff(upto) > 0] - 1]]] = False
    left = np.where(gap, np.uint8(0x20), data)[mark]
    ends = np.concatenate([[0], np.cumsum(mark)])[offsets].astype(np.int64)
    text = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(left))
    words = np.diff(first)
    return words, words - np.diff(upto), text.cast(pa.string())


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50) -> DataFrame:
    """Every document without the passages that a document with a smaller id has.

    A word goes if it is in a window of ``window`` words (at least five) whose
    words, as they are written, also start somewhere in a document with a
    smaller id, whether or not they stay there. Words end at ASCII white space.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words
    that stay, with one blank between them. A null text counts as empty.
    Repeats within one document stay. Rows with the same id count as one
    document, and each is returned. A row without an id keeps all its words,
    and takes none from others. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_id"), text.alias("text"))
    found = repeated_windows(docs.where("doc_id is not null"), window).distinct()
    spans = stored(found.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = utf8_column(batch.column(1))
            for a, b in row_chunks(offsets, 4_000_000):
                part = batch.slice(a, b - a)
                spans = [[(s["start"], s["stop"]) for s in found] if found else None for found in part.column(2).to_pylist()]
                words, removed, text = _cut(part.column(1), spans)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words), pa.array(removed), text],
                                                 ["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.join(spans, ["doc_id", "text_id"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without repeated passages, and a digest of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
