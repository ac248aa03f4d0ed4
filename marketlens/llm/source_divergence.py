"""Tells how the words of a language differ between the sources of its documents.

Texts are factored into chunks, the runs of characters between white space.
Documents are counted by chunk; equal chunks of the whole corpus meet in one
task, which cuts each into its terms only once. The counts of the chunks go to
their terms, and are added up there.

A term is kept if enough documents of a language have it. For that, each chunk
carries the numbers of its first documents, no more than are needed: either a
chunk alone shows enough of them, or it names all that it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.storage import stored
from marketlens.llm.text import NOT_LETTER, hash_words, row_chunks, utf8_column

#: Bytes of text that are counted together.
BLOCK_BYTES = 8_000_000
#: Bytes of text behind the counts that one bucket adds up, on average.
BUCKET_BYTES = 16_000_000
#: Rows whose sources are compared by one task.
PAIR_ROWS = 500_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Tallies:
    """Counts of words. Groups are pairs of a language and a source, by their hashes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    groups: np.ndarray
    langs: np.ndarray
    #: word, group and occurrences
    word: np.ndarray
    group: np.ndarray
    count: np.ndarray
    #: word, group and number of a document that has the word
    held: np.ndarray
    holder: np.ndarray
    doc: np.ndarray


def _group_sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's values."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[first]], np.add.reduceat(values[order], first) if len(first) else values


def joined(parts: list[Tallies]) -> Tallies:
    """Tallies behind each other; equal words stay apart."""
    found = {f.name: np.concatenate([getattr(t, f.name) for t in parts]) for f in fields(Tallies)}
    for names, size in ((("start", "end"), "text"), (("word", "held"), "start"), (("group", "holder"), "groups")):
        before = np.cumsum([0, *(len(getattr(t, size)) for t in parts)])[:-1]
        for name in names:
            found[name] = found[name] + np.repeat(before, [len(getattr(t, name)) for t in parts])
    return Tallies(**found)


def merged(t: Tallies, least: int) -> Tallies:
    """One entry for each word, in the order of their hashes, with up to ``least`` documents of each language."""
    order = np.argsort(t.hashes)
    new = np.diff(t.hashes[order], prepend=~t.hashes[order[:1]]) != 0
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    at = order[new]
    groups, one, group = np.unique(t.groups, return_index=True, return_inverse=True)
    key, count = _group_sums(number[t.word] * len(groups) + group[t.group], t.count)

    # documents by word and language
    langs, lang = np.unique(t.langs[one], return_inverse=True)
    docs, doc = np.unique(t.doc, return_inverse=True)
    holder = np.zeros(len(docs), np.int64)
    holder[doc] = group[t.holder]
    have = np.sort((number[t.held] * len(langs) + lang[group[t.holder]]) * len(docs) + doc)
    have, doc = np.divmod(have[np.diff(have, prepend=-1) != 0], max(len(docs), 1))
    first = np.flatnonzero(np.diff(have, prepend=-1))
    few = np.arange(len(have)) - np.repeat(first, np.diff(np.append(first, len(have)))) < least
    have, doc, many = have[few], doc[few], max(len(groups), 1)
    return Tallies(t.text, t.start[at], t.end[at], t.hashes[at], groups, t.langs[one], key // many, key % many, count,
                   have // max(len(langs), 1), holder[doc], docs[doc])


def _gathered(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some words behind each other, with a blank behind each one, and their offsets."""
    size = end - start + 1
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
    found = np.append(text, np.uint8(0x20))[at]
    found[offsets[1:] - 1] = 0x20
    return found, offsets


def _squeezed(values: np.ndarray) -> bytes:
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unsqueezed(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), kind)


PACKED = {"text": np.uint8, "groups": np.int64, "langs": np.int64, "word": np.int32, "group": np.int32, "count": np.int64,
          "held": np.int32, "holder": np.int32, "doc": np.int64}
PACKED_SCHEMA = ", ".join(["bucket long", *(f"{name} binary" for name in PACKED)])


def packed(t: Tallies, buckets: int) -> Iterator[pa.RecordBatch]:
    """Merged tallies by bucket of their words' hashes."""
    bucket = ((t.hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cut = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(cut[1:], len(bucket))
    text, offsets = _gathered(t.text, t.start, t.end)
    rows = []
    for a, b, (i, j), (k, m) in zip(cut.tolist(), ends.tolist(), *(
            np.stack([np.searchsorted(x, cut), np.searchsorted(x, ends)], axis=1).tolist() for x in (t.word, t.held))):
        values = {"text": text[offsets[a]:offsets[b]], "groups": t.groups, "langs": t.langs,
                  "word": t.word[i:j] - a, "group": t.group[i:j], "count": t.count[i:j],
                  "held": t.held[k:m] - a, "holder": t.holder[k:m], "doc": t.doc[k:m]}
        rows.append([_squeezed(values[name].astype(kind)) for name, kind in PACKED.items()])
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(bucket[cut]), *(pa.array(x, pa.binary()) for x in zip(*rows))], ["bucket", *PACKED])


def added(batches: Iterator[pa.RecordBatch], least: int) -> Tallies:
    """All tallies of a bucket, merged batch by batch, so that words which very many blocks have take no more memory."""
    total = None
    for batch in batches:
        parts = [total] if total else []
        for row in batch.select(list(PACKED)).to_pylist():
            values = {name: _unsqueezed(row[name], kind) for name, kind in PACKED.items()}
            start, end, hashes, _ = hash_words(values["text"], np.array([0, len(values["text"])]), fold=False)
            parts.append(Tallies(start=start, end=end, hashes=hashes, **values))
        total = merged(joined(parts), least)
    return total


def chunk_tallies(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray, langs: np.ndarray, docs: np.ndarray, least: int) -> Tallies:
    """Tallies of the chunks of some texts."""
    start, end, hashes, first = hash_words(data, offsets, fold=False)
    order = np.argsort(hashes)
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    at, many = order[new], max(len(docs), 1)
    key, count = np.unique(number * many + np.repeat(np.arange(len(docs)), np.diff(first)), return_counts=True)
    word, row = key // many, key % many
    return merged(Tallies(data, start[at], end[at], hashes[at], groups, langs, word, row, count, word, row, docs[row]), least)


def term_tallies(t: Tallies, least: int) -> Tallies:
    """The tallies of chunks, handed to the terms of each chunk: runs of letters A-Z, a-z and characters beyond ASCII."""
    data, offsets = _gathered(t.text, t.start, t.end)
    start, end, hashes, first = hash_words(data, offsets, fold=True, separator=NOT_LETTER)
    have = np.diff(first)

    def handed(word: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        size = have[word]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return [np.repeat(first[word], size) + within, *(np.repeat(v, size) for v in values)]

    return merged(Tallies(_LOWER[data], start, end, hashes, t.groups, t.langs, *handed(t.word, t.group, t.count),
                          *handed(t.held, t.holder, t.doc)), least)


def kept_term_counts(docs: DataFrame, least_documents: int) -> DataFrame:
    """``occurrences`` of each ``term`` by ``lang_id`` and ``source_id``, if at least so many documents of the language have it.

    ``docs`` has lang_id, source_id (a hash of language and source) and text.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = TaskContext.get().partitionId() << 36
        for batch in batches:
            data, offsets = utf8_column(batch.column(2))
            langs, sources = (batch.column(k).to_numpy() for k in (0, 1))
            for a, b in row_chunks(offsets, BLOCK_BYTES):
                found = chunk_tallies(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], sources[a:b], langs[a:b],
                                      seen + np.arange(a, b), least_documents)
                yield from packed(found, buckets)
            seen += len(batch)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(term_tallies(added(batches, least_documents), least_documents), buckets)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = added(batches, least_documents)
        langs, lang = np.unique(t.langs, return_inverse=True)
        key, documents = np.unique(t.held * len(langs) + lang[t.holder], return_counts=True)
        kept = np.isin(t.word * len(langs) + lang[t.group], key[documents >= least_documents])
        word, place = np.unique(t.word[kept], return_inverse=True)
        text = memoryview(np.ascontiguousarray(t.text))
        words = pa.array([str(text[a:b], "utf-8") for a, b in zip(t.start[word].tolist(), t.end[word].tolist())], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(t.langs[t.group[kept]]), pa.array(t.groups[t.group[kept]]), words.take(pa.array(place)),
                                          pa.array(t.count[kept])], ["lang_id", "source_id", "term", "occurrences"])

    chunks = docs.mapInArrow(count, PACKED_SCHEMA)
    terms = chunks.groupBy("bucket").applyInArrow(tokenize, PACKED_SCHEMA)
    return terms.groupBy("bucket").applyInArrow(finish, "lang_id long, source_id long, term string, occurrences long")


def smoothed_share(count: Column, total: Column, terms: Column) -> Column:
    """One more than the billionths that a term has of its group, as if each term had come twice more; exact."""
    return F.call_function("div", F.lit(1_000_000_000).cast("decimal(18,0)") * (count + 2).cast("decimal(20,0)"),
                           F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")) + 1


def _compare_sources(groups: pa.Table, rows: pa.Table) -> pa.Table:
    """Divergence of each source from each other one of its language, over some of the terms."""
    sources, base = groups["source"].to_pylist(), groups["base"].to_numpy()
    place = {s: i for i, s in enumerate(sources)}
    source = np.array([place[s] for s in rows["other"].to_pylist()], np.int64)
    term = rows["term"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    order = np.argsort(term, kind="stable")
    source, term, share = source[order], term[order], rows["share"].to_numpy()[order]
    many = int(term[-1]) + 1 if len(term) else 0
    value, step = np.zeros((len(sources), len(sources)), np.int64), max(1, 1_000_000 // len(sources))
    for low in range(0, many, step):
        a, b = np.searchsorted(term, (low, low + step))
        shares = np.tile(base, (min(step, many - low), 1))
        shares[term[a:b] - low, source[a:b]] = share[a:b]
        for k in range(len(sources)):
            own = shares[:, k:k + 1]
            value[k] += ((own - shares) ** 2 // (own + shares)).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = pa.array(sources, pa.string())
    return pa.table([pa.array([groups["lang"][0].as_py()] * len(one), pa.string()), names.take(pa.array(one)), names.take(pa.array(other)),
                     value[one, other]], names=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_documents: int = 10, ranks: int = 10) -> DataFrame:
    """How far the words of each source are from those of other sources, and which words set it apart.

    Terms are runs of letters A-Z, a-z and characters beyond ASCII; A-Z counts
    as a-z. A language keeps the terms that ``least_documents`` of its rows
    have. Each term has a share p of its group (``smoothed_share``). Two shares
    differ by (p - q)² / (p + q), rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has each other source of the language, with the difference
    summed over all kept terms. Part ``term`` has the ``ranks`` terms that the
    source has most above its language. Equal values rank by item. A null text,
    language or source counts as empty. Each row is a document, also if it is
    repeated. Other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text"))).select(
        "lang", "source", F.xxhash64("lang").alias("lang_id"), F.xxhash64("lang", "source").alias("source_id"), "text")
    counts = stored(kept_term_counts(docs.select("lang_id", "source_id", "text"), least_documents), "terms")
    kept = stored(counts.groupBy("lang_id", "term").agg(F.sum("occurrences").alias("lang_count")), "kept-terms")
    langs = kept.groupBy("lang_id").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = counts.groupBy("source_id").agg(F.sum("occurrences").alias("total"))
    groups = docs.select("lang", "source", "lang_id", "source_id").distinct().join(totals, "source_id", "left").join(langs, "lang_id", "left")
    groups = stored(groups.fillna(0, ["total", "terms", "lang_total"]), "sources")
    shares = stored(counts.join(kept, ["lang_id", "term"]).drop("lang_id").join(groups, "source_id").select(
        "lang", "source", "term", smoothed_share(F.col("occurrences"), F.col("total"), F.col("terms")).alias("share"),
        smoothed_share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("lang_share")), "shares")

    above = shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(
        "(share - lang_share) * (share - lang_share) div (share + lang_share)").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks)

    slices = shares.count() // PAIR_ROWS + 1
    parts = shares.select(F.col("lang").alias("in_lang"), F.pmod(F.xxhash64("term"), F.lit(slices)).alias("in_slice"), F.col("source").alias("other"), "term", "share")
    bases = groups.select("lang", "source", smoothed_share(F.lit(0), F.col("total"), F.col("terms")).alias("base"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"))
    pairs = bases.groupBy("lang", "slice").cogroup(parts.groupBy("in_lang", "in_slice")).applyInArrow(
        _compare_sources, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return pairs.unionByName(above)


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of the documents."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
