"""Scores of texts under a model of the whole corpus with up to three words.

The model has every pair and every triple of neighbouring words of the training
texts, with Dirichlet smoothing of triples towards pairs and of pairs towards
single words. It grows with the corpus, so it is never in one place: pairs are
dealt to buckets by their first word and triples by their first two. Each
bucket builds a compact trie (``ngram_trie``) of its share, answers at once
which of the texts' pairs or triples it knows, and is dropped.

Texts are worked on in blocks. A block asks for each distinct word, pair and
triple once, so traffic is much smaller than the text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.ngram_trie import SUCCESSOR_BITS, PairTrie
from marketlens.llm.storage import stored
from marketlens.llm.text import fold_number, hash_words, mix, row_chunks, utf8_column

#: Hash of the end of a text, which is a word of the model and also comes before the first word.
END = np.uint64(0x5DEECE66D1234567)
#: Weights of the single-word probability in that of pairs, and of the latter in that of triples, in observations.
PRIOR, PAIR_PRIOR = 20.0, 5.0
#: Bytes of text in a block; distinct pairs in a bucket.
BLOCK_BYTES, BUCKET_PAIRS = 8_000_000, 500_000
#: Bytes that go to Python at once. Texts of a little less than a block make one block.
BATCH_BYTES = 7_500_000
#: Words with a larger share of all words than this have their successors dealt to many buckets.
COMMON = 1 / 2000
#: Lowest bits of a context's hash that aren't used; the others tell contexts apart.
CONTEXT_CUT = 8


_ZSTD = pa.Codec("zstd")


def _pack(values: np.ndarray, width: int = 4) -> bytes:
    """Whole numbers of ``width`` bytes, compressed byte by byte: their first bytes, then their second ones, and so on."""
    planes = np.ascontiguousarray(values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T)
    return len(values).to_bytes(8, "little") + _ZSTD.compress(planes.tobytes(), asbytes=True)


def _unpack(data: bytes, width: int = 4) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(_ZSTD.decompress(data[8:], width * count, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(f"<u{width}").ravel().astype(np.int64 if width < 8 else np.uint64)


def _pack_rising(hashes: np.ndarray) -> bytes:
    """Ascending hashes, as their differences."""
    return _pack(np.diff(hashes, prepend=np.uint64(0)) >> np.uint64(CONTEXT_CUT), 8)


def _unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, 8), dtype=np.uint64) << np.uint64(CONTEXT_CUT)


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts as numbers of words in a vocabulary of their block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column("text"))
            held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            for a, b in row_chunks(offsets, BLOCK_BYTES):
                _, _, words, first = hash_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                words = np.insert(words, first[1:], END)
                sizes = np.diff(first) + 1
                vocabulary, ids, counts = np.unique(words, return_inverse=True, return_counts=True)
                order = np.argsort(-counts, kind="stable")  # small numbers for frequent words
                vocabulary, ids = vocabulary[order], np.argsort(order)[ids]
                learned = np.bincount(ids[~np.repeat(held[a:b], sizes)], minlength=len(vocabulary))
                common = np.flatnonzero(learned > COMMON * learned.sum() / 2)
                yield pa.RecordBatch.from_pydict({
                    "block": [uuid.uuid4().int >> 65], "doc_ids": [batch.column("doc_id")[a:b].to_pylist()],
                    "held": [np.packbits(held[a:b]).tobytes()], "sizes": [sizes.astype(np.int64).tobytes()],
                    "vocabulary": [vocabulary.tobytes()], "ids": [_pack(ids)],
                    "learned": [learned.astype(np.int64).tobytes()], "n_learned": [int(learned.sum())], "n_pairs": [len(ids)],
                    "common": [vocabulary[common].view(np.int64).tolist()]}, pa.schema([
                        ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), *((c, pa.binary()) for c in ("held", "sizes", "vocabulary", "ids", "learned")),
                        ("n_learned", pa.int64()), ("n_pairs", pa.int64()), ("common", pa.list_(pa.int64()))]))

    return docs.mapInArrow(run, "block long, doc_ids array<long>, held binary, sizes binary, vocabulary binary, ids binary, "
                                "learned binary, n_learned long, n_pairs long, common array<long>")


def _array(batch: pa.RecordBatch, column: str, row: int, kind: type) -> np.ndarray:
    return np.frombuffer(batch.column(column)[row].as_buffer(), kind)


def _bucket(key: np.ndarray, buckets: int) -> np.ndarray:
    return ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _common_words(blocks: DataFrame, total: int) -> np.ndarray:
    """The words whose share of all training words is large, at most a few thousand."""
    votes = blocks.select(F.explode("common").alias("word"), "n_learned").groupBy("word").agg(F.sum("n_learned").alias("in"))
    return np.array([r[0] for r in votes.where(F.col("in") > total / 4).collect()], np.int64).view(np.uint64)


def _distinct(one: np.ndarray, two: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two numbers, each pair as one number, and the place of every pair among them."""
    found, place = np.unique(one.astype(np.int64) * width + two, return_inverse=True)
    return found, place.astype(np.int32)


class Pairs:
    """The distinct pairs of neighbouring words in a block, in the order of their buckets."""

    def __init__(self, batch: pa.RecordBatch, row: int, common: np.ndarray, buckets: int):
        words = _array(batch, "vocabulary", row, np.uint64)
        self.sizes = _array(batch, "sizes", row, np.int64)
        self.held = np.unpackbits(_array(batch, "held", row, np.uint8))[:len(self.sizes)].astype(bool)
        self.ids = _unpack(batch.column("ids")[row].as_py()).astype(np.int32)
        self.before = np.concatenate([np.flatnonzero(words == END).astype(np.int32), self.ids[:-1]])
        self._ask(words, common, buckets)

    def _ask(self, words: np.ndarray, common: np.ndarray, buckets: int) -> None:
        pairs, self.place = _distinct(self.before, self.ids, len(words))
        first = words[pairs // len(words)]
        self._deal(first, words[pairs % len(words)], np.isin(first, common), buckets)

    def _deal(self, first: np.ndarray, second: np.ndarray, common: np.ndarray, buckets: int) -> None:
        first = first >> np.uint64(CONTEXT_CUT) << np.uint64(CONTEXT_CUT)
        # a common context has too many successors for one bucket
        deal = first.copy()
        deal[common] = mix(first[common] ^ (second[common] >> np.uint64(50)))
        bucket = _bucket(deal, buckets)
        order = np.argsort(first, kind="stable")
        # small numbers are sorted in one pass
        order = order[np.argsort(bucket[order].astype(np.uint16 if buckets <= 1 << 16 else np.int64), kind="stable")]
        self.order = order.astype(np.int32)
        self.bucket, self.first = bucket[self.order], first[self.order]
        self.second = second[self.order] >> np.uint64(64 - SUCCESSOR_BITS)

    def counts(self) -> np.ndarray:
        learned = ~np.repeat(self.held, self.sizes)
        return np.bincount(self.place[learned], minlength=len(self.order))[self.order]

    def spread(self, answers: list[bytes]) -> np.ndarray:
        """The counts that the buckets answered, for every place of the texts."""
        counts = np.empty(len(self.order), np.float32)
        counts[self.order] = np.concatenate([_unpack(x) for x in answers]).astype(np.uint32).view(np.float32)
        return counts[self.place].astype(float)


class Triples(Pairs):
    """The distinct triples of neighbouring words in a block, as pairs of a context and a word."""

    def _ask(self, words: np.ndarray, common: np.ndarray, buckets: int) -> None:
        earlier = np.append(self.before[:1], self.before[:-1])
        earlier[np.cumsum(self.sizes) - self.sizes] = self.before[0]  # before a text there are only ends
        contexts, context = _distinct(earlier, self.before, len(words))
        triples, self.place = _distinct(context, self.ids, len(words))
        context, own = (triples // len(words)).astype(np.int32), words[triples % len(words)]
        one, two = words[contexts // len(words)], words[contexts % len(words)]
        # a pair is only common if both its words are
        self._deal(mix(one ^ mix(two))[context], own, (np.isin(one, common) & np.isin(two, common))[context], buckets)


def _answers(blocks: DataFrame, frequent: np.ndarray, buckets: int, kind: type[Pairs]) -> DataFrame:
    """For each block and bucket the training counts of the pairs or triples that the block asked for."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pairs = kind(batch, row, frequent, buckets)
                second = np.ascontiguousarray(pairs.second.view(np.uint8).reshape(-1, 8)[:, :SUCCESSOR_BITS // 8])
                cut = np.flatnonzero(np.diff(pairs.bucket, prepend=-1))
                own, counts = batch.column("block")[row].as_py(), pairs.counts()
                parts = []
                for a, b in zip(cut.tolist(), [*cut[1:].tolist(), len(pairs.bucket)]):
                    new = np.flatnonzero(np.append(True, pairs.first[a + 1:b] != pairs.first[a:b - 1]))
                    runs = np.diff(np.append(new, b - a)).astype(np.int32)
                    parts.append((int(pairs.bucket[a]), own, _pack_rising(pairs.first[a:b][new]), _pack(runs), second[a:b].tobytes(), _pack(counts[a:b])))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*parts), (pa.int64(),) * 2 + (pa.binary(),) * 4)],
                                                 ["bucket", "block", "words", "runs", "successors", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        words = np.concatenate([_unpack_rising(x) for x in table["words"].to_pylist()])
        runs, asked = np.concatenate([_unpack(x) for x in table["runs"].to_pylist()]), [_unpack(x) for x in table["counts"].to_pylist()]
        counts = np.concatenate(asked)
        successors = np.zeros((len(counts), 8), np.uint8)
        successors[:, :SUCCESSOR_BITS // 8] = np.frombuffer(b"".join(table["successors"].to_pylist()), np.uint8).reshape(len(counts), -1)
        successors = successors.view(np.uint64).ravel()
        first, number = np.unique(words, return_inverse=True)
        number = np.repeat(number, runs)
        keys, place = np.unique((number.astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | successors, return_inverse=True)
        seen = np.bincount(place, counts, len(keys))
        kept = seen > 0
        context = (keys[kept] >> np.uint64(SUCCESSOR_BITS)).astype(np.int64)
        trie = PairTrie(first, context, keys[kept] & np.uint64((1 << SUCCESSOR_BITS) - 1), seen[kept])
        found = trie.find(np.repeat(words, runs), successors).view(np.uint32)
        ends = np.cumsum([len(x) for x in asked]).tolist()
        return pa.table({"block": table["block"], "bucket": table["bucket"], "codes": pa.array(
            [_pack(found[a:b]) for a, b in zip([0, *ends], ends)], pa.binary())})

    asked = blocks.select("block", "held", "sizes", "vocabulary", "ids").mapInArrow(
        ask, "bucket long, block long, words binary, runs binary, successors binary, counts binary")
    return asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, codes binary")


def _word_answers(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block and bucket the training counts of the block's words; without a block, the number of words seen."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, own = _array(batch, "vocabulary", row, np.uint64), batch.column("block")[row].as_py()
                order = np.argsort(words)
                words, learned = words[order], _array(batch, "learned", row, np.int64)[order]
                cut = np.flatnonzero(np.diff(bucket := _bucket(words, buckets), prepend=-1))
                parts = [(int(bucket[a]), own, words[a:b].tobytes(), _pack(learned[a:b])) for a, b in zip(cut.tolist(), [*cut[1:].tolist(), len(words)])]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*parts), (pa.int64(),) * 2 + (pa.binary(),) * 2)],
                                                 ["bucket", "block", "words", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        words, asked = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint64), [_unpack(x) for x in table["counts"].to_pylist()]
        keys, place = np.unique(words, return_inverse=True)
        total = np.bincount(place, np.concatenate(asked), len(keys)).astype(np.int64)
        found, ends = total[place], np.cumsum([len(x) for x in asked]).tolist()
        return pa.table({"block": pa.array([*table["block"].to_pylist(), None], pa.int64()), "bucket": pa.array([*table["bucket"].to_pylist(), 0], pa.int64()),
                         "codes": pa.array([*(found[a:b].tobytes() for a, b in zip([0, *ends], ends)), b""], pa.binary()),
                         "n_seen": pa.array([0] * len(ends) + [int((total > 0).sum())], pa.int64())})

    asked = blocks.select("block", "vocabulary", "learned").mapInArrow(ask, "bucket long, block long, words binary, counts binary")
    return asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, codes binary, n_seen long")


def score_texts(docs: DataFrame, held_out: str = "held_out", key: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probabilities of every whole text, learned from the rows that aren't held out.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (those seen
    in training), train_tokens, base_score under single words with half a
    count added, and score under the model. A-Z count as a-z. A null or empty
    text is only its end. Without training rows every word is equally unknown.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    blocks = stored(_blocks(rows), "blocks")
    learned, asked = blocks.agg(F.sum("n_learned"), F.sum("n_pairs")).first()
    learned, buckets = learned or 0, (asked or 0) // BUCKET_PAIRS + 1
    frequent = _common_words(blocks, learned)
    words = stored(_word_answers(blocks, buckets), "words")
    seen = words.where("block is null").agg(F.sum("n_seen")).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                answers = [[x["codes"] for x in sorted(batch.column(c)[row].as_py(), key=lambda x: x["bucket"])]
                           for c in ("word_answers", "pair_answers", "triple_answers")]
                words = _array(batch, "vocabulary", row, np.uint64)
                counts = np.empty(len(words), np.int64)
                counts[np.argsort(words)] = np.frombuffer(b"".join(answers[0]), np.int64)
                twos = Pairs(batch, row, frequent, buckets).spread(answers[1])
                pairs = Triples(batch, row, frequent, buckets)
                threes = pairs.spread(answers[2])
                single = (counts + 0.5) / (learned + 0.5 * (seen + 1))
                start = np.cumsum(pairs.sizes) - pairs.sizes
                # how often the two words before each word were seen together
                context = np.append(0, twos[:-1])
                context[start] = counts[pairs.before[0]]
                # in place, as these are as long as the texts
                own = PRIOR * single[pairs.ids]
                own += twos
                own /= counts[pairs.before] + PRIOR
                own *= PAIR_PRIOR
                own += threes
                context += PAIR_PRIOR
                own /= context
                np.log10(own, out=own)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(pairs.held), pa.array(pairs.sizes),
                     pa.array(np.add.reduceat((counts > 0)[pairs.ids].astype(np.int64), start)), pa.array(np.full(len(start), learned)),
                     pa.array(np.add.reduceat(np.log10(single)[pairs.ids], start)), pa.array(np.add.reduceat(own, start))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def gathered(answers: DataFrame, name: str) -> DataFrame:
        return answers.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("bucket", "codes")).alias(name))

    # stored one after the other, so that only one kind is shuffled at a time
    twos, threes = (stored(_answers(blocks, frequent, buckets, kind), name) for kind, name in ((Pairs, "pairs"), (Triples, "triples")))
    joined = (blocks.select("block", "doc_ids", "held", "sizes", "vocabulary", "ids").join(gathered(words, "word_answers"), "block")
              .join(gathered(twos, "pair_answers"), "block").join(gathered(threes, "triple_answers"), "block"))
    return joined.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs.withColumn("held_out", fold_number(F.col("doc_id")) == 1))
