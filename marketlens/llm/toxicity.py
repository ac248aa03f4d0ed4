"""Toxic passages, tagged by a linear-chain conditional random field.

Every word is clean or toxic. The field weighs a word and its neighbours and
how tags follow each other; the forward-backward algorithm turns that into each
word's probability of being toxic, from which come offending passages and a
score for the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import NOT_LETTER, extended, fold_number, hash_words, mix, row_chunks, utf8_column

#: Times that a word must be found in the sample, between different neighbours, to get weights of its own.
LEAST = 5
#: Words of a chain that are worked on at once, and words read ahead of and behind them.
CHAIN, MARGIN = 256, 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ToxicityModel:
    """Weights of the field, for the log odds of "toxic" against "clean"."""

    known: np.ndarray  # sorted hashes of the words with weights; those of all others are at 0
    word: np.ndarray
    near: np.ndarray
    bias: float
    follow: np.ndarray  # log weight of tag b after tag a
    document: np.ndarray  # logistic weights of the document's summary

    def slots(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, words), max(0, len(self.known) - 1))
        return np.where(self.known[at] == words, at + 1, 0) if len(self.known) else np.zeros(len(words), np.int64)

    def odds(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of every word by its own and its neighbours' features."""
        found = self.word[slots] + self.bias
        if len(slots) > 1:
            side = self.near[slots]
            inside = np.ones(len(slots) + 1, dtype=bool)
            inside[first] = False  # no neighbour across documents
            found[1:] += side[:-1] * inside[1:-1]
            found[:-1] += side[1:] * inside[1:-1]
        return found

    def marginals(self, odds: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of "toxic" for every word, by forward-backward.

        Long chains are cut into stretches. Each is read with a margin on both
        sides, behind which an earlier tag has no influence left.
        """
        sizes = np.diff(first)
        counts = -(-sizes // CHAIN)
        row = np.repeat(np.arange(len(sizes)), counts)
        if not len(row):
            return np.zeros(0)
        start = first[row] + CHAIN * (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))
        at = start[:, None] + np.arange(-MARGIN, CHAIN + MARGIN)
        real = (at >= first[row][:, None]) & (at < first[row + 1][:, None])
        local = np.where(real, odds[np.clip(at, 0, len(odds) - 1)], 0.0).T
        real = real.T
        a = np.exp(self.follow)

        def pass_on(ratio: np.ndarray, table: np.ndarray) -> np.ndarray:
            e = np.exp(np.clip(ratio, -40, 40))
            return np.log((table[0, 1] + e * table[1, 1]) / (table[0, 0] + e * table[1, 0]))

        ahead, behind = np.zeros_like(local), np.zeros_like(local)
        for t in range(1, len(local)):
            ahead[t] = np.where(real[t - 1], pass_on(ahead[t - 1] + local[t - 1], a), 0.0)
            behind[-t - 1] = np.where(real[-t], pass_on(behind[-t] + local[-t], a.T), 0.0)
        found = _sigmoid(ahead + local + behind).T[:, MARGIN:MARGIN + CHAIN]
        return found[real.T[:, MARGIN:MARGIN + CHAIN]]

    @staticmethod
    def summary(marginals: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each document: 1, the log of its expected number of toxic words, and the highest probability.

        Words that are hardly suspect don't count: in a long text they would add up.
        """
        total = np.concatenate([[0.0], np.cumsum(np.where(marginals >= 0.3, marginals, 0.0))])
        high = np.maximum.reduceat(np.append(marginals, 0.0), np.minimum(first[:-1], len(marginals))) if len(first) > 1 else np.zeros(0)
        high = np.where(np.diff(first) > 0, high, 0.0)
        return np.stack([np.ones(len(first) - 1), np.log1p(np.maximum(total[first[1:]] - total[first[:-1]], 0)), high], axis=1)


def label_words(words: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Frequent words, sorted, and labels for single words from labels of documents.

    A word counts as toxic, in toxic documents, if it is found there between
    different neighbours in many documents, and hardly ever in clean ones.
    Copies of a document have the same neighbours and so count once.
    """
    row = np.repeat(np.arange(len(toxic)), np.diff(first))
    around = words.copy()
    around[1:] += words[:-1] * np.uint64(31)
    around[:-1] += words[1:] * np.uint64(1009)
    once = np.unique(mix(around ^ (toxic[row] > 0).astype(np.uint64)), return_index=True)[1]
    values, slots = np.unique(words, return_inverse=True)
    of_toxic = toxic[row[once]] > 0
    bad, good = (np.bincount(np.unique(slots[once[x]].astype(np.int64) * len(toxic) + row[once[x]]) // max(1, len(toxic)),
                             minlength=len(values)) for x in (of_toxic, ~of_toxic))
    share = toxic.mean() if len(toxic) else 0.0
    chance = bad * np.log(np.maximum(bad, 1) / np.maximum((bad + good) * share, 1e-9)) + good * np.log(
        np.maximum(good, 1) / np.maximum((bad + good) * (1 - share), 1e-9))
    suspect = (chance > 14) & (bad * (1 - share) > 20 * good * share)
    return values[bad + good >= LEAST], suspect[slots] & (toxic[row] > 0)


def fit(words: np.ndarray, first: np.ndarray, toxic: np.ndarray, steps: int = 25) -> ToxicityModel:
    """Learn from the hashed words of documents, and their labels."""
    known, tags = label_words(words, first, toxic)
    row = np.repeat(np.arange(len(toxic)), np.diff(first))
    inner = row[1:] == row[:-1]
    pairs = np.bincount(2 * tags[:-1][inner] + tags[1:][inner], minlength=4).reshape(2, 2) + 0.5
    share = np.array([1 - tags.mean(), tags.mean()]) if len(tags) else np.array([1.0, 0.0])
    follow = np.log(pairs / pairs.sum(axis=1, keepdims=True)) - np.log(np.maximum(share, 1e-6))
    size = len(known) + 1
    model = ToxicityModel(known, np.zeros(size), np.zeros(size), float(np.log(max(share[1], 1e-6) / share[0])), follow, np.array([-4.0, 0.0, 0.0]))
    if not tags.any():
        model.document[0] = np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)) if len(toxic) else -4.0
        return model
    slots = model.slots(words)
    seen = np.bincount(slots, minlength=size)
    for _ in range(steps):  # each weight moves by its own gradient over its own count
        slope = tags - model.marginals(model.odds(slots, first), first)
        model.word += 4 * np.bincount(slots, slope, size) / (seen + 0.3)
        side = np.zeros(len(words))
        side[:-1] += slope[1:] * inner
        side[1:] += slope[:-1] * inner
        model.near += 0.3 * np.bincount(slots, side, size) / (seen + 30)
        np.clip(model.word, -12, 12, out=model.word)
    x = model.summary(model.marginals(model.odds(slots, first), first), first)
    weights = np.zeros(3)
    for _ in range(30):
        p = _sigmoid(x @ weights)
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x + 0.05 * np.eye(3), x.T @ (toxic - p) - 0.05 * weights)
    model.document = weights
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Learn from about ``per_class`` toxic and as many clean documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1); null labels are left out, and of
    repeated ones the highest counts.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col("toxic") == value, per_class / count).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column("text"))
            for a, b in row_chunks(offsets):
                _, _, words, first = hash_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], separator=NOT_LETTER)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array([words[i:j].tobytes() for i, j in zip(first[:-1], first[1:])], pa.binary()),
                     batch.column("toxic")[a:b].cast(pa.int32())], ["doc_id", "words", "toxic"])

    # the sample's size is bounded, so its ids can go to every task
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(drawn), "doc_id")
    found = rows.select("doc_id", "text", "toxic").mapInArrow(run, "doc_id long, words binary, toxic int").toArrow().sort_by("doc_id")
    words = [np.frombuffer(x, np.uint64) for x in found["words"].to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    return fit(np.concatenate(words) if words else np.zeros(0, np.uint64), first, (found["toxic"].to_numpy() > 0).astype(np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *keep: Column | str, text: str = "text") -> DataFrame:
    """The columns of ``keep`` with score, predicted and passages of every whole text.

    ``score`` is the probability that the document is toxic, and ``passages``
    has start and end of its runs of toxic words, in characters. An empty or
    null text gets the score of a text without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, offsets = utf8_column(batch.column(batch.num_columns - 1))
            for a, b in row_chunks(offsets):
                part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                start, end, words, first = hash_words(part, own, separator=NOT_LETTER)
                toxic = model.marginals(model.odds(model.slots(words), first), first)
                score = _sigmoid(model.summary(toxic, first) @ model.document)
                passages: list[list[dict[str, int]]] = [[] for _ in range(b - a)]
                last = -2
                for w in np.flatnonzero(toxic >= 0.5).tolist():
                    row = int(np.searchsorted(first, w, side="right")) - 1
                    at, to = (int(np.count_nonzero((part[own[row]:x] & 0xC0) != 0x80)) for x in (start[w], end[w]))
                    if w == last + 1 and passages[row]:
                        passages[row][-1]["end"] = to
                    else:
                        passages[row].append({"start": at, "end": to})
                    last = w
                yield pa.RecordBatch.from_arrays(
                    [*(c[a:b] for c in batch.columns[:-1]), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(passages, span)],
                    [*batch.schema.names[:-1], "score", "predicted", "passages"])

    rows = docs.select(*keep, F.col(text).cast("string").alias("_text"))
    return rows.mapInArrow(run, extended(
        rows.drop("_text").schema, "score double, predicted int, passages array<struct<start:bigint,end:bigint>>"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = fold_number(F.col("doc_id")) == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model, "doc_id", held_out.alias("held_out"))
