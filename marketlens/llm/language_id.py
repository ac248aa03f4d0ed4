"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier for each bit
reads a text's byte n-grams; the language whose codeword fits the classifiers'
outputs best is chosen, so that a few wrong bits don't change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.llm.text import extended, fold_number, row_chunks, utf8_column

FEATURES = 4096
UNKNOWN = "und"


def ngram_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A unit vector of hashed counts of byte pairs and triples for each row."""
    x = data.astype(np.uint32)
    x += 32 * ((x >= 65) & (x <= 90)).astype(np.uint32)
    pairs = ((x[:-1] * np.uint32(256) + x[1:]) * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
    triples = (((x[:-2] * np.uint32(65536) + x[1:-1] * np.uint32(256) + x[2:]) * np.uint32(2246822519)) >> np.uint32(20)).astype(np.int64)
    out = np.zeros((len(offsets) - 1, FEATURES), dtype=np.float32)
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for codes, size in ((pairs, 2), (triples, 3)):
            if b - a >= size:
                out[row] += np.bincount(codes[a:b - size + 1], minlength=FEATURES)
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(classes: int, seed: int = 1) -> np.ndarray:
    """A row of +1 and -1 for each class: all splits of few classes, well-spread random ones of many."""
    if classes <= 7:
        split = np.arange(1, 2 ** max(0, classes - 1))
        return np.where((split >> np.arange(classes)[:, None]) & 1, 1.0, -1.0)
    draw, best = np.random.default_rng(seed), (-1, None)
    for _ in range(200):
        code = draw.choice([-1.0, 1.0], (classes, int(np.ceil(10 * np.log2(classes)))))
        near = (code @ code.T - 1e9 * np.eye(classes)).max()
        best = max(best, (-near, code), key=lambda x: x[0]) if best[1] is not None else (-near, code)
    return best[1]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, labels: list[str], steps: int = 150) -> LanguageModel:
        """One logistic regression for each bit, and how far to trust each bit of each language."""
        languages = sorted(set(labels))
        code = codewords(len(languages))
        target = code[[languages.index(x) for x in labels]] if labels else np.zeros((0, code.shape[1]))
        weights = ahead = np.zeros((FEATURES, code.shape[1]), dtype=np.float32)
        for k in range(steps if code.size else 0):
            slope = vectors.T @ (-target / (1 + np.exp(np.clip(target * (vectors @ ahead), -30, 30)))).astype(np.float32) / len(labels)
            new = ahead - 8 * (slope + 1e-5 * ahead)
            ahead, weights = new + k / (k + 3) * (new - weights), new
        right = (vectors @ weights) * target > 0
        trust = np.array([right[[x == y for y in labels]].mean(axis=0) for x in languages]).reshape(code.shape)
        return cls(languages, code, weights, trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9))

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the language, its probability, and whether another one fits nearly as well."""
        if len(self.languages) < 2:
            return np.zeros(len(vectors), np.int64), np.ones(len(vectors)), np.zeros(len(vectors), bool)
        outputs = vectors @ self.weights
        loss = np.stack([(np.logaddexp(0, -outputs * c) * t).sum(axis=1) for c, t in zip(self.code, self.trust)], axis=1)
        fit = np.exp(-self.code.shape[1] * (loss - loss.min(axis=1, keepdims=True)))
        share = fit / fit.sum(axis=1, keepdims=True)
        ranked = np.sort(share, axis=1)
        return loss.argmin(axis=1), ranked[:, -1], ranked[:, -1] - ranked[:, -2] < 0.2


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 600) -> LanguageModel:
    """Learn from about ``per_language`` rows of each language, drawn by a hash of their key.

    Only their n-gram vectors, of a fixed size, reach the driver.
    """
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return LanguageModel.fit(np.zeros((0, FEATURES), np.float32), [])
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col(lang) == name, per_language / count).otherwise(share)
    drawn = rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(0))
            for a, b in row_chunks(offsets):
                vectors = ngram_vectors(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in vectors], pa.binary()), batch.column(1)[a:b]], ["vector", "lang"])

    found = drawn.select(text, F.col(lang).cast("string")).mapInArrow(run, "vector binary, lang string").toArrow()
    found = found.sort_by([("lang", "ascending"), ("vector", "ascending")])
    vectors = np.frombuffer(b"".join(found["vector"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return LanguageModel.fit(vectors, found["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel, *keep: Column | str, text: str = "text") -> DataFrame:
    """The columns of ``keep`` with lang_pred, score (0 to 1) and ambiguous.

    A null text, or one without a letter, is "und" with score 0; so is every
    text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # a text that is returned isn't sent a second time
    kept = [c if isinstance(c, str) else None for c in keep]
    width = len(keep)
    place = kept.index(text) if text in kept and isinstance(docs.schema[text].dataType, StringType) else width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for batch in batches:
            column = batch.column(place)
            data, offsets = utf8_column(column)
            letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            found = [shared.value.predict(ngram_vectors(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
                     for a, b in row_chunks(offsets)] if len(names) > 1 else []
            lang, score, close = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(len(column), np.int64),) * 3
            known = letters & (len(names) > 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(names[np.where(known, lang, -1)], pa.string()),
                                              pa.array(np.where(known, score, 0.0).astype(float)), pa.array(known & close.astype(bool))],
                                             schema=pa.schema([*list(batch.schema)[:width], ("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]))

    rows = docs.select(*keep)
    sent = rows if place < width else docs.select(*keep, F.col(text).cast("string").alias("_text"))
    return sent.mapInArrow(run, extended(rows.schema, "lang_pred string, score double, ambiguous boolean"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = fold_number(F.col("doc_id")) == 0
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model, "doc_id", held_out.alias("held_out"))
