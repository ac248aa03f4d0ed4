"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects documents that exceed a cutoff of one measure. The cutoff is
taken from labelled documents, separately for each language, such that with
high confidence only a small share of good documents is ever rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.text import SEPARATOR, extended, hash_spans, hash_windows, hash_words, mix, row_chunks, utf8_column

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
WINDOW = 5


def _table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


_SYMBOLS, _MARKS, _CAPITALS = _table("#*$%&|<>"), _table("!?{}[]\\=^~_"), _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def count_text(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The measures of COUNTS for each row."""
    rows = len(offsets) - 1
    start, _, words, first = hash_words(data, offsets, fold=False)

    def per_row(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[offsets[1:]] - total[offsets[:-1]]

    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([offsets[1:], breaks]))
    filled = np.searchsorted(start, line_start) < np.searchsorted(start, line_end)
    line_start, line_end = line_start[filled], line_end[filled]
    row = np.searchsorted(offsets, line_start, side="right") - 1
    once = np.unique(mix(hash_spans(data, line_start, line_end)) ^ mix(row.astype(np.uint64)), return_index=True)[1]
    repeated_lines = np.bincount(row, minlength=rows) - np.bincount(row[once], minlength=rows)

    windows = hash_windows(words, WINDOW)
    row = np.repeat(np.arange(rows), np.diff(first))
    whole = row[:len(windows)] == row[WINDOW - 1:] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    keys = windows[at] ^ mix(row[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    change = np.zeros(len(words) + WINDOW + 1, dtype=np.int64)
    change[twice] += 1
    change[twice + WINDOW] -= 1
    covered = np.cumsum(change)[:len(words)] > 0
    return [np.diff(first), per_row(~SEPARATOR[data] & ((data & 0xC0) != 0x80)), per_row(_SYMBOLS[data]), repeated_lines,
            np.bincount(row[covered], minlength=rows), per_row(_CAPITALS[data]), per_row(_MARKS[data])]


def text_counts(docs: DataFrame, *keep: Column | str, text: str = "text") -> DataFrame:
    """The columns of ``keep`` and COUNTS of every whole text; a null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(batch.num_columns - 1))
            found = [count_text(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in row_chunks(offsets)]
            columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(x.astype(np.int64)) for x in columns)], [*batch.schema.names[:-1], *COUNTS])

    rows = docs.select(*keep, F.col(text).cast("string").alias("_text"))
    return rows.mapInArrow(run, extended(rows.drop("_text").schema, ", ".join(f"{name} long" for name in COUNTS)))


#: Each rule's measure, from 0 to 100; the higher, the worse.
MEASURES = {
    "symbols": "50 * n_symbols / nullif(n_words, 0)",
    "marks": "50 * n_marks / nullif(n_words, 0)",
    "capitals": "100 * n_capitals / nullif(word_chars, 0)",
    "long_words": "4 * word_chars / nullif(n_words, 0)",
    "short_words": "100 - 8 * word_chars / nullif(n_words, 0)",
    "repeats": "100 * n_repeat_words / nullif(n_words, 0)",
    "same_lines": "100 * n_dup_lines / nullif(n_words, 0)",
}


def rate_is_below(rejected: int, count: int, rate: float, doubt: float) -> bool:
    """Exact binomial test that the true rate is below ``rate``, wrong with probability ``doubt`` at most."""
    if not count or rejected >= rate * count:
        return False
    k = np.arange(rejected + 1)
    logs = np.array([math.lgamma(count + 1) - math.lgamma(i + 1) - math.lgamma(count - i + 1) for i in k.tolist()])
    return float(np.exp(logs + k * math.log(rate) + (count - k) * math.log1p(-rate)).sum()) <= doubt


def choose_cutoff(good: np.ndarray, bad: np.ndarray, rate: float, doubt: float, worth: int = 20) -> int | None:
    """Cutoff for a measure from its histograms over good and bad documents.

    Cutoffs are tested from the mildest on and the tests end with the first
    that fails, so they need no correction among themselves. Of the proven
    ones, that which rejects most bad documents wins, where a good one lost
    weighs as much as ``worth`` bad ones.
    """
    best, gain = None, 0
    for cut in range(len(good) - 2, -1, -1):
        lost, caught = int(good[cut + 1:].sum()), int(bad[cut + 1:].sum())
        if not rate_is_below(lost, int(good.sum()), rate, doubt):
            break
        if caught - worth * lost > gain:
            best, gain = cut, caught - worth * lost
    return best


def tighten(bad: np.ndarray, other: np.ndarray) -> list[list[int]]:
    """Sets of one cutoff for each rule, from the mildest to the strictest.

    ``bad`` and ``other`` are histograms by rule and level. Each set lowers one
    cutoff of the set before it, where that rejects most bad documents for each other one.
    """
    sets, cuts = [], [100] * len(bad)
    while True:
        best, change = 0.0, None
        for rule, cut in enumerate(cuts):
            if cut:
                worth = np.cumsum(bad[rule, cut:0:-1]) / (np.cumsum(other[rule, cut:0:-1]) + 1)
                k = int(worth.argmax())
                if worth[k] > best:
                    best, change = float(worth[k]), (rule, cut - 1 - k)
        if change is None:
            return sets
        cuts = cuts.copy()
        cuts[change[0]] = change[1]
        sets.append(cuts)


def fit_cutoffs(counts: DataFrame, stratum: str, good: str, rate: float = 0.05, doubt: float = 0.05) -> dict[str, list[int]]:
    """Cutoffs by stratum, in the order of MEASURES; 101 where none is proven.

    In every stratum, all rules together reject a share of ``rate`` of the good
    documents at most. The chance that this fails anywhere is ``doubt`` at most,
    divided among the strata. The rules are tested together, along an order of
    cutoff sets that comes from other documents than the test: bad ones, those
    without a label (``good`` is null), and a tenth of the good ones.
    """
    rows = counts.where(F.col("n_words") > 0).select(
        F.coalesce(stratum, F.lit("")).alias("stratum"),
        F.when(F.col(good) <= 0, "bad").when(F.col(good).isNull() | (F.pmod(F.xxhash64(*COUNTS), F.lit(10)) == 0), "other").otherwise("good").alias("kind"),
        *(_level(x).alias(n) for n, x in MEASURES.items()))
    found = rows.where("kind <> 'good'").unpivot(["stratum", "kind"], list(MEASURES), "rule", "level").where("level is not null").groupBy(
        "stratum", "kind", "rule", "level").count().collect()
    tables: dict[str, np.ndarray] = {}
    for r in found:
        tables.setdefault(r["stratum"], np.zeros((2, len(MEASURES), 101), np.int64))[int(r["kind"] == "bad"), list(MEASURES).index(r["rule"]), r["level"]] += r["count"]
    orders = {s: sets for s, t in tables.items() if (sets := tighten(t[1], t[0]))}
    if not orders:
        return {}
    # how many of the sets reject a level of a rule
    depth = [(s, [[sum(x[k] < level for x in sets) for level in range(101)] for k in range(len(MEASURES))]) for s, sets in orders.items()]
    steps = counts.sparkSession.createDataFrame(depth, "stratum string, depth array<array<int>>")
    rejected = rows.where("kind <> 'other'").join(F.broadcast(steps), "stratum").select("stratum", "kind", F.greatest(
        *(F.coalesce(F.get(F.get("depth", F.lit(k)), F.col(n)), F.lit(0)) for k, n in enumerate(MEASURES))).alias("depth"))
    joint = {s: np.zeros((2, len(sets) + 1), np.int64) for s, sets in orders.items()}
    for r in rejected.groupBy("stratum", "kind", "depth").count().collect():
        joint[r["stratum"]][int(r["kind"] == "good"), r["depth"]] += r["count"]
    cuts = {}
    for s, sets in orders.items():
        cut = choose_cutoff(joint[s][1], joint[s][0], rate, doubt / len(orders))
        cuts[s] = [101 if cut is None or c == 100 else c for c in sets[len(sets) - 1 - (cut or 0)]]
    return cuts


def _level(measure: str) -> Column:
    return F.floor(F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.expr(measure)))).cast("int")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, base_failed and kept for every document.

    ``labels`` has doc_id and quality (1: good). Documents with under ten words
    or with over a fifth of their words in repeated windows fail outright; the
    proven cutoffs of the document's language decide on the rest. Languages
    without enough labels reject nothing more.
    """
    counts = stored(text_counts(docs, "doc_id", F.coalesce("lang", F.lit("")).alias("lang")), "counts")
    counts = counts.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    cuts = fit_cutoffs(counts.where("not base_failed").join(known, "doc_id", "left"), "lang", "quality")
    broken = F.lit(False)
    for stratum, own in cuts.items():
        rules = [_level(x) > c for c, x in zip(own, MEASURES.values()) if c <= 100]
        for rule in rules:
            broken = broken | ((F.col("lang") == stratum) & rule)
    return counts.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(broken, F.lit(False)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    found = judge(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return found.select("doc_id", *COUNTS[:5], "base_failed", "kept")
