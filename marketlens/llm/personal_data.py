"""Personal data, found by patterns and by a character-level BiLSTM-CRF.

Patterns find e-mail and IP addresses, payment cards and phone numbers in their
usual form. A bidirectional LSTM learns from such labelled spans what they look
like character by character, a conditional random field on top of it decodes
whole spans, and those that no pattern has found are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import extended

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Characters of a window, and of it those on either side that only give context.
WINDOW, CONTEXT = 96, 24
HIDDEN = 16
#: Every span has one of these, so windows without them needn't be read.
_MARK = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-9:]) <= 255 for p in found.split("."))
    digits = re.sub(r"[^0-9]", "", found)
    return 13 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of what the patterns find, in the order of KINDS and then of the text."""
    if not _MARK.search(text):
        return []
    return [(kind, m.start(), m.end()) for kind in KINDS if kind != "email" or "@" in text
            for m in _matches(kind, text) if _valid(kind, m[0])]


def _matches(kind: str, text: str) -> Iterator[re.Match]:
    if kind != "email":
        yield from PATTERNS[kind].finditer(text)
        return
    # from each @ back to the start of its name: a long run without an @ is read once
    at = 0
    while (sign := text.find("@", at)) >= 0:
        start = sign
        while start > at and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        found = PATTERNS["email"].match(text, start) if start < sign else None
        if found:
            yield found
        at = found.end() if found else sign + 1


def _codes(text: str) -> np.ndarray:
    """Characters as numbers below 128; all letters that aren't ASCII are alike."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, points, 1).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class SpanTagger:
    """BiLSTM-CRF over characters; tag 0 is "outside", tag k the kind KINDS[k - 1]."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 4) -> SpanTagger:
        draw = np.random.default_rng(seed)
        w = {}
        for side in ("ahead", "behind"):
            w[f"{side}_in"] = draw.normal(0, 0.3, (128, 4 * HIDDEN))
            w[f"{side}_in"][:, HIDDEN:2 * HIDDEN] += 1  # remember at first
            w[f"{side}_own"] = draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
        w["out"] = draw.normal(0, 0.2, (2 * HIDDEN, len(KINDS) + 1))
        w["bias"] = np.zeros(len(KINDS) + 1)
        w["follow"] = 2 * np.eye(len(KINDS) + 1)
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def _run(self, codes: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, window, unit); ``keep`` gets what the gradient needs."""
        table, own = self.weights[f"{side}_in"], self.weights[f"{side}_own"]
        steps, count = codes.shape
        h, c = np.zeros((count, HIDDEN), np.float32), np.zeros((count, HIDDEN), np.float32)
        out = np.empty((steps, count, HIDDEN), np.float32)
        for t in range(steps) if side == "ahead" else range(steps - 1, -1, -1):
            gates = table[codes[t]] + h @ own
            s = _sigmoid(gates[:, :3 * HIDDEN])
            new = np.tanh(gates[:, 3 * HIDDEN:])
            i, f, o = s[:, :HIDDEN], s[:, HIDDEN:2 * HIDDEN], s[:, 2 * HIDDEN:]
            before, c = c, f * c + i * new
            bent = np.tanh(c)
            if keep is not None:
                keep.append((t, h, before, i, f, o, new, bent))
            h = out[t] = o * bent
        return out

    def potentials(self, codes: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._run(codes, "ahead"), self._run(codes, "behind")], axis=2)
        return states @ self.weights["out"] + self.weights["bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Most likely tags (time, window), by the Viterbi algorithm."""
        local, follow = self.potentials(codes), self.weights["follow"]
        best, back = local[0], []
        for t in range(1, len(local)):
            paths = best[:, :, None] + follow
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + local[t]
        tags = np.empty(codes.shape, np.int64)
        tags[-1] = best.argmax(axis=1)
        for t in range(len(back) - 1, -1, -1):
            tags[t] = back[t][np.arange(codes.shape[1]), tags[t + 1]]
        return tags

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log likelihood of whole tag sequences."""
        w, steps, count = self.weights, *codes.shape
        keep = {"ahead": [], "behind": []}
        states = np.concatenate([self._run(codes, side, keep[side]) for side in keep], axis=2)
        local = states @ w["out"] + w["bias"]

        def total(x: np.ndarray, axis: int) -> np.ndarray:
            high = x.max(axis=axis, keepdims=True)
            return (np.log(np.exp(x - high).sum(axis=axis, keepdims=True)) + high).squeeze(axis)

        alpha, beta = np.empty_like(local), np.zeros_like(local)
        alpha[0] = local[0]
        for t in range(1, steps):
            alpha[t] = total(alpha[t - 1][:, :, None] + w["follow"], 1) + local[t]
            beta[-t - 1] = total((beta[-t] + local[-t])[:, None, :] + w["follow"], 2)
        norm = total(alpha[-1], 1)
        slope = np.exp(alpha + beta - norm[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + w["follow"] + (beta[1:] + local[1:])[:, :, None, :] - norm[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        np.put_along_axis(slope, tags[:, :, None], np.take_along_axis(slope, tags[:, :, None], 2) - 1, 2)
        slope, pairs = slope / count, pairs / count

        out = {"out": np.einsum("tbh,tbk->hk", states, slope), "bias": slope.sum(axis=(0, 1)), "follow": pairs}
        into = slope @ w["out"].T
        for k, side in enumerate(keep):
            own, table, recur = w[f"{side}_own"], np.zeros_like(w[f"{side}_in"]), np.zeros_like(w[f"{side}_own"])
            dh, dc = np.zeros((count, HIDDEN), np.float32), np.zeros((count, HIDDEN), np.float32)
            for t, h, before, i, f, o, new, bent in reversed(keep[side]):
                dh = dh + into[t][:, k * HIDDEN:(k + 1) * HIDDEN]
                dc = dc + dh * o * (1 - bent * bent)
                gates = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new * new)], axis=1)
                np.add.at(table, codes[t], gates)
                recur += h.T @ gates
                dh, dc = gates @ own.T, dc * f
            out[f"{side}_in"], out[f"{side}_own"] = table, recur
        return out

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 128, rate: float = 0.02) -> SpanTagger:
        """Adam on random batches of windows (window, time)."""
        draw = np.random.default_rng(9)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for n in range(1, steps + 1 if len(codes) else 1):
            rows = draw.integers(0, len(codes), batch)
            for k, g in self.gradient(codes[rows].T, tags[rows].T).items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                step = rate * (1 - n / (steps + 1)) * mean[k] / (1 - 0.9**n) / (np.sqrt(square[k] / (1 - 0.99**n)) + 1e-6)
                self.weights[k] = (self.weights[k] - step).astype(np.float32)
        return self


def _windows(text: str) -> list[int]:
    """Starts of the windows whose inner part has a digit or an @."""
    inner = WINDOW - 2 * CONTEXT
    return [k * inner - CONTEXT for k in sorted({m.start() // inner for m in _MARK.finditer(text)})]


def _cut(values: np.ndarray, starts: list[int]) -> np.ndarray:
    """Windows of a sequence, padded with 0."""
    padded = np.concatenate([np.zeros(CONTEXT, np.int64), values, np.zeros(WINDOW, np.int64)])
    return padded[np.array(starts, np.int64)[:, None] + CONTEXT + np.arange(WINDOW)]


def tagged_spans(texts: list[str], tagger: SpanTagger, at_once: int = 4096) -> list[list[Span]]:
    """What the tagger finds in each text.

    Windows overlap. Each one decides on the characters of its inner part, and
    runs of one kind are put together across windows. A span needs a digit or
    an @, so stretches of text without either are "outside" by definition.
    """
    found: list[list[Span]] = [[] for _ in texts]
    places, rows = [], []

    def flush() -> None:
        if not rows:
            return
        tags = tagger.decode(np.concatenate(rows).T).T[:, CONTEXT:WINDOW - CONTEXT]
        for row, at in zip(*np.nonzero(np.diff(tags, axis=1, prepend=0) != 0)):
            kind = tags[row, at]
            if not kind:
                continue
            text, start = places[row]
            rest = np.flatnonzero(tags[row, at:] != kind)
            a, b = start + CONTEXT + int(at), start + CONTEXT + int(at) + (int(rest[0]) if len(rest) else tags.shape[1] - int(at))
            last = found[text][-1] if found[text] else None
            if last and last[0] == KINDS[kind - 1] and last[2] == a:
                found[text][-1] = (last[0], last[1], b)
            else:
                found[text].append((KINDS[kind - 1], a, b))
        places.clear(), rows.clear()

    for number, text in enumerate(texts):
        starts = _windows(text)
        if not starts:
            continue
        codes = _codes(text)
        for k in range(0, len(starts), at_once):
            rows.append(_cut(codes, starts[k:k + at_once]))
            places += [(number, s) for s in starts[k:k + at_once]]
            if len(places) >= at_once:
                flush()
    flush()
    return found


#: Least digits of a span that the tagger adds.
_DIGITS = {"email": 0, "ip": 4, "card": 13, "phone": 9}


def all_spans(texts: list[str], tagger: SpanTagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and those together with the tagger's others.

    A tagged span is trimmed to where it begins and ends with a letter, digit,
    plus or parenthesis. It is added if it is complete and overlaps no other.
    """
    for text, tagged in zip(texts, tagged_spans(texts, tagger)):
        base = pattern_spans(text)
        taken = sorted((a, b) for _, a, b in base)
        more = []
        for kind, a, b in tagged:
            b = min(b, len(text))
            while a < b and not (text[a].isalnum() or text[a] in "+("):
                a += 1
            while a < b and not text[b - 1].isalnum():
                b -= 1
            inside = text[a:b]
            whole = "@" in inside[1:-1] if kind == "email" else not re.search("[A-Za-z]", inside)
            alone = not (text[a - 1:a].isalnum() or text[b:b + 1].isalnum())
            if whole and alone and sum(c.isdigit() for c in inside) >= _DIGITS[kind] and all(b <= x or a >= y for x, y in taken):
                more.append((kind, a, b))
                taken.append((a, b))
        yield base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))


def _variants(window: str, spans: list[Span], draw: np.random.Generator) -> tuple[str, list[Span]]:
    """The window, every second time with its phones and cards written in another way."""
    if not spans or draw.random() < 0.5:
        return window, spans
    kind, a, b = spans[int(draw.integers(len(spans)))]
    old = window[a:b]
    if kind == "phone":
        new = old.split(" ", 1)[-1] if draw.random() < 0.5 else re.sub(r"[() -]+", draw.choice([".", "-", " "]), old).strip(".- ")
    elif kind == "card":
        new = draw.choice([" ", "-", "."]).join(old[i:i + 4] for i in range(0, len(old), 4)) if old.isdigit() else old
    else:
        new = old
    shift = len(new) - len(old)
    return window[:a] + new + window[b:], [
        (k, x, x + len(new)) if (x, y) == (a, b) else (k, x + shift * (x > a), y + shift * (x > a)) for k, x, y in spans]


def fit_tagger(docs: DataFrame, text: str = "text", most: int = 4000) -> SpanTagger:
    """Learn from about ``most`` excerpts around digits and @, labelled by the patterns.

    Excerpts are drawn by a hash of the text; half of them have personal data,
    if there are so many. Some phones and cards are also shown in other
    spellings, which the patterns miss.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for t in batch.column(0).to_pylist():
                spans = pattern_spans(t or "")
                for k in _windows(t or "")[:64]:
                    a, b = max(0, k), min(len(t), k + WINDOW)
                    own = [(KINDS.index(n), x - a, y - a) for n, x, y in spans if x >= a and y <= b]
                    cut = any(x < b and y > a and not (x >= a and y <= b) for _, x, y in spans)
                    if not cut:
                        found[t[a:b]] = own
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([[v for s in x for v in s] for x in found.values()], pa.list_(pa.int32()))],
                                             schema=pa.schema([("excerpt", pa.string()), ("spans", pa.list_(pa.int32()))]))

    part = docs.where(F.col(text).rlike("[0-9@]")).select(F.col(text).cast("string"))
    excerpts = part.mapInArrow(run, "excerpt string, spans array<int>")
    order = F.xxhash64("excerpt")
    rows = [r for some in (F.size("spans") > 0, F.size("spans") == 0)
            for r in excerpts.where(some).orderBy(order, "excerpt").limit(most // 2).collect()]
    draw, codes, tags = np.random.default_rng(2), [], []
    for r in rows:
        own = [(KINDS[k], a, b) for k, a, b in zip(r["spans"][::3], r["spans"][1::3], r["spans"][2::3])]
        for _ in range(2):
            shown, spans = _variants(r["excerpt"], own, draw)
            line = np.zeros(len(shown), np.int64)
            for kind, a, b in spans:
                line[a:b] = KINDS.index(kind) + 1
            at = int(draw.integers(0, 12))
            codes.append(np.pad(_codes(shown), (at, WINDOW))[:WINDOW])
            tags.append(np.pad(line, (at, WINDOW))[:WINDOW])
    return SpanTagger.fresh().fit(np.array(codes).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW))


def find_personal_data(docs: DataFrame, tagger: SpanTagger, *keep: Column | str, text: str = "text") -> DataFrame:
    """The columns of ``keep`` with base (the patterns' spans), spans (all) and redacted.

    Spans are kind, start and end in characters, ordered by kind and start.
    ``redacted`` is the text with every span replaced by its kind in brackets.
    A null text has no spans and stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                texts = part.column(part.num_columns - 1).to_pylist()
                base, every, clean = [], [], []
                for t, (own, spans) in zip(texts, all_spans([t or "" for t in texts], shared.value)):
                    base.append([dict(zip(("kind", "start", "end"), s)) for s in own])
                    every.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                    clean.append(t if t is None or not spans else _redact(t, spans))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(base, span), pa.array(every, span), pa.array(clean, pa.string())],
                                                 [*part.schema.names[:-1], "base", "spans", "redacted"])

    rows = docs.select(*keep, F.col(text).cast("string").alias("_text"))
    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(run, extended(rows.drop("_text").schema, f"base {kind}, spans {kind}, redacted string"))


def _redact(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: s[1:]):
        if b > at:
            out += [text[at:max(a, at)], f"[{kind}]"]
            at = b
    return "".join(out) + text[at:]


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(docs, fit_tagger(docs), "doc_id")
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
