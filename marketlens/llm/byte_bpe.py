"""Byte-level byte-pair encoding as a reduction over a tree.

A piece of text is halved until its parts are short. Each part is encoded by
merging pairs, and the codes of two neighbours are joined by encoding a window
around their border anew. Only the border can change: a sequence of tokens is
the encoding of its bytes exactly if every pair of neighbours is, so the window
grows until both of its edges form such pairs. A piece of any length thus takes
near-linear time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import extended

#: How text is split before encoding: contractions, words, numbers, other symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that are encoded directly.
LEAF = 32


class ByteBPE:
    """Encoder and decoder for a table of token bytes and their merge ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.token = {i: t for t, i in ranks.items()}
        self.split = regex.compile(split)
        self.stable = lru_cache(200_000)(lambda a, b: self.merge(self.token[a] + self.token[b]) == [a, b])
        self.pieces = _Pieces(self)

    def merge(self, data: bytes) -> list[int]:
        """Merge the pair of lowest rank, the first of several, until none is left."""
        ranks = self.ranks
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
        while pairs and (low := min(pairs)) < 1 << 60:
            i = pairs.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 60)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], 1 << 60)
        return [ranks[p] for p in parts]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of two neighbours' bytes from their own encodings."""
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self.merge(self.decode(left[-i:] + right[:j]))
            settled_left = i == len(left) or self.stable(left[-i - 1], window[0])
            settled_right = j == len(right) or self.stable(window[-1], right[j])
            if settled_left and settled_right:
                return left[:-i] + window + right[j:]
            i, j = i if settled_left else 2 * i, j if settled_right else 2 * j

    def reduce(self, data: bytes) -> list[int]:
        if len(data) <= LEAF:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.reduce(data[:half]), self.reduce(data[half:]))

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.split.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= 4096:
            return b"".join([self.token[i] for i in ids])
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


class _Pieces(dict):
    """Encodings of the pieces seen, up to a number of them."""

    def __init__(self, bpe: ByteBPE, most: int = 400_000):
        super().__init__()
        self.bpe, self.most = bpe, most

    def __missing__(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        known = self.bpe.ranks.get(data)
        found = tuple(self.bpe.reduce(data)) if known is None else (known,)
        if len(piece) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[piece] = found
        return found


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_made: dict[int, ByteBPE] = {}


def _worker_bpe(shared) -> ByteBPE:
    """One encoder for each Python worker, which keeps the pieces it has seen."""
    if shared.value[0] not in _made:
        _made.clear()
        _made[shared.value[0]] = ByteBPE(shared.value[1])
    return _made[shared.value[0]]


def _share(spark: SparkSession, ranks: dict[bytes, int]):
    return spark.sparkContext.broadcast((hash(frozenset(ranks.items())), ranks))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], *keep: Column | str, text: str = "text") -> DataFrame:
    """The columns of ``keep`` and token_ids of every whole text; a null text has no tokens."""
    shared = _share(docs.sparkSession, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _worker_bpe(shared).encode
        for batch in batches:
            at = batch.num_columns - 1
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                found = [encode(t or "") for t in part.column(at).to_pylist()]
                ids = pa.ListArray.from_arrays(
                    pa.array(accumulate(map(len, found), initial=0), pa.int32()),
                    pa.array(np.fromiter(chain.from_iterable(found), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*batch.schema.names[:-1], "token_ids"])

    rows = docs.select(*keep, F.col(text).cast("string").alias("_text"))
    return rows.mapInArrow(run, extended(rows.drop("_text").schema, "token_ids array<int>"))


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows with decoded, the bytes of their token_ids; null ids are no bytes."""
    shared = _share(encoded.sparkSession, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _worker_bpe(shared).decode
        for batch in batches:
            at = batch.schema.get_field_index("token_ids")
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                data = pa.array((decode(ids.values.to_numpy().tolist()) if ids.is_valid else b"" for ids in part.column(at)), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, data], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, extended(encoded.schema, "decoded binary"))


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    ``rank_file`` defaults to the multilingual ranks in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = decode_tokens(encode_texts(docs, ranks, "doc_id"), ranks)
    return found.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
