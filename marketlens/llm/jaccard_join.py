"""Jaccard similarity join on word shingles.

Every document becomes its set of distinct word shingles. Two documents link
when the sets' Jaccard similarity reaches a threshold, and the job tells each
document's connected component. No link is lost, and no group of similar
documents is written out as pairs:

1. Equal sets become one.
2. A set is cut into more parts than two linked sets can differ in, so linked
   sets have at least one equal part. Hashes of the parts bring together what
   might link (``candidate_edges``).
3. Each candidate neighbourhood is searched with signature trees
   (``signature_tree``), which compare the sets themselves. Neighbourhoods
   that are too large for a task are cut into blocks, each pair of which is
   searched by a task of its own. As this sends a set several times, the
   trees are dealt out to as many rounds as keep each one's disk in
   proportion to the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.signature_tree import SignatureTree
from marketlens.llm.storage import stored
from marketlens.llm.text import mix, row_chunks, shingle_sets, utf8_column

#: Bytes of part hashes that one task sorts at a time.
BUCKET_BYTES = 8_000_000
#: Candidate sets that are broadcast to the texts, about 50 bytes each; beyond it, texts are shuffled to them.
BROADCAST_SETS = 500_000
#: Documents of which common passages are learned.
SAMPLE = 20_000
#: Part hashes that a task gathers before it sorts and sends them.
PACKED_KEYS = 500_000
#: Shingles that one signature tree holds.
TREE_SHINGLES = 1_000_000


def _set_id(shingles: np.ndarray) -> int:
    """Signed 64-bit hash of a set."""
    return int((mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64))


class Parts:
    """Cuts sets into parts so that any two linked sets share a part's hash.

    Linked sets x and y differ in at most (1 - t) / (1 + t) * (|x| + |y|)
    tokens for a threshold t. Token space is cut into more parts than that, by
    value. Sets are grouped in classes by size; a set that may link with
    larger ones of the next class takes part there too.

    More parts are equal than that takes, so each set leaves some out. These are
    the parts with the fewest shingles that aren't in ``common``, as they tell
    least. Equal parts have equal numbers of them, so this loses no link.
    """

    def __init__(self, numerator: int, denominator: int, common: np.ndarray):
        self.common = common
        self.num, self.den = numerator, denominator
        self.ratio = max(1.4, denominator / numerator)
        self.edges = [1]
        self.cuts: dict[int, tuple[np.ndarray, int]] = {}

    def _class(self, size: int) -> int:
        while self.edges[-1] <= size:
            self.edges.append(max(self.edges[-1] + 1, int(self.edges[-1] * self.ratio)))
        return int(np.searchsorted(self.edges, size, side="right")) - 1

    def _cut(self, group: int) -> tuple[np.ndarray, int]:
        if group not in self.cuts:
            differ = 2 * (self.edges[group + 1] - 1) * (self.den - self.num) // (self.den + self.num)
            spare = min(differ, 1 + differ // 8)
            count = differ + 1 + spare
            self.cuts[group] = np.array([(k << 64) // count for k in range(1, count)], dtype=np.uint64), spare
        return self.cuts[group]

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        own = self._class(size)
        self._class(self.edges[own + 1])
        rare = np.ones(size, np.int64)
        if len(self.common):
            near = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
            rare = (self.common[near] != shingles).astype(np.int64)
        worth = np.concatenate([[0], np.cumsum((rare << 32) + 1)])
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
        found = []
        for group in (own, own + 1):
            if group > own and size * self.den < self.num * self.edges[group]:
                break
            cuts, spare = self._cut(group)
            at = np.concatenate([[0], np.searchsorted(shingles, cuts), [len(shingles)]])
            key = mix((total[at[1:]] - total[at[:-1]]) ^ mix(np.arange(len(at) - 1, dtype=np.uint64) + np.uint64(group << 40)))
            # Parts of few rare shingles, or few at all, are often equal in other sets. More than ``spare`` parts are
            # equal in linked sets, so all parts up to a worth can go, in both sets, if there are no more of them than that.
            part = worth[at[1:]] - worth[at[:-1]]
            least = np.sort(part)[spare]
            found.append(key[part >= least])
        return np.concatenate(found)


def _sorted_heads(key: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries sorted by key and id without repeats, and the first id of each one's key."""
    order = np.lexsort((ids, key))
    key, ids = key[order], ids[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
    key, ids = key[new], ids[new]
    first = np.ones(len(key), dtype=bool)
    first[1:] = key[1:] != key[:-1]
    return key, ids, ids[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]


def _signatures(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(1))
            size, sets = [], []
            for a, b in row_chunks(offsets):
                for s in shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words):
                    size.append(len(s))
                    sets.append(_set_id(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(sets, pa.int64())], ["doc_id", "size", "set_id"])

    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, size long, set_id long")


def common_shingles(docs: DataFrame, id_column: str, text_column: str, words: int, share: float) -> np.ndarray:
    """Shingles that at least five different sets have, of a sample of a ``share`` of the documents.

    They come from passages that many documents have, and only tell which parts
    of a set are worth comparing. With N documents in the sample there are at
    most N / 5 times as many as a document has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(0))
            for a, b in row_chunks(offsets):
                for s in shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words):
                    yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64)), pa.array(np.full(len(s), _set_id(s)))], ["shingle", "set_id"])

    drawn = docs.where(F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(1_000_000)) < share * 1_000_000)
    rows = drawn.select(F.col(text_column).cast("string")).mapInArrow(run, "shingle long, set_id long").distinct()
    found = stored(rows.groupBy("shingle").count().where("count >= 5").select("shingle"), "common").toArrow()
    return np.sort(found["shingle"].to_numpy().view(np.uint64))


def candidate_edges(docs: DataFrame, text_column: str, words: int, numerator: int, denominator: int,
                    buckets: int, common: np.ndarray) -> DataFrame:
    """Edges (a, b) between sets, which connect all sets that might link.

    Part hashes travel as packed arrays, sorted and without repeats. Where a
    task finds many sets with one part, it sends only one of them for that
    part and ties the others to it by keys of their own, so a very common part
    has at most one entry from each task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(numerator, denominator, shared.value)
        keys: list[np.ndarray] = []
        ids: list[int] = []
        seen: set[int] = set()

        def flush() -> pa.RecordBatch:
            key, own, head = _sorted_heads(np.concatenate(keys), np.repeat(np.array(ids, np.int64), [len(k) for k in keys]))
            tied = own != head
            tie = mix(own[tied].view(np.uint64) ^ mix(head[tied].view(np.uint64)))
            key, own = np.concatenate([key[~tied], tie, tie]), np.concatenate([own[~tied], own[tied], head[tied]])
            order = np.argsort(key)
            key, own = key[order], own[order]
            bucket = (key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cut = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
            ends = np.append(cut[1:], len(key))
            keys.clear(), ids.clear(), seen.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(bucket[cut].astype(np.int64)), pa.array([key[a:b].tobytes() for a, b in zip(cut, ends)], pa.binary()),
                 pa.array([own[a:b].tobytes() for a, b in zip(cut, ends)], pa.binary())], ["bucket", "keys", "ids"])

        waiting = 0
        for batch in batches:
            data, offsets = utf8_column(batch.column(0))
            for a, b in row_chunks(offsets):
                for s in shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words):
                    if len(s) and (own := _set_id(s)) not in seen:
                        seen.add(own)
                        ids.append(own)
                        keys.append(parts.keys(s))
                        waiting += len(keys[-1])
                if waiting > PACKED_KEYS:
                    yield flush()
                    waiting = 0
        if keys:
            yield flush()

    def meet(table: pa.Table) -> pa.Table:
        key = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        own = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
        _, own, head = _sorted_heads(key, own)
        pairs = np.unique(np.stack([own, head], axis=1)[own != head], axis=0)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    packed = docs.select(F.col(text_column).cast("string")).mapInArrow(pack, "bucket long, keys binary, ids binary")
    return packed.groupBy("bucket").applyInArrow(meet, "a long, b long")


def _tree_links(docs: DataFrame, id_column: str, text_column: str, members: DataFrame,
                words: int, numerator: int, denominator: int) -> DataFrame:
    """Edges between linked sets, at most one for each member of a tree."""
    def rows_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                          ["tree", "set_id", "near", "shingles"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column("text"))
            for a, b in row_chunks(offsets):
                rows, size = [], 0
                for s, trees, own, near in zip(shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words),
                                               *(batch.column(c)[a:b].to_pylist() for c in ("trees", "set_id", "near"))):
                    packed = s.tobytes()
                    for tree in trees:
                        rows.append((tree, own, near, packed))
                        size += len(packed)
                        if size > 2_000_000:
                            yield rows_of(rows)
                            rows, size = [], 0
                if rows:
                    yield rows_of(rows)

    def search(table: pa.Table) -> pa.Table:
        own = table["set_id"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        root = own[SignatureTree(sets, table["near"].to_numpy(), numerator, denominator).components()]
        return pa.table({"a": pa.array(own[own != root]), "b": pa.array(root[own != root])})

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    found = texts.join(members, "doc_id").select("text", "trees", "set_id", "near")
    return (found.mapInArrow(spread, "tree long, set_id long, near long, shingles binary")
            .groupBy("tree").applyInArrow(search, "a long, b long"))


def with_trees(members: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """Tell for each candidate set in which signature trees it is compared.

    Small neighbourhoods share trees. In a large one, sets are put into bands
    by size, so that linked sets are in the same or in adjacent bands, and each
    band is cut into blocks. Every two blocks that may have links get a tree.
    """
    def halves(shingles: str, sets: str) -> F.Column:
        return F.ceil(2 * F.greatest(F.col(shingles) / TREE_SHINGLES, F.col(sets) / 8000))

    # a little wider than the largest ratio of linked sizes, so that rounding loses no pair
    width = max(1.001 * math.log(denominator / numerator), 0.1)
    members = members.withColumn("band", F.floor(F.log("size") / width))
    bands = members.groupBy("near", "band").agg(F.sum("size").alias("shingles"), F.count("*").alias("sets"))
    groups = bands.groupBy("near").agg(F.sum("shingles").alias("shingles"), F.sum("sets").alias("sets"))
    large = groups.where(halves("shingles", "sets") > 2).select("near")
    blocks = bands.join(large, "near").select("near", "band", halves("shingles", "sets").alias("blocks"))
    around = blocks.select("near", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("to"),
                           F.struct("band", "blocks").alias("other")).groupBy("near", "to").agg(F.collect_list("other").alias("others"))
    around = blocks.join(around.withColumnRenamed("to", "band"), ["near", "band"])

    total = groups.agg(F.sum("shingles")).first()[0] or 0
    own = F.col("band") * (1 << 32) + F.pmod(F.xxhash64("set_id"), "blocks")
    pairs = F.flatten(F.transform("others", lambda other: F.transform(
        F.sequence(F.lit(0).cast("long"), other["blocks"] - 1),
        lambda k: F.xxhash64("near", F.least(other["band"] * (1 << 32) + k, own), F.greatest(other["band"] * (1 << 32) + k, own)))))
    shared = F.array(F.pmod(F.xxhash64("near"), F.lit(int(total / TREE_SHINGLES * 4) + 1)))
    return members.join(around, ["near", "band"], "left").select(
        "doc_id", "set_id", "near", "size", F.when(F.col("blocks").isNotNull(), pairs).otherwise(shared).alias("trees"))


def _links_in_rounds(docs: DataFrame, id_column: str, text_column: str, members: DataFrame, shingles: int,
                     words: int, numerator: int, denominator: int) -> DataFrame:
    """Edges of all trees; each round sends about half as many shingles as all texts have, or less."""
    sent = members.agg(F.coalesce(F.sum(F.col("size") * F.size("trees")), F.lit(0))).first()[0]
    rounds = max(1, math.ceil(2 * sent / max(shingles, TREE_SHINGLES)))
    found = []
    for k in range(rounds):
        part = members.withColumn("trees", F.expr(f"filter(trees, t -> pmod(xxhash64(t), {rounds}) = {k})")).where("size(trees) > 0")
        if part.count() <= BROADCAST_SETS:
            part = F.broadcast(part)
        found.append(stored(_tree_links(docs, id_column, text_column, part, words, numerator, denominator), "links"))
    return reduce(DataFrame.union, found)


def jaccard_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                       numerator: int = 80, denominator: int = 100) -> DataFrame:
    """Connected component of every document under shingle similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the least id that
    links reach. ``numerator / denominator`` is the least similarity. A-Z
    count as a-z. A text of fewer words than a shingle is one shingle; a null
    or wordless text has none and stands alone. Other columns are ignored.
    Rows that repeat an id are all returned. A row without an id is returned
    with its own component null, and links nothing. Sets and shingles are
    told apart by 64-bit hashes.
    """
    found = stored(_signatures(docs, id_column, text_column, words), "signatures")
    sets = found.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
    total, rows = found.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    share = 2 * (denominator - numerator) / (denominator + numerator)
    buckets = int(16 * 1.8 * share * total / BUCKET_BYTES) + 1
    common = common_shingles(docs, id_column, text_column, words, SAMPLE / max(rows, 1))
    near = connected_components(candidate_edges(docs, text_column, words, numerator, denominator, buckets, common))
    near = near.union(near.select("root", "root").distinct())
    members = stored(sets.join(near.withColumnsRenamed({"node": "set_id", "root": "near"}), "set_id"), "candidates")

    members = stored(with_trees(members, numerator, denominator), "trees")
    roots = connected_components(_links_in_rounds(docs, id_column, text_column, members, total, words, numerator, denominator))

    placed = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    placed = placed.select("set_id", "root").join(least, "root").select("set_id", "component_id")
    return found.join(placed, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of three-word shingles are at least 90 % alike."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return jaccard_components(docs, words=3, numerator=90, denominator=100)
