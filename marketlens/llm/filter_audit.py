"""Audits how quality filters overlap, while documents arrive.

Five filters judge every document; each is named by a letter:

A: under 200 words. B: under half of the words are distinct. C: over 3 % of the
characters are capitals A-Z. D: a character of ``#$%&*|``. E: the text is that
of a document with a smaller id.

Documents are read as a stream of files. Keyed state holds, for each text, the
least id seen and what was counted for it. When a smaller id arrives, the
earlier document turns into a copy: its count is taken back and counted anew
with E. So the order of arrival doesn't matter, and new files only add to the
counts of earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlens.llm.storage import fresh_path
from marketlens.llm.text import hash_words, mix, row_chunks, utf8_column

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]

#: What a document is counted by: its part, the filters it fails, and its labels.
CELL = ["part", "fails", "good", "toxic"]
COUNTS = "part string, fails string, good boolean, toxic boolean, documents long"


def failed_filters(texts: pa.Array) -> list[str]:
    """Letters of the filters A to D that each text fails."""
    data, offsets = utf8_column(texts)
    found: list[str] = []
    for a, b in row_chunks(offsets):
        part, ends = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        _, _, words, first = hash_words(part, ends, fold=False)
        row = np.repeat(np.arange(b - a), np.diff(first))
        own = mix(words ^ mix(row.astype(np.uint64)))
        order = np.argsort(own)
        new = np.ones(len(own), dtype=bool)
        new[1:] = own[order[1:]] != own[order[:-1]]
        distinct, words = np.bincount(row[order[new]], minlength=b - a), np.diff(first)

        def count(which: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(which)])[ends])

        capitals, symbols = count((part >= 65) & (part <= 90)), count(np.isin(part, list(b"#$%&*|")))
        characters = count((part & 0xC0) != 0x80)
        fails = np.stack([words < 200, 100 * distinct < 50 * words, 100 * capitals > 3 * characters, symbols > 0], axis=1)
        found += ["".join(f for f, failed in zip(FILTERS, row) if failed) for row in fails.tolist()]
    return found


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters that each text fails, in place of the text."""
    for batch in batches:
        fails = pa.array(failed_filters(batch.column("text")), pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], fails], ["text_key", "doc_id", "part", "fails"])


def _merged_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the same text and cell become one, with the least id and their number."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by(["text_group", "text_key", *CELL]).aggregate([("doc_id", "min"), ("doc_id", "count")])
        rows = rows.rename_columns(["text_group", "text_key", *CELL, "doc_id", "documents"])
        yield from rows.combine_chunks().to_batches()


def _count_texts(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counts from new documents; the state has the least document of each text."""
    new = pd.concat(frames)
    before = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new[["text_key", "doc_id", *CELL]].iloc[:0]
    both = pd.concat([before.assign(old=True), new[before.columns].assign(old=False)])
    least = both.sort_values("doc_id", kind="stable").drop_duplicates("text_key")
    least, came = least[before.columns], least[~least["old"]]
    went = before[before["text_key"].isin(came["text_key"])]
    if len(came):
        sink = pa.BufferOutputStream()
        table = pa.Table.from_pandas(least, preserve_index=False)
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table)
        state.update((sink.getvalue().to_pybytes(),))

    def copies(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.assign(fails=rows["fails"] + "E")

    # all new documents are copies at first; the least of a text isn't, and one that was the least is now
    changes = pd.concat([copies(new), came.assign(documents=1), copies(came).assign(documents=-1),
                         went.assign(documents=-1), copies(went).assign(documents=1)])
    yield changes.groupby(CELL, as_index=False)["documents"].sum()


def count_failures(spark: SparkSession, documents: str, labels: DataFrame, state_dir: str, text_groups: int, files_per_batch: int) -> DataFrame:
    """Documents by ``part`` (their language), failed filters and labels, after all files so far.

    ``documents`` is a folder or a pattern. Reads the files that the state
    below ``state_dir`` doesn't know yet, ``files_per_batch`` at a time. A run
    that was stopped goes on where it was: each micro-batch writes its changes
    to a folder of its own number, and does so again if it is repeated.
    State is kept for groups of texts; ``text_groups``, best about one for a
    thousand texts, must stay the same for a state folder.

    A null text or language counts as empty. A document without an id comes
    after all others; rows with the same id and text are copies of each other.
    Labels of a document that has several are joined: good or toxic if one says so.
    """
    docs = spark.readStream.schema(spark.read.parquet(documents).schema).option("maxFilesPerTrigger", files_per_batch).parquet(documents)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.unhex(F.sha2(text, 256)).alias("text_key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
                       F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    docs = docs.mapInArrow(_judged, "text_key binary, doc_id long, part string, fails string")
    labels = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for name, c in (("good", "quality"), ("toxic", "toxic"))))
    docs = docs.join(labels, "doc_id", "left").select(
        F.pmod(F.xxhash64("text_key"), F.lit(text_groups)).alias("text_group"), "text_key", "doc_id", "part", "fails",
        *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    changes = (docs.mapInArrow(_merged_copies, "text_group long, text_key binary, part string, fails string, good boolean, toxic boolean, doc_id long, documents long")
               .groupBy("text_group").applyInPandasWithState(_count_texts, COUNTS, "seen binary", "update", GroupStateTimeout.NoTimeout))

    def keep(batch: DataFrame, number: int) -> None:
        batch.groupBy(CELL).agg(F.sum("documents").alias("documents")).write.mode("overwrite").parquet(f"{state_dir}/changes/batch={number}")

    (changes.writeStream.outputMode("update").foreachBatch(keep).trigger(availableNow=True)
     .option("checkpointLocation", f"{state_dir}/progress").start().awaitTermination())
    kept = spark.read.schema(COUNTS).parquet(f"{state_dir}/changes")
    return kept.groupBy(CELL).agg(F.sum("documents").alias("documents")).where("documents > 0")


def compare_orders(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of each order of the filters, per part.

    ``kept`` and ``removed`` count documents after and in the step, ``redundant``
    those that fail its filter but were gone before, ``unique_fails`` those that fail no other
    filter; ``good_lost`` and ``toxic_lost`` are removed ones with such a label.
    ``shapley`` is what the filter removes over all orders together, at any step.
    """
    steps = (counts.select("*", F.explode(F.lit(ORDERS)).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
             .selectExpr("*", "substring(filter_order, step, 1) AS own", "substring(filter_order, 1, step - 1) AS earlier")
             .selectExpr("*", "contains(fails, own) AS hit", "translate(fails, earlier, '') <> fails AS gone"))

    def count(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("documents")).otherwise(0))

    # a document is removed by each filter that it fails in an equal share of the orders
    share = F.expr(f"documents * ({len(ORDERS)} div length(fails))")
    return steps.groupBy("part", "filter_order", "step").agg(
        count("NOT hit AND NOT gone").alias("kept"), count("hit AND NOT gone").alias("removed"), count("hit AND gone").alias("redundant"),
        count("fails = own").alias("unique_fails"), count("hit AND NOT gone AND good").alias("good_lost"),
        count("hit AND NOT gone AND toxic").alias("toxic_lost"), F.sum(F.when(F.col("hit"), share).otherwise(0)).alias("shapley"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect of each filter on the documents, in every order of the filters, read in four micro-batches."""
    documents = f"{data_dir}/{{documents.parquet}}"
    table = spark.read.parquet(documents)
    counts = count_failures(spark, documents, spark.read.parquet(f"{data_dir}/labels.parquet"), fresh_path(spark, "filter-audit"),
                            text_groups=table.count() // 1000 + 1, files_per_batch=-(-len(table.inputFiles()) // 4))
    return compare_orders(counts)
