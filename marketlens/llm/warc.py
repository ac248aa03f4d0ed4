"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` gives one row for each record. Files
are read in parallel. A record's headers come first: filters on its type and
on other header columns are decided there, and the payloads of records that
aren't wanted, or of reads without the payload column, are skipped unread.
"""

from __future__ import annotations

import base64
import gzip
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from marketlens.llm.storage import fresh_path

#: Columns that are headers, and the headers' names.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To", "payload_bytes": "X-Payload-Length"}
SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
          "payload_bytes long, payload binary")
#: Names the files of a finished write; others are left-overs of lost tasks.
FILE_LIST = "_files.json"
#: Bytes after which a task begins a new file, so that reads find enough of them.
FILE_BYTES = 128_000_000
#: Rows, and bytes of payload, that are handed to Spark at once.
BATCH_ROWS, BATCH_BYTES = 2000, 16_000_000


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcDataSource(DataSource):
    """Data source "warc"; its only option is the path of the folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("an archive can't be overwritten; write to a new folder")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality and IN on header columns; Spark applies the rest."""
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is None or len(f.attribute) != 1 or f.attribute[0] not in HEADERS:
                yield f
            else:
                name = f.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.path)
        listed = [f for f in store.get_file_info(fs.FileSelector(root)) if f.base_name == FILE_LIST]
        if listed:
            with store.open_input_stream(listed[0].path) as source:
                return [ArchiveFile(f"{root}/{name}") for name in json.loads(source.read())] or [ArchiveFile("")]
        found = [f.path for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.endswith(".warc")]
        return [ArchiveFile(path) for path in sorted(found)] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns])
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        with store.open_input_file(partition.path) as source:
            for row in self._records(source):
                rows.append(row)
                held += len(row.get("payload") or b"")
                if len(rows) >= BATCH_ROWS or held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, source: pa.NativeFile) -> Iterator[dict]:
        size, at, seen, ahead = source.size(), 0, 0, b""
        while at < size:
            # headers are read ahead in blocks; a payload that isn't wanted is passed over
            while (end := ahead.find(b"\r\n\r\n", at - seen)) < 0:
                source.seek(seen + len(ahead)) if ahead else source.seek(at)
                ahead, seen = (ahead[at - seen:] if ahead else b""), at
                more = source.read(65_536)
                if not more:
                    raise ValueError(f"a record at byte {at} has no end of its headers")
                ahead += more
            lines = ahead[at - seen:end].decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines[1:])
            start, length = seen + end + 4, int(headers["Content-Length"])
            row = {c: _value(c, headers.get(h)) for c, h in HEADERS.items()}
            if all(row[c] in values for c, values in self.wanted.items()):
                if "payload" in self.columns and row["record_type"] == "response":
                    have = ahead[start - seen:start - seen + length]
                    if len(have) < length:
                        source.seek(start + len(have))
                        have += source.read(length - len(have))
                    row["payload"] = gzip.decompress(have[have.index(b"\r\n\r\n") + 4:])
                yield row
            at = start + length + 4
            if at - seen >= len(ahead):
                ahead, seen = b"", at


def _value(column: str, header: str | None) -> str | int | None:
    if header is None:
        return None
    if column == "payload_digest":
        return base64.b32decode(header.removeprefix("sha1:")).hex()
    return int(header) if column == "payload_bytes" else header


class WarcWriter(DataSourceArrowWriter):
    """Writes response records with a compressed payload, and revisits without one."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        names, out, written = [], None, 0
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            for k in range(0, batch.num_rows, 500):
                for row in batch.slice(k, 500).to_pylist():
                    if out is None or written > FILE_BYTES:
                        if out:
                            out.close()
                        names.append(f"{uuid.uuid4().hex}.warc")
                        out, written = store.open_output_stream(f"{root}/{names[-1]}"), 0
                    data = _record(row, now)
                    out.write(data)
                    written += len(data)
        if out:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{FILE_LIST}") as out:
            out.write(json.dumps(sorted(n for m in messages if m for n in m.files)).encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.files):
            store.delete_file(f"{root}/{name}")


def _record(row: dict, now: str) -> bytes:
    block = b""
    if row["record_type"] == "response":
        payload = gzip.compress(row["payload"] or b"", 1, mtime=0)
        block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\n"
                 f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload
    shown = dict(row, payload_digest="sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode())
    # a header is one line
    lines = [f"{h}: {' '.join(str(shown[c]).split())}" for c, h in HEADERS.items() if shown.get(c) is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"WARC-Date: {now}", f"Content-Length: {len(block)}", "\r\n"]).encode() + block + b"\r\n\r\n"


def register(spark: SparkSession) -> None:
    """Make the format "warc" known to a session, with filters decided by the source."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


#: Bytes from which equal payloads are stored once.
REVISIT_BYTES = 1000
#: Repeated payloads that are broadcast to the pages, about 60 bytes each; beyond it, pages are shuffled to them.
BROADCAST_PAYLOADS = 500_000


def to_records(pages: DataFrame) -> DataFrame:
    """Archive records of pages (page_id, url, html).

    Of pages with equal payloads of at least 1000 bytes, that with the largest
    page_id is the response and the others revisit it. A null html is an empty
    payload; a page without page_id isn't archived.
    """
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    repeated = rows.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest", "payload_bytes").agg(
        F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    if repeated.count() <= BROADCAST_PAYLOADS:
        repeated = F.broadcast(repeated)
    again = F.col("kept") != F.col("page_id")
    return rows.join(repeated, ["payload_digest", "payload_bytes"], "left").select(
        F.format_string("<urn:page:%d>", "page_id").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"), "payload_digest",
        F.when(again, F.format_string("<urn:page:%d>", "kept")).alias("refers_to"), "payload_bytes",
        F.when(again, None).otherwise(F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Write all pages to an archive and tell from it what became of each.

    ``archive`` is a new folder on shared storage; by default one below the
    session's checkpoint folder.
    """
    register(spark)
    archive = archive or fresh_path(spark, "archive")
    to_records(spark.read.parquet(f"{data_dir}/pages.parquet")).write.format("warc").mode("append").save(archive)
    found = spark.read.format("warc").load(archive)
    number = lambda column: F.regexp_extract(column, r"(-?\d+)>", 1).cast("long")
    whole = F.col("record_type") == "response"
    return found.select(
        number("record_id").alias("page_id"),
        F.when(whole, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type",
        F.when(~whole, number("refers_to")).alias("refers_to"))
