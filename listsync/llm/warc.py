"""WARC archives as a Spark data source, and an archive of web pages without repeated payloads.

``register_warc(spark)`` makes the format known; then::

    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").schema("record_id string, target_uri string").load(folder)

Reading plans one partition per run of files.  Filters on ``record_type`` and
on the other header columns reach the reader, which parses a record's headers
first and seeks past the payload when a filter rejects the record or the
requested schema has no ``payload`` column.  Folders may lie in any store that
Arrow opens (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from listsync.llm.corpus import read_corpus
from listsync.session import fresh_dir, materialize

COLUMNS = ("record_id string, record_type string, target_uri string, record_date string, refers_to string, "
           "payload_digest string, payload_length long, payload binary")

# Header that holds each text column of a record.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 64 << 20  # small files are read together up to this size
FILE_BYTES = 256 << 20  # a writer starts another file beyond this size
BATCH_BYTES = 8 << 20  # payloads handed to Spark at a time


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


@dataclass
class Files(InputPartition):
    paths: list[str]


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:", path) else (fs.LocalFileSystem(), path)


def record_bytes(row: dict) -> bytes:
    """One WARC record: an HTTP response, or a revisit that keeps the response's headers without its payload."""
    revisit = row.get("record_type") == "revisit"
    payload = row.get("payload") or b""
    length = row["payload_length"] if revisit and row.get("payload_length") is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if (value := row.get(column)) is not None:
            value = re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", value)
            lines.append(f"{header}: {f'<{value}>' if column in ('record_id', 'refers_to') else value}")
    if revisit:
        lines.append(f"WARC-Profile: {IDENTICAL}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(stream: io.BufferedIOBase, wanted, with_payload: bool) -> Iterator[dict]:
    """Records whose header columns pass ``wanted``; payloads are only read if asked for.

    A stream that ends inside a record raises EOFError.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        headers = _headers(stream)
        end = stream.tell() + int(headers["content-length"])
        row = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
        for c in ("record_id", "refers_to"):
            row[c] = row[c] and row[c].strip("<>")
        if wanted(row):
            length = None
            if headers.get("content-type", "").startswith("application/http"):
                stream.readline()
                length = _headers(stream).get("content-length")
            left = end - stream.tell()
            row["payload_length"] = left if length is None else int(length)
            if with_payload:
                row["payload"] = None if row["record_type"] == "revisit" else stream.read(left)
                if row["payload"] is not None and len(row["payload"]) < left:
                    raise EOFError(f"record {row['record_id']} is cut short")
            yield row
        stream.seek(end)


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.schema, self.options = schema, options
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") else None
            if column in HEADERS and isinstance(f, EqualTo):
                self.tests.append((column, "in", {f.value}))
            elif column in HEADERS and isinstance(f, In):
                self.tests.append((column, "in", set(f.value)))
            elif column in HEADERS and isinstance(f, StringStartsWith):
                self.tests.append((column, "starts", f.value))
            elif column in HEADERS and isinstance(f, IsNotNull):
                self.tests.append((column, "known", None))
            else:
                yield f

    def wanted(self, row: dict) -> bool:
        for column, kind, value in self.tests:
            x = row[column]
            if x is None or kind == "in" and x not in value or kind == "starts" and not x.startswith(value):
                return False
        return True

    def partitions(self) -> list[InputPartition]:
        store, root = _store(self.options["path"])
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        files = sorted((f.path, f.size or 0) for f in found if f.is_file and f.base_name[0] not in "._"
                       and f.base_name.endswith((".warc", ".warc.gz")))
        out, size = [Files([])], 0
        for path, n in files:
            if out[-1].paths and size + n > READ_BYTES:
                out.append(Files([]))
                size = 0
            out[-1].paths.append(path)
            size += n
        return out

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = _store(self.options["path"])
        names = self.schema.fieldNames()
        kinds = {"payload": pa.binary(), "payload_length": pa.int64()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 18)
                for row in read_records(stream, self.wanted, "payload" in names):
                    rows.append({n: row.get(n) for n in names})
                    size += 200 + len(row.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes hidden files of its own; only the commit of all tasks makes them visible.

    A task that is tried again, after a lost executor for example, leaves no record twice.
    """

    def __init__(self, options: dict[str, str]):
        self.options = options

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = _store(self.options["path"])
        packed = self.options.get("compression") == "gzip"
        store.create_dir(root, recursive=True)
        files, out = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    files.append(f"part-{uuid.uuid4().hex}.warc{'.gz' if packed else ''}")
                    out = store.open_output_stream(f"{root}/.{files[-1]}", compression=None)
                record = record_bytes(batch.slice(i, 1).to_pylist()[0])
                out.write(gzip.compress(record, 6, mtime=0) if packed else record)
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _store(self.options["path"])
        for name in (name for m in messages if m for name in m.files):
            store.move(f"{root}/.{name}", f"{root}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, root = _store(self.options["path"])
        for name in (name for m in messages if m for name in m.files):
            store.delete_file(f"{root}/.{name}")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to; write to another folder instead")
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let filters reach its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(pages: DataFrame, least: int = 100) -> DataFrame:
    """A WARC record per page: columns of the format, the payload being the html in UTF-8 (null: empty).

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    smallest page_id is the response and the others revisit it.  Rows that repeat
    its page_id, or have none, are responses too.  Revisits are found from ids and
    digests alone, so a payload that many pages share is not brought together.
    All records are dated with the time of the run, in UTC.
    """
    records = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
                    .withColumn("digest", F.sha2("payload", 256))
                    .withColumn("payload_length", F.octet_length("payload").cast("long")))
    digests = materialize(records.where(F.col("payload_length") >= least).select("page_id", "digest"), "page_digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = digests.join(first, "digest").where("page_id != first").select("page_id", "digest", "first").distinct()
    revisit = F.col("first").isNotNull()
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return records.join(again, ["page_id", "digest"], "left").select(
        urn("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), now.alias("record_date"), F.when(revisit, urn("first")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), "payload_length",
        F.when(revisit, F.lit(None)).otherwise(F.col("payload")).alias("payload"))


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to and url.

    Length and digest of responses are taken from the payload as read back;
    revisits are read without payloads, from their headers.
    """
    archive = lambda columns: spark.read.format("warc").schema(columns).load(folder)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).cast("long")
    shared = "record_id string, record_type string, target_uri string"
    full = archive(f"{shared}, payload binary").where("record_type = 'response'")
    again = archive(f"{shared}, refers_to string, payload_digest string, payload_length long")
    return full.select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"),
        F.col("target_uri").alias("url"),
    ).unionByName(again.where("record_type = 'revisit'").select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"), F.col("target_uri").alias("url")))


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages under the shared folder, then read the archives back."""
    register_warc(spark)
    folder = fresh_dir(spark, "warc")
    records = archive_records(read_corpus(spark, tables_dir, "pages"))
    records.write.format("warc").option("compression", "gzip").mode("append").save(folder)
    return read_archived_pages(spark, folder)
