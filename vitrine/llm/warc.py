"""Web archive (WARC) files as a Spark data source named ``warc``.

Each record is written as a gzip member of its own, whose header names the member's
length (the "sl" field of the WARC standard). The reader decodes a record's headers
first; where the pushed filters rule the record out, or nobody asked for its
payload, it goes on to the next record without decoding the rest.

Archives of other crawlers are read too: plain files, members without a length
(decoded to their end), digests with or without ``sha1:`` in front, and responses that were sent in
chunks or without a length. A payload sent compressed stays so.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    In, InputPartition, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from vitrine.llm.files import full_path, open_store

#: Columns and the headers they hold.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
_MEMBER = struct.Struct("<4sIBBH2sHII")  # gzip header with an "sl" field of two lengths
_CHUNK = 1 << 16


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(record) + packer.flush()
    head = _MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8,
                        _MEMBER.size + len(packed) + 8, len(record) & 0xFFFFFFFF)
    return head + packed + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _record(row: dict) -> bytes:
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1"] + [f"{header}: {value}" for column, header in HEADERS.items()
                            if (value := row.get(column)) is not None]
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-cased name, without the first line."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _inflate(unpacker, source: pa.NativeFile) -> bytes:
    """The next decoded bytes of a gzip member; none at its end."""
    while not unpacker.eof and (data := source.read(_CHUNK)):
        if text := unpacker.decompress(data):
            return text
    return b""


def _unchunked(body: bytes) -> bytes:
    """A body sent in chunks, put together. One stored without its chunk sizes stays as it is;
    of one cut short, what is there counts from its first whole chunk on."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            break
        start, at = end + 2, end + 2 + size + 2
        if size == 0:
            return b"".join(parts)
        if body[start + size:at] != b"\r\n":
            return b"".join([*parts, body[start:start + size]]) if parts else body
        parts.append(body[start:start + size])
    return b"".join(parts) if parts else body


class _Text:
    """Decoded bytes that are read on only as far as asked for."""

    def __init__(self, held: bytes, pull: Callable[[], bytes]):
        self.held, self.pull = held, pull

    def more(self) -> bool:
        data = self.pull()
        self.held += data
        return bool(data)

    def until(self, mark: bytes, limit: int | None = None) -> bytes:
        """The bytes before ``mark``, which goes too; without it, the first ``limit`` or all that is left."""
        while mark not in self.held and (limit is None or len(self.held) < limit) and self.more():
            pass
        end = self.held.find(mark, 0, limit)
        if end < 0:
            return self.take(len(self.held) if limit is None else limit)
        found, self.held = self.held[:end], self.held[end + len(mark):]
        return found

    def take(self, size: int) -> bytes:
        parts, missing = [], size
        while missing > len(self.held):
            parts.append(self.held)
            missing -= len(self.held)
            self.held = b""
            if not self.more():
                break
        parts.append(self.held[:missing])
        self.held = self.held[missing:]
        return b"".join(parts)


@dataclass
class Written(WriterCommitMessage):
    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """A task writes files of about ``file_bytes`` under a hidden name; the commit shows them."""

    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes = path, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        paths, sink = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if sink is None:
                    paths.append(f"{uuid.uuid4().hex}.warc.gz")
                    sink = store.open_output_stream(f"{folder}/_{paths[-1]}", compression=None)
                sink.write(_member(_record(row)))
                if sink.tell() >= self.file_bytes:
                    sink = sink.close()
        if sink is not None:
            sink.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = open_store(self.path)
        for name in (p for m in messages if m for p in m.paths):
            store.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, folder = open_store(self.path)
        for name in (p for m in messages if m for p in m.paths):
            store.delete_file(f"{folder}/_{name}")


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, path: str, partition_bytes: int, verify: bool):
        self.names, self.path, self.partition_bytes = schema.names, path, partition_bytes
        self.verify, self.tests = verify, []

    def pushFilters(self, filters):  # the name that Spark calls
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(f, (EqualTo, In, StringStartsWith)):
                self.tests.append((column, type(f).__name__, f.value))
            else:
                yield f

    def _wanted(self, head: dict[str, str]) -> bool:
        for column, kind, value in self.tests:
            own = head.get(HEADERS[column].lower())
            if own is None or not {"EqualTo": lambda: own == value, "In": lambda: own in value,
                                   "StringStartsWith": lambda: own.startswith(value)}[kind]():
                return False
        return True

    def partitions(self) -> list[Files]:
        """Files in groups of about ``partition_bytes``."""
        store, folder = open_store(self.path)
        found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        groups, size = [Files([])], 0
        for f in sorted(found, key=lambda f: f.path):
            if f.is_file and ".warc" in f.base_name and not f.base_name.startswith(("_", ".")):
                if groups[-1].paths and size + f.size > self.partition_bytes:
                    groups.append(Files([]))
                    size = 0
                groups[-1].paths.append(f.path)
                size += f.size
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(self.path)
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in self.names])
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as source:
                for row in self._rows(source):
                    rows.append({c: row.get(c) for c in self.names})
                    size += 500 + len(row.get("payload") or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def _rows(self, source: pa.NativeFile) -> Iterator[dict]:
        """The wanted records of a file, each a gzip member of its own or all of them plain."""
        at, size = 0, source.size()
        while at < size:
            source.seek(at)
            data = source.read(_CHUNK)
            packed, length = data[:2] == b"\x1f\x8b", None
            if packed:
                if data[3:4] == b"\x04" and data[12:14] == b"sl":
                    length = _MEMBER.unpack_from(data)[7]
                unpacker = zlib.decompressobj(31)
                text = _Text(unpacker.decompress(data), lambda: _inflate(unpacker, source))
            else:
                text = _Text(data, lambda: source.read(_CHUNK))
            head = text.until(b"\r\n\r\n")
            fields = _fields(head)
            if self._wanted(fields):
                yield self._row(fields, text)
            if not packed:
                length = len(head) + 4 + int(fields["content-length"]) + 4
            elif length is None:  # the member ends where its data does
                while text.more():
                    text.held = b""
                length = source.tell() - len(unpacker.unused_data) - at
            at += length

    def _row(self, fields: dict[str, str], text: _Text) -> dict:
        """A record's columns; its payload is decoded only where it, its digest or its length calls for that."""
        row = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
        length, http, http_length = int(fields["content-length"]), {}, 0
        if fields.get("content-type", "").lower().startswith("application/http"):
            head = text.until(b"\r\n\r\n", length)
            http, http_length = _fields(head), min(len(head) + 4, length)
        chunked = http.get("transfer-encoding", "").lower().endswith("chunked")
        row["payload_bytes"] = length - http_length
        if row["record_type"] == "revisit":
            row["payload_bytes"] = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
        elif row["record_type"] in ("response", "resource") and (self.verify or "payload" in self.names or (
                chunked and "payload_bytes" in self.names)):
            stored = text.take(length - http_length)
            payload = _unchunked(stored) if chunked else stored
            kind, _, own = (row["payload_digest"] or "").rpartition(":")
            if self.verify and own and kind.lower() in ("", "sha1") and own.upper() not in (digest(payload), digest(stored)):
                raise ValueError(f"{row['record_id']}: the payload does not match its digest")
            row["payload"], row["payload_bytes"] = payload, len(payload)
        return row


class WarcDataSource(DataSource):
    """Options: ``path``; ``file_bytes`` for writing; ``partition_bytes`` for reading;
    ``verify`` to hold each wanted payload against its digest. A schema without
    ``payload`` leaves payloads undecoded."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options["path"], int(self.options.get("partition_bytes", 128 << 20)),
                          self.options.get("verify", "false").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], int(self.options.get("file_bytes", 256 << 20)))


def register(spark: SparkSession) -> None:
    """Make ``warc`` known to the session, with filters pushed to the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def write_pages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row of ``page_id``, ``url`` and ``html`` (null: empty).

    Of the rows with equal html, the one with the largest ``page_id`` becomes a
    response with the payload, the others revisits that refer to it. Rows that
    share this largest ``page_id`` are all responses. A null ``page_id`` is
    smaller than any other. No pages make no files.
    """
    register(pages.sparkSession)
    path = full_path(pages.sparkSession, path)
    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                       F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    own = own.withColumn("sha1", F.sha1("payload"))
    first = own.groupBy("sha1").agg(F.max("page_id").alias("response_id"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("response_id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    records = own.join(first, "sha1").select(
        name("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "url", F.lit(date).alias("date"), F.when(revisit, name("response_id")).alias("refers_to"), "sha1",
        F.length("payload").cast("long").alias("payload_bytes"), F.when(~revisit, F.col("payload")).alias("payload"))

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Base32 digests, and addresses without characters that a header cannot hold."""
        for batch in batches:
            urls = [None if u is None else quote(u, safe="%/:=&?~#+!$,;'@()*[]") for u in batch["url"].to_pylist()]
            sums = [base64.b32encode(bytes.fromhex(s)).decode() for s in batch["sha1"].to_pylist()]
            batch = batch.set_column(2, "target_uri", pa.array(urls, pa.string()))
            yield batch.set_column(5, "payload_digest", pa.array(sums, pa.string()))

    schema = ", ".join(f"{c} {t}" for c, t in [
        *((c, "string") for c in ("record_id", "record_type", "target_uri", "date", "refers_to", "payload_digest")),
        ("payload_bytes", "long"), ("payload", "binary")])
    records.mapInArrow(headers, schema).write.format("warc").mode("append").save(path)
