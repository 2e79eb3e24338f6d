"""WARC archives as a Spark data source.

:func:`archive` writes pages, with one gzip member per record, and :func:`read_archive`
reads records, also from other programs' archives. A task reads one archive file. Each
record's header is read first; a record that a filter on type or header columns rules
out is skipped. Where members tell their length, as those written here do, its payload
isn't even unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tallyforge.llm.store import join_on_key, stored

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
#: Compressed size at which a task starts its next archive file.
FILE_BYTES = 256 << 20
#: Names of archive files written here. They count only once a list of files names them.
_OWN_NAME = re.compile(r"[0-9a-f]{32}\.warc\.gz")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member whose ``sl`` field tells its packed and plain size, so that readers can skip it."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H2sHII", 12, b"sl", 8, len(body) + 32, len(record) % 2**32)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) % 2**32)


def _record(row: dict) -> bytes:
    payload = row["payload"] or b""
    block = b"" if row["record_type"] == "revisit" else _HTTP + payload
    row["payload_digest"] = f"sha1:{_base32(bytes.fromhex(row['payload_digest']))}"
    lines = ["WARC/1.1", "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response"]
    lines += [f"{name}: {' '.join(str(row[c]).split())}" for c, name in _HEADERS.items() if row[c] is not None]
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += [f"Payload-Length: {row['payload_bytes']}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


@dataclass
class _File(InputPartition):
    path: str


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        files, out, size = [], None, 0
        for batch in batches:
            for row in (row for i in range(0, batch.num_rows, 64) for row in batch.slice(i, 64).to_pylist()):
                if out is None or size > FILE_BYTES:
                    if out:
                        out.close()
                    files.append(f"{uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
                size += out.write(_member(_record(row)))
        if out:
            out.close()
        return _Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        """Only listed files count, so what a lost task left behind is never read."""
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/_files-{uuid4().hex}.json") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())


class _Member(io.RawIOBase):
    """The plain bytes of a gzip member's body, unpacked only as far as they are read."""

    def __init__(self, source: pa.NativeFile, packed: int) -> None:
        self.source, self.packed, self.unpack, self.step = source, packed, zlib.decompressobj(-15), 1024

    def readable(self) -> bool:
        return True

    def readinto(self, room: memoryview) -> int:
        plain = b""
        while not plain and not self.unpack.eof:
            part = self.unpack.unconsumed_tail
            if not part:
                part = self.source.read(min(self.packed, self.step))
                self.packed, self.step = self.packed - len(part), 1 << 20
            plain = self.unpack.decompress(part, len(room))
            if not part and not plain:
                raise EOFError("a record ends early")
        room[: len(plain)] = plain
        return len(plain)


def _fields(plain: io.BufferedReader) -> dict[str, str]:
    """Header fields up to the next empty line, by lower-case name."""
    fields, name = {}, ""
    while line := plain.readline().decode("utf-8", "replace").rstrip("\r\n"):
        if line[0] in " \t":  # goes on with the value before
            fields[name] = f"{fields.get(name, '')} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.verify = options.get("verify", "false").lower() == "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(folder).type == fs.FileType.File:
            return [_File(folder)]
        found = [info for info in store.get_file_info(fs.FileSelector(folder)) if info.type == fs.FileType.File]
        lists = [info.path for info in found if info.base_name.startswith("_files-")]
        names = [info.base_name for info in found if info.base_name.endswith((".warc.gz", ".warc"))]
        others = [name for name in names if not _OWN_NAME.fullmatch(name)]
        if not lists and not others:
            raise FileNotFoundError(f"{self.path} holds {'an archive that was never finished' if names else 'no archive'}")
        listed = [name for path in lists for name in json.loads(store.open_input_stream(path).read())]
        return [_File(f"{folder}/{name}") for name in sorted(listed + others)] or [_File("")]

    def read(self, partition: _File) -> Iterator[tuple]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.path) as source:
            size, at = source.size(), 0
            while at < size:
                source.seek(at)
                start = source.read(24)
                if start[:4] != b"\x1f\x8b\x08\x04" or start[10:14] != b"\x0c\x00sl":
                    source.seek(at)
                    packed = start[:2] == b"\x1f\x8b"
                    yield from self._records(io.BufferedReader(gzip.GzipFile(fileobj=source) if packed else source, 1 << 20))
                    return
                length = struct.unpack("<I", start[16:20])[0]
                yield from self._records(io.BufferedReader(_Member(source, length - 32)), single=True)
                at += length

    def _records(self, plain: io.BufferedReader, single: bool = False) -> Iterator[tuple]:
        """The wanted records of a stream, or of its first record alone."""
        while line := plain.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{self.path} has {line[:40]!r} where a record should start")
            fields = _fields(plain)
            left = int(fields["content-length"])
            row = {c: fields.get(name.lower()) for c, name in _HEADERS.items()}
            if all(row[c] in values for c, values in self.wanted.items()):
                if fields.get("content-type", "").startswith("application/http"):
                    while left and (line := plain.readline(left)):
                        left -= len(line)
                        if not line.strip(b"\r\n"):
                            break
                again, payload, size = row["record_type"] == "revisit", None, left
                if not again and (self.payload or self.verify):
                    payload, left = plain.read(left), 0
                    if len(payload) < size:
                        raise EOFError(f"{row['record_id']} ends early")
                    if self.verify and (row["payload_digest"] or "").startswith("sha1:") and f"sha1:{_base32(hashlib.sha1(payload).digest())}" != row["payload_digest"]:
                        raise ValueError(f"payload of {row['record_id']} does not match its digest")
                told = fields.get("payload-length")
                length = int(told) if told else None if again else size
                yield (*(row[c] for c in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")), length, payload if self.payload else None)
            if single:
                return
            while left:
                part = plain.read(min(left, 1 << 20))
                if not part:
                    raise EOFError(f"{row['record_id']} ends early")
                left -= len(part)


class WarcSource(DataSource):
    """``format("warc")``; options ``path`` (a folder or one file), ``payload`` (false leaves payloads out), ``verify`` (check SHA-1 digests).

    The payload of an HTTP record is its body as stored, without the HTTP header; that of
    other records is all they hold. Revisits have none, and no ``payload_bytes`` unless
    their header tells them. A folder without any finished archive is an error.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(self.options["path"])


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> None:
    """Write one record per page to WARC files under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the least key is a response and the others are revisits of it. A null text is
    an empty payload. A page without a key is a response. Pages with the same key are
    all written; their records share an id and are told apart by their digests.
    """
    body = F.coalesce(F.encode(F.col(html), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("target_uri"), body.alias("payload")).withColumn("sha", F.sha1("payload"))
    digests = rows.select("id", "sha", F.length("payload").alias("size")).where(F.col("size") >= least_bytes)
    first = digests.groupBy("sha").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = stored(join_on_key(digests, first, "sha").where("id > first").select("id", "sha", "first").distinct())
    named = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.col("first").isNotNull()
    records = rows.join(again, ["id", "sha"], "left").select(
        named("id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        named("first").alias("refers_to"),
        F.col("sha").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    pages.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").option("path", path).save()


def read_archive(spark: SparkSession, path: str, payload: bool = True, verify: bool = False) -> DataFrame:
    """The records under ``path``, see :class:`WarcSource`. Turns on filter pushdown for Python sources in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").options(path=path, payload=payload, verify=verify).load()


def archived_pages(records: DataFrame) -> DataFrame:
    """The pages behind WARC records that :func:`archive` wrote, with type and payload digest."""
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
