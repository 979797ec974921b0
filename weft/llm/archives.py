"""Conversion of legacy ARC web archives to WARC, and reading of the result.

An ARC file opens with a version block that names the fields of its header lines; each record is a
header line and as many bytes as the line declares. The converter gives every record a WARC
identifier, timestamp, type and payload digest. Of records with equal payloads, the first captured
one becomes the response and the others become revisits, which hold only their HTTP header.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .frames import written

ARCHIVE_BYTES = 64 << 20
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArcRecord(NamedTuple):
    """``header`` is the HTTP header with its blank line, empty for other protocols."""

    uri: str
    date: str
    mime: str
    header: bytes
    payload: bytes
    truncated: bool

    @property
    def digest(self) -> str:
        return b32encode(sha1(self.payload).digest()).decode()


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC file (plain or gzip), version 1 or 2, after its version block.

    Header lines are split from the right, so addresses with spaces stay whole. A record cut off
    by the end of the file is returned as far as it goes and marked as truncated.
    """
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    if not data:
        return
    line, _, rest = data.partition(b"\n")
    if not line.startswith(b"filedesc://"):
        raise ValueError("an ARC file starts with its version block")
    block = rest[:int(line.split()[-1])]
    version, names = (block.split(b"\n") + [b""])[:2]
    if version.split(b" ")[0] not in (b"1", b"2"):
        raise ValueError(f"unknown ARC version {version!r}")
    fields, at = [n.decode().lower() for n in names.split(b" ")], len(line) + 1 + len(block)
    while at < len(data):
        if data[at] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        values = data[at:end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"bad ARC header line at byte {at}")
        named, length = dict(zip(fields, values)), int(values[-1])
        content = data[end + 1:end + 1 + length]
        head = re.match(rb"HTTP/\d.*?\r?\n\r?\n", content, re.S)
        header = head[0] if head else b""
        yield ArcRecord(named["url"], named["archive-date"], named["content-type"], header, content[len(header):],
                        len(content) < length)
        at = end + 1 + length


def _record_id(uri: str, date: str, digest: str) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=sha1(f'{date} {digest} {uri}'.encode()).digest()[:16], version=5)}>"


def _iso(date: str) -> str:
    """``YYYYMMDDhhmmss`` (shorter forms filled up) as a WARC timestamp."""
    d = date + "00000101000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(record: ArcRecord, first: tuple[str, str] | None) -> bytes:
    """One WARC record. ``first`` is the (uri, date) of the equal payload that this one revisits."""
    digest = record.digest
    kind = "revisit" if first else "response" if record.header else "resource"
    block = record.header if first else record.header + record.payload
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": _record_id(record.uri, record.date, digest), "WARC-Date": _iso(record.date),
        "WARC-Target-URI": record.uri, "WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": len(record.payload),
        "Content-Type": "application/http;msgtype=response" if record.header else record.mime}
    if record.truncated:
        fields["WARC-Truncated"] = "unspecified"
    if first:
        fields |= {"WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": _record_id(*first, digest),
                   "WARC-Refers-To-Target-URI": first[0], "WARC-Refers-To-Date": _iso(first[1])}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(header fields, block)`` of each record; one record at a time is in memory."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        length = int(fields["Content-Length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("a WARC record is cut off")
        yield fields, block


def _storage(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _records(archives: DataFrame, payloads: bool) -> DataFrame:
    schema = "uri string, date string, digest string, bytes long"
    schema += ", mime string, header binary, payload binary, truncated boolean" if payloads else ""
    names = [c.split()[0] for c in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for r in read_arc(content.as_py() or b""):
                    row = (r.uri, r.date, r.digest, len(r.payload))
                    rows.append((*row, r.mime, r.header, r.payload, r.truncated) if payloads else row)
                    held += len(r.payload)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names)

    return archives.select("content").mapInArrow(parse, schema)


def convert(archives: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Convert ARC files to WARC files in the shared work folder; ``(path, records)`` per WARC file.

    ``archives`` has one ARC file per row in ``content``, as Spark's ``binaryFile`` source reads them.
    Records with equal payloads of ``least_bytes`` or more are stored once: the earliest (then the
    first by address) is the response. A null or empty file has no records.
    """
    listed = written(_records(archives, payloads=False), "arc-records")
    firsts = written(listed.where(F.col("bytes") >= least_bytes).groupBy("digest", "bytes").agg(
        F.min(F.struct("date", "uri")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "first-captures")
    revisits = (listed.join(firsts, ["digest", "bytes"]).where(F.struct("date", "uri") != F.col("first"))
                .select("uri", "date", "digest", "first").distinct())
    folder = work_dir(archives.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _storage(folder)
        storage.create_dir(path, recursive=True)
        out, name, records = None, "", 0

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

        for batch in batches:
            for uri, date, mime, header, payload, truncated, first in zip(*(c for c in batch.columns)):
                if out is None:  # a new name each time: a repeated task never touches another's file
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = storage.open_output_stream(f"{path}/{name}", compression=None)
                first = first.as_py()
                record = ArcRecord(uri.as_py(), date.as_py(), mime.as_py(), header.as_py(), payload.as_py(), truncated.as_py())
                out.write(gzip.compress(warc_record(record, first and (first["uri"], first["date"])), 2))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    full = _records(archives, payloads=True).join(revisits, ["uri", "date", "digest"], "left")
    return written(full.select("uri", "date", "mime", "header", "payload", "truncated", "first")
                   .mapInArrow(write, "path string, records long"), "warc-files")


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of the WARC files listed in ``path``.

    ``(uri, record_type, payload_bytes, payload_digest, refers_to)``. Payloads are hashed again, and
    one that differs from its stated digest is an error.
    """
    names = ["uri", "record_type", "payload_bytes", "payload_digest", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                storage, at = _storage(path)
                if storage.get_file_info(at).type != FileType.File:
                    raise FileNotFoundError(path)
                rows = []
                with storage.open_input_stream(at, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for fields, block in read_warc(stream):
                        digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
                        if fields["WARC-Type"] != "revisit":
                            payload = block[len(block) - size:]
                            if b32encode(sha1(payload).digest()).decode() != digest:
                                raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                        rows.append((fields["WARC-Target-URI"], fields["WARC-Type"], size, digest,
                                     fields.get("WARC-Refers-To-Target-URI")))
                types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    tasks = max(1, files.count())
    return files.select("path").repartition(tasks).mapInArrow(
        read, "uri string, record_type string, payload_bytes long, payload_digest string, refers_to string")
