"""Web archives packed in ZIP files: writes pages into them and reads their records in place.

A package holds WARC files (`archive/*.warc.gz`, stored and not compressed again, each record a gzip
member of its own) and an index of their records (`indexes/*.cdxj`). Packages are never extracted: the
reader takes the places of all members from the central directory at the end of the file, in its ZIP64 form
where the plain one can't hold them, the places of the records from the index, and then reads just those
byte ranges, spread over the cluster. Archives without an index are read from end to end, each in one task.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.storage import file_system

PACKAGE_BYTES = 256 << 20
"""A task begins a new package when the archive in it gets larger."""

RANGE_BYTES = 4 << 20
"""Neighbouring records are read together in ranges of about this size."""

BATCH_BYTES = 8 << 20
LEAST_REVISIT_BYTES = 1000
"""Repeated payloads of fewer bytes are stored again, as a reference takes as much room."""

SALTS = 16
COMPRESSION = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = pa.schema({
    "record_id": pa.string(),
    "record_type": pa.string(),
    "target_uri": pa.string(),
    "refers_to": pa.string(),
    "payload_digest": pa.string(),
    "content_length": pa.int64(),
    "payload": pa.binary(),
})
RECORD_COLUMNS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, content_length long, payload binary"
)


# Reading -------------------------------------------------------------------------------------


class Member(NamedTuple):
    name: str
    header: int
    """where the member's own header begins"""
    size: int
    stored: bool


def _read_at(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def list_members(file: BinaryIO, size: int) -> list[Member]:
    """All members of a ZIP file of `size` bytes, from its central directory. ValueError if it has none."""
    tail_start = max(0, size - (1 << 16) - 22)
    tail = _read_at(file, tail_start, size - tail_start)
    # The comment behind the end record may hold anything, but the record tells its length.
    ends = (m.start() for m in re.finditer(b"PK\5\6", tail) if len(tail) >= m.start() + 22)
    end = next((at for at in ends if at + 22 + struct.unpack_from("<H", tail, at + 20)[0] == len(tail)), None)
    if end is None:
        raise ValueError("not a ZIP file: no end of a central directory")
    count, length, start = struct.unpack_from("<HLL", tail, end + 10)
    locator = _read_at(file, tail_start + end - 20, 20) if tail_start + end >= 20 else b""
    if locator[:4] == b"PK\6\7":
        record = _read_at(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = _read_at(file, start, length), 0, []
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<LLHHH", directory, at + 20)
        header = struct.unpack_from("<L", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, field_size = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: 64-bit values, in this order, of those that are all ones above
                values = iter(struct.unpack_from(f"<{field_size // 8}Q", extra, 4))
                plain, packed, header = (next(values) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            extra = extra[4 + field_size :]
        members.append(Member(name, header, packed, method == 0))
        at += 46 + name_size + extra_size + comment_size
    return members


def content_start(file: BinaryIO, member: Member) -> int:
    return member.header + 30 + sum(struct.unpack("<HH", _read_at(file, member.header + 26, 4)))


def _indexed_records(file: BinaryIO, index: Member) -> Iterator[tuple[str, int, int]]:
    """(archive, offset, length) of each record that the index lists."""
    lines: BinaryIO = io.BufferedReader(_Range(file, content_start(file, index), index.size))
    for line in gzip.GzipFile(fileobj=lines) if index.name.endswith(".gz") else lines:
        found = line.find(b"{")
        if found >= 0:
            entry = json.loads(line[found:])
            yield entry["filename"].rsplit("/", 1)[-1], int(entry["offset"]), int(entry["length"])


def record_ranges(file: BinaryIO, size: int) -> Iterator[tuple[int, int, bool]]:
    """(start, length, compressed): byte ranges of a package that hold its WARC records, whole ones each.

    Members that the package compresses once more can't be read in place and raise a ValueError.
    """
    members = list_members(file, size)
    archives = {m.name.rsplit("/", 1)[-1]: m for m in members if m.name.endswith((".warc", ".warc.gz"))}
    indexes = [m for m in members if re.search(r"\.cdxj?(\.gz)?$", m.name)]
    for member in (*archives.values(), *indexes):
        if not member.stored:
            raise ValueError(f"{member.name} is not stored plainly")
    listed: dict[str, set[tuple[int, int]]] = {}
    for index in indexes:
        for name, offset, length in _indexed_records(file, index):
            listed.setdefault(name, set()).add((offset, length))
    for name, member in archives.items():
        first = content_start(file, member)
        start = end = 0
        for offset, length in sorted(listed.get(name, {(0, member.size)})):
            if end > start and (offset != end or end - start >= RANGE_BYTES):
                yield first + start, end - start, name.endswith(".gz")
                start = offset
            elif end == start:
                start = offset
            end = offset + length
        if end > start:
            yield first + start, end - start, name.endswith(".gz")


class _Range(io.RawIOBase):
    """A part of a file as a stream."""

    def __init__(self, file: BinaryIO, start: int, size: int) -> None:
        self.file, self.at, self.end = file, start, start + size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = _read_at(self.file, self.at, min(len(buffer), self.end - self.at))
        buffer[: len(data)] = data
        self.at += len(data)
        return len(data)


def _headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.lower()] = value.strip()
    return headers


def _hex_digest(labelled: str | None) -> str | None:
    """A digest such as sha1:3I42H3S6... in lower-case hexadecimal digits."""
    if not labelled:
        return None
    value = labelled.rsplit(":", 1)[-1]
    return base64.b32decode(value).hex() if len(value) == 32 and value.isupper() else value.lower()


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of a WARC stream, one at a time. Records without an HTTP response have no payload."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {version[:40]!r}")
        headers = _headers(stream)
        block = stream.read(int(headers["content-length"]))
        kind, length, payload = headers["warc-type"], None, None
        if block.startswith(b"HTTP/"):
            http, _, body = block.partition(b"\r\n\r\n")
            stated = re.search(rb"(?im)^content-length: *(\d+)", http)
            length = int(stated[1]) if stated else None
            payload = None if kind == "revisit" else body
        yield {
            "record_id": headers["warc-record-id"].strip("<>"),
            "record_type": kind,
            "target_uri": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": _hex_digest(headers.get("warc-payload-digest")),
            "content_length": length,
            "payload": payload,
        }


def _batched(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for record in records:
        held.append(record)
        size += 200 + len(record["payload"] or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, RECORDS)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, RECORDS)


def read_archives(packages: DataFrame) -> DataFrame:
    """One row per WARC record of the packages named in column `path` (paths or addresses of ZIP files).

    A revisit has the digest and length of the payload it refers to, and no payload. Repeated paths are read
    once, null paths never; an empty package or table gives no rows. A damaged package fails the job.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                storage, name = file_system(path)
                with storage.open_input_file(name) as file:
                    ranges = [(path, *found) for found in record_ranges(file, file.size())]
                columns = list(zip(*ranges)) or [()] * 4
                types = (pa.string(), pa.int64(), pa.int64(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "start", "size", "packed"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[dict]:
            for batch in batches:
                for part in batch.to_pylist():
                    storage, name = file_system(part["path"])
                    with storage.open_input_file(name) as file:
                        stream = io.BufferedReader(_Range(file, part["start"], part["size"]), 1 << 18)
                        yield from read_records(gzip.GzipFile(fileobj=stream) if part["packed"] else stream)

        yield from _batched(records())

    # Paths and ranges are small rows with much work behind each, so they are dealt out by number, not by size.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = packages.select("path").filter("path is not null").distinct().repartition(tasks, "path")
    ranges = paths.mapInArrow(find, "path string, start long, size long, packed boolean")
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORD_COLUMNS)


# Writing -------------------------------------------------------------------------------------


def mark_revisits(pages: DataFrame, record_id: str, payload: Column) -> DataFrame:
    """The pages with `refers_to`: of equal payloads, the one with the largest id is referred to by all others.

    Rows that share the largest id are all responses. `refers_to` is null for them and for short payloads.
    """
    size = F.octet_length(payload)
    digests = pages.select(F.col(record_id).alias("id"), F.sha1(payload).alias("digest"), size.alias("size"))
    digests = digests.filter(F.col("size") >= LEAST_REVISIT_BYTES)
    kept = digests.groupBy("digest", "size").agg(F.max("id").alias("refers_to"), F.min("id").alias("least"))
    # A payload may stand in a third of all pages, so each group is dealt out to several tasks.
    kept = kept.filter("least != refers_to").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = digests.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    copies = salted.join(kept, ["digest", "size", "salt"]).filter("id != refers_to").select("id", "digest", "refers_to").distinct()
    same = (pages[record_id] == copies["id"]) & (F.sha1(payload) == copies["digest"])
    return pages.join(copies, same, "left").select(*[pages[c] for c in pages.columns if c != "refers_to"], copies["refers_to"])


def _record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if uri:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri))
    if refers_to:
        headers += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", COMPRESSION, mtime=0)


def _write_package(out: BinaryIO, pages: Iterator[tuple], date: str) -> None:
    """Write pages into one package until it is full or none are left."""
    index, at = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open("archive/pages.warc.gz", "w", force_zip64=True) as archive:
            for record_id, uri, payload, refers_to in pages:
                record = _record(record_id, uri, payload, refers_to, date)
                archive.write(record)
                entry = {"url": uri, "filename": "pages.warc.gz", "offset": str(at), "length": str(len(record))}
                index.append(f"{record_id} {re.sub('[^0-9]', '', date)} {json.dumps(entry)}\n")
                at += len(record)
                if at >= PACKAGE_BYTES:
                    break
        package.writestr("indexes/index.cdxj", "".join(sorted(index)))


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write pages into packages under `folder` and return their paths, in column `path`.

    `pages` has record_id, uri, payload (binary, null counts as empty) and refers_to (the record_id of an
    equal payload, or null). Each task writes packages of its own; those of failed tasks stay in the folder
    but are not in the returned table, which is kept there as well.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (record_id.as_py(), uri.as_py(), payload.as_py() or b"", refers_to.as_py())
            for batch in batches
            for record_id, uri, payload, refers_to in zip(*batch.columns)
        )
        storage, name = file_system(folder)
        storage.create_dir(name, recursive=True)
        for first in rows:
            path = f"{uuid.uuid4().hex}.wacz"
            with storage.open_output_stream(f"{name}/{path}") as out:
                _write_package(out, chain([first], rows), stamp)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"]})

    columns = [F.col(c).cast("string") for c in ("record_id", "uri")] + [F.col("payload").cast("binary"), F.col("refers_to").cast("string")]
    pages.select(*columns).mapInArrow(write, "path string").write.parquet(f"{folder}/packages")
    return pages.sparkSession.read.parquet(f"{folder}/packages")

