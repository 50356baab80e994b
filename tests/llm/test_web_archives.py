"""Web archives in ZIP files: round trips, and directories held against Python's own ZIP reader."""

import gzip
import hashlib
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from platewise.llm import web_archives as archives

SCHEMA = "record_id long, uri string, payload string, id string, digest string"


def packed(members, compression=zipfile.ZIP_STORED, comment=b"a comment"):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", compression) as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(name, content)
    return out


@pytest.mark.parametrize("limit", [None, 10])
def test_directories_match_the_standard_reader(monkeypatch, limit):
    if limit:  # makes the standard writer use 64-bit fields everywhere
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    contents = {f"archive/é{i}.warc": bytes([i]) * i * 7 for i in range(5)}
    file = packed(contents)
    size = len(file.getvalue())
    assert (b"PK\6\6" in file.getvalue()) == bool(limit)
    members = archives.list_members(file, size)
    with zipfile.ZipFile(file) as package:
        assert [(m.name, m.header, m.size) for m in members] == [(i.filename, i.header_offset, i.compress_size) for i in package.infolist()]
    for member in members:
        file.seek(archives.content_start(file, member))
        assert file.read(member.size) == contents[member.name]
    misleading = packed(contents, comment=b"PK\5\6 in a comment is not the end record")
    assert archives.list_members(misleading, len(misleading.getvalue())) == members
    assert archives.list_members(packed({}), len(packed({}).getvalue())) == []
    with pytest.raises(ValueError):
        archives.list_members(io.BytesIO(b"no package"), 10)


def test_pages_come_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "LEAST_REVISIT_BYTES", 20)
    monkeypatch.setattr(archives, "RANGE_BYTES", 500)
    same, long = "a page that was fetched again é", "x y " * 500_000
    payloads = [same, "", None, same, "short", "short", same, long, long + "z", "line\r\n\r\nWARC/1.1\r\n", same]
    rows = [(i, f"http://made.up/{i} ü\n" if i % 3 else None, payload, "kept", "too") for i, payload in enumerate(payloads)]
    rows += [rows[0], rows[10], rows[7]]  # repeated rows
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    marked = archives.mark_revisits(pages, "record_id", F.coalesce("payload", F.lit("")))
    assert marked.columns == ["record_id", "uri", "payload", "id", "digest", "refers_to"]
    read = archives.read_archives(archives.write_archives(marked, str(tmp_path / "packages")))
    got = sorted(
        (int(r.record_id), r.record_type, r.refers_to, r.payload_digest, r.content_length, bytes(r.payload) if r.payload is not None else None)
        for r in read.collect()
    )
    want = []
    for i, _, payload, _, _ in rows:
        content = (payload or "").encode()
        revisit = payload == same and i != 10
        want.append((
            i, "revisit" if revisit else "response", "10" if revisit else None, hashlib.sha1(content).hexdigest(), len(content),
            None if revisit else content,
        ))
    assert got == sorted(want, key=lambda row: row[:1])
    uris = {r.record_id: r.target_uri for r in read.select("record_id", "target_uri").collect()}
    assert uris["1"] == "http://made.up/1%20ü%0A" and uris["0"] is None


def test_other_packages(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    plain = record % (b"warcinfo", 1) + record % (b"metadata", 2)
    members = {
        "archive/one.warc": plain,
        "archive/two.warc.gz": gzip.compress(record % (b"request", 3)) + gzip.compress(record % (b"resource", 4)),
        "pages/pages.jsonl": b"{}",
    }
    (tmp_path / "unindexed.wacz").write_bytes(packed(members).getvalue())
    (tmp_path / "empty.zip").write_bytes(packed({}).getvalue())
    (tmp_path / "squeezed.zip").write_bytes(packed(members, zipfile.ZIP_DEFLATED).getvalue())
    paths = [(str(tmp_path / name),) for name in ("unindexed.wacz", "unindexed.wacz", "empty.zip")] + [(None,)]
    read = archives.read_archives(spark.createDataFrame(paths, "path string"))
    assert sorted((r.record_id, r.record_type, r.payload) for r in read.collect()) == [
        ("urn:x:1", "warcinfo", None), ("urn:x:2", "metadata", None), ("urn:x:3", "request", None), ("urn:x:4", "resource", None),
    ]
    assert archives.read_archives(spark.createDataFrame([], "path string")).count() == 0
    with pytest.raises(Exception, match="not stored plainly"):
        archives.read_archives(spark.createDataFrame([(str(tmp_path / "squeezed.zip"),)], "path string")).count()
    empty = archives.mark_revisits(spark.createDataFrame([], SCHEMA), "record_id", F.col("payload"))
    assert archives.read_archives(archives.write_archives(empty, str(tmp_path / "none"))).count() == 0
