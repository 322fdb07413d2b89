"""ARC archives converted to WARC and read back, on small made-up records."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from tillwise.llm import archives
from tillwise.session import run_folder

V1 = b"1 0 Org\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Org\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def http(payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload


def arc(version: int, *records: tuple[bytes, bytes, bytes]) -> bytes:
    about, more = (V1, b"") if version == 1 else (V2, b" 200 - - 0 x.arc")
    out = b"filedesc://x.arc 0.0.0.0 19990101000000 text/plain" + more + b" %d\n" % len(about) + about
    for uri, date, block in records:
        out += b"\n" + uri + b" 1.2.3.4 " + date + b" text/html" + more + b" %d\n" % len(block) + block
    return out + b"\n"


@pytest.fixture
def folder(tmp_path):
    same, odd = b"WARC/1.0\r\n\r\n" * 3, bytes(range(256)) * 40
    (tmp_path / "a.arc").write_bytes(arc(1, (b"http://a/1", b"19990203040506", http(same)), (b"http://a/with space", b"199902030405", http(odd))))
    second = arc(2, (b"http://b/1", b"19980203040506", http(same)), (b"dns:b", b"no-date", b"b 1 IN A 1.2.3.4"), (b"http://b/2", b"20000101000000", http(b"")))
    (tmp_path / "b.arc.gz").write_bytes(gzip.compress(second) + gzip.compress(b"\nhttp://b/3 1.2.3.4 20010101000000 t 200 - - 0 x %d\n" % len(http(b"")) + http(b"")))
    (tmp_path / "cut.arc").write_bytes(arc(1, (b"http://c/1", b"19990203040506", http(b"long" * 99)))[:-50])
    (tmp_path / "empty.arc").write_bytes(b"")
    (tmp_path / "other.arc").write_bytes(b"<html> no archive\n")
    return str(tmp_path), same, odd


def test_archives_convert_and_read_back(spark, folder):
    path, same, odd = folder
    target = run_folder(spark, "test-archives")
    archives.convert_archives(spark, path, target)
    rows = archives.warc_records(spark, target).collect()
    assert all(r["problem"] is None for r in rows) and len({r["record_id"] for r in rows}) == len(rows)
    by_uri = {r["uri"]: r for r in rows if r["uri"]}
    assert {u: (r["type"], r["date"]) for u, r in by_uri.items()} == {
        "http://a/1": ("revisit", "1999-02-03T04:05:06Z"),
        "http://a/with space": ("response", "1999-02-03T04:05:00Z"),
        "http://b/1": ("response", "1998-02-03T04:05:06Z"),
        "dns:b": ("resource", "1999-01-01T00:00:00Z"),
        "http://b/2": ("response", "2000-01-01T00:00:00Z"),
        "http://b/3": ("revisit", "2001-01-01T00:00:00Z"),
    }
    assert bytes(by_uri["http://b/1"]["payload"]) == same and bytes(by_uri["http://a/with space"]["payload"]) == odd
    assert by_uri["http://a/1"]["refers_to"] == by_uri["http://b/1"]["record_id"]
    infos = {r["record_id"] for r in rows if r["type"] == "warcinfo"}
    assert len(infos) == 3 and {r["info_id"] for r in by_uri.values()} < infos
    held = {r["key"]: r for r in archives.described_payloads(archives.warc_records(spark, target, bodies=False), F.col("uri")).collect()}
    assert (held["http://a/1"]["payload_bytes"], held["http://a/1"]["refers_to"]) == (len(same), "http://b/1")
    assert held["http://a/1"]["payload_digest"] == archives.payload_digest(same) and "dns:b" not in held


def test_unreadable_records_are_named(spark, folder):
    problems = archives.arc_records(spark, folder[0]).where("problem is not null").collect()
    assert sorted(r["file"].rsplit("/", 1)[1] for r in problems) == ["cut.arc", "other.arc"]
    assert archives.payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
