"""Legacy ARC web archives: reading, conversion to WARC, and reading of WARC archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.llm.common import stored

#: Fields of a record's header line by ARC version.  The first is the address, the last the length.
#: Version 2 adds result code, checksum, location, offset and file name before the length.
ARC_FIELDS = {b"1": 5, b"2": 10}
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Bytes of payloads handed to Spark at a time.
BATCH_BYTES = 1 << 24

RECORD_SCHEMA = (
    "file string, position long, record_id string, info_id string, type string, uri string, ip string, date string, "
    "media string, refers_to string, head binary, payload binary, payload_bytes long, payload_digest string, problem string"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its closing blank line, and the payload; no header where the block has none."""
    ends = [(at, len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    if not block.startswith(b"HTTP/") or not ends:
        return b"", block
    at, size = min(ends)
    return block[: at + size], block[at + size :]


def whole(stream: io.BufferedIOBase, length: bytes) -> bytes:
    """The block of a declared length."""
    if not length.strip().isdigit():
        raise ValueError(f"unreadable length {length[:40]!r}")
    block = stream.read(int(length))
    if len(block) < int(length):
        raise ValueError(f"{len(block)} of {int(length)} bytes")
    return block


def arc_entries(file: str, stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one ARC file with the identifiers, dates and types that they get as WARC records.

    An identifier follows from the file and the place in it, so reading again gives the same one.
    """
    fields, info, opened = ARC_FIELDS[b"1"], None, "19700101000000"
    while True:
        position = stream.tell()
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        record_id = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{position}')}"
        if line.startswith(b"filedesc:"):
            block = whole(stream, line.rsplit(b" ", 1)[-1])
            version = block.split(None, 1)[0] if block.strip() else b""
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version[:40]!r}")
            fields, info, opened = ARC_FIELDS[version], record_id, line.split(b" ")[2].decode("ascii", "replace")
            name = line.split(b" ", 1)[0].removeprefix(b"filedesc://")
            head, payload = b"", b"format: WARC File Format 1.0\r\nisPartOf: " + name + b"\r\n"
            kind, uri, ip, date, media = "warcinfo", None, None, opened, "application/warc-fields"
        else:
            # Old crawlers left spaces in addresses, so the line is cut from its end.
            parts = line.rstrip(b"\r\n").rsplit(b" ", fields - 1)
            if len(parts) < fields:
                raise ValueError(f"{len(parts)} of {fields} header fields")
            uri, ip, date, media = (x.decode("utf-8", "replace") for x in parts[:4])
            head, payload = split_http(whole(stream, parts[-1]))
            kind = "response" if head else "resource"
            media = "application/http; msgtype=response" if head else media
        digits = (date if date.isdigit() else opened).ljust(14, "0")
        date = f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"
        yield {
            "position": position, "record_id": record_id, "info_id": info, "type": kind, "uri": uri, "ip": ip, "date": date,
            "media": media, "head": head, "payload": payload, "payload_digest": payload_digest(payload),
        }


def warc_entries(file: str, stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one WARC file; a payload that doesn't fit its declared digest is a problem."""
    while True:
        position = stream.tell()
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        named: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            named[name.strip().lower()] = value.strip()
        block = whole(stream, named.get("content-length", "").encode())
        kind, declared = named.get("warc-type"), named.get("warc-payload-digest", "").removeprefix("sha1:")
        head, payload = (block, None) if kind == "revisit" else split_http(block)
        found = declared if payload is None else payload_digest(payload)
        yield {
            "position": position, "record_id": named.get("warc-record-id", "").strip("<>"), "type": kind,
            "info_id": named.get("warc-warcinfo-id", "").strip("<>") or None, "uri": named.get("warc-target-uri"),
            "ip": named.get("warc-ip-address"), "date": named.get("warc-date"), "media": named.get("content-type"),
            "refers_to": named.get("warc-refers-to", "").strip("<>") or None, "head": head, "payload": payload,
            "payload_digest": found, "problem": None if found == (declared or found) else f"declared digest {declared}",
        }


def archive_records(spark: SparkSession, path: str, entries: Callable, bodies: bool) -> DataFrame:
    """Records of all files below ``path``, plain or gzipped; without ``bodies`` payloads are measured but left out.

    Where a file can't be read on, a last row names the ``problem`` and the place.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(f.name, types[f.dataType.simpleString()]) for f in schema])

    def rows(file: str, content: bytes) -> Iterator[dict]:
        plain = io.BytesIO(content)
        stream = gzip.GzipFile(fileobj=plain) if content[:2] == b"\x1f\x8b" else plain
        last = 0
        try:
            for row in entries(file, stream):
                last, payload = row["position"], row["payload"]
                row |= {"file": file, "payload_bytes": None if payload is None else len(payload)}
                yield row if bodies else row | {"payload": None}
        except (ValueError, IndexError, EOFError, OSError) as problem:
            yield {"file": file, "position": last, "problem": f"after this record: {problem}"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                for row in rows(file.as_py(), content.as_py()):
                    held.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, arrow)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, arrow)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)


def arc_records(spark: SparkSession, path: str, bodies: bool = True) -> DataFrame:
    return archive_records(spark, path, arc_entries, bodies)


def warc_records(spark: SparkSession, path: str, bodies: bool = True) -> DataFrame:
    return archive_records(spark, path, warc_entries, bodies)


def warc_text(record: DataFrame) -> Column:
    """A WARC record up to its block's end; ``original`` holds the record that a revisit refers to."""
    revisit = F.col("original").isNotNull()

    def line(name: str, value: Column | str) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", "date"),
        line("WARC-Target-URI", "uri"),
        line("WARC-IP-Address", "ip"),
        line("WARC-Warcinfo-ID", F.when(F.col("type") != "warcinfo", F.concat(F.lit("<"), "info_id", F.lit(">")))),
        line("WARC-Payload-Digest", F.when(F.col("type") != "warcinfo", F.concat(F.lit("sha1:"), "payload_digest"))),
        line("WARC-Profile", F.when(revisit, IDENTICAL)),
        line("WARC-Refers-To", F.concat(F.lit("<"), "original.record_id", F.lit(">"))),
        line("WARC-Refers-To-Target-URI", "original.uri"),
        line("WARC-Refers-To-Date", "original.date"),
        line("Content-Type", "media"),
    )
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.concat(head, length).cast("binary"), block).cast("string")


def convert_archives(spark: SparkSession, source: str, target: str, first_by: Column | None = None) -> None:
    """Write the ARC archives below ``source`` as gzipped WARC archives in the new folder ``target``.

    Of HTTP responses with equal payloads, empty ones included, the first by ``first_by`` (null first; by default the
    date) is written whole.  The others become revisits that refer to it and keep only their HTTP header.
    Records that can't be read are left out; ``arc_records`` names them.  Payloads are shuffled once at most
    and never meet by digest, so a payload that a third of all records share burdens no task.
    """
    place = F.col("date") if first_by is None else first_by
    seen = arc_records(spark, source, bodies=False).where("type = 'response'")
    seen = stored(seen.select("record_id", "uri", "date", "payload_digest", place.alias("place")), "archives")
    originals = seen.groupBy("payload_digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("place", "record_id", "uri", "date")).alias("original")
    )
    later = seen.join(originals.where("n > 1"), "payload_digest").where("record_id != original.record_id")
    later = stored(later.select("record_id", "original"), "archives")
    records = arc_records(spark, source).where("record_id is not null").join(later, "record_id", "left")
    # A record ends in two line breaks, which the text writer adds.
    records.select(warc_text(records).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target)


def described_payloads(records: DataFrame, key: Column) -> DataFrame:
    """What each response or revisit of ``warc_records`` holds, named by ``key``, a value of its own columns.

    Returns ``key``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``, the key of the record
    that a revisit refers to.  A revisit's size is that record's; without it, size and ``refers_to`` are null.
    """
    records = records.where("type in ('response', 'revisit')")
    records = stored(records.select(key.alias("key"), "record_id", "refers_to", "type", "payload_bytes", "payload_digest"), "archives")
    whole_ones = records.where("type = 'response'")
    named = whole_ones.select(F.col("record_id").alias("refers_to"), F.col("key").alias("original"), F.col("payload_bytes").alias("size"))
    revisits = records.where("type = 'revisit'").join(named, "refers_to", "left")
    columns = ["key", "payload_bytes", "payload_digest", F.col("type").alias("record_type")]
    return whole_ones.select(*columns, F.lit(None).cast(records.schema["key"].dataType).alias("refers_to")).unionByName(
        revisits.select("key", F.col("size").alias("payload_bytes"), "payload_digest", F.col("type").alias("record_type"), F.col("original").alias("refers_to"))
    )
