"""Web archives: WARC records in ZIP packages, written and read in place.

A package stores (without compressing them again) members of gzipped WARC
records and an index with one JSON line per record. Members and records are
found through the central directory, also where it needs ZIP64 numbers, and
the index, and each record is read by its own range of bytes; nothing is
unpacked. A payload that occurs again becomes a short revisit record.

Spark's text writer stores the packages as they are, one row per member. It
puts a line break after each row: between members that is a gap that readers
skip, and after the last row it is the package's comment."""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import slices, stored
from strata.session import new_run_dir

#: Payloads shorter than this are stored again each time.
REVISIT_BYTES = 1000
INDEX = "indexes/index.jsonl"
MEMBER_BYTES = 8 << 20
_FULL16, _FULL32 = 0xFFFF, 0xFFFFFFFF
_ID = "urn:strata:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Reads ``length`` bytes from ``offset``.
Reader = Callable[[int, int], bytes]


class NotAnArchive(ValueError):
    """The bytes aren't a package of stored members, or a record is damaged."""


class Member(NamedTuple):
    name: str
    offset: int             # of its local header
    size: int
    crc: int


def member(name: str, data: bytes, offset: int) -> tuple[bytes, Member]:
    """A stored member as it stands in the package, and its directory entry."""
    own = Member(name, offset, len(data), zlib.crc32(data))
    head = struct.pack("<4s5H3I2H", b"PK\3\4", 45, 0x800, 0, 0, 0x21, own.crc, own.size, own.size, len(name), 0)
    return head + name.encode() + data, own


def directory(members: list[Member], offset: int, comment: int = 0) -> bytes:
    """The central directory for members before ``offset``, with ZIP64 records
    where a number is too large for the short ones."""
    entries = []
    for m in members:
        extra = struct.pack("<2HQ", 1, 8, m.offset) if m.offset >= _FULL32 else b""
        entries.append(struct.pack("<4s6H3I5H2I", b"PK\1\2", 45, 45, 0x800, 0, 0, 0x21, m.crc, m.size, m.size,
                                   len(m.name), len(extra), 0, 0, 0, 0, min(m.offset, _FULL32)) + m.name.encode() + extra)
    body, n = b"".join(entries), len(members)
    large = b""
    if n >= _FULL16 or offset >= _FULL32 or len(body) >= _FULL32:
        large = (struct.pack("<4sQ2H2I4Q", b"PK\6\6", 44, 45, 45, 0, 0, n, n, len(body), offset)
                 + struct.pack("<4sIQI", b"PK\6\7", 0, offset + len(body), 1))
    return body + large + struct.pack("<4s4H2IH", b"PK\5\6", 0, 0, min(n, _FULL16), min(n, _FULL16),
                                      min(len(body), _FULL32), min(offset, _FULL32), comment)


def members(read: Reader, size: int) -> dict[str, Member]:
    """The members of a package of ``size`` bytes, from its central directory."""
    tail_at = max(0, size - 22 - _FULL16)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise NotAnArchive("no central directory")
    n, length, at = struct.unpack("<10xH2I", tail[end:end + 20])
    if _FULL16 == n or _FULL32 in (length, at):
        mark, _, place, _ = struct.unpack("<4sIQI", read(tail_at + end - 20, 20))
        if mark != b"PK\6\7":
            raise NotAnArchive("no ZIP64 directory")
        n, length, at = struct.unpack("<32x3Q", read(place, 56))
    data, found, k = read(at, length), {}, 0
    for _ in range(n):
        mark, method, crc, packed, whole, names, extras, notes, offset = struct.unpack("<4s6xH4x3I3H8xI", data[k:k + 46])
        if mark != b"PK\1\2" or method:
            raise NotAnArchive("a damaged directory, or a member that isn't stored")
        name = data[k + 46:k + 46 + names].decode()
        extra, j = data[k + 46 + names:k + 46 + names + extras], 0
        while j < len(extra):                       # the numbers that were too large, in this order
            kind, width = struct.unpack("<2H", extra[j:j + 4])
            if kind == 1:
                numbers = iter(struct.unpack(f"<{width // 8}Q", extra[j + 4:j + 4 + width // 8 * 8]))
                whole = next(numbers) if whole == _FULL32 else whole
                packed = next(numbers) if packed == _FULL32 else packed
                offset = next(numbers) if offset == _FULL32 else offset
            j += 4 + width
        found[name] = Member(name, offset, whole, crc)
        k += 46 + names + extras + notes
    return found


def data_start(read: Reader, own: Member) -> int:
    """Where a member's data begins."""
    mark, names, extras = struct.unpack("<4s22x2H", read(own.offset, 30))
    if mark != b"PK\3\4":
        raise NotAnArchive(f"no member at byte {own.offset}")
    return own.offset + 30 + names + extras


def record(key: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, revisit: bool,
           date: str) -> bytes:
    """One gzipped WARC record. A revisit keeps the payload's length and digest, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{_ID}{'' if key is None else key}>",
              "WARC-Date": date, "WARC-Target-URI": None if url is None else " ".join(url.split()),
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
              "WARC-Refers-To": f"<{_ID}{refers_to}>" if revisit else None, "WARC-Profile": _PROFILE if revisit else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> dict:
    """The columns of :func:`read` from one gzipped record; checks the digest."""
    whole = zlib.decompress(data, 31)
    head, _, rest = whole.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.decode().lower().split("content-length: ")[1].split("\r\n")[0])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise NotAnArchive(f"{fields['WARC-Record-ID']}: payload and digest differ")

    def number(field: str) -> int | None:
        value = fields.get(field, "").strip("<>").removeprefix(_ID)
        return int(value) if value else None
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "payload": None if revisit else payload, "payload_bytes": length, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}


def write(df: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per row to packages in ``folder``.

    Of rows with equal payloads of REVISIT_BYTES or more, the one with the
    largest key is the response and the others revisit it (rows that repeat
    that key are responses too). A NULL payload is empty; a NULL key or address
    is left out of its record. No rows make no package."""
    pages = df.select(F.col(f"`{key}`").cast("long").alias("page_id"), F.col(f"`{url}`").cast("string").alias("url"),
                      F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    # Only digests that occur again, one row each: Spark can then split the rows of a frequent payload.
    again = stored(pages.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("sha1")
                   .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"), "payloads")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, index, at = [], [], 0
        records, lines, size = [], [], 0

        def closed() -> pa.RecordBatch:
            nonlocal at, records, lines, size
            name = f"archive/{len(found):05d}.warc.gz"
            data, own = member(name, b"".join(records), at)
            index.extend(json.dumps([name, *line]) for line in lines)
            found.append(own)
            at += len(data) + 1
            records, lines, size = [], [], 0
            return pa.record_batch({"part": pa.array([data], pa.binary())})

        for batch in slices(batches, "payload"):
            for row in batch.to_pylist():
                revisit = row["response"] is not None and row["response"] != row["page_id"]
                data = record(row["page_id"], row["url"], row["payload"], row["sha1"], row["response"], revisit, date)
                records.append(data)
                lines.append((size, len(data), row["page_id"]))
                size += len(data)
                if size >= MEMBER_BYTES:
                    yield closed()
        if records:
            yield closed()
        if found:
            data, own = member(INDEX, "\n".join(index).encode(), at)
            yield pa.record_batch({"part": pa.array([data + directory([*found, own], at + len(data), 1)], pa.binary())})

    (pages.join(again, "sha1", "left").select("page_id", "url", "payload", "sha1", "response")
     .mapInArrow(run, "part binary").select(F.col("part").cast("string"))
     .write.option("maxRecordsPerFile", 0).text(folder))


def records(read: Reader, size: int, wanted: Callable[[int | None], bool] = lambda key: True) -> Iterator[dict]:
    """The records of a package whose key is ``wanted``, each read by its range of bytes."""
    found = members(read, size)
    own = found[INDEX]
    starts = {name: data_start(read, m) for name, m in found.items()}
    for line in read(starts[INDEX], own.size).splitlines():
        name, offset, length, key = json.loads(line)
        if wanted(key):
            yield parse(read(starts[name] + offset, length))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the packages in ``folder``: page_id, url, payload (NULL
    for a revisit), payload_bytes, payload_digest (SHA-1), record_type, refers_to."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                whole = memoryview(content.as_buffer())
                rows, size = [], 0
                for row in records(lambda offset, length: bytes(whole[offset:offset + length]), len(whole)):
                    rows.append(row)
                    size += row["payload_bytes"]
                    if size > MEMBER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    return files.mapInArrow(run, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                                 "record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each record."""
    folder = new_run_dir(spark, "web-archives")
    write(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read(spark, folder).drop("payload", "url")
