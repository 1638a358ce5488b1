"""Text files at web addresses or on shared disks, read by Spark tasks.

``addresses`` is a Spark data source: given a base address (http, https or file)
and relative ones, it returns the physical lines of every file. Files are fetched
where the tasks run, several at a time, and large ones in byte ranges if the
server allows that, so neither the driver nor one task has to take everything."""

from __future__ import annotations

import io
import json
import os
import urllib.error
import urllib.request
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMES = ("http", "https", "file")
RANGE_BYTES = 128 << 20
TIMEOUT = 60
_BATCH_BYTES = 4 << 20
_COLUMNS = pa.schema([("rel_url", pa.string()), ("line_no", pa.int64()), ("line", pa.string()), ("error", pa.string())])


def join_url(base_url: str, rel_url: str) -> str:
    return f"{base_url.rstrip('/')}/{rel_url.lstrip('/')}"


def readable(base_url: str) -> bool:
    """Whether an address has one of the schemes that are read here."""
    return urlsplit(base_url).scheme in SCHEMES


def _open(base_url: str, rel_url: str, start: int = 0) -> io.BufferedIOBase:
    """The file's bytes from ``start`` on. The relative part is used as it is: case
    and spaces count. Raises FileNotFoundError if nothing is there."""
    if urlsplit(base_url).scheme == "file":
        stream = open(join_url(unquote(urlsplit(base_url).path), rel_url), "rb")
        stream.seek(start)
        return stream
    request = urllib.request.Request(join_url(base_url, quote(rel_url, safe="/?&=%:;,+@~")))
    if start:
        request.add_header("Range", f"bytes={start}-")
    try:
        stream = urllib.request.urlopen(request, timeout=TIMEOUT)
    except urllib.error.HTTPError as error:
        if error.code in (404, 410):
            raise FileNotFoundError(f"source file not found: {join_url(base_url, rel_url)}") from error
        raise
    if start and stream.status != 206:
        raise OSError(f"the server sent the whole file instead of a range: {join_url(base_url, rel_url)}")
    return stream


def _size(base_url: str, rel_url: str) -> int | None:
    """Bytes of a file that can be read in ranges, else None."""
    if urlsplit(base_url).scheme == "file":
        try:
            return os.path.getsize(join_url(unquote(urlsplit(base_url).path), rel_url))
        except OSError:
            return None
    request = urllib.request.Request(join_url(base_url, quote(rel_url, safe="/?&=%:;,+@~")), method="HEAD")
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT) as answer:
            whole = answer.headers.get("Accept-Ranges") == "bytes" and not answer.headers.get("Content-Encoding")
            return int(answer.headers["Content-Length"]) if whole and "Content-Length" in answer.headers else None
    except OSError:
        return None         # the task that fetches the file finds out why


def first_line(base_url: str, rel_url: str) -> str:
    """A file's first line. Raises FileNotFoundError naming the address if there is no file."""
    try:
        with _open(base_url, rel_url) as stream:
            return _text(stream.readline())
    except FileNotFoundError as error:
        raise FileNotFoundError(f"source file not found: {join_url(base_url, rel_url)}") from error


def _text(line: bytes) -> str:
    return line.removesuffix(b"\n").removesuffix(b"\r").decode("utf-8", "replace")


@dataclass
class FileRange(InputPartition):
    """The lines of a file that begin in a range of bytes (``stop`` None: up to its end)."""

    rel_url: str
    start: int
    stop: int | None


def lines_between(stream: io.BufferedIOBase, start: int, stop: int | None) -> Iterator[tuple[int, str]]:
    """Lines that begin from ``start`` to before ``stop``, with their places. The
    stream stands at ``start``, or one byte before it if that isn't 0."""
    at = start
    if start:
        at += len(stream.readline()) - 1            # the end of a line that began earlier
    while stop is None or at < stop:
        line = stream.readline()
        if not line:
            return
        yield at, _text(line)
        at += len(line)


class AddressReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base, self.urls = options["base"], json.loads(options["urls"])
        self.size = int(options.get("rangebytes", RANGE_BYTES))

    def partitions(self) -> Sequence[InputPartition]:
        with ThreadPoolExecutor(16) as pool:
            sizes = list(pool.map(lambda url: _size(self.base, url), self.urls))
        return [FileRange(url, start, None if size is None or start + self.size >= size else start + self.size)
                for url, size in zip(self.urls, sizes) for start in range(0, max(size or 1, 1), self.size)]

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        url, found, size = partition.rel_url, [], 0

        def batch() -> pa.RecordBatch:
            places, texts = zip(*found)
            return pa.record_batch([pa.array([url] * len(found)), pa.array(places, pa.int64()), pa.array(texts, pa.string()),
                                    pa.nulls(len(found), pa.string())], schema=_COLUMNS)
        try:
            with _open(self.base, url, max(0, partition.start - 1)) as stream:
                for place, text in lines_between(stream, partition.start, partition.stop):
                    found.append((place, text))
                    size += len(text) + 16
                    if size > _BATCH_BYTES:
                        yield batch()
                        found, size = [], 0
            if found:
                yield batch()
        except FileNotFoundError:
            return                                  # no lines: the caller misses the file
        except OSError as error:                    # other files go on; this one is reported
            yield pa.record_batch([[url], [None], [None], [f"{type(error).__name__}: {error}"[:500]]], schema=_COLUMNS)


class Addresses(DataSource):
    """Options: base (address), urls (JSON list of relative addresses), rangebytes."""

    @classmethod
    def name(cls) -> str:
        return "addresses"

    def schema(self) -> str:
        return "rel_url string, line_no long, line string, error string"

    def reader(self, schema) -> DataSourceReader:
        return AddressReader(self.options)


def address_lines(spark: SparkSession, base_url: str, rel_urls: Sequence[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Lines of the files at base + relative addresses: rel_url, line_no (place of
    the line's first byte), line and error. A file that isn't there has no
    lines; one that can't be read has a row with the error."""
    if not readable(base_url):
        raise ValueError(f"{base_url!r} is none of {', '.join(SCHEMES)}")
    spark.dataSource.register(Addresses)
    return (spark.read.format("addresses").option("base", base_url).option("urls", json.dumps(list(rel_urls)))
            .option("rangebytes", str(range_bytes)).load())
