"""Web archives: writing pages as WARC records, and a splittable reader.

Every record is a gzip member of its own.  A page whose payload equals that
of a page with a smaller id becomes a revisit record, which names the other
page and has no payload.  Files go to a folder that all executors share, and
only those listed in the committed table of files are read again, so attempts
that failed leave nothing behind in the result.

The reader gives byte ranges to tasks.  A task looks for the gzip magic from
the start of its range, accepts a place when the bytes from there decode to a
WARC header, and owns the records that begin inside its range, whichever range
they end in.  Damaged members are skipped.

Null payloads are empty ones; pages with a null address are known by their id
alone.  Files are opened through ``pyarrow.fs``, which reads local and mounted
folders and the common object stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.llm.tables import stored
from stepwise.session import scratch_dir

#: Uncompressed bytes at which a task begins a new file, bytes in a range, and bytes read at once.
FILE_BYTES, RANGE_BYTES, READ_BYTES = 256 << 20, 8 << 20, 1 << 20
MAGIC = b"\x1f\x8b\x08"
PAGE = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A response record, or a revisit record if ``first`` names the page that has the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "", url or "") or f"{PAGE}{page}",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is None:
        block += payload
    else:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{PAGE}{first}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": str(len(block))}).items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, key: str, url: str, html: str, least_revisit: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page; returns the table of files (path, size).

    Payloads under ``least_revisit`` bytes are always written out.
    """
    folder = scratch_dir(pages.sparkSession, "archives")
    payload = F.coalesce(html, F.lit(""))
    pages = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("same"))
    again = pages.where(F.octet_length("payload") >= least_revisit).groupBy("same").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1")
    first = F.when(F.col("first") < F.col("page"), F.col("first"))
    records = pages.join(again, "same", "left").select("page", "url", "payload", first.alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pafs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        out, name, size = None, "", 0
        for batch in batches:
            for page, url, payload, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                text = record(page, url, payload.encode(), first, date)
                out.write(gzip.compress(text, 5, mtime=0))
                size += len(text)
                if size >= FILE_BYTES:
                    length = out.tell()
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [length]})
        if out is not None:
            length = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [length]})

    return stored(records.mapInArrow(write, "path string, size long"), "archive-files")


class Bytes:
    """A file's bytes by position, read forward in large pieces."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.start, self.held = file, 0, b""

    def at(self, position: int, size: int = 1) -> memoryview:
        """The bytes read from a position on, at least ``size`` unless the file ends."""
        if position < self.start or position + size > self.start + len(self.held):
            self.file.seek(position)
            self.start, self.held = position, self.file.read(max(size, READ_BYTES))
        return memoryview(self.held)[position - self.start :]


def is_record(data: Bytes, position: int) -> bool:
    """Whether a gzip member that begins here decodes to a WARC header."""
    try:
        return zlib.decompressobj(31).decompress(data.at(position, 1024)[:1024], 5) == b"WARC/"
    except zlib.error:
        return False


def next_record(data: Bytes, position: int, end: int) -> int | None:
    """The first place before ``end`` where a record begins."""
    while position < end:
        held = data.at(position, len(MAGIC))
        found = bytes(held).find(MAGIC) if held[:3] != MAGIC else 0
        if found < 0:
            if len(held) <= len(MAGIC):
                return None
            position += len(held) - len(MAGIC) + 1
        elif position + found >= end:
            return None
        elif is_record(data, position + found):
            return position + found
        else:
            position += found + 1
    return None


def records_in(data: Bytes, start: int, end: int) -> Iterator[bytes]:
    """The records that begin in [start, end)."""
    position = next_record(data, start, end)
    while position is not None:
        decoder, parts, at = zlib.decompressobj(31), [], position
        try:
            while not decoder.eof and len(held := data.at(at)):
                parts.append(decoder.decompress(held))
                at += len(held)
            at -= len(decoder.unused_data)
            if decoder.eof:
                yield b"".join(parts)
        except zlib.error:
            at = position + 1
        position = next_record(data, at, end)


def fields_of(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_archives(files: DataFrame, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the files (path, size), each file read in ranges.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (of the full payload: worked out
    from a response, as stated by a revisit) and, if asked for, ``payload``.
    """
    begins = F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = files.select("path", begins.alias("start"))
    names = ["record_id", "record_type", "url", "refers_to", "payload_digest"]
    schema = ", ".join(f"{n} string" for n in names) + ", payload_bytes long" + ", payload binary" * with_payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [*((n, pa.string()) for n in names), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
        fields = pa.schema(fields[: len(names) + 1 + with_payload])

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), fields, strict=True)], schema=fields)

        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                fs, name = pafs.FileSystem.from_uri(path)
                rows, size = [], 0
                with fs.open_input_file(name) as file:
                    for text in records_in(Bytes(file), start, start + range_bytes):
                        head, _, rest = text.partition(b"\r\n\r\n")
                        warc = fields_of(head)
                        http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
                        full = warc["warc-type"] == "response"
                        found = digest(payload) if full else warc.get("warc-payload-digest", "").removeprefix("sha1:")
                        length = len(payload) if full else int(fields_of(http).get("content-length", 0))
                        refers = warc.get("warc-refers-to", "").strip("<>") or None
                        row = (warc["warc-record-id"].strip("<>"), warc["warc-type"], warc.get("warc-target-uri"), refers, found, length)
                        rows.append((*row, payload) if with_payload else row)
                        size += len(text)
                        if size >= READ_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, schema)


def page_of(record_id: str) -> Column:
    """The page id in a column of record ids."""
    return F.regexp_extract(record_id, rf"^{PAGE}(-?\d+)$", 1).cast("long")
