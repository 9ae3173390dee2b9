"""Web archives: pages written as WARC records, and a reader that salvages damaged files.

The writer keeps one response for each distinct payload, and its other pages
revisit that record. Each record is a gzip member of its own, so that a damaged
one leaves the others readable. Spark's text sink writes the members, which gives
any file system and retries of lost tasks; it must end each value with a
separator, so the zero byte that ends a member is left to it.

The reader checks every record: the member's checksum, the record's header,
length and digests. Where a check fails it searches for the next gzip member or
version line that starts a valid record and goes on there. What it passes over is
reported as a gap, by file and byte range.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import work_dir
from rivulet.sources.tables import read_table

PAGE = "urn:page:"  # record ids are this and the page's id
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_FED = 1 << 14  # bytes given to the decompressor at once
_BATCH = 8 << 20

_FIELDS = pa.schema([
    ("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("error", pa.string()),
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
    ("payload", pa.binary())])
_DDL = ("archive string, start long, end long, error string, record_id string, record_type string, "
        "target_uri string, payload_bytes long, payload_digest string, refers_to string, payload binary")


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The WARC record of a page; one that refers to another page has no payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
    }
    if refers_to is None:
        block += payload
    else:
        header |= {"WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    header |= {"WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """``data`` as gzip that ends with a zero byte, the top one of its length below 16 MB."""
    pack = zlib.compressobj(wbits=31)
    packed = pack.compress(data) + pack.flush()
    return packed if packed[-1] == 0 else packed + gzip_member(b"")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, records_per_file: int = 4096,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for every page to gzipped WARC files in the new folder ``path``.

    Of the pages with an equal payload of ``least_bytes`` or more, the one with
    the largest id is the response and the others revisit it; rows that repeat
    that id are responses as well, and so are all smaller payloads. Null html is an
    empty payload. A page without id revisits one with an id if it can.
    """
    rows = pages.select(pages[id_col].cast("bigint").alias("page_id"), pages[url_col].alias("url"),
                        F.coalesce(pages[html_col], F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    kept = rows.where(F.length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(kept, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to"))
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns):
                record = page_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date)
                yield pa.record_batch([pa.array([gzip_member(record)[:-1]], pa.binary())], names=["record"])

    (rows.mapInArrow(pack, "record binary").select(F.col("record").cast("string"))
         .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path))


@dataclass
class Record:
    header: dict[str, str]
    block: bytes

    @property
    def is_http(self) -> bool:
        return self.header.get("content-type", "").startswith("application/http")

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2] if self.is_http else self.block

    @property
    def http_length(self) -> int | None:
        found = re.search(rb"(?im)^content-length:[ \t]*([0-9]+)", self.block.partition(b"\r\n\r\n")[0])
        return int(found[1]) if found and self.is_http else None


class Damaged(Exception):
    """What stands at a place of an archive isn't a whole, valid record."""


def inflate(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and where it ends."""
    unpack, parts = zlib.decompressobj(31), []
    try:
        while not unpack.eof:
            if at >= len(data):
                raise Damaged("gzip member ends early")
            parts.append(unpack.decompress(data[at:at + _FED]))
            at += _FED
    except zlib.error as error:
        raise Damaged("gzip member is damaged") from error
    return b"".join(parts), min(at, len(data)) - len(unpack.unused_data)


def parse_record(data: bytes, at: int) -> tuple[Record, int]:
    """The record whose version line starts at ``at``, and where it ends."""
    if not data.startswith(b"WARC/1.", at):
        raise Damaged("no record starts here")
    body = data.find(b"\r\n\r\n", at) + 4
    lines = re.sub(rb"\r\n[ \t]+", b" ", data[at:body - 4]).split(b"\r\n")[1:] if body > 3 else []
    header = {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace")
              for name, _, value in (line.partition(b":") for line in lines)}
    if not re.fullmatch("[0-9]{1,18}", header.get("content-length", "")):
        raise Damaged("record has no readable header")
    end = body + int(header["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("record has another length than its header says")
    record = Record(header, data[body:end])
    checked = {"warc-block-digest": record.block}
    if header.get("warc-type") in ("response", "resource"):
        checked["warc-payload-digest"] = record.payload
    for name, content in checked.items():
        method, _, digest = header.get(name, "").partition(":")
        if method.lower() == "sha1" and digest.upper() != base32_sha1(content):
            raise Damaged("content differs from its digest")
    return record, end + 4


def read_records(data: bytes) -> Iterator[tuple[int, int, Record | str]]:
    """``(start, end, record)`` for each valid record of an archive, gzipped or
    not, and ``(start, end, reason)`` for each stretch of bytes between them that
    holds none."""
    view, at, gap, reason = memoryview(data), 0, None, ""
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at):
                content, end = inflate(view, at)
                record = None
                if content:  # an empty member only pads
                    record, used = parse_record(content, 0)
                    if used < len(content):
                        raise Damaged("gzip member holds more than its record")
            else:
                record, end = parse_record(data, at)
        except Damaged as error:
            if gap is None:
                gap, reason = at, str(error)
            found = START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield gap, at, reason
            gap = None
        if record:
            yield at, end, record
        at = end
    if gap is not None:
        yield gap, len(data), reason


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files in ``path``, and the gaps between them.

    Rows with an ``error`` are gaps: ``archive`` and the bytes from ``start`` to
    ``end`` say what was lost. All others are records, with ``record_id,
    record_type, target_uri, payload_bytes, payload_digest, refers_to`` and, on
    request, ``payload``, which revisits don't have. A task holds a file at a time
    in memory, 2 GB at most. A folder without files gives no rows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def uri(value: str | None) -> str | None:
        return value.strip("<>") if value else None

    def describe(start: int, end: int, found: Record | str) -> tuple:
        if isinstance(found, str):
            return (start, end, found, *[None] * 7)
        header, kind = found.header, found.header.get("warc-type")
        payload = None if kind == "revisit" else found.payload
        return (start, end, None, uri(header.get("warc-record-id")), kind, uri(header.get("warc-target-uri")),
                found.http_length if payload is None else len(payload),
                header.get("warc-payload-digest", "").rpartition(":")[2] or (base32_sha1(payload) if payload is not None else None),
                uri(header.get("warc-refers-to")), payload if payloads else None)

    def salvage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                name, rows, held = name.as_py(), [], 0
                for found in read_records(content.as_py()):
                    rows.append((name, *describe(*found)))
                    held += 256 + len(rows[-1][-1] or b"")
                    if held > _BATCH:
                        yield to_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _FIELDS)], schema=_FIELDS)

    return files.mapInArrow(salvage, _DDL)


def page_of(record_id: Column) -> Column:
    return F.regexp_extract(record_id, f"^{PAGE}(-?[0-9]+)$", 1).try_cast("bigint")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and list the records that are read back."""
    path = work_dir(spark, "page-archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path, payloads=False).where("error is null").select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of(F.col("refers_to")).alias("refers_to"))
