"""Write pages to web archives, and read archives back even where they are damaged."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.llm.components import cut

LEAST_REVISITED = 100  # bytes; smaller payloads are stored again
HEAD_BYTES = 1 << 16
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
NEXT_START = re.compile(b"|".join(map(re.escape, (MEMBER, VERSION))))
FIELD = re.compile(r"[!-9;-~]+:|[ \t]")  # a name, or the line before goes on
PADDING = re.compile(b"\0+")
PAGE = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
ENTRY = ("file string, start bigint, end bigint, problem string, record_id string, record_type string, refers_to string, "
         "url string, payload_bytes bigint, payload_digest string, payload binary")


class Damaged(ValueError):
    """No whole record starts here."""


def record(page_id: str | None, url: str | None, html: bytes, digest: str, first: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the page ``first`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if first else http + html
    fields = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": f"<{PAGE}{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<{PAGE}{first}>" if first else None,
        "WARC-Profile": REVISIT if first else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """``data`` as a gzip member of its own, without the last byte if that is zero."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return (packer.compress(data) + packer.flush()).removesuffix(b"\0")


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Write ``page_id, url, html`` as WARC files into the new folder ``folder``, one gzip member per record.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest id is a
    response and the others are revisits that refer to it; smaller payloads are always
    responses.  The payload is the html in UTF-8.  ``date`` is the time of all records,
    now by default.

    Null html is an empty payload, a null url is left out, and a null id is written as
    an empty one, larger than all others.  Pages equal in payload and id are all
    responses if theirs is the smallest id.  A page must fit in memory.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    copied = (hashed.where(F.octet_length("html") >= LEAST_REVISITED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    # The few digests with copies are written down first, so that a digest of very many pages can be split.
    rows = hashed.join(cut(copied.select("digest", "first")), "digest", "left").select(
        F.col("page_id").cast("string"), F.col("url").cast("string"), "html", "digest", first.cast("string").alias("first"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (column.to_pylist() for column in batch.columns)
            yield pa.RecordBatch.from_arrays([pa.array([member(record(*row, date)) for row in zip(*columns)], pa.binary())],
                                             ["record"])

    # The text writer puts its separator after each record: the last byte of a gzip member, zero below
    # 16 MB.  After a larger one it is padding, which readers skip.
    rows.mapInArrow(pack, "record binary").select(F.col("record").cast("string")) \
        .write.option("lineSep", "\0").text(folder)


def checked(payload: bytes, digest: str) -> bool:
    """Whether a labelled digest, in hexadecimal or base 32, is that of ``payload``; unknown kinds pass."""
    kind, _, value = digest.partition(":")
    if kind not in ("sha1", "sha256", "md5"):
        return True
    own = hashlib.new(kind, payload)
    return value.lower() == own.hexdigest() or value.upper() == base64.b32encode(own.digest()).decode()


def parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record whose version line is at ``at``, and where it ends."""
    blank = data.find(b"\r\n\r\n", at, at + HEAD_BYTES)
    if not data.startswith(VERSION, at) or blank < 0:
        raise Damaged("no record header")
    lines = data[at:blank].decode(errors="replace").split("\r\n")[1:]
    if not all(FIELD.match(line) for line in lines):
        raise Damaged("damaged header")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size, kind = fields.get("content-length", ""), fields.get("warc-type")
    if not (size.isascii() and size.isdigit()) or not kind:
        raise Damaged("no length or type")
    start = blank + 4
    end = start + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("wrong length")
    payload, length = data[start:end], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = re.search(rb"(?i)\ncontent-length: *([0-9]+)", http)
    digest = fields.get("warc-payload-digest", "")
    if kind == "revisit":
        size, digest = int(length[1]) if length else None, digest.partition(":")[2]
    else:
        if not checked(payload, digest):
            raise Damaged("wrong digest")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    name = {k: fields[f].strip("<>").removeprefix(PAGE) or None if (f := f"warc-{k}".replace("_", "-")) in fields else None
            for k in ("record_id", "refers_to")}
    return name | {"record_type": kind, "url": fields.get("warc-target-uri"), "payload_bytes": size,
                   "payload_digest": digest, "payload": payload}, end + 4


def unpack(data: bytes, at: int) -> tuple[bytes, int]:
    """The contents of the gzip member at ``at``, whose checksum holds, and where it ends."""
    stream, parts, view = zlib.decompressobj(31), [], memoryview(data)
    try:
        while not stream.eof and at < len(data):
            parts.append(stream.decompress(view[at:at + HEAD_BYTES]))
            at = min(at + HEAD_BYTES, len(data))
    except zlib.error:
        raise Damaged("damaged member") from None
    if not stream.eof:
        raise Damaged("unfinished member")
    return b"".join(parts), at - len(stream.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """All whole records of an archive, compressed or not, and the gaps between them with their ``problem``.

    Where no whole record starts, the next member or version line is tried, until one
    passes all checks.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        if padding := PADDING.match(data, at):
            at = padding.end()
            continue
        try:
            if data.startswith(MEMBER, at):
                content, end = unpack(data, at)
                found, used = parse(content, 0)
                if used != len(content):
                    raise Damaged("more than a record in a member")
            else:
                found, end = parse(data, at)
        except Damaged as error:
            if gap is None:
                gap, problem = at, str(error)
            following = NEXT_START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"start": gap, "end": at, "problem": problem}
            gap = None
        yield found | {"start": at, "end": end}
        at = end
    if gap is not None:
        yield {"start": gap, "end": len(data), "problem": problem}


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per record of the WARC files below ``path``, and one per gap that holds no whole record.

    A gap has its bytes ``start`` to ``end`` and a ``problem``, which is null for records.
    Lengths, gzip checksums and payload digests are checked, and reading goes on with the
    next record that passes.  ``payload_bytes`` and ``payload_digest`` (SHA-256, for
    revisits as written) describe the full payload, which revisits leave to the record
    they refer to.  ``payload=False`` leaves the payloads out.

    A file must fit in a task's memory.  Empty files have no rows.
    """
    schema = StructType.fromDDL(ENTRY if payload else ENTRY.removesuffix(", payload binary"))
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows, size = [], 0
                for entry in salvage(batch["content"][i].as_py()):
                    rows.append(entry | {"file": batch["path"][i].as_py()})
                    size += len(entry.get("payload") or b"") if payload else 1000
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)
