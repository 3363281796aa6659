"""Web pages in WARC archives: a writer, and a reader that splits large files.

Every record is a gzip member of its own. A reading task gets a byte range, looks
in it for the first gzip magic whose member decodes to a WARC header, and reads
on member by member; it owns the records that begin inside its range.

Of pages with equal payloads of some size one is stored whole; the others are
revisit records that refer to it. Defined results for odd rows: a null payload is
an empty one; a null page_id stays null and is referred to only when no other
page has the payload; rows that repeat the first page_id and its payload are all
stored whole.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfreq.llm.files import write_file
from claimfreq.llm.workspace import Workspace

MAGIC = b"\x1f\x8b\x08"
ARCHIVE_BYTES = 64 << 20
RANGE_BYTES = 16 << 20
_CHUNK = 1 << 18


def record(kind: str, page: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record around an HTTP response; a revisit has its header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url))
    if kind == "revisit":
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}>")
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Write `pages` (page_id, url, html) and return one row per archive: file, bytes.
    Payloads of fewer than `least_bytes` are always stored."""
    ws = Workspace(pages.sparkSession, "archives")
    folder, date = ws.path(), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    copies = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("copied"), "first")
    )
    typed = rows.join(copies, F.col("digest") == F.col("copied"), "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    )

    def write(batches) -> Iterator[pa.RecordBatch]:
        members, size = [], 0

        def close() -> pa.RecordBatch:
            file = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            write_file(file, b"".join(members))
            return pa.RecordBatch.from_pydict({"file": [file], "bytes": [size]})

        for batch in batches:
            for page, url, payload, digest, first in zip(*batch.columns, strict=True):
                data, first = payload.as_py(), first.as_py()
                kind = "response" if first is None else "revisit"
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                text = record(kind, page.as_py(), url.as_py(), data, digest.as_py(), len(data), first, date)
                members.append(packer.compress(text) + packer.flush())
                size += len(members[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    members, size = [], 0
        if members:
            yield close()

    return ws.save(typed.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "file string, bytes long"))


def read_archives(spark: SparkSession, archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the archives (file, bytes): page_id, url, record_type, refers_to,
    digest, payload (null for a revisit) and payload_bytes of the full payload."""
    ranges = archives.where("bytes > 0").select(
        "file", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    )
    tasks = max(spark.sparkContext.defaultParallelism, ranges.count())

    def read(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as source:
                    found = map(parse, records(source, start, start + range_bytes))
                    while rows := list(islice(found, 32)):
                        yield pa.RecordBatch.from_pylist(rows, schema=_PARSED)

    return ranges.repartition(tasks, "file", "start").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, digest string, payload binary, payload_bytes long"
    )


def records(source, start: int, end: int) -> Iterator[bytes]:
    """The decoded WARC records whose members begin in bytes `start` to `end`. A member
    that is damaged or cut off is passed over."""
    at = start
    while (at := next_member(source, at, end)) is not None:
        while at < end and (found := _inflate(source, at)):
            yield found[0]
            at += found[1]
        at += 1  # no readable member begins here


def next_member(source, at: int, end: int) -> int | None:
    """Where the first gzip member with a WARC header begins, from `at` to `end`."""
    while at < end:
        source.seek(at)
        window = source.read(min(_CHUNK, end - at) + len(MAGIC) - 1)
        found = window.find(MAGIC)
        while found >= 0:
            if _is_record(source, at + found):
                return at + found
            found = window.find(MAGIC, found + 1)
        at += max(1, len(window) - len(MAGIC) + 1)
        if len(window) < len(MAGIC):
            return None
    return None


def _is_record(source, at: int) -> bool:
    source.seek(at)
    try:
        return zlib.decompressobj(31).decompress(source.read(4096), 16).startswith(b"WARC/")
    except zlib.error:
        return False


def _inflate(source, at: int) -> tuple[bytes, int] | None:
    """The member at `at`, decoded, and its length in the file; None if there is none."""
    source.seek(at)
    unpacker, out, size = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        data = source.read(_CHUNK)
        if not data or size == 0 and not data.startswith(MAGIC):
            return None
        try:
            out.append(unpacker.decompress(data))
        except zlib.error:
            return None
        size += len(data)
    return b"".join(out), size - len(unpacker.unused_data)


_PARSED = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("digest", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64())]
)


def parse(data: bytes) -> dict:
    """Fields of one record; the digest of a stored payload is computed from it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stored = fields["WARC-Type"] == "response"
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "digest": hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if stored else None,
        "payload_bytes": len(payload) if stored else int(re.search(rb"Content-Length: (\d+)", http)[1]),
    }
