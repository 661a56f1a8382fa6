"""Web archives: writing pages as WARC records, and a reader that splits archives anywhere.

Every record is a gzip member of its own. A reading task gets a byte range, looks for gzip's
magic bytes from its start on, and accepts a candidate only if what it decodes begins like a
WARC header. It owns the records that start inside its range and follows the last one past the
range's end, so each record is read exactly once wherever the ranges fall.
"""

from __future__ import annotations

import gzip
import zlib
from base64 import b16decode, b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.llm.files import file_system, qualified, saved
from bondflow.llm.slices import map_texts

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 16
#: Payloads under this many bytes are always stored in full.
LEAST_SHARED = 1000


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.0",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{b32encode(b16decode(digest, casefold=True)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", roll_bytes: int = 1 << 28) -> DataFrame:
    """Write (page_id, url, html) rows as WARC archives; returns (path, bytes, records) per file.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the largest id
    holds the payload and the others refer to it. A null html is an empty payload. Each attempt
    of a task writes files of its own name, and only files in the returned table count, so a
    repeated task leaves no record twice. Repeated rows give a record each; those that hold a shared
    payload's largest id all keep it in full.
    """
    folder = qualified(pages.sparkSession, folder)
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1 AND holder IS NOT NULL")
        .select("digest", "holder")
    )
    marked = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        out, name, size, count = None, "", 0, 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size], "records": [count]})

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, size, count = f"pages-{uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                member = record(*row, date)
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= roll_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return saved(map_texts(marked, run, "path string, bytes bigint, records bigint"), "archive-lists")


def _first_member(source: pa.NativeFile, start: int, end: int) -> int | None:
    """Offset of the first gzip member in [start, end) that holds a WARC record."""
    at = start
    while at < end:
        source.seek(at)
        chunk = source.read(min(CHUNK, end - at) + len(MAGIC) - 1)
        found = chunk.find(MAGIC)
        while found >= 0:
            source.seek(at + found)
            try:
                if zlib.decompressobj(31).decompress(source.read(4096), 16).startswith(b"WARC/"):
                    return at + found
            except zlib.error:
                pass
            found = chunk.find(MAGIC, found + 1)
        at += CHUNK
    return None


def read_members(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decoded records that start in [start, end). A damaged record is skipped up to the next sound one."""
    at = _first_member(source, start, end)
    while at is not None and at < end:
        source.seek(at)
        rest = b""
        while at < end:
            decoder, parts, taken = zlib.decompressobj(31), [], 0
            try:
                while not decoder.eof:
                    chunk = rest or source.read(CHUNK)
                    if not chunk:
                        break
                    parts.append(decoder.decompress(chunk))
                    taken, rest = taken + len(chunk), b""
            except zlib.error:
                break
            if not decoder.eof:
                break
            rest = decoder.unused_data
            at += taken - len(rest)
            yield b"".join(parts)
        else:
            return
        at = _first_member(source, at + 1, end)


def parse_record(raw: bytes) -> dict | None:
    """Fields of a response or revisit record, None for other types."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    kind = fields.get("WARC-Type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if kind == "response":
        size, digest = len(payload), sha1(payload).hexdigest()
    else:
        size = int(http.lower().partition(b"content-length: ")[2].split(b"\r\n")[0])
        digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {
        "page_id": page("WARC-Record-ID"), "target_uri": fields.get("WARC-Target-URI"), "record_type": kind, "payload_bytes": size,
        "payload_digest": digest, "refers_to": page("WARC-Refers-To"), "payload": payload if kind == "response" else None,
    }


_RECORD = pa.schema([
    ("page_id", pa.int64()), ("target_uri", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def read_archives(archives: DataFrame, split_bytes: int = 1 << 25, with_payload: bool = True) -> DataFrame:
    """Records of the archives listed as (path, bytes), one row each.

    Returns (page_id, target_uri, record_type, payload_bytes, payload_digest, refers_to,
    payload). Size and digest are those of the full payload, also for revisits; ``payload`` is
    null for revisits and without ``with_payload``. No archives give no rows.
    """
    start = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("bigint")))
    ranges = archives.select("path", "bytes", start.alias("start"))
    ranges = ranges.repartition(max(1, min(10_000, ranges.count())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, begin in zip(*(c.to_pylist() for c in batch.columns)):
                system, inner = file_system(path)
                held, weight = [], 0
                with system.open_input_file(inner) as source:
                    for raw in read_members(source, begin, min(size, begin + split_bytes)):
                        if found := parse_record(raw):
                            held.append(found if with_payload else found | {"payload": None})
                            weight += len(raw) if with_payload else 200
                        if weight > 1 << 23:
                            yield pa.RecordBatch.from_pylist(held, _RECORD)
                            held, weight = [], 0
                yield pa.RecordBatch.from_pylist(held, _RECORD)

    kinds = "page_id bigint, target_uri string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"
    return ranges.mapInArrow(run, kinds)
