"""WARC archives of web pages: writing with revisits and segments, reading and reassembly.

Each page becomes a record whose block is an HTTP response in chunked transfer framing. Of pages with
equal payloads only the one with the smallest page_id is stored as a response; the others become
revisit records that name it. A block longer than a segment is split: the first part stays in the
response record, the rest follows in continuation records that carry the origin's identifier and their
number, and the last one the total length.

Reading yields records of any archive. Continuations may lie in other files than their origin, so they
are grouped by origin identifier, put in order of their number, checked to be complete and of the stated
length, and joined; then the chunked framing is taken off.

A record is named after its page_id and payload, so pages that share an id, or have none, stay apart as long
as their payloads differ; rows equal in both are written each and read back as one page. A page without an id
can be a response only where no page with an id has its payload.

A null page is an empty payload. A page whose parts are missing or do not add up to the stated length, or a
revisit from an archive that does not state it, comes back without payload figures. An empty table writes no
archives and gives an empty result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from ..session import work_dir
from .common import NewFile, filesystem, map_batches, staged

# Longest block in one record, and bytes in one chunk of the transfer framing.
SEGMENT, CHUNK = 1 << 16, 1 << 13
PAGE = "urn:page:"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORDS = StructType([
    StructField("origin", StringType()), StructField("type", StringType()), StructField("segment", IntegerType()),
    StructField("total", LongType()), StructField("digest", StringType()), StructField("bytes", LongType()),
    StructField("refers_to", StringType()), StructField("block", BinaryType()),
])
SCHEMA = to_arrow_schema(RECORDS)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked framing; chunk extensions and trailers are left out."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        if len(parts[-1]) != size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk does not have its stated length")
        at = end + 4 + size


def http_payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def record(kind: str, name: str, block: bytes, **fields) -> bytes:
    """One record; the fields' underscores stand for hyphens."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    lines += [f"{k.replace('_', '-')}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def page_name(page: int | None, digest: str) -> str:
    return f"{PAGE}{'' if page is None else page}:{digest}"


def page_records(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, segment: int = SEGMENT) -> Iterator[bytes]:
    name = page_name(page, digest)
    fields = {"WARC_Target_URI": "".join((url or name).split()), "WARC_Payload_Digest": f"sha1:{digest}"}
    if refers_to is not None:
        yield record("revisit", name, b"", **fields, WARC_Refers_To=f"<{page_name(refers_to, digest)}>",
                     WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", X_Payload_Length=len(payload))
        return
    block = HTTP + chunked(payload)
    parts = [block[i : i + segment] for i in range(0, len(block), segment)]
    for number, part in enumerate(parts, 1):
        own = {"WARC_Segment_Number": number} if len(parts) > 1 else {}
        if number == 1:
            yield record("response", name, part, **fields, **own)
        else:
            total = len(block) if number == len(parts) else None
            yield record("continuation", f"{name}:{number}", part, **own, WARC_Segment_Origin_ID=f"<{name}>", WARC_Segment_Total_Length=total)


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record in an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(length := int(fields["content-length"]))
        if len(block) != length:
            raise ValueError("the archive ends inside a record")
        yield fields, block


def row(fields: dict[str, str], block: bytes) -> dict:
    """A record as a row; a complete HTTP response is reduced to its payload's length and digest."""
    name = fields.get("warc-segment-origin-id", fields["warc-record-id"])
    number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
    found = {"origin": name.strip("<>"), "type": fields["warc-type"], "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    if number:
        return found | {"segment": int(number), "total": total and int(total), "block": block}
    if found["type"] == "revisit":
        digest, length = fields.get("warc-payload-digest"), fields.get("x-payload-length")
        return found | {"digest": digest and digest.removeprefix("sha1:"), "bytes": length and int(length)}
    payload = http_payload(block)
    return found | {"digest": payload_digest(payload), "bytes": len(payload)}


def joined(parts: list[dict], total: int | None) -> bytes | None:
    """The block of a segmented record, or None if parts are missing or do not add up to its length."""
    parts = sorted(parts, key=lambda p: p["segment"])
    block = b"".join(p["block"] for p in parts)
    complete = [p["segment"] for p in parts] == list(range(1, len(parts) + 1)) and len(block) == total
    return block if complete else None


def write_archives(pages: DataFrame, folder: str, minimum: int = 0, segment: int = SEGMENT) -> DataFrame:
    """Write one record or more per page; returns the archives' names, one row each.

    Payloads of at least ``minimum`` bytes that occur before are written as revisits.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    first = pages.where(F.octet_length("payload") >= minimum).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    repeated = first.where("copies > 1").select("sha1", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, empty = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", True
        with NewFile(name) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    page, url, payload, sha1, refers_to = (c[i].as_py() for c in batch.columns)
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    empty = False
                    for part in page_records(page, url, payload, digest, refers_to, segment):
                        out.write(gzip.compress(part, 3, mtime=0))
        if not empty:
            yield pa.RecordBatch.from_pydict({"file": [name]})

    marked = pages.join(repeated, "sha1", "left").select(
        "page_id", "url", "payload", "sha1", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))
    return staged(marked.mapInArrow(write, "file string"), "archive-files")


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives as a row of RECORDS; only parts of segmented records keep their block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                store, path = filesystem(name)
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for fields, block in records(stream):
                        rows.append(row(fields, block))
                        held += len(rows[-1].get("block", b"")) + 200
                        if held > 1 << 22:
                            yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORDS)


def reassembled(records: DataFrame) -> DataFrame:
    """One row per captured page: origin, type, bytes and digest of its payload, and what it refers to."""
    part = F.when(F.col("segment").isNotNull(), F.struct("segment", "block"))
    pages = records.groupBy("origin").agg(
        F.max(F.when(F.col("type") != "continuation", F.col("type"))).alias("type"),
        F.max("digest").alias("digest"), F.max("bytes").alias("bytes"), F.max("refers_to").alias("refers_to"),
        F.max("total").alias("total"), F.collect_set(part).alias("parts"))

    def work(batch: pa.RecordBatch) -> dict:
        out = {c: batch[c].to_pylist() for c in ("origin", "type", "bytes", "digest", "refers_to")}
        for i, (parts, total) in enumerate(zip(batch["parts"].to_pylist(), batch["total"].to_pylist())):
            if parts and (block := joined(parts, total)) is not None:
                payload = http_payload(block)
                out["bytes"][i], out["digest"][i] = len(payload), payload_digest(payload)
        return out

    return map_batches(pages, work, "origin string, type string, bytes long, digest string, refers_to string", rows=500)


def page_id(name: str) -> Column:
    """The page_id in a record's name."""
    return F.nullif(F.element_at(F.split(name, ":"), -2), F.lit("")).cast("long")


def archived_pages(pages: DataFrame, minimum: int = 0) -> DataFrame:
    """Write all pages to archives in the shared work folder and describe them from what is read back."""
    files = write_archives(pages, work_dir(pages.sparkSession, "archives"), minimum)
    return reassembled(read_archives(files)).select(
        page_id("origin").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page_id("refers_to").alias("refers_to"))
