"""Token sequences in length-delimited binary files with an offset index.

A data file is a run of records, each framed as in the TFRecord format:

    uint64 length | uint32 masked CRC-32C of the length | data | uint32 masked CRC-32C of the data

all little-endian. The data of a record are the document's id (int64) and its token ids (uint16 if
the vocabulary allows it, else uint32). Beside each data file, ``<file>.index`` holds one uint64 per
record, its byte offset, so that a training job can read records in any order.

Documents are written in ascending doc_id, one file per task; files are named in that order. Null and
empty texts give a record with only the end id. Repeated rows give repeated records. Documents
without an id come first, with the smallest long as their id. An empty table gives no records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import NewFile, filesystem, staged, texts
from .wordpieces import spaced_encoder, tokenizer

NO_ID = -(1 << 63)
# Bytes checked at a time in one lane, and bytes read from a file at a time.
LANE, READ = 256, 1 << 24


@cache
def crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """For CRC-32C: the byte table, and four tables that advance a remainder over LANE zero bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0x82F63B78), table >> 1)
    state = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]).ravel()
    for _ in range(LANE):
        state = table[state & 255] ^ state >> 8
    return table, state.reshape(4, 256)


def crc32c(parts: list[bytes]) -> np.ndarray:
    """CRC-32C of many byte strings of at least four bytes at once.

    Zero bytes before a message do not change a remainder that starts at zero, so the strings are
    padded in front to whole lanes; all lanes advance together, then each string's lanes are chained.
    The usual start value of all ones equals flipping the first four bytes.
    """
    table, far = crc_tables()
    lengths = np.array([len(p) for p in parts], np.int64)
    lanes = -(-lengths // LANE)
    first = np.cumsum(lanes) - lanes
    data = np.zeros((int(lanes.sum()), LANE), np.uint8)
    flat = data.reshape(-1)
    for part, begin in zip(parts, ((first + lanes) * LANE - lengths).tolist()):
        flat[begin : begin + len(part)] = np.frombuffer(part, np.uint8)
        flat[begin : begin + 4] ^= 255
    state = np.zeros(len(data), np.uint32)
    for column in np.ascontiguousarray(data.T):
        state = table[(state ^ column) & 255] ^ state >> 8
    out = np.zeros(len(parts), np.uint32)
    order = np.argsort(-lanes, kind="stable")
    for k in range(int(lanes.max(initial=0))):
        order = order[: int((lanes > k).sum())]
        s = out[order]
        out[order] = far[0][s & 255] ^ far[1][s >> 8 & 255] ^ far[2][s >> 16 & 255] ^ far[3][s >> 24] ^ state[first[order] + k]
    return out ^ np.uint32(0xFFFFFFFF)


def masked(crc: np.ndarray) -> np.ndarray:
    """The rotation and offset that keep a checksum of data with checksums in it from degenerating."""
    return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)


def frames(parts: list[bytes]) -> list[bytes]:
    """Each byte string with its length and checksums around it."""
    lengths = [len(p).to_bytes(8, "little") for p in parts]
    heads, tails = masked(crc32c(lengths)).astype("<u4"), masked(crc32c(parts)).astype("<u4")
    return [b"".join((n, h.tobytes(), p, t.tobytes())) for n, h, p, t in zip(lengths, heads, parts, tails)]


def records(stream) -> Iterator[list[bytes]]:
    """Lists of the records in a data file; damaged lengths or data raise an error."""
    held = b""
    while more := stream.read(READ):
        held += more
        at, parts, checks = 0, [], []
        while at + 12 <= len(held) and at + 16 + (n := int.from_bytes(held[at : at + 8], "little")) <= len(held):
            parts += [held[at : at + 8], held[at + 12 : at + 12 + n]]
            checks += [held[at + 8 : at + 12], held[at + 12 + n : at + 16 + n]]
            at += 16 + n
        if masked(crc32c(parts)).astype("<u4").tobytes() != b"".join(checks):
            raise ValueError("a record's checksum does not match its data")
        held = held[at:]
        yield parts[1::2]
    if held:
        raise ValueError("the file ends inside a record")


def id_width(path: str) -> str:
    return "<u2" if tokenizer(path).get_vocab_size() <= 1 << 16 else "<u4"


def write_records(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode and write all documents; returns one row per file: file, records, tokens, first (tokens before it)."""
    width = id_width(vocabulary)
    end = np.array([end_id], width).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/part-{TaskContext.get().partitionId():06d}.tfrecord"
        encode, tokens, offsets, at = spaced_encoder(vocabulary, width), 0, [], 0
        with NewFile(name) as out:
            for batch in batches:
                for rows in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                    ids = [encode(t) + end for t in texts(rows["text"])]
                    tokens += sum(map(len, ids)) // len(end)
                    keys = [(NO_ID if d is None else d).to_bytes(8, "little", signed=True) for d in rows["doc_id"].to_pylist()]
                    for frame in frames([k + i for k, i in zip(keys, ids)]):
                        offsets.append(at)
                        at += len(frame)
                        out.write(frame)
        with NewFile(f"{name}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [len(offsets)], "tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = staged(ordered.mapInArrow(write, "file string, records long, tokens long"), "record-files").where("records > 0")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_records(files: DataFrame, width: str) -> DataFrame:
    """Documents read back from the files: doc_id, start (tokens before it), ids (binary, ``width`` each)."""
    size = np.dtype(width).itemsize

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["first"].to_pylist()):
                store, path = filesystem(name)
                with store.open_input_stream(path, compression=None) as stream:
                    for parts in records(stream):
                        counts = np.array([len(p) // size - 8 // size for p in parts], np.int64)
                        keys = [int.from_bytes(p[:8], "little", signed=True) for p in parts]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array([None if k == NO_ID else k for k in keys], pa.int64()),
                            "start": start + np.cumsum(counts) - counts,
                            "ids": pa.array([p[8:] for p in parts], pa.binary()),
                        })
                        start += int(counts.sum())

    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def record_digests(read: DataFrame, width: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (over the ids as little-endian 32-bit integers)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(i, width).astype("<u4") for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "start": batch["start"],
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64()),
            })

    return read.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
