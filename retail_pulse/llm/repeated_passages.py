"""Removal of passages that repeat earlier text, byte for byte, anywhere in the corpus.

A byte is removed when it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document
with a smaller doc_id, or earlier in the same one. Finding such strings means sorting all suffixes of
the corpus far enough to see which share their first LENGTH bytes. The sort is built blockwise:

- A cover sample picks about 3 % of all positions: those whose GRAM-byte string has the smallest hash
  in some window of LENGTH bytes. Any two equal strings of LENGTH bytes hold a sampled position at the
  same distance from their start, which is what a difference cover guarantees for every pair.
- The suffixes in front of equal sampled strings form a bucket. Buckets are dealt out by Spark and
  sorted one after the other, so no task ever holds more than a few buckets.
- Inside a bucket, sampled positions are ranked once by the text after them and once by the text before
  them. Two suffixes that tie up to their sampled position are told apart by these ranks.

Most samples never need a rank: one that occurs once has no repeat, and one whose whole surroundings
occur earlier is a repeat as it stands. Repeats within one batch of documents are settled before the
shuffle, so a passage in millions of copies reaches its bucket only once per batch. Of a sampled string
with many different surroundings, a batch sends two to the string's own task, which is enough to know
there that there are several, and deals the others out by their surroundings. Where more than
CROWD different surroundings share a sampled string, as at the edges of a very common passage, their
strings of LENGTH bytes are dealt out one by one instead, each to a bucket of its own.

Null and empty texts have nothing to remove. Rows that share a doc_id must be copies and count as one
document; rows without a doc_id are left as they are. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import byte_slices, map_batches, staged, texts

LENGTH, GRAM = 100, 32
# Bytes before a sampled position that a repeated string can reach back.
REACH = LENGTH - GRAM
# Surroundings ranked at a time, which is also the most that one sampled string may gather.
CROWD = 1 << 16
# Text bytes that are cut at a time.
CUT_BYTES = 4 << 20
# What is known of a sampled position before the shuffle: nothing, that it is a repeat, or that its gram has other surroundings.
OPEN, SETTLED, SPREAD = 0, 1, 2
# Surroundings of a gram that a batch sends to the gram's own task.
WITNESSES = 2
BASE = 0x9E3779B97F4A7C15
RANDOM = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(count: int) -> list[np.ndarray]:
    """The first powers of the hash's base and of its inverse."""
    if len(POWERS[0]) < count:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(2 * count, base, np.uint64)
            steps[0] = 1
            POWERS[i] = np.multiply.accumulate(steps)
    return POWERS


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def extreme(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every window of ``width`` values, by doubling."""
    out, span = values, 1
    while 2 * span <= width:
        out, span = pick(out[:-span], out[span:]), 2 * span
    rest = width - span
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def samples(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions of a text with hashes of their GRAM bytes and of all that a repeat can reach."""
    n = len(data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(RANDOM[data] * up[:n], out=sums[1:])
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * down[: n - GRAM + 1])
    width = REACH + 1
    least = extreme(np.minimum, grams, width)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(extreme(np.maximum, np.concatenate([edge, least, edge]), width) == grams)
    low, high = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, n)
    around = mixed((sums[high] - sums[low]) * down[low] + (at - low).astype(np.uint64))
    return at, grams[at], around


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it in any column."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = reduce(np.logical_or, (c[1:] != c[:-1] for c in columns))
    return new


def repeats(new: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """True for rows of a run that lie at another place than the run's first row."""
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (doc != doc[first]) | (at != at[first])


def sampled_positions(docs: DataFrame) -> DataFrame:
    """One row per sampled position: gram, around, doc_id, at, and what is known of it.

    Settled rows get a gram of their own, so that they spread evenly over the tasks.
    """

    def work(batch: pa.RecordBatch) -> dict:
        found = [samples(np.frombuffer(t.encode(), np.uint8)) for t in texts(batch["text"])]
        doc = np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found])
        at, gram, around = (np.concatenate([f[i] for f in found]) for i in range(3))
        order = np.lexsort((at, doc, around, gram))
        doc, at, gram, around = doc[order], at[order], gram[order], around[order]
        key, surroundings = run_starts(gram), run_starts(gram, around)
        settled = repeats(surroundings, doc, at)
        place = np.cumsum(surroundings)
        place -= np.maximum.accumulate(np.where(key, place, 0))  # of the surroundings within their gram
        known = np.where(settled, SETTLED, np.where(place >= WITNESSES, SPREAD, OPEN)).astype(np.int8)
        gram[settled] = mixed(doc[settled].astype(np.uint64) * np.uint64(BASE) + at[settled].astype(np.uint64))
        return {"gram": gram.view(np.int64), "around": np.where(settled, 0, around).view(np.int64),
                "doc_id": doc, "at": at.astype(np.int32), "known": known}

    docs = docs.where("doc_id is not null").select("doc_id", "text")
    return map_batches(docs, work, "gram long, around long, doc_id long, at int, known byte", rows=4000)


def sorted_out(positions: DataFrame) -> DataFrame:
    """Sampled positions that are repeats (gram is null) or share their gram with different surroundings.

    A row is judged by the rows before it and, if it is the first of its gram, by the next surroundings;
    so only one row has to wait, however often a gram occurs.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # first row of the last surroundings; single: no others of its gram so far
        for batch in batches:
            if not batch.num_rows:
                continue
            names = ("gram", "around", "doc_id", "at")
            gram, around, doc, at = (batch[c].to_numpy() for c in names)
            known = batch["known"].to_numpy()
            single = True
            if waiting:
                row, single = waiting
                gram, around, doc, at = (np.concatenate([[x], c]).astype(c.dtype) for x, c in zip(row, (gram, around, doc, at)))
                known = np.concatenate([[OPEN], known])
            settled = known == SETTLED
            key, surroundings = run_starts(gram) | settled, run_starts(gram, around) | settled
            repeated = settled | repeats(surroundings, doc, at)
            group = np.cumsum(key) - 1
            several = (np.bincount(group, surroundings) > 1) | (np.bincount(group, known == SPREAD) > 0)
            several[0] |= not single
            disputed = surroundings & several[group] & ~settled
            if waiting and not single:
                disputed[0] = False  # returned with an earlier batch
            last = int(np.flatnonzero(surroundings)[-1])
            waiting = None if settled[last] else ((gram[last], around[last], doc[last], at[last]), not several[group[last]])
            out = repeated | disputed
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc[out], "at": at[out], "gram": pa.array(gram[out], pa.int64(), mask=~disputed[out])})

    dealt = positions.repartition("gram", F.when(F.col("known") == SPREAD, F.col("around"))).sortWithinPartitions("gram", "around", "doc_id", "at")
    return dealt.mapInArrow(work, "doc_id long, at int, gram long")


def short_hash(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def surroundings(asked: DataFrame) -> DataFrame:
    """The text before and after each disputed position, cut at the reach of a repeat.

    Crowded positions give a row for every string around them instead. Strings that an earlier document
    of the batch has are settled: their ``before`` is null and they spread evenly over the tasks.
    """

    def work(batch: pa.RecordBatch) -> dict:
        rows, seen = [], {}
        asked = [r for r in zip(batch["doc_id"].to_pylist(), texts(batch["text"]), batch["asked"].to_pylist()) if r[2]]
        for doc, text, asks in sorted(asked, key=lambda r: r[0]):
            data = text.encode()
            for at, gram in sorted((a["at"], a["gram"]) for a in asks if not a["crowded"]):
                rows.append((gram, doc, at, data[max(0, at - REACH) : at], data[at : at + LENGTH]))
            starts = {s for a in asks if a["crowded"] for s in range(max(0, a["at"] - REACH), min(a["at"], len(data) - LENGTH) + 1)}
            for at in sorted(starts):
                part = data[at : at + LENGTH]
                if seen.setdefault(part, (doc, at)) == (doc, at):
                    rows.append((short_hash(part), doc, at, b"", part))
                else:
                    rows.append((short_hash(b"%d %d" % (doc, at)), doc, at, None, b""))
        return dict(zip(("gram", "doc_id", "at", "before", "after"), zip(*rows) if rows else [()] * 5))

    return map_batches(asked, work, "gram long, doc_id long, at int, before binary, after binary")


def shared_lengths(parts: list[bytes], width: int, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the parts within their grams, length shared with the part before in that order, own lengths."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8).reshape(-1, width)
    words = data.view(">u8").astype(np.uint64)
    order = np.lexsort((lengths, *words.T[::-1], gram))
    rows = data[order]
    differ = np.ones((len(parts), width + 1), bool)
    differ[1:, :width] = rows[1:] != rows[:-1]
    shared = np.argmax(differ, axis=1)
    shared[1:] = np.minimum(shared[1:], np.minimum(lengths[order][1:], lengths[order][:-1]))
    shared[run_starts(gram[order])] = -1
    return order, shared, lengths


def ranks(order: np.ndarray, shared: np.ndarray, length: int) -> np.ndarray:
    """A number per part that is equal for parts with the same first ``length`` bytes."""
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(shared < length)
    return out


def repeated_reach(gram: np.ndarray, doc: np.ndarray, at: np.ndarray, before: list[bytes], after: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For positions sorted by gram, document and place: how far before them repeated strings start.

    Returns the farthest and the nearest start; the nearest is larger where nothing repeats.
    """
    width = -(-REACH // 8) * 8
    left_order, left_shared, left = shared_lengths([b[::-1] for b in before], width, gram)
    right_order, right_shared, right = shared_lengths(after, -(-LENGTH // 8) * 8, gram)
    far, near = np.full(len(gram), -1, np.int64), np.full(len(gram), LENGTH, np.int64)
    for back in range(REACH + 1):
        usable = np.flatnonzero((left >= back) & (right >= LENGTH - back))
        key = ranks(left_order, left_shared, back)[usable] * (len(gram) + 1) + ranks(right_order, right_shared, LENGTH - back)[usable]
        order = np.argsort(key, kind="stable")
        usable = usable[order]
        found = usable[repeats(run_starts(key[order]), doc[usable], at[usable])] if len(usable) else usable
        far[found] = back
        near[found] = np.minimum(near[found], back)
    return far, near


def ranked(disputed: DataFrame, crowd: int) -> DataFrame:
    """Byte ranges (doc_id, low, high) of repeats around disputed positions, one bucket after the other."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        gram, doc, at = (rows[c].to_numpy() for c in ("gram", "doc_id", "at"))
        far, near = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        open_ = np.flatnonzero(rows["before"].is_valid().to_numpy())
        if len(open_):
            ranked = rows.take(open_)
            far[open_], near[open_] = repeated_reach(gram[open_], doc[open_], at[open_], ranked["before"].to_pylist(), ranked["after"].to_pylist())
        found = far >= 0
        return pa.RecordBatch.from_pydict({"doc_id": doc[found], "low": (at - far)[found].astype(np.int32), "high": (at - near + LENGTH)[found].astype(np.int32)})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            if len(held) > crowd and (last := int(np.flatnonzero(run_starts(held["gram"].to_numpy()))[-1])):
                yield settle(held.slice(0, last))
                held = held.slice(last)
            elif len(held) > crowd:  # so many are equal strings, and the first stands for all
                yield settle(held)
                held = held.slice(0, 1)
        if held:
            yield settle(held)

    return disputed.repartition("gram").sortWithinPartitions("gram", "doc_id", "at").mapInArrow(work, "doc_id long, low int, high int")


def with_repeats(docs: DataFrame, crowd: int = CROWD, name: str = "repeats") -> DataFrame:
    """The documents with a column ``name``: byte ranges, possibly overlapping and reaching over the text's ends."""
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    found = staged(sorted_out(sampled_positions(docs)), "sampled-repeats")
    open_ = found.where("gram is not null")
    crowds = open_.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("gram", F.lit(True).alias("crowded"))
    asks = open_.join(crowds, "gram", "left").groupBy("doc_id").agg(
        F.collect_list(F.struct("at", "gram", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("asked"))
    disputed = surroundings(docs.select("doc_id", "text").join(asks, "doc_id", "left"))
    whole = found.where("gram is null").select("doc_id", (F.col("at") - REACH).alias("low"), (F.col("at") + LENGTH).alias("high"))
    ranges = whole.unionByName(ranked(disputed, crowd)).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias(name))
    return docs.join(ranges, "doc_id", "left")


def kept_text(text: bytes, ranges: list[dict] | None) -> tuple[bytes, int]:
    """The bytes outside all ranges, and the number of removed runs."""
    if not ranges:
        return text, 0
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, np.clip([r["low"] for r in ranges], 0, len(text)), 1)
    np.add.at(edges, np.clip([r["high"] for r in ranges], 0, len(text)), -1)
    inside = np.cumsum(edges)[:-1] > 0
    return np.frombuffer(text, np.uint8)[~inside].tobytes(), int(run_starts(inside)[inside].sum())


def removal_digests(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and SHA-256 of the bytes kept."""

    def work(batch: pa.RecordBatch) -> dict:
        out = {"doc_id": batch["doc_id"], "n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
        for text, ranges in zip(texts(batch["text"]), batch["repeats"].to_pylist()):
            data = text.encode()
            kept, spans = kept_text(data, ranges)
            for name, value in zip(list(out)[1:], (len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest())):
                out[name].append(value)
        return out

    return map_batches(with_repeats(docs.select("doc_id", "text"), crowd), work,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of their texts; ``n_chars``, if there, follows the text.

    A character of which only some bytes are removed goes as a whole. A document of which nothing is
    left stays with an empty text.
    """
    ranges = "repeats" + "_" * max(map(len, docs.columns))  # a name that no column has
    marked = with_repeats(docs, name=ranges)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, CUT_BYTES):
                cut = [kept_text(t.encode(), r)[0].decode(errors="ignore") if r else t
                       for t, r in zip(part["text"].to_pylist(), part[ranges].to_pylist())]
                columns = {n: part[n] for n in part.schema.names if n != ranges} | {"text": pa.array(cut, pa.string())}
                yield pa.RecordBatch.from_pydict(columns)

    cut = marked.mapInArrow(work, marked.drop(ranges).schema)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)
