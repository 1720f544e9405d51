"""Documents that contain passages of a benchmark, found by a prefix-filtered set join.

Every run of ``window`` consecutive words of a benchmark item is a window; a shorter item is one
window. A window is the set of its word shingles. To contain a window, a text must contain all of
them, so it is enough to look for one: the shingle that is rarest in the whole corpus is the window's
prefix. Documents and windows are joined on it. The prefix's place inside the window fixes where the
window would have to start; starts before the text's first word or without room after them are dropped,
and the rest is compared word for word.

Documents are read twice, however large the benchmark is: once to count its shingles, once to find the
prefixes. Tables of at most 2^MOST_BITS bits tell the tasks which shingles matter; a larger benchmark
fills them more, which lets more candidates into the joins but loses none. Texts themselves are never
shuffled, only the words around a prefix.

Null and empty texts have no words. Items without words have no windows; equal texts under several item
ids each count. The passages of an item without an id count as hits, but it cannot be listed. Repeated
document rows stay. Extra columns are carried along only by ``uncontaminated``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import byte_slices, map_batches, staged, without
from .repeated_passages import mixed

SHINGLE = 3
# Size of a table of marked shingles, as a power of two.
MOST_BITS = 28
# Text bytes that are split into words at a time.
SLICE_BYTES = 1 << 20
BLANK = 32
# Words are runs of 0-9, a-z and all characters beyond ASCII; A-Z are lower-cased.
WORD_BYTES = np.frombuffer(bytes(c if c > 127 or chr(c).isalnum() else BLANK for c in range(256)).lower(), np.uint8)
# Random factors of a byte's value and its place in a word; blanks count nothing.
VALUES, PLACES = np.random.default_rng(3).integers(1, 1 << 63, (2, 4096), np.uint64)
VALUES = np.where(np.arange(256) == BLANK, 0, VALUES[:256]).astype(np.uint64)


@dataclass
class Words:
    """The words of several texts in a row."""

    data: np.ndarray  # the texts' bytes, lower-cased, with blanks between words
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # each text's first word, and the number of all words
    hashes: np.ndarray

    def joined(self, low: int, high: int) -> str:
        """Words ``low`` to ``high`` (exclusive) with single spaces between them."""
        return b" ".join(self.data[self.starts[low] : self.ends[high - 1]].tobytes().split()).decode()

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words within a text."""
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))
        at = np.flatnonzero(room >= size)
        key = self.hashes[at] + np.uint64(size)
        for i in range(1, size):
            key = mixed(key) + self.hashes[at + i]
        return at, mixed(key)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):  # some words at a time, so that long texts need little memory
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        part, begin = data[starts[at] : ends[end - 1]], starts[at:end] - starts[at]
        place = np.arange(len(part)) - np.repeat(begin, np.diff(np.append(begin, len(part))))
        out[at:end] = np.add.reduceat(VALUES[part] * PLACES[place % len(PLACES)], begin)
        at = end
    return out


def words_of(column: pa.Array) -> Words:
    column = pc.fill_null(column, "")
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = WORD_BYTES[np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]]
    bounds -= bounds[0]
    word, edge = np.zeros(len(data) + 2, bool), np.zeros(len(data) + 1, bool)
    word[1:-1], edge[bounds] = data != BLANK, True
    starts = np.flatnonzero(word[1:] & (edge | ~word[:-1]))
    ends = np.flatnonzero(word[:-1] & (edge | ~word[1:]))
    return Words(data, starts, ends, np.searchsorted(starts, bounds), word_hashes(data, starts, ends))


def benchmark_shingles(benchmark: DataFrame, window: int) -> DataFrame:
    """One row per shingle of an item: item, passage (its text), at, size and shingle; and the window that starts there, if any."""

    def work(batch: pa.RecordBatch) -> dict:
        out = {c: [] for c in ("item", "passage", "at", "size", "shingle", "words")}
        words = words_of(batch["text"])
        keys = {k: dict(zip(*(a.tolist() for a in (at, key.view(np.int64))))) for k in range(1, min(SHINGLE, window) + 1) for at, key in [words.shingles(k)]}
        for item, text, low, high in zip(batch["item"].to_pylist(), batch["text"].to_pylist(), words.first.tolist(), words.first[1:].tolist()):
            size, length = min(SHINGLE, window, high - low), min(window, high - low)
            passage = hashlib.sha256(text.encode()).hexdigest()
            for at in range(low, high - size + 1) if size else ():
                row = (item, passage, at - low, size, keys[size][at], words.joined(at, at + length) if at + length <= high else None)
                for values, value in zip(out.values(), row):
                    values.append(value)
        return out

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null").distinct()
    return map_batches(items, work, "item string, passage string, at int, size int, shingle long, words string", rows=200)


def marked(shingles: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that every shingle of the table passes, and few others; tasks get it as a table of bits."""
    bits = min(MOST_BITS, max(15, shingles.count().bit_length() + 5))
    place = F.shiftrightunsigned("shingle", 64 - bits) + 1
    table = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for row in shingles.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator():
        table[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    shared = shingles.sparkSession.sparkContext.broadcast(table.ravel())

    def known(keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - bits)
        return (shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    return known


def shingle_counts(docs: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """How often all documents have each of the shingles; a few others are counted as well."""
    known = marked(shingles)

    def work(batch: pa.RecordBatch) -> dict:
        found = [np.zeros(0, np.uint64)]
        for part in byte_slices(batch, SLICE_BYTES):
            words = words_of(part["text"])
            for size in sizes:
                _, keys = words.shingles(size)
                found.append(keys[known(keys)])
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        return {"shingle": keys.view(np.int64), "n": counts}

    return map_batches(docs.select("text"), work, "shingle long, n long", rows=10000).groupBy("shingle").agg(F.sum("n").alias("n"))


def windows_by_prefix(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """The benchmark's windows as item, words, size (of the shingles), prefix shingle and its offset in the window.

    Windows with a shingle that no document has are left out.
    """
    shingles = staged(benchmark_shingles(benchmark, window), "benchmark-shingles")
    sizes = sorted(r[0] for r in shingles.select("size").distinct().collect())
    counted = shingles.join(shingle_counts(docs, shingles, sizes), "shingle", "left")
    inside = Window.partitionBy("item", "passage").orderBy("at").rowsBetween(0, window - min(SHINGLE, window))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "at")).over(inside)
    found = counted.withColumn("prefix", rarest).where("words is not null and prefix.n > 0")
    return staged(found.select("item", "words", "size", F.col("prefix.shingle").alias("shingle"), (F.col("prefix.at") - F.col("at")).alias("offset")).distinct(), "benchmark-windows")


def prefix_matches(docs: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Per document its doc_id, n_words and, where it has prefix shingles, its text's digest and the words around them."""
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    known = marked(windows.select("shingle").distinct())

    def work(batch: pa.RecordBatch) -> dict:
        counts, digests, matches = [], [], []
        for part in byte_slices(batch, SLICE_BYTES):
            words = words_of(part["text"])
            found: dict[int, list] = {}
            for size in sizes:
                reach = window - size if size == min(SHINGLE, window) else 0  # shorter shingles are whole windows
                at, keys = words.shingles(size)
                let_in = known(keys)
                at, keys = at[let_in], keys[let_in].view(np.int64)
                text = np.searchsorted(words.first, at, "right") - 1
                low, high = np.maximum(at - reach, words.first[text]), np.minimum(at + size + reach, words.first[text + 1])
                for t, a, key, lo, hi, first in zip(*(c.tolist() for c in (text, at, keys, low, high, words.first[text]))):
                    found.setdefault(t, []).append({"shingle": key, "at": a - first, "first": lo - first, "around": words.joined(lo, hi)})
            counts.append(np.diff(words.first))
            digests += [hashlib.sha256(part["text"][t].as_py().encode()).hexdigest() if t in found else None for t in range(part.num_rows)]
            matches += [found.get(t) for t in range(part.num_rows)]
        return {"doc_id": batch["doc_id"], "n_words": np.concatenate(counts) if counts else [], "digest": digests, "matches": matches}

    return staged(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work,
                              "doc_id long, n_words long, digest string, matches array<struct<shingle:long,at:int,first:int,around:string>>"), "prefix-matches")


def occurrences(matched: DataFrame, windows: DataFrame) -> DataFrame:
    """Windows that occur in a text: its digest, the first word's place, the number of words, and the words."""
    places = matched.where("digest is not null").select("digest", F.inline("matches"))
    begin = F.col("at") - F.col("offset") - F.col("first")
    length = F.size(F.split("words", " "))
    there = F.array_join(F.slice(F.split("around", " "), F.greatest(begin, F.lit(0)) + 1, length), " ")
    found = places.join(windows.select("shingle", "offset", "words").distinct(), "shingle").where((begin >= 0) & (there == F.col("words")))
    return staged(found.select("digest", (F.col("at") - F.col("offset")).alias("start"), length.alias("length"), "words").distinct(), "benchmark-hits")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside an occurring window), items (ids, sorted), contaminated."""
    windows = windows_by_prefix(docs, benchmark, window)
    matched = prefix_matches(docs, windows, window)
    hits = occurrences(matched, windows)
    end = F.col("start") + F.col("length")
    before = F.max(end).over(Window.partitionBy("digest").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    spans = hits.groupBy("digest", "start").agg(F.max("length").alias("length"))
    covered = spans.select("digest", F.greatest(end - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0)).alias("new")).groupBy("digest").agg(F.sum("new").alias("n_hit"))
    named = hits.select("digest", "words").distinct().join(windows.where("item is not null").select("words", "item").distinct(), "words").groupBy(
        "digest").agg(F.sort_array(F.collect_set("item")).alias("items"))
    leaks = staged(covered.join(named, "digest", "left"), "leaks")
    rows = matched.drop("matches")
    # Documents without any match have no digest and need no join.
    judged = rows.where("digest is not null").join(leaks, "digest", "left").unionByName(rows.where("digest is null"), allowMissingColumns=True)
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return judged.select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"))


def contamination_digests(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined ids) and contaminated."""
    return contamination(docs, benchmark, window).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def uncontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no window of the benchmark, with all their columns.

    Each is judged by its text alone, so ids may be missing or repeated.
    """
    windows = windows_by_prefix(docs, benchmark, window)
    leaked = occurrences(prefix_matches(docs, windows, window), windows).select("digest").distinct()
    digest = "digest" + "_" * max(map(len, docs.columns))  # a name that no column has
    judged = docs.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    return without(judged, leaked.withColumnRenamed("digest", digest)).drop(digest)
