"""Phrases whose words belong together, per language, found with Misra-Gries summaries and exact counts.

A phrase is a run of two to ``LONGEST`` words inside a piece of text without punctuation. It counts when
it occurs at least ``least`` times. Cutting it in two and comparing its count with the counts of both
parts shows how much more often they meet than by chance; the weakest cut is the phrase's score.

The corpus has far more different phrases than fit anywhere, so its text is read twice:

- The first pass turns each phrase into a hash and deals the hashes over partitions. Every partition
  merges the tasks' counts into one Misra-Gries summary. The summary has more counters than the
  partition's mass (all occurrences dealt to it) divided by ``least``, so what it takes off a count stays
  below ``least`` and no frequent phrase is lost. The survivors are marked in a table of bits.
- The second pass counts, phrase by phrase and exactly, what the table lets through. Phrases that got in
  by chance drop out by their counts.

The table has a fixed largest size. A fuller one lets more rare phrases through to the second count,
which costs time but changes no result.

Null and empty texts have no words; a null language is ``und``. Repeated rows count each. An empty table
gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import byte_slices, staged, texts

LONGEST = 5
# A-Z are lower-cased; pieces end at these marks and at line ends, words at blanks and tabs.
MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")
# Text bytes and phrase hashes handled at a time, summary entries gathered between merges, and phrases counted before they are passed on.
TEXT_BYTES, HASHES, ENTRIES, PHRASES = 4 << 20, 1 << 22, 1 << 20, 1 << 19
# Phrase occurrences that a hash partition takes up, and the fewest partitions and most table bits (as powers of two).
MASS, FEWEST, MOST_BITS = 1 << 28, 8, 28
# Partitions of the exact count; each holds its share of the phrases that passed the table.
PARTS = 1 << 10
MIX = np.uint64(0xD6E8FEB86659FD93)


class Words:
    """A stretch of words in one language, as codes of its distinct words.

    The first ``seen`` words belong to the stretch before; phrases that end there have been counted.
    """

    def __init__(self, words: list[bytes], seen: int, seed: int):
        coded = pa.array(words, pa.binary()).dictionary_encode()
        self.codes, self.distinct, self.seen = coded.indices.to_numpy(), coded.dictionary.to_pylist(), seen
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.distinct), np.uint64, len(self.distinct))
        marks = np.array([w == b"." for w in self.distinct])[self.codes]
        places = np.where(marks, np.arange(len(words)), len(words))
        self.room = np.minimum.accumulate(places[::-1])[::-1] - np.arange(len(words))  # words up to the next mark
        self.hashes = hashes[self.codes]

    def longer(self, starts: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The phrases of ``size`` words that begin like the given ones, which are a word shorter."""
        fits = self.room[starts] >= size
        starts = starts[fits]
        mixed = (hashes[fits] ^ self.hashes[starts + size - 1]) * MIX
        return starts, (mixed ^ mixed >> np.uint64(29)) * MIX + np.uint64(size)

    def new(self, starts: np.ndarray, size: int) -> np.ndarray:
        return starts + size > self.seen


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """All words of the texts, language by language, in stretches of bounded size."""
    for batch in batches:
        for part in byte_slices(batch, TEXT_BYTES):
            by_language = defaultdict(list)
            for language, text in zip(part["lang"].to_pylist(), texts(part["text"])):
                by_language[language].append(text)
            for language, found in by_language.items():
                data = ".".join(found).encode().lower().translate(MARKS).replace(b".", b" . ")
                seed, last, at = xxhash.xxh64_intdigest(language), [], 0
                while at < len(data):
                    end = data.find(b" ", at + TEXT_BYTES)
                    end = len(data) if end < 0 else end
                    words = last + data[at:end].split()
                    if len(words) > len(last):
                        yield language, Words(words, len(last), seed)
                    last, at = words[1 - LONGEST :], end


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


class Summary:
    """Misra-Gries counters of one hash partition; ``taken`` is what each count may have lost."""

    def __init__(self):
        self.mass, self.taken = 0, 0
        self.keys, self.counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]

    def merge(self, capacity: int) -> None:
        keys, counts = summed(np.concatenate(self.keys), np.concatenate(self.counts))
        if len(keys) > capacity:
            off = int(np.partition(counts, -capacity - 1)[-capacity - 1])
            self.taken += off
            keys, counts = keys[counts > off], counts[counts > off] - off
        self.keys, self.counts = [keys], [counts]

    def add(self, keys: np.ndarray, counts: np.ndarray, least: int) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        if sum(map(len, self.keys)) > ENTRIES + 2 * self.capacity(least):
            self.merge(self.capacity(least))

    def capacity(self, least: int) -> int:
        return self.mass // least + 1

    def survivors(self, least: int) -> np.ndarray:
        """Keys that may have occurred ``least`` times, among them all that have."""
        self.merge(self.capacity(least))
        return self.keys[0][self.counts[0] + self.taken >= least]


def frequent_phrases(docs: DataFrame, least: int) -> tuple[np.ndarray, int]:
    """A table of bits that has every frequent phrase's bit set, and the number of hash bits that address it."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(FEWEST, (size // MASS).bit_length())
    bits = min(MOST_BITS, max(parts + 12, (size // least).bit_length() + 4))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for _, words in stretches(batches):
            starts, hashes = np.flatnonzero(words.room > 0), words.hashes[words.room > 0]
            for length in range(1, LONGEST + 1):
                starts, hashes = (starts, hashes) if length == 1 else words.longer(starts, hashes, length)
                held.append(hashes[words.new(starts, length)])
                total += len(held[-1])
            if total > HASHES:
                yield from dealt(held)
                held, total = [], 0
        yield from dealt(held)

    def dealt(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Per partition a row with its mass, and one with its hashes' next 32 bits and their counts."""
        if not held:
            return
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        part = (keys >> np.uint64(64 - parts)).astype(np.int64)
        low = (keys << np.uint64(parts) >> np.uint64(32)).astype(np.uint32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[: len(part)])
        rows = [(int(part[i]), int(counts[i:j].sum()), low[i:j].tobytes(), counts[i:j].astype(np.uint32).tobytes())
                for i, j in zip(first, [*first[1:], len(part)])]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows] * 2, pa.int32()), pa.array([r[1] for r in rows] + [None] * len(rows), pa.int64()),
             pa.array([None] * len(rows) + [r[2] for r in rows], pa.binary()), pa.array([None] * len(rows) + [r[3] for r in rows], pa.binary())],
            names=["part", "mass", "hashes", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, summary = None, Summary()
        for batch in batches:
            for part, mass, hashes, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if part != at:
                    if at is not None:
                        yield marked(at, summary)
                    at, summary = part, Summary()
                if hashes is None:
                    summary.mass += mass
                else:
                    summary.add(np.frombuffer(hashes, np.uint32), np.frombuffer(counts, np.uint32).astype(np.int64), least)
        if at is not None:
            yield marked(at, summary)

    def marked(part: int, summary: Summary) -> pa.RecordBatch:
        segment = np.zeros(1 << bits - parts, bool)
        segment[summary.survivors(least) >> np.uint32(32 - bits + parts)] = True
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": [np.packbits(segment, bitorder="little").tobytes()]})

    counted = docs.mapInArrow(count, "part int, mass long, hashes binary, counts binary")
    ordered = counted.repartition("part").sortWithinPartitions("part", F.col("hashes").isNotNull())
    table = np.zeros((1 << parts, 1 << bits - parts - 3), np.uint8)
    for part, segment in ordered.mapInArrow(summarise, "part int, bits binary").toLocalIterator():
        table[part] = np.frombuffer(segment, np.uint8)
    return table.ravel(), bits


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """lang, size (words), phrase and f for phrases of 1 to LONGEST words that occur ``least`` times.

    Rows of size 0 hold the number of all words of a language.
    """
    table, bits = frequent_phrases(docs, least)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def known(hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - bits)
        return (shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)  # by language; the empty phrase counts all words
        for language, words in stretches(batches):
            counts = found[language]
            starts, hashes = np.flatnonzero(words.room > 0), words.hashes[words.room > 0]
            counts[b""] += int(words.new(starts, 1).sum())
            ids = np.zeros(len(words.codes), np.int64)  # equal for equal phrases that start there
            for size in range(1, LONGEST + 1):
                if size > 1:
                    starts, hashes = words.longer(starts, hashes, size)
                let_in = known(hashes)
                starts, hashes = starts[let_in], hashes[let_in]
                if not len(starts):
                    break
                keys = ids[starts] << 32 | words.codes[starts + size - 1]
                _, first, ids[starts] = np.unique(keys, return_index=True, return_inverse=True)
                times = np.bincount(ids[starts[words.new(starts, size)]], minlength=len(first))
                for at, n in zip(starts[first[times > 0]].tolist(), times[times > 0].tolist()):
                    counts[b" ".join([words.distinct[c] for c in words.codes[at : at + size].tolist()])] += n
            if sum(map(len, found.values())) > PHRASES:
                yield from rows(found)
        yield from rows(found)

    def rows(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        """Per language and partition one row, with its phrases line by line and their counts."""
        parts = defaultdict(list)
        for language, counts in found.items():
            seed = xxhash.xxh32_intdigest(language)
            for phrase in counts:
                parts[xxhash.xxh32_intdigest(phrase, seed) % PARTS, language].append(phrase)
        yield pa.RecordBatch.from_arrays(
            [pa.array([part for part, _ in parts], pa.int32()), pa.array([language for _, language in parts], pa.string()),
             pa.array([b"\n".join(phrases) for phrases in parts.values()], pa.binary()),
             pa.array([[found[language][p] for p in phrases] for (_, language), phrases in parts.items()], pa.list_(pa.int64()))],
            names=["part", "lang", "phrases", "counts"])
        found.clear()

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts = None, Counter()
        for batch in batches:
            for part, language, phrases, found in zip(*(c.to_pylist() for c in batch.columns)):
                if (part, language) != at:
                    yield frequent(at, counts)
                    at, counts = (part, language), Counter()
                for phrase, n in zip(phrases.split(b"\n"), found):
                    counts[phrase] += n
        yield frequent(at, counts)

    def frequent(at: tuple[int, str] | None, counts: Counter) -> pa.RecordBatch:
        kept = {p: n for p, n in counts.items() if n >= least or not p}
        return pa.RecordBatch.from_arrays(
            [pa.array([at and at[1]] * len(kept), pa.string()), pa.array([p.count(b" ") + 1 if p else 0 for p in kept], pa.int32()),
             pa.array(kept, pa.binary()).cast(pa.string()), pa.array(kept.values(), pa.int64())], names=["lang", "size", "phrase", "f"])

    found = docs.mapInArrow(count, "part int, lang string, phrases binary, counts array<long>")
    return found.repartition("part").sortWithinPartitions("part", "lang").mapInArrow(total, "lang string, size int, phrase string, f long")


def scored(candidates: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The candidates with l, r, n and score of their weakest cut."""
    cut = F.expr("explode(sequence(1, size - 1))").alias("k")
    cuts = candidates.select("lang", "phrase", "a", "size", cut).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    exact = "cast({} as decimal(19,0))".format
    score = F.expr(f"(1000 * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("w")
    return cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang").groupBy(
        "lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "w.l", "w.r", "n", "w.score")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases by score: lang, rank, phrase, a (its count), l and r (its parts'), n (all words), score.

    A phrase that only ever occurs inside one longer phrase is left out in favour of the longer one.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = staged(phrase_counts(docs, least), "phrase-counts")
    totals = staged(found.where("size = 0").select("lang", F.col("f").alias("n")).coalesce(1), "word-totals")
    counts = found.where("size > 0")
    candidates = counts.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"))
    inside = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    longer = candidates.where("size > 2").select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    own = candidates.join(longer, ["lang", "phrase"], "left").where("most is null or most < a").drop("most")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored(own, counts, totals).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
