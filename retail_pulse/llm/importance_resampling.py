"""Quality selection by importance resampling.

Two generative models over hashed word n-grams are counted: one of the labelled good documents, the
target, and one of the whole raw corpus. A document's log weight is the log ratio of its n-grams'
probabilities under the two. Adding Gumbel noise to the log weights and keeping the k largest draws k
documents without replacement, in proportion to their weights.

The corpus's model is counted over all documents, the target's over at most ``EXAMPLES`` labelled good ones,
so that their ids can be sent to every task and no text is shuffled. Each task adds up its own n-grams first;
what reaches the driver is two rows of ``buckets`` numbers whatever the corpus. The k-th largest key is
found by counting keys per range, not by sorting.

Null and empty texts have log weight zero. The noise depends on the document's id and the seed alone,
so a run can be repeated; repeated rows are drawn together or not at all. Without labelled good
documents, all log weights are zero and the draw is uniform. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_batches, staged, texts

BUCKETS = 1 << 14
# Labelled good documents that fit the target's model: tens of words for each of its buckets and more.
EXAMPLES = 20_000


class WordHashes(dict):
    """CRC-32 of each word, remembered; the memory starts afresh when it is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 19:
            self.clear()
        value = self[word] = zlib.crc32(word)
        return value


HASHES = WordHashes()


def ngram_buckets(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """Hash buckets of the text's words and word pairs; letter case counts, since shouting is a sign of quality."""
    words = text.encode().split()
    one = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return (np.concatenate([one * np.uint64(0x9E3779B97F4A7C15), two]) >> np.uint64(32)).astype(np.int64) % buckets


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> dict[bool, np.ndarray]:
    """N-gram counts of the target (True) and of the other documents (False)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {True: np.zeros(buckets, np.int64), False: np.zeros(buckets, np.int64)}
        for batch in batches:
            for text, target in zip(texts(batch["text"]), batch["target"].to_pylist()):
                total[target] += np.bincount(ngram_buckets(text, buckets), minlength=buckets)
        for target, counts in total.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"target": pa.array([target] * len(at), pa.bool_()), "bucket": at, "n": counts[at]})

    found = {True: np.zeros(buckets, np.int64), False: np.zeros(buckets, np.int64)}
    counted = docs.mapInArrow(count, "target boolean, bucket long, n long").groupBy("target", "bucket").agg(F.sum("n").alias("n"))
    for row in counted.collect():
        found[row["target"]][row["bucket"]] = row["n"]
    return found


def target_ids(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """good_id: the documents labelled good and not toxic; beyond ``examples``, an even draw by the hash of the id."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long"))
    present = docs.select("doc_id").join(good, "doc_id", "left_semi").distinct()
    return present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples).select(F.col("doc_id").alias("good_id"))


def log_weights(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS, examples: int = EXAMPLES) -> DataFrame:
    """doc_id and log_weight: how much likelier the text is under the target's model than under the corpus's."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    good = F.broadcast(target_ids(docs, labels, examples))
    marked = docs.join(good, F.col("doc_id") == F.col("good_id"), "left").select("text", F.col("good_id").isNotNull().alias("target"))
    counts = bucket_counts(marked, buckets)
    if not counts[True].any():
        return docs.select("doc_id", F.lit(0.0).alias("log_weight"))
    target, raw = counts[True] + 1, counts[True] + counts[False] + 1
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum())

    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "log_weight": [float(ratio[ngram_buckets(t, buckets)].sum()) for t in texts(batch["text"])]}

    return map_batches(docs, work, "doc_id long, log_weight double")


def kth_largest(values: DataFrame, column: str, k: int, parts: int = 4096) -> float:
    """The k-th largest value, by counting values in ever finer ranges around it."""
    low, high, _ = values.agg(F.min(column), F.max(column), F.count(column)).first()
    while low < high:
        width = (high - low) / parts
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(parts - 1)) if width else F.lit(0)
        ranges = values.where(F.col(column).between(low, high)).groupBy(place.alias("at")).agg(
            F.count(column).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for part in sorted(ranges, key=lambda r: -r["at"]):
            if part["n"] >= k:
                low, high = part["low"], part["high"]
                break
            k -= part["n"]
    return low


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: doc_id, log_weight, key (log weight plus noise) and selected.

    ``share`` of the documents is drawn; by default, the share of good ones among the labelled.
    """
    uniform = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    keyed = staged(log_weights(docs, labels, buckets).withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    if share is None:
        share = labels.where("quality is not null").agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0] or 0.0
    k = round(share * keyed.count())
    least = kth_largest(keyed, "key", k) if k else float("inf")
    return keyed.withColumn("selected", F.col("key") >= least)
