"""Near-duplicate documents by SimHash fingerprints compared in bit slices.

A fingerprint has bit b set when more than half of the document's shingle hashes have it set. Two
documents are linked when their fingerprints differ in at most ``radius`` bits; linked documents form
components, named after their smallest doc_id.

Equal fingerprints are grouped first, so copies never meet each other again. The 64 bits are cut into
``radius + 6`` blocks: two fingerprints within the radius agree on all but ``radius`` of them, so they
share at least one bucket among the choices of blocks to ignore. With a radius of 2 a bucket fixes 48
bits and can hold at most 65,536 different fingerprints, however many documents there are. Inside the
buckets, fingerprints are stored as vertical bit planes and compared many at a time.

Null and empty texts have fingerprint zero and are linked like any other. Repeated rows stay, each
with the same result. An empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.identity import connected_components
from .common import map_batches, staged, texts, without

BITS = 64
# Fingerprints compared in one go; a bucket is never cut.
LANES = 1 << 17


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of all word shingles; A-Z are lower-cased, words end at ASCII white space."""
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(seed)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(bits), 255):  # at most 255 ones fit into a byte
        ones += bits[at : at + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(bits), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long)."""

    def work(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(t, shingle) for t in texts(batch["text"])], np.uint64)
        return {"doc_id": batch["doc_id"], "bits": found.view(np.int64)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, bits long")


def near_pairs(prints: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within ``radius`` bits, inside consecutive buckets of the given sizes (largest first).

    Plane b is one long integer that holds bit b of every fingerprint. Shifting a plane by s compares
    each fingerprint with the one s places on, all at once; a carry-save counter per lane adds up the
    differing bits and starts so that it overflows exactly beyond the radius. The comparison ends as
    soon as every lane has overflowed.
    """
    total = int(sizes.sum())
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = [int.from_bytes(np.packbits(bits[:, b], bitorder="little").tobytes(), "little") for b in range(BITS)]
    after = np.repeat(np.cumsum(sizes), sizes) - np.arange(total)  # places left in the bucket, this one included
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    left, right, held = [], [], total
    for step in range(1, int(sizes.max(initial=0))):
        live = int(sizes[sizes > step].sum())
        if live < held // 2:
            planes, held = [p & ((1 << live) - 1) for p in planes], live
        lanes = int.from_bytes(np.packbits(after[:live] > step, bitorder="little").tobytes(), "little")
        counters, over = [lanes if start >> b & 1 else 0 for b in range(width)], 0
        for plane in planes:
            carry = (plane ^ plane >> step) & lanes
            for b in range(width):
                counters[b], carry = counters[b] ^ carry, counters[b] & carry
            over |= carry
            if over == lanes:
                break
        near = lanes & ~over
        if near:
            at = np.flatnonzero(np.unpackbits(np.frombuffer(near.to_bytes(live // 8 + 1, "little"), np.uint8), bitorder="little"))
            left.append(at)
            right.append(at + step)
    none = np.zeros(0, np.int64)
    return np.concatenate(left or [none]), np.concatenate(right or [none])


def smallest_reachable(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest index it is connected with."""
    label = np.arange(count)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def links(groups: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all nodes whose ``bits`` differ in at most ``radius`` places.

    Within a bucket only a spanning set of links is returned, never all pairs.
    """
    blocks = radius + 6
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for ignored in combinations(range(blocks), radius):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks) if i not in ignored)
        masks.append(mask - (1 << BITS) if mask >> BITS - 1 else mask)
    buckets = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("kept"))
                        for i, m in enumerate(masks)])
    dealt = groups.select("node", "bits", F.explode(buckets).alias("b")).select("b.choice", "b.kept", "node", "bits")

    def compare(rows: pa.Table) -> pa.RecordBatch:
        prints, nodes = rows["bits"].to_numpy().view(np.uint64), rows["node"].to_numpy()
        starts = bucket_starts(rows)
        sizes = np.diff(np.append(starts, len(prints)))
        order = np.argsort(-sizes, kind="stable")
        order = order[: int((sizes > 1).sum())]
        take = np.concatenate([np.arange(starts[i], starts[i] + sizes[i]) for i in order] or [np.zeros(0, np.int64)])
        label = smallest_reachable(len(take), *near_pairs(prints[take], sizes[order], radius))
        moved = np.flatnonzero(label != np.arange(len(take)))
        return pa.RecordBatch.from_pydict({"a": nodes[take[moved]], "b": nodes[take[label[moved]]]})

    def bucket_starts(rows: pa.Table) -> np.ndarray:
        choice, kept = rows["choice"].to_numpy(), rows["kept"].to_numpy()
        return np.flatnonzero(np.concatenate([[True], (choice[1:] != choice[:-1]) | (kept[1:] != kept[:-1])]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, new]).combine_chunks() if held else new
            if len(held) >= LANES and (last := int(bucket_starts(held)[-1])):  # the last bucket may go on
                yield compare(held.slice(0, last))
                held = held.slice(last)
        if held:
            yield compare(held)

    return dealt.repartition("choice", "kept").sortWithinPartitions("choice", "kept").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id (smallest doc_id reachable)."""
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    groups = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    roots = connected_components(links(groups.where("node is not null"), radius))
    classes = groups.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents without those that have a near copy with a smaller doc_id.

    All columns stay, and so do documents without a doc_id.
    """
    return without(docs, near_duplicates(docs, shingle, radius).where("component_id < doc_id").select("doc_id"))
