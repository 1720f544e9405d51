"""Exact top-k search by inner product over norm-sorted vectors.

Components are first turned into integers, floor(scale * x), so scores are exact. All vectors are then
rotated onto the principal axes of the corpus, which moves most of their length into the first
coordinates, and are sorted by descending length. A query stops as soon as its own length times that
of the next vectors can no longer reach its k-th best score. For the vectors before that, the product
of the first coordinates plus the product of the remaining lengths (Cauchy-Schwarz) bounds the score;
only vectors whose bound still reaches the k-th best score are multiplied out, in integers.

Queries are kept in the shared work folder. Every task holds some of its vectors at a time and reads the
queries past them block by block, so neither a task nor the driver ever holds all queries. The longest
vectors are searched first and give every query a starting bound, so that later tasks return only
vectors that can still count.

Vectors that are null or hold null or non-finite components take no part. Equal scores go to the smaller
vec_id. Repeated rows are separate candidates but one query; a query leaves out all rows with its own vec_id.
Vectors of different lengths are an error. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import filesystem, map_batches, staged

# Queries compared at a time, and vectors searched first for starting bounds.
QUERIES, LONGEST = 4096, 4096
# Vectors compared at a time, and the share of the axes that partial sums cover.
BLOCK, LEADING = 1024, 0.25
# Bytes of vectors that a task holds while it reads the queries.
HELD_BYTES = 32 << 20


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id, v (floor(scale * x) as 64-bit integers, packed) and squared length, for usable vectors."""

    def work(batch: pa.RecordBatch) -> dict:
        ids, packed, squares = [], [], []
        for i, values in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist()):
            if i is None or not values or None in values or not np.isfinite(values).all():
                continue
            v = np.floor(scale * np.array(values, np.float64)).astype(np.int64)
            ids.append(i)
            packed.append(v.tobytes())
            squares.append(int(v @ v))
        return {"vec_id": ids, "v": packed, "square": squares}

    return map_batches(vectors.select(F.col("vec_id").cast("long"), "embedding"), work, "vec_id long, v binary, square long")


def matrix(packed: list[bytes]) -> np.ndarray:
    if len(set(map(len, packed))) > 1:
        raise ValueError("the vectors have different numbers of components")
    return np.frombuffer(b"".join(packed), np.int64).reshape(len(packed), -1)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthogonal axes by falling share of the corpus's length, from summed second moments."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                v = matrix(batch["v"].to_pylist()).astype(np.float64)
                total = v.T @ v + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"m": [total.tobytes()]})

    total = None
    for row in vectors.select("v").mapInArrow(moments, "m binary").toLocalIterator():
        part = np.frombuffer(row[0], np.float64)
        if total is not None and len(part) != len(total):
            raise ValueError("the vectors have different numbers of components")
        total = part if total is None else total + part
    if total is None:
        return np.zeros((0, 0))
    size = int(len(total) ** 0.5)
    return np.linalg.svd(total.reshape(size, size))[0]


class Queries:
    """A block of queries with the best candidates found so far."""

    def __init__(self, rows: pa.RecordBatch, axes: np.ndarray, k: int):
        self.ids = rows["vec_id"].to_numpy()
        self.exact = matrix(rows["v"].to_pylist())
        self.k, self.lead = k, max(1, int(len(axes) * LEADING))
        self.axes = axes
        self.head, self.rest = self.rotated(self.exact)
        self.length = np.linalg.norm(self.exact.astype(np.float64), axis=1)
        self.least = np.full(len(self.ids), -np.inf)  # k-th best score known

    def rotated(self, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates on the principal axes, and the length of the rest."""
        turned = exact.astype(np.float64) @ self.axes
        return turned[:, : self.lead], np.linalg.norm(turned[:, self.lead :], axis=1)

    def search(self, blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query places, vec_ids and scores that belong to the k best of these blocks and reach ``least``, which rises."""
        least = self.least
        best = (np.zeros(0, np.int64),) * 3
        for ids, exact in blocks:
            longest = np.sqrt((exact.astype(np.float64) ** 2).sum(axis=1).max(initial=0))
            slack = 1e-9 * self.length * longest + 1e-6  # of the rounding in the rotation
            live = np.flatnonzero(self.length * longest + slack >= least)
            if not len(live):
                continue
            head, rest = self.rotated(exact)
            bound = self.head[live] @ head.T + np.outer(self.rest[live], rest) + slack[live, None]
            q, c = np.nonzero((bound >= least[live, None]) & (self.ids[live, None] != ids))
            q = live[q]
            score = np.concatenate([np.einsum("ij,ij->i", self.exact[q[i : i + BLOCK]], exact[c[i : i + BLOCK]])
                                    for i in range(0, len(q), BLOCK)] or [best[2]])
            keep = score >= least[q]
            found = [np.concatenate(x) for x in zip(best, (q[keep], ids[c[keep]], score[keep]))]
            order = np.lexsort((found[1], -found[2], found[0]))
            found = [x[order] for x in found]
            rank = np.arange(len(order)) - np.searchsorted(found[0], found[0])
            best = tuple(x[rank < self.k] for x in found)
            last = rank == self.k - 1
            least[found[0][last]] = np.maximum(least[found[0][last]], found[2][last])
        return best


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for rows in (batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)):
            yield rows["vec_id"].to_numpy(), matrix(rows["v"].to_pylist())


def held(blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """The blocks in groups of about HELD_BYTES."""
    group, size = [], 0
    for ids, exact in blocks:
        group.append((ids, exact))
        size += exact.nbytes
        if size >= HELD_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def with_starting_bounds(asked: DataFrame, longest: DataFrame, axes: np.ndarray, k: int) -> DataFrame:
    """The queries with ``least``, their k-th best score among the longest vectors."""
    rows = longest.select("vec_id", "v").collect()
    first = [(np.array([r["vec_id"] for r in part], np.int64), matrix([r["v"] for r in part]))
             for part in (rows[i : i + BLOCK] for i in range(0, len(rows), BLOCK))]

    def work(batch: pa.RecordBatch) -> dict:
        if not batch.num_rows:
            return {"vec_id": [], "v": [], "least": []}
        queries = Queries(batch, axes, k)
        queries.search(iter(first))
        return {"vec_id": batch["vec_id"], "v": batch["v"], "least": queries.least}

    return map_batches(asked, work, "vec_id long, v binary, least double", QUERIES)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k highest inner products."""
    numbers = integer_vectors(vectors, scale)
    by_size = [F.desc("square"), "vec_id"]
    sorted_vectors = staged(numbers.repartitionByRange(*by_size).sortWithinPartitions(*by_size), "vectors")
    axes = principal_axes(sorted_vectors)
    asked = sorted_vectors.where(is_query).select("vec_id", "v").distinct()
    asked = asked.repartition(asked.count() // QUERIES + 1)
    longest = sorted_vectors.orderBy(*by_size).limit(LONGEST)
    files, block = staged(with_starting_bounds(asked, longest, axes, k), "queries").inputFiles(), QUERIES

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = {}  # of each block of queries, so that later vectors meet the bounds that earlier ones raised
        for group in held(by_length(batches)):
            for file in files:
                store, path = filesystem(file)
                with store.open_input_file(path) as source:
                    for place_in_file, rows in enumerate(pq.ParquetFile(source).iter_batches(block)):
                        queries = Queries(rows, axes, k)
                        queries.least = least.setdefault((file, place_in_file), rows["least"].to_numpy().copy())
                        place, ids, score = queries.search(iter(group))
                        yield pa.RecordBatch.from_pydict({"query_id": queries.ids[place], "vec_id": ids, "score": score})

    found = sorted_vectors.select("vec_id", "v").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
