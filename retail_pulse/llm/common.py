"""Pieces that several text operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from ..session import work_dir


def texts(column: pa.ChunkedArray | pa.Array) -> list[str]:
    """The column's strings; a null text is an empty one."""
    return ["" if t is None else t for t in column.to_pylist()]


def byte_slices(batch: pa.RecordBatch, size: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices whose ``column`` holds about ``size`` bytes; a longer value is a slice of its own."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, end - at)
        at = end


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, rows: int = 2000) -> DataFrame:
    """Apply ``work`` to slices of at most ``rows`` rows; it returns the output columns of ``schema``.

    Slicing keeps a worker's memory at a few thousand texts, whatever the session's batch size.
    """
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                out = work(batch.slice(at, rows))
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in fields], schema=fields)

    return df.mapInArrow(run, schema)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, which cuts the lineage."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, left_out: DataFrame) -> DataFrame:
    """The documents that match no row of ``left_out`` in all its columns, nulls included.

    The rows to leave out are written first, so Spark knows their size: it sends a few to every task, and
    shuffles the documents only for many.
    """
    left_out = staged(left_out.select(*[F.col(c).alias(f"left_out_{c}") for c in left_out.columns]), "left-out")
    same = reduce(and_, [docs[c.removeprefix("left_out_")].eqNullSafe(left_out[c]) for c in left_out.columns])
    return docs.join(left_out, same, "left_anti")


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The store behind ``uri`` (local, HDFS, S3 or GCS) and the path inside it."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


class NewFile:
    """Write a file under a temporary name and give it its own name only when it is complete.

    A repeated or lost task attempt therefore never leaves half a file under the final name.
    """

    def __init__(self, uri: str):
        self.store, self.path = filesystem(uri)
        self.store.create_dir(os.path.dirname(self.path), recursive=True)
        self.part = f"{self.path}.{uuid.uuid4().hex}.part"

    def __enter__(self):
        self.stream = self.store.open_output_stream(self.part, compression=None)
        return self.stream

    def __exit__(self, kind, *_):
        self.stream.close()
        if kind is None:
            self.store.move(self.part, self.path)
        else:
            self.store.delete_file(self.part)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
