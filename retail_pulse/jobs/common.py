"""Shared defaults and helpers of the jobs."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..profiles import DEFAULT_COUNTRY_MAPPING
from ..sinks.report_table import SliceCount, ensure_report_table, partitioned_write, read_report, replace_slices
from ..session import work_dir
from ..sources.tables import SalesSources, read_table

DEFAULT_MONTH = dt.date(2024, 6, 1)
DEFAULT_COUNTRIES = ("ITA", "ESP")

RUN_LOG_SCHEMA = (
    "run_id string, month date, country string, success boolean, row_count bigint, "
    "started_at timestamp, finished_at timestamp, error string"
)

Slice = tuple[dt.date, str]


def sources(spark: SparkSession, source_dir: str) -> SalesSources:
    return SalesSources.load(spark, source_dir)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def report_location(spark: SparkSession, location: str | None) -> str:
    return location or work_dir(spark, "report")


def slice_filter(slices: list[SliceCount]) -> Column:
    if not slices:
        return F.lit(False)
    return reduce(
        lambda a, b: a | b,
        [(F.col("Mois") == F.lit(s.month)) & (F.col("Country") == F.lit(s.country)) for s in slices],
    )


def load_report(spark: SparkSession, rows: DataFrame, location: str) -> tuple[DataFrame, list[SliceCount]]:
    """Replace the slices of ``rows`` in the report table; return those slices read back."""
    ensure_report_table(spark, location)
    slices = replace_slices(spark, rows, location)
    return read_report(spark, location).where(slice_filter(slices)), slices


def archive_copy(spark: SparkSession, source_dir: str, location: str | None = None) -> str:
    """A writable copy of the archived report, laid out by month and country."""
    target = location or work_dir(spark, "report")
    partitioned_write(table(spark, source_dir, "report_archive"), target)
    return target


def record_attempts(spark: SparkSession, attempts: str, started: dt.datetime, outcome: dict[Slice, tuple[int, str | None]]) -> None:
    """Append one run to the run log at ``attempts``: rows loaded, and the error if there was one, per (month, country)."""
    run_id, finished = f"run_{uuid.uuid4().hex[:12]}", dt.datetime.now(dt.timezone.utc)
    rows = [(run_id, m, c, error is None, n, started, finished, error) for (m, c), (n, error) in outcome.items()]
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(attempts)


@contextmanager
def recorded(spark: SparkSession, attempts: str | None, months: Iterable[dt.date], countries: Iterable[str]) -> Iterator[list[SliceCount]]:
    """Record a load of the given slices at ``attempts``, if that is set; a failed load is recorded and raised.

    The load adds what it loaded to the list; slices without an entry there had no rows.
    """
    started, loaded = dt.datetime.now(dt.timezone.utc), []
    requested = [(m, c) for m in months for c in dict.fromkeys(countries)]
    try:
        yield loaded
    except Exception as error:
        if attempts:
            record_attempts(spark, attempts, started, {s: (0, str(error)) for s in requested})
        raise
    if attempts:
        rows = {(s.month, s.country): s.loaded for s in loaded}
        record_attempts(spark, attempts, started, {(m, c): (rows.get((m, DEFAULT_COUNTRY_MAPPING.get(c, c)), 0), None) for m, c in requested})
