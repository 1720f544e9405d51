"""The report table: a Parquet dataset partitioned by month and country.

Reloads replace whole (Mois, Country) partitions with dynamic partition
overwrite, so a slice is idempotently replaced and every other slice is left
as it was.  New rows are always materialised first in a staging folder under
the shared checkpoint folder; the target is then written from that copy, which
makes the load independent of the (possibly long) plan that produced the rows
and lets the same rows be counted before and after the load.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..profiles import DEFAULT_COUNTRY_MAPPING
from ..schemas import REPORT_COLUMNS, REPORT_FIELDS, REPORT_PARTITION_COLUMNS, REPORT_SCHEMA
from ..session import work_dir

log = logging.getLogger(__name__)


def _hadoop_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, location: str) -> bool:
    path, fs = _hadoop_path(spark, location)
    return bool(fs.exists(path))


def remove_own_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder this process created (staging copies only)."""
    path, fs = _hadoop_path(spark, location)
    if fs.exists(path):
        fs.delete(path, True)


def to_report_shape(df: DataFrame) -> DataFrame:
    """Columns taken by name into the 23-column order and types."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype, _ in REPORT_FIELDS])


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """The report table; partition columns are read last, so the order is restored."""
    return spark.read.schema(REPORT_SCHEMA).parquet(location).select(*REPORT_COLUMNS)


def _writer(df: DataFrame):
    laid_out = df.repartition(*REPORT_PARTITION_COLUMNS).sortWithinPartitions(*REPORT_PARTITION_COLUMNS, "Enseigne")
    return laid_out.write.partitionBy(*REPORT_PARTITION_COLUMNS)


def _same_slice(df: DataFrame, slices: DataFrame) -> DataFrame:
    """The rows of ``df`` whose slice is among ``slices``; a NULL month or country is a slice like any other."""
    same = reduce(and_, [df[c].eqNullSafe(slices[c]) for c in REPORT_PARTITION_COLUMNS])
    return df.join(slices, same, "left_semi")


def _slice_folder(spark: SparkSession, location: str, month: dt.date | None, country: str | None) -> str:
    """Where Spark keeps a slice's files, with its own names for NULL and escapes for special characters."""
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    values = zip(REPORT_PARTITION_COLUMNS, (None if month is None else str(month), country))
    return "/".join([location, *(names.getPartitionPathString(column, value) for column, value in values)])


def ensure_report_table(spark: SparkSession, location: str) -> None:
    """Create the empty partitioned report dataset if absent."""
    if not path_exists(spark, location):
        empty = spark.range(0).select(*[F.lit(None).cast(dtype).alias(name) for name, dtype, _ in REPORT_FIELDS])
        empty.write.partitionBy(*REPORT_PARTITION_COLUMNS).mode("errorifexists").parquet(location)


def ensure_named_table(spark: SparkSession, name: str, location: str | None = None) -> bool:
    """Create the report table ``name``, and its database, in the catalog if absent; tells whether it did."""
    if spark.catalog.tableExists(name):
        return False
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rpartition('.')[0]}")
    columns = ", ".join(f"{column} {dtype.simpleString()} COMMENT '{doc}'" for column, dtype, doc in REPORT_FIELDS)
    place = f"LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(REPORT_PARTITION_COLUMNS)}) {place}")
    return True


def load_named_table(spark: SparkSession, rows: DataFrame, name: str) -> None:
    """Replace the slices of ``rows`` in the catalog table ``name``; its other rows stay.

    Spark adds new partitions to the catalog as it writes them. It takes the overwrite mode of such loads
    from the session alone, so that is set for the time of the write.
    """
    copy, copy_location = stage_rows(spark, rows)
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "dynamic")
        by_name = copy.select(*spark.table(name).columns).repartition(*REPORT_PARTITION_COLUMNS)
        by_name.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(setting, before)
        remove_own_folder(spark, copy_location)


def partitioned_write(df: DataFrame, location: str, mode: str = "errorifexists") -> None:
    """Write report rows laid out by Mois then Country, sorted by Enseigne within each."""
    _writer(to_report_shape(df)).mode(mode).parquet(location)


def partition_counts(spark: SparkSession, location: str) -> DataFrame:
    return read_report(spark, location).groupBy("Mois", "Country").agg(F.count(F.lit(1)).alias("rows"))


def stage_rows(spark: SparkSession, rows: DataFrame, purpose: str = "staged") -> tuple[DataFrame, str]:
    """Materialise ``rows`` once in a fresh folder under the checkpoint folder."""
    location = work_dir(spark, purpose)
    to_report_shape(rows).write.mode("errorifexists").parquet(location)
    return spark.read.schema(REPORT_SCHEMA).parquet(location), location


@dataclass
class SliceCount:
    month: dt.date
    country: str
    staged: int
    loaded: int


def slice_counts(df: DataFrame) -> dict[tuple[dt.date, str], int]:
    """Rows per (Mois, Country); the result has one entry per slice, a small list."""
    return {(r["Mois"], r["Country"]): r["rows"] for r in
            df.groupBy("Mois", "Country").agg(F.count(F.lit(1)).alias("rows")).collect()}


def replace_slices(spark: SparkSession, staged: DataFrame, location: str) -> list[SliceCount]:
    """Replace every (Mois, Country) slice present in ``staged``; keep all other rows.

    Loading the same rows twice gives the same table; empty ``staged`` rows
    change nothing.  Returns staged and loaded row counts per slice.
    """
    copy, copy_location = stage_rows(spark, staged)
    try:
        staged_counts = slice_counts(copy)
        if not staged_counts:
            log.warning("staged result is empty; report table %s left unchanged", location)
            return []
        _writer(copy).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(location)
        loaded = slice_counts(_same_slice(read_report(spark, location), copy.select(*REPORT_PARTITION_COLUMNS).distinct()))
        in_order = sorted(staged_counts.items(), key=lambda x: (str(x[0][0]), str(x[0][1])))
        result = [SliceCount(m, c, n, loaded.get((m, c), 0)) for (m, c), n in in_order]
        for s in result:
            log.info("slice %s %s: staged %d rows, loaded %d rows", s.month, s.country, s.staged, s.loaded)
        return result
    finally:
        remove_own_folder(spark, copy_location)


def append_rows(staged: DataFrame, location: str) -> None:
    """Insert all staged rows, taken by column name, without removing anything."""
    _writer(to_report_shape(staged)).mode("append").parquet(location)


def _rewrite(spark: SparkSession, rows: DataFrame, location: str, slices: set[tuple[dt.date, str]]) -> None:
    """Make ``rows`` the only rows of the given slices; every other slice stays as it is.

    The rows are staged first and replace their partitions in one commit, so a load that fails leaves
    the old rows readable. Slices without new rows are emptied last. The staged copy stays behind
    after a failure.
    """
    copy, copy_location = stage_rows(spark, rows)
    filled = set(slice_counts(copy))
    if filled:
        _writer(copy).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(location)
    nothing = spark.createDataFrame([], REPORT_SCHEMA).drop(*REPORT_PARTITION_COLUMNS)
    for month, country in slices - filled:
        nothing.write.mode("overwrite").parquet(_slice_folder(spark, location, month, country))
    remove_own_folder(spark, copy_location)


def delete_where(spark: SparkSession, location: str, predicate) -> None:
    """Remove rows where ``predicate`` is TRUE; rows where it is FALSE or NULL stay.

    Only slices that hold such rows are rewritten.
    """
    table, doomed = read_report(spark, location), F.coalesce(predicate, F.lit(False))
    touched = table.where(doomed).select(*REPORT_PARTITION_COLUMNS).distinct()
    slices = {(r["Mois"], r["Country"]) for r in touched.collect()}
    if slices:
        _rewrite(spark, _same_slice(table.where(~doomed), touched), location, slices)


def write_query_result(
    spark: SparkSession,
    rows: DataFrame,
    location: str,
    create_disposition: str = "if_needed",
    write_disposition: str = "truncate",
) -> None:
    """Write ``rows`` under create (``if_needed``/``never``) and write
    (``truncate``/``append``/``empty``) dispositions."""
    exists = path_exists(spark, location)
    if create_disposition == "never" and not exists:
        raise FileNotFoundError(f"report table {location} does not exist")
    if create_disposition not in ("if_needed", "never"):
        raise ValueError(f"unknown create disposition {create_disposition!r}")
    if write_disposition == "append":
        append_rows(rows, location)
        return
    if write_disposition == "empty" and exists and not read_report(spark, location).isEmpty():
        raise ValueError(f"report table {location} is not empty")
    if write_disposition not in ("truncate", "empty"):
        raise ValueError(f"unknown write disposition {write_disposition!r}")
    ensure_report_table(spark, location)
    _rewrite(spark, rows, location, set(slice_counts(read_report(spark, location))))


def load_audit(
    spark: SparkSession,
    rows: DataFrame,
    location: str,
    month: dt.date,
    countries: Iterable[str],
    mapping=None,
) -> DataFrame:
    """Load ``rows`` in place of their slices; per requested country, what was staged and what the table then holds.

    The rows are written once, to the staged copy that the load reads, and counted as they pass. A requested
    slice without rows is left as it was, with a warning.
    """
    mapping = DEFAULT_COUNTRY_MAPPING if mapping is None else mapping
    codes = [mapping.get(c, c) for c in dict.fromkeys(countries)]
    requested = [(F.col("Mois") == F.lit(month)) & (F.col("Country") == F.lit(c)) for c in codes]
    seen = Observation("staged rows")
    counts = [F.count_if(slice_).alias(f"slice{i}") for i, slice_ in enumerate(requested)]
    copy, copy_location = stage_rows(spark, to_report_shape(rows).observe(seen, F.count(F.lit(1)).alias("all"), *counts))
    try:
        if seen.get["all"]:
            _writer(copy).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(location)
    finally:
        remove_own_folder(spark, copy_location)
    table = read_report(spark, location).where(F.col("Country").isin(codes) & (F.col("Mois") == F.lit(month)))
    loaded = slice_counts(table)
    audit = []
    for i, code in enumerate(codes):
        staged, now = seen.get[f"slice{i}"], loaded.get((month, code), 0)
        if not staged:
            log.warning("no staged rows for %s %s; slice left as it was", month, code)
        audit.append((month, code, staged, now, staged == 0, staged == now))
    return spark.createDataFrame(audit, "Mois date, Country string, staged_rows long, loaded_rows long, empty boolean, matches boolean")


def staging_table_name(country: str, month: dt.date, suffix: str | None = None) -> str:
    return f"temp_data_{country}_{month:%Y%m%d}_{suffix or uuid.uuid4().hex[:8]}"


def stage_result(
    spark: SparkSession,
    rows: DataFrame,
    country: str,
    month: dt.date,
    database: str = "report_staging",
    expiry_hours: int = 24,
    suffix: str | None = None,
) -> str:
    """Materialise one slice as a replaceable managed staging table tagged with an
    expiry and a description; returns the table name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{work_dir(spark, database)}'")
    name = f"{database}.{staging_table_name(country, month, suffix)}"
    expires = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=expiry_hours)
    try:
        to_report_shape(rows).write.mode("overwrite").saveAsTable(name)
        spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ("
            f"'expiration_timestamp' = '{expires:%Y-%m-%dT%H:%M:%SZ}', "
            f"'description' = 'Staged report rows for {country} {month:%Y-%m}')"
        )
    except Exception:
        drop_staging(spark, name)
        raise
    return name


def drop_staging(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
