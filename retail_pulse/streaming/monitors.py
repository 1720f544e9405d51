"""Structured Streaming monitors over landing sales lines and the query log.

Each monitor reads its table as a file stream (new Parquet files are picked up
as they land), keeps its aggregate in checkpointed streaming state, and
upserts the groups a micro-batch changed into a Parquet result table.  The
checkpoint records which files were consumed and the state after each batch,
so a restarted query neither skips nor double-counts rows; a replayed batch
upserts the same totals again, which is idempotent.

Aggregation state is keyed by (month, country, chain) or (landing day,
country, month): it grows with the calendar, not with the number of lines,
so no watermark is needed and nothing is ever dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import month_trunc
from ..functions.scalars import euro, utc_date
from ..operators.audits import is_late
from ..operators.joins import broadcast_if_bounded, site_chains
from ..operators.operations import LARGE_QUERY_BYTES, SLOW_QUERY_SECONDS, flag_columns


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream with the batch schema.

    A folder streams every file landing in it; a single file streams through
    its parent folder restricted to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _path_exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def upsert_groups(changed: DataFrame, location: str, keys: Sequence[str], partition_column: str) -> None:
    """Replace the rows of ``changed``'s keys in the result table, keep all others.

    Only the partitions (values of ``partition_column``) that ``changed``
    touches are rewritten.  The merged rows are checkpointed before the
    dynamic partition overwrite, so the write never reads the files it replaces.
    """
    spark = changed.sparkSession
    changed = changed.checkpoint(eager=True)  # the micro-batch's rows, computed once
    if changed.isEmpty():
        return
    columns = changed.columns
    if _path_exists(spark, location):
        existing = spark.read.parquet(location).select(*columns)
        touched = changed.select(partition_column).distinct()
        affected = existing.join(F.broadcast(touched), partition_column, "left_semi")
        same_key = reduce(
            lambda a, b: a & b, [affected[k].eqNullSafe(changed[k]) for k in keys]
        )
        kept = affected.join(changed.select(*keys), same_key, "left_anti")
        merged = kept.unionByName(changed)
    else:
        merged = changed
    merged = merged.checkpoint(eager=True)
    (
        merged.repartition(partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(location)
    )


def _run_upsert_stream(aggregated: DataFrame, result: str, checkpoint: str, keys: Sequence[str],
                       partition_column: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _batch_id: upsert_groups(batch, result, keys, partition_column))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


CHAIN_REVENUE_KEYS = ["month", "country_key", "chain_type_desc"]


def chain_revenue_aggregate(lines: DataFrame, site: DataFrame, store: DataFrame) -> DataFrame:
    """Revenue and lines per (sale month, country, chain) of lines at resolvable sites."""
    dims = broadcast_if_bounded(site_chains(site, store)).select("site_key", "country_key", "chain_type_desc")
    joined = lines.join(dims, ["site_key", "country_key"])
    return joined.groupBy(
        month_trunc(F.col("date_key")).alias("month"), "country_key", "chain_type_desc"
    ).agg(
        F.sum(euro()).cast("double").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def start_chain_revenue(spark: SparkSession, line_path: str, site: DataFrame, store: DataFrame, result: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep monthly revenue per country and chain up to date as lines land."""
    agg = chain_revenue_aggregate(table_stream(spark, line_path, max_files_per_trigger), site, store)
    return _run_upsert_stream(agg, result, checkpoint, CHAIN_REVENUE_KEYS, "month", available_now)


LATE_LINE_KEYS = ["landing_day", "country_key", "month"]


def late_line_aggregate(lines: DataFrame, grace_days: int = 5) -> DataFrame:
    """Late lines and their revenue per (landing day, country, sale month)."""
    late = lines.where(is_late(grace_days))
    return late.groupBy(
        utc_date(F.col("load_ts")).alias("landing_day"), "country_key", month_trunc(F.col("date_key")).alias("month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("late_lines"),
        F.sum(euro()).cast("double").alias("late_revenue"),
    )


def start_late_line_monitor(spark: SparkSession, line_path: str, result: str, checkpoint: str,
                            grace_days: int = 5, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Count, per landing day, the lines that belong to sale months already closed."""
    agg = late_line_aggregate(table_stream(spark, line_path, max_files_per_trigger), grace_days)
    return _run_upsert_stream(agg, result, checkpoint, LATE_LINE_KEYS, "landing_day", available_now)


def start_expensive_queries(spark: SparkSession, query_log_path: str, result: str, checkpoint: str,
                            slow_seconds: float = SLOW_QUERY_SECONDS, large_bytes: int = LARGE_QUERY_BYTES,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Flag slow or large queries as their log rows arrive, once per job id.

    Repeated job ids are dropped with streaming deduplication state (one key per
    flagged query); the file sink's commit log makes each flagged row appear once even
    across restarts.
    """
    log = table_stream(spark, query_log_path, max_files_per_trigger)
    flagged = flag_columns(log, slow_seconds, large_bytes)
    writer = (
        flagged.where(F.col("is_slow") | F.col("is_large"))
        .dropDuplicates(["job_id"])
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", result)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
