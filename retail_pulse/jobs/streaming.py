"""Streaming jobs: each runs its monitor over everything that has landed
(``availableNow``), then returns the result table.  Pass the same
``state_location`` again to resume where the previous run stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..sinks.report_table import path_exists
from ..session import work_dir
from ..streaming import header_match, monitors
from .common import table


def _locations(spark: SparkSession, state_location: str | None, purpose: str) -> tuple[str, str]:
    base = (state_location or work_dir(spark, purpose)).rstrip("/")
    return f"{base}/result", f"{base}/checkpoint"


def _path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _result(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """The result table's columns; a stream that found nothing wrote no table and has no rows."""
    if not path_exists(spark, location):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(location).select(*StructType.fromDDL(schema).names)


def streaming_chain_revenue(spark: SparkSession, source_dir: str, state_location: str | None = None) -> DataFrame:
    """Monthly revenue and lines per country and chain, kept up to date as lines land."""
    result, checkpoint = _locations(spark, state_location, "chain-revenue-stream")
    q = monitors.start_chain_revenue(
        spark, _path(source_dir, "trx_line"), table(spark, source_dir, "site_dim"),
        table(spark, source_dir, "store_dim"), result, checkpoint,
    )
    q.awaitTermination()
    return _result(spark, result, "month date, country_key string, chain_type_desc string, revenue double, lines long")


def streaming_late_line_monitor(spark: SparkSession, source_dir: str, state_location: str | None = None,
                                grace_days: int = 5) -> DataFrame:
    """Per landing day, country and sale month: lines landing after the month closed."""
    result, checkpoint = _locations(spark, state_location, "late-line-stream")
    q = monitors.start_late_line_monitor(spark, _path(source_dir, "trx_line"), result, checkpoint, grace_days)
    q.awaitTermination()
    return _result(spark, result, "landing_day date, country_key string, month date, late_lines long, late_revenue double")


def streaming_expensive_queries(spark: SparkSession, source_dir: str, state_location: str | None = None) -> DataFrame:
    """Slow or large warehouse queries flagged as their log rows arrive, once per job id."""
    result, checkpoint = _locations(spark, state_location, "expensive-query-stream")
    q = monitors.start_expensive_queries(spark, _path(source_dir, "query_log"), result, checkpoint)
    q.awaitTermination()
    return spark.read.parquet(result).select(
        "job_id", "execution_time_seconds", "bytes_processed", "gb_processed", "is_slow", "is_large", "cache_hit"
    )


def streaming_header_match(spark: SparkSession, source_dir: str, state_location: str | None = None, wait_days: int = 45) -> DataFrame:
    """Sales lines with their headers, and lines whose header did not land within the wait."""
    result, checkpoint = _locations(spark, state_location, "header-match-stream")
    q = header_match.start_header_match(spark, _path(source_dir, "trx_line"), _path(source_dir, "trx_header"), f"{checkpoint}-landed", result, checkpoint, wait_days)
    q.awaitTermination()
    return spark.read.parquet(result).select(*header_match.PAIR_COLUMNS)
