"""Data-quality audit jobs over the sales sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audits
from ..schemas import LINE_COLUMNS
from ..session import work_dir
from ..sinks.report_table import path_exists
from .common import table

CLEAN = "clean"
QUARANTINED = "quarantined"


def line_quarantine(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Validate every sales line: clean lines go to ``<target>/status=clean``
    (the validated table), failing lines with their reasons to
    ``<target>/status=quarantined``.  Returns one row per (quarantined line, reason).

    Each status is written by itself: one write laid out by status would sort all lines by it first."""
    location = target or work_dir(spark, "line-validation")
    if path_exists(spark, location):
        raise FileExistsError(f"{location} exists already")
    tagged = audits.with_quarantine_reasons(table(spark, source_dir, "trx_line"))
    for status, lines in ((CLEAN, F.col("reasons") == F.lit("")), (QUARANTINED, F.col("reasons") != F.lit(""))):
        tagged.where(lines).write.parquet(f"{location}/status={status}")
    validated = spark.read.schema(tagged.withColumn("status", F.lit(CLEAN)).schema).parquet(location)
    return validated.where(F.col("status") == QUARANTINED).select(
        *LINE_COLUMNS, F.explode(F.split("reasons", ",")).alias("reason"), "reasons"
    )


def orphan_line_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines without a transaction header per sale month and country."""
    return audits.orphan_line_audit(table(spark, source_dir, "trx_line"), table(spark, source_dir, "trx_header"))


def unknown_site_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales at sites that the site or store dimension cannot resolve to a chain."""
    return audits.unknown_site_audit(
        table(spark, source_dir, "trx_line"), table(spark, source_dir, "site_dim"), table(spark, source_dir, "store_dim")
    )


def duplicate_header_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction keys with several header rows and the lines they multiply."""
    return audits.duplicate_header_audit(table(spark, source_dir, "trx_header"), table(spark, source_dir, "trx_line"))


def card_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards with several or no households, and header cards without a card row."""
    return audits.card_integrity_audit(table(spark, source_dir, "loyalty_card"), table(spark, source_dir, "trx_header"))


def late_arrival_impact(spark: SparkSession, source_dir: str, grace_days: int = 5) -> DataFrame:
    """Lines landing after their sale month closed (plus grace days), per month and country."""
    return audits.late_arrival_impact(table(spark, source_dir, "trx_line"), grace_days)
