"""Jobs exercising the scalar functions on the source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import scalars
from ..functions.dates import month_shift as shift_months
from ..functions.dates import month_trunc as trunc_month
from ..profiles import SENTINEL_CARD, SPAIN
from ..schemas import TRX_KEY
from .common import table

INVENTORY_AS_OF = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)


def month_trunc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct sale date with the first day of its month."""
    dates = table(spark, source_dir, "trx_line").select("date_key").where(F.col("date_key").isNotNull()).distinct()
    return dates.select("date_key", trunc_month(F.col("date_key")).alias("month"))


def month_shift(spark: SparkSession, source_dir: str, shifts=(11, 12, 23)) -> DataFrame:
    """Each distinct sale date shifted back by 11, 12 and 23 calendar months."""
    dates = table(spark, source_dir, "trx_line").select("date_key").where(F.col("date_key").isNotNull()).distinct()
    n = F.explode(F.array(*[F.lit(s) for s in shifts])).alias("n")
    return dates.select("date_key", n).select("date_key", "n", shift_months(F.col("date_key"), F.col("n")).alias("shifted"))


def composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every header with its pipe-separated transaction id."""
    return table(spark, source_dir, "trx_header").select(*TRX_KEY, scalars.composite_key().alias("trx_id"))


def lower_match(spark: SparkSession, source_dir: str, brands=SPAIN.excluded_brands) -> DataFrame:
    """Each distinct brand, lower-cased, and whether it is excluded regardless of case."""
    b = table(spark, source_dir, "trx_header").select("business_brand").distinct()
    return b.select(
        "business_brand",
        F.lower("business_brand").alias("lowered"),
        scalars.lower_in(F.col("business_brand"), brands).alias("excluded"),
    )


def safe_divide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed share of processed bytes per logged query; NULL on a zero or NULL divisor."""
    q = table(spark, source_dir, "query_log").select("job_id", "bytes_billed", "bytes_processed").distinct()
    return q.select("*", scalars.safe_divide(F.col("bytes_billed"), F.col("bytes_processed")).alias("billed_share"))


def round_to_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quantity per transaction key and the whole articles it rounds to."""
    sums = table(spark, source_dir, "trx_line").groupBy(*TRX_KEY).agg(F.sum("sal_unit_qty").alias("qty"))
    return sums.select(*TRX_KEY, "qty", scalars.round_to_long(F.col("qty")).alias("articles"))


def null_logic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct header card key: sentinel flag, match flag and household (one row per
    distinct household of the card)."""
    keys = table(spark, source_dir, "trx_header").select("card_key").distinct()
    cards = table(spark, source_dir, "loyalty_card").select(
        "card_key", "account_key", F.lit(True).alias("matched")
    )
    joined = keys.join(cards, "card_key", "left")
    return joined.select(
        "card_key",
        (F.col("card_key") == F.lit(SENTINEL_CARD)).alias("is_sentinel"),
        F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
        scalars.card_member(F.col("card_key"), F.col("account_key")).alias("member_id"),
    ).distinct()


def like_match(spark: SparkSession, source_dir: str, pattern: str = "temp_data_%") -> DataFrame:
    """Inventory tables whose name matches a LIKE pattern."""
    inv = table(spark, source_dir, "table_inventory")
    return inv.where(scalars.like_match(F.col("table_name"), pattern)).select(
        "table_name", "created_at", "row_count", "size_bytes", "table_type", "expires_at"
    )


def age_hours(spark: SparkSession, source_dir: str, as_of=INVENTORY_AS_OF) -> DataFrame:
    """Whole hours from each table's creation to ``as_of``."""
    inv = table(spark, source_dir, "table_inventory")
    return inv.select("table_name", "created_at", scalars.age_hours(F.col("created_at"), as_of).alias("age_hours"))
