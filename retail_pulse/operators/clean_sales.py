"""The cleaned sales table: every line once, with its newest header, household and chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import euro
from ..profiles import SENTINEL_CARD
from ..schemas import LINE_COLUMNS, TRX_KEY
from .joins import broadcast_if_bounded


def newest_headers(header: DataFrame) -> DataFrame:
    """The header that landed last for each transaction key; of several, the greatest values."""
    last = F.max(F.struct("load_ts", "activity_type", "card_key", "cust_id")).alias("last")
    return header.dropna(subset=TRX_KEY).groupBy(*TRX_KEY).agg(last).select(
        *TRX_KEY, F.lit(True).alias("has_header"), "last.activity_type", "last.card_key", "last.cust_id")


def with_household(headers: DataFrame, card: DataFrame) -> DataFrame:
    """Headers with the household that their card was last issued to.

    Headers without a card, or with the anonymous one, take no part in the join: they share one key.
    """
    named = F.coalesce(F.col("card_key") != SENTINEL_CARD, F.lit(False))
    owners = card.where(named).groupBy("card_key").agg(F.max(F.struct("issued_on", "account_key")).alias("last")).select("card_key", "last.account_key")
    anonymous = headers.where(~named).withColumn("account_key", F.lit(None).cast("string"))
    return headers.where(named).join(owners, "card_key", "left").unionByName(anonymous)


def site_stores(site: DataFrame, store: DataFrame) -> DataFrame:
    """One row per site and country: its main store and the chain, NULL where the store is not known."""
    chain = F.upper(F.trim("last.chain_type_desc")).alias("chain")
    stores = store.groupBy("store_key", "country_key").agg(F.max(F.struct("chain_type_key", "chain_type_desc")).alias("last")).select("store_key", "country_key", chain)
    sites = site.groupBy("site_key", "country_key").agg(F.max("main_site_key").alias("main_site_key"))
    same = (sites["main_site_key"] == stores["store_key"]) & (sites["country_key"] == stores["country_key"])
    return sites.join(stores, same, "left").select("site_key", sites["country_key"], "store_key", "chain")


def clean_sales(line: DataFrame, header: DataFrame, card: DataFrame, site: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct lines, each with at most one header, card, site and store; lines without a match stay.

    Lines are dealt by transaction once; removing repeats and joining headers both build on that.
    """
    lines = line.select(*LINE_COLUMNS).repartition(*TRX_KEY).distinct()
    sold = lines.join(with_household(newest_headers(header), card), TRX_KEY, "left").join(
        broadcast_if_bounded(site_stores(site, store)), ["site_key", "country_key"], "left")
    return sold.select(
        *TRX_KEY, "line_num", "item_key", euro().cast("double").alias("revenue"), "sal_unit_qty", "card_flag", "promo_flag", "load_ts",
        F.coalesce("has_header", F.lit(False)).alias("has_header"), "activity_type", "card_key", "cust_id", "account_key", "store_key", "chain")
