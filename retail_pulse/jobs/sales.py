"""Row-level jobs over the sales sources: filters, joins, labels and identities."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import add_months, in_months, to_month
from ..operators import filters, joins
from ..operators.clean_sales import clean_sales
from ..profiles import (
    CARD_IDENTITY,
    DEFAULT_COUNTRY_MAPPING,
    ITALY,
    SENTINEL_CARD,
    SPAIN,
    by_country,
    country_recode as recode,
)
from ..schemas import ECOMMERCE_LABEL, HEADER_ATTRIBUTES, LINE_COLUMNS, TRX_KEY
from ..session import work_dir
from ..sinks.monthly_table import replace_months
from ..sources.tables import SITE_REVENUE_SQL, SalesSources, source_scan as scan_sources
from ..sources.tables import parameterized_query as run_sql
from .common import DEFAULT_MONTH, table


def _lines(spark, source_dir) -> DataFrame:
    return table(spark, source_dir, "trx_line").select(*LINE_COLUMNS)


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Presence, row count and NULL count of every column the report uses; fails on
    a missing column or a non-numeric measure."""
    return scan_sources(SalesSources.load(spark, source_dir))


def month_filter(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Sales lines sold in the report month."""
    return filters.month_filter(_lines(spark, source_dir), to_month(month))


def current_window_filter(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Sales lines of the 12 months ending with the report month."""
    return filters.current_window_filter(_lines(spark, source_dir), to_month(month))


def prior_window_filter(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Sales lines of the 12 months before the current window."""
    return filters.prior_window_filter(_lines(spark, source_dir), to_month(month))


def country_filter(spark: SparkSession, source_dir: str, codes=("ITA",)) -> DataFrame:
    """Sales lines of the listed source countries."""
    return filters.country_filter(_lines(spark, source_dir), codes)


def _with_chains(spark, source_dir) -> DataFrame:
    lines = _lines(spark, source_dir)
    dims = joins.broadcast_if_bounded(
        joins.site_chains(table(spark, source_dir, "site_dim"), table(spark, source_dir, "store_dim"))
    ).select("site_key", "country_key", "chain_type_key", "chain_type_desc")
    return lines.join(dims, ["site_key", "country_key"]).select(*LINE_COLUMNS, "chain_type_key", "chain_type_desc")


def exclude_chain_key(spark: SparkSession, source_dir: str, keys=("CAC",)) -> DataFrame:
    """Lines with their store chain, without cash-and-carry stores or NULL chain keys."""
    return filters.exclude_chain_key(_with_chains(spark, source_dir), keys)


def exclude_chain_types(spark: SparkSession, source_dir: str, chains=ITALY.excluded_chain_types) -> DataFrame:
    """Lines with their store chain, without the listed chains or unnamed chains."""
    return filters.exclude_chain_types(_with_chains(spark, source_dir), chains)


def _with_headers(spark, source_dir) -> DataFrame:
    return joins.join_headers(_lines(spark, source_dir), table(spark, source_dir, "trx_header"))


def exclude_brands(spark: SparkSession, source_dir: str, brands=SPAIN.excluded_brands) -> DataFrame:
    """Lines with their header, without the listed brands (any case) or NULL brands."""
    return filters.exclude_brands(_with_headers(spark, source_dir), brands).drop("has_header")


def exclude_ecommerce_rules(spark: SparkSession, source_dir: str, rules=None) -> DataFrame:
    """Lines with their header, without e-commerce transactions matching a rule."""
    if rules is None:
        rules = [dict(rule) for rule in SPAIN.ecommerce_rules]
    return filters.exclude_ecommerce_rules(_with_headers(spark, source_dir), rules).drop("has_header")


def join_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line with each header of its transaction key, or once with none."""
    return _with_headers(spark, source_dir)


def join_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every header with each loyalty card row of its card key, or once with none."""
    header = table(spark, source_dir, "trx_header").select(*TRX_KEY, *HEADER_ATTRIBUTES)
    return joins.join_cards(header, table(spark, source_dir, "loyalty_card")).select(
        *TRX_KEY, *HEADER_ATTRIBUTES, "account_key", "card_country", "card_matched"
    )


def join_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with their site row; lines at unknown sites drop out."""
    return joins.join_sites(_lines(spark, source_dir), table(spark, source_dir, "site_dim")).select(
        *LINE_COLUMNS, "main_site_key", "site_type"
    )


def join_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with the main store and chain of their site."""
    return joins.join_stores(
        _lines(spark, source_dir), table(spark, source_dir, "site_dim"), table(spark, source_dir, "store_dim")
    ).select(*LINE_COLUMNS, "store_key", "chain_type_key", "chain_type_desc")


def member_identity(spark: SparkSession, source_dir: str, profiles=(ITALY, SPAIN)) -> DataFrame:
    """Every (line, header, card) row with its member id, carded flag and member-set flag."""
    rows = joins.join_cards(_with_headers(spark, source_dir), table(spark, source_dir, "loyalty_card"))

    def carded(p):
        return F.col("card_flag") == F.lit("1") if p.identity == CARD_IDENTITY else F.col("cust_id").isNotNull()

    def member(p):
        if p.identity == CARD_IDENTITY:
            return F.when(F.col("card_matched") & (F.col("card_key") != F.lit(SENTINEL_CARD)), F.col("account_key"))
        return F.col("cust_id")

    def in_set(p):
        if p.identity == CARD_IDENTITY:
            return F.col("card_matched") & F.coalesce(F.col("card_key") != F.lit(SENTINEL_CARD), F.lit(False))
        return F.lit(True)

    return rows.select(
        *LINE_COLUMNS,
        by_country(profiles, member).alias("member_id"),
        F.coalesce(by_country(profiles, carded), F.when(F.col("country_key").isin([p.code for p in profiles]), F.lit(False))).alias("carded"),
        by_country(profiles, in_set).alias("in_member_set"),
    )


def country_recode(spark: SparkSession, source_dir: str, mapping=None) -> DataFrame:
    """Each distinct source country with its report code; unmapped codes pass through."""
    mapping = DEFAULT_COUNTRY_MAPPING if mapping is None else mapping
    codes = table(spark, source_dir, "trx_line").select("country_key").distinct()
    return codes.select("country_key", recode(F.col("country_key"), mapping).alias("report_code"))


def channel_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct (country, activity, chain) of the joined sales with its label."""
    header = table(spark, source_dir, "trx_header")
    rows = joins.join_stores(
        joins.join_headers(_lines(spark, source_dir), header, ["activity_type"]),
        table(spark, source_dir, "site_dim"),
        table(spark, source_dir, "store_dim"),
    )
    label = F.when(F.col("activity_type") == F.lit("ECM"), F.lit(ECOMMERCE_LABEL)).otherwise(F.col("chain_type_desc"))
    return rows.select("country_key", "activity_type", "chain_type_desc").distinct().select(
        "country_key", "activity_type", "chain_type_desc", label.alias("label")
    )


def parameterized_query(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Revenue and lines per site for a month and country, bound as typed parameters."""
    view = f"trx_line_{uuid.uuid4().hex[:8]}"
    table(spark, source_dir, "trx_line").createOrReplaceTempView(view)
    return run_sql(spark, SITE_REVENUE_SQL, {"line_table": view, "month": to_month(month), "country": country})


def clean_sales_build(spark: SparkSession, source_dir: str, months=None, location: str | None = None) -> DataFrame:
    """Build the cleaned sales table at ``location``, or only the given months of it; returns the whole table.

    Every line is there once, with its newest header, household and chain.
    """
    tables, location = SalesSources.load(spark, source_dir), location or work_dir(spark, "clean-sales")
    line, header = tables.line, tables.header
    if months is not None:
        sold = F.lit(False)
        for month in map(to_month, months):
            sold |= in_months(F.col("date_key"), month, add_months(month, 1))
        line, header = line.where(sold), header.where(sold)
    return replace_months(spark, clean_sales(line, header, tables.card, tables.site, tables.store), location)
