"""Data-quality audits of the sales sources: what the report cannot use, and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_trunc
from ..functions.scalars import at_or_after_utc_midnight, euro
from ..profiles import SENTINEL_CARD
from ..schemas import LINE_COLUMNS, TRX_KEY
from .joins import broadcast_if_bounded

# Quarantine reasons, in the order they are checked and listed.
QUARANTINE_REASONS = [
    "null_key", "null_amount", "null_rate", "null_qty", "bad_card_flag", "bad_promo_flag",
]


def _flag_ok(column: str):
    return F.coalesce(F.col(column).isin("0", "1"), F.lit(False))


def quarantine_tests():
    flag_ok = _flag_ok
    return [
        reduce(lambda a, b: a | b, [F.col(c).isNull() for c in TRX_KEY]),
        F.col("sal_amt_wtax").isNull(),
        F.col("euro_rate").isNull(),
        F.col("sal_unit_qty").isNull(),
        ~flag_ok("card_flag"),
        ~flag_ok("promo_flag"),
    ]


def with_quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Lines with ``reasons``: the comma-joined failed checks, empty for clean lines."""
    tests = quarantine_tests()
    reasons = F.concat_ws(",", *[F.when(t, F.lit(name)) for name, t in zip(QUARANTINE_REASONS, tests)])
    return lines.select(*LINE_COLUMNS, reasons.alias("reasons"))


def line_quarantine(lines: DataFrame) -> DataFrame:
    """One row per (quarantined line, reason), repeats kept."""
    tagged = with_quarantine_reasons(lines).where(F.col("reasons") != F.lit(""))
    return tagged.select(*LINE_COLUMNS, F.explode(F.split("reasons", ",")).alias("reason"), "reasons")


def orphan_line_audit(lines: DataFrame, header: DataFrame) -> DataFrame:
    """Per (month, country): lines without a header, their transactions and revenue.

    Lines are first reduced to one row per transaction key (map-side combined),
    so the anti-join against the headers shuffles transactions, not lines.
    """
    per_trx = lines.groupBy(*TRX_KEY).agg(F.count(F.lit(1)).alias("n"), F.sum(euro()).alias("rev"))
    orphans = per_trx.join(header.select(*TRX_KEY), TRX_KEY, "left_anti")
    return orphans.groupBy(month_trunc(F.col("date_key")).alias("month"), "country_key").agg(
        F.sum("n").cast("bigint").alias("orphan_lines"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_transactions"),
        F.sum("rev").cast("double").alias("orphan_revenue"),
    )


def site_resolution(site: DataFrame, store: DataFrame) -> DataFrame:
    """Per (site_key, country_key) of the site dimension: whether a store resolves it."""
    stores = store.select(F.col("store_key").alias("main_site_key"), "country_key", F.lit(True).alias("hit")).distinct()
    return site.select("site_key", "country_key", "main_site_key").join(
        stores, ["main_site_key", "country_key"], "left"
    ).groupBy("site_key", "country_key").agg(F.bool_or(F.coalesce("hit", F.lit(False))).alias("has_store"))


def unknown_site_audit(lines: DataFrame, site: DataFrame, store: DataFrame) -> DataFrame:
    """Per (country, site, reason): lines and revenue at sites that resolve to no chain."""
    resolution = broadcast_if_bounded(site_resolution(site, store))
    tagged = lines.join(resolution, ["site_key", "country_key"], "left").select(
        "country_key",
        "site_key",
        F.when(F.col("has_store").isNull(), F.lit("no_site"))
        .when(~F.col("has_store"), F.lit("no_store"))
        .alias("reason"),
        euro().alias("eur"),
    )
    return tagged.where(F.col("reason").isNotNull()).groupBy("country_key", "site_key", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("eur").cast("double").alias("revenue")
    )


def duplicate_header_audit(header: DataFrame, lines: DataFrame) -> DataFrame:
    """Transaction keys with several header rows, and the lines they multiply.

    A narrow count finds the repeated keys; only their headers are compared as a
    whole.  The rows are all equal exactly when the smallest and largest
    whole-row structs are equal.  Lines are first semi-joined to
    the repeated keys, which adaptive execution broadcasts when their measured
    size is small, so only the lines of repeated keys are counted.
    """
    others = [c for c in header.columns if c not in TRX_KEY]
    row = F.struct(*[F.col(c) for c in others])
    counted = header.groupBy(*TRX_KEY).agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select(*[F.col(c).alias(f"r_{c}") for c in TRX_KEY])
    same_key = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"r_{c}")) for c in TRX_KEY])
    per_key = header.join(counted, same_key, "left_semi").groupBy(*TRX_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("header_rows"),
        F.count_distinct("card_key").cast("bigint").alias("distinct_cards"),
        F.min(row).alias("lo"),
        F.max(row).alias("hi"),
    )
    repeated = per_key.select(
        *TRX_KEY, "header_rows", "distinct_cards", F.col("lo").eqNullSafe(F.col("hi")).alias("exact_copies")
    )
    line_counts = lines.select(*TRX_KEY).join(repeated.select(*TRX_KEY), TRX_KEY, "left_semi").groupBy(*TRX_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    out = repeated.join(line_counts, TRX_KEY, "left")
    return out.select(
        *TRX_KEY,
        "header_rows",
        "distinct_cards",
        "exact_copies",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def card_integrity_audit(card: DataFrame, header: DataFrame) -> DataFrame:
    """Cards with several households, with a missing household, and header cards with no card row."""
    per_card = card.groupBy("card_key").agg(
        F.count_distinct("account_key").cast("bigint").alias("accounts"),
        F.count_if(F.col("account_key").isNull()).alias("null_rows"),
    )
    headers = header.where(F.col("card_key").isNotNull()).groupBy("card_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("headers")
    )
    joined = per_card.join(headers, "card_key", "full")
    issues = F.array(
        F.when(F.col("accounts") >= 2, F.lit("many_accounts")),
        F.when(F.col("null_rows") > 0, F.lit("null_account")),
        F.when(F.col("accounts").isNull() & (F.col("card_key") != F.lit(SENTINEL_CARD)), F.lit("unknown_card")),
    )
    return joined.select(
        "card_key",
        F.explode(issues).alias("issue"),
        F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce(F.col("headers"), F.lit(0)).cast("bigint").alias("headers"),
    ).where(F.col("issue").isNotNull())


def is_late(grace_days: int) -> F.Column:
    """Landed at or after 00:00 UTC of the day ``grace_days`` after the sale month closed."""
    closed = F.date_add(F.add_months(month_trunc(F.col("date_key")), 1), grace_days)
    return at_or_after_utc_midnight(F.col("load_ts"), closed)


def late_arrival_impact(lines: DataFrame, grace_days: int = 5) -> DataFrame:
    """Per (sale month, country): lines, late lines, late revenue and late share."""
    late = is_late(grace_days)
    agg = lines.groupBy(month_trunc(F.col("date_key")).alias("month"), "country_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(late).cast("bigint").alias("late_lines"),
        F.sum(F.when(late, euro())).cast("double").alias("late_revenue"),
    )
    return agg.select("*", (F.col("late_lines") / F.col("lines")).alias("late_share"))
