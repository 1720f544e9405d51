"""Joins of sales lines to headers, cards, sites and stores.

Dimension joins broadcast the site and store tables only after checking their
row count; the card join splits off the anonymous sentinel card, which would
otherwise send every anonymous sale to one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..profiles import SENTINEL_CARD
from ..schemas import HEADER_ATTRIBUTES, TRX_KEY

# Largest dimension that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only when ``df`` provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; above the bound the join is
    left to the planner (sort-merge, or adaptive broadcast from runtime sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def site_chains(site: DataFrame, store: DataFrame) -> DataFrame:
    """Site to the chain of its main store, per country (site ⋈ store).

    One row per (site row, store row) match; sites with a NULL or unknown main
    site drop out; a repeated dimension row repeats the match.
    """
    stores = store.select(
        F.col("store_key").alias("main_site_key"),
        "country_key",
        "store_key",
        "chain_type_key",
        "chain_type_desc",
    )
    sites = site.select("site_key", "country_key", "main_site_key", "site_type")
    return sites.join(stores, ["main_site_key", "country_key"])


def join_sites(lines: DataFrame, site: DataFrame) -> DataFrame:
    """Inner join on site and country; lines at unknown sites drop out."""
    sites = broadcast_if_bounded(site.select("site_key", "country_key", "main_site_key", "site_type"))
    return lines.join(sites, ["site_key", "country_key"])


def join_stores(lines: DataFrame, site: DataFrame, store: DataFrame) -> DataFrame:
    """Lines with their site's main store and chain (site ⋈ store pre-joined, broadcast)."""
    dims = broadcast_if_bounded(site_chains(site, store))
    return lines.join(dims, ["site_key", "country_key"])


def mark_headers(header: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Header columns plus a ``has_header`` marker that survives the outer join."""
    cols = TRX_KEY + (columns if columns is not None else HEADER_ATTRIBUTES)
    return header.select(*cols).withColumn("has_header", F.lit(True))


def join_headers(lines: DataFrame, header: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Left join on the six key columns; a NULL key part never matches.

    A header present twice doubles its lines; unmatched lines keep their own key
    columns, NULL header columns and ``has_header`` false.
    """
    joined = lines.join(mark_headers(header, columns), TRX_KEY, "left")
    return joined.withColumn("has_header", F.coalesce(F.col("has_header"), F.lit(False)))


def join_cards(rows: DataFrame, card: DataFrame, sentinel: str = SENTINEL_CARD) -> DataFrame:
    """Left join on ``card_key`` alone, adding ``account_key``, ``card_country`` and ``card_matched``.

    Rows without a card, and those with the sentinel card, are often most of the
    rows. They enter the shuffle under keys of their own that match nothing, so
    they spread evenly; the few sentinel card rows are then joined by broadcast.
    """
    cards = card.select(
        "card_key", "account_key", F.col("country_key").alias("card_country"), F.lit(True).alias("card_matched"))
    key = F.col("card_key")
    spread = F.concat(F.lit("no card "), F.xxhash64(*rows.columns).cast("string"))
    keyed = rows.withColumn("own_key", F.when(key.isNull() | (key == F.lit(sentinel)), spread).otherwise(key))
    named = cards.where(key != F.lit(sentinel)).withColumnRenamed("card_key", "own_key")
    added = ["account_key", "card_country", "card_matched"]
    few = cards.where(key == F.lit(sentinel)).withColumnsRenamed({c: f"sentinel_{c}" for c in added})
    joined = keyed.join(named, "own_key", "left").join(broadcast_if_bounded(few), "card_key", "left")
    return joined.select(
        *rows.columns,
        *[F.coalesce(c, f"sentinel_{c}").alias(c) for c in added[:2]],
        F.coalesce("card_matched", "sentinel_card_matched", F.lit(False)).alias("card_matched"),
    )
