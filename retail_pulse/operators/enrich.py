"""Enriched sales facts: lines joined to headers, cards, sites and stores under
each country's rules, with the member (household) and carded notions attached.

The report plan never carries single lines past the first aggregation:

1. lines of the scoped months and countries are reduced to one row per
   transaction key (map-side partial aggregation, one shuffle on the key);
2. the broadcast site ⋈ store dimension adds the chain and applies the chain rules;
3. headers are left-joined on the transaction key; card-based countries first
   take the household from ``loyalty_card``.  Anonymous sentinel-card headers
   never enter that shuffle: they only need the number of sentinel card rows,
   a scalar subquery, which becomes their repeat weight ``w``;
4. brand and e-commerce rules, the channel label and the report country follow.

Each output row is one (transaction, header row, card row) match carrying
exact decimal sums of its lines multiplied by ``w``, so sums over facts equal
sums over the line-level join, repeats included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import add_months, in_months, month_trunc
from ..functions.scalars import euro
from ..profiles import (
    CARD_IDENTITY,
    CUSTOMER_IDENTITY,
    DEFAULT_COUNTRY_MAPPING,
    SENTINEL_CARD,
    CountryProfile,
    by_country,
    country_recode,
)
from ..schemas import ECOMMERCE_LABEL, TRX_KEY
from ..sources.tables import SalesSources
from .joins import broadcast_if_bounded, site_chains

# Decimal types the per-transaction sums are held in before weighting, so that
# sum × weight keeps full scale within Spark's 38-digit decimals.
_MONEY = "decimal(28,8)"
_AMOUNT = "decimal(28,2)"
_QTY = "decimal(28,3)"
_WEIGHT = "decimal(9,0)"

# Sales lines that one task sums by transaction and item.
LINES_PER_TASK = 250_000


@dataclass(frozen=True)
class Scope:
    """Sales months read by a plan: ``first`` inclusive to ``end`` exclusive; no ``first`` means all sales."""

    first: dt.date | None
    end: dt.date | None
    countries: tuple[str, ...]
    months: tuple[dt.date, ...] | None = None  # when set, only these months of the span

    def dates(self, column: Column) -> Column:
        """Date predicate of the scope: one range, or an OR of month ranges (both push down)."""
        if self.first is None:
            return column.isNotNull()
        if self.months is None:
            return in_months(column, self.first, self.end)
        return reduce(lambda a, b: a | b, [in_months(column, m, add_months(m, 1)) for m in self.months])


def scoped_lines(line: DataFrame, scope: Scope) -> DataFrame:
    return line.where(F.col("country_key").isin(list(scope.countries)) & scope.dates(F.col("date_key")))


def transaction_sums(lines: DataFrame, local_currency: bool = False, items: bool = False) -> DataFrame:
    """One row per transaction key (and item, with ``items``) with the exact sums the report needs."""
    eur = euro()
    c1 = F.col("card_flag") == F.lit("1")
    promo = F.col("promo_flag") == F.lit("1")
    aggs = [
        F.sum(eur).cast(_MONEY).alias("eur"),
        F.sum(F.when(c1, eur)).cast(_MONEY).alias("eur_c1"),
        F.sum(F.when(promo, eur)).cast(_MONEY).alias("eur_promo"),
        F.sum("sal_unit_qty").cast(_QTY).alias("qty"),
        F.sum(F.when(c1, F.col("sal_unit_qty"))).cast(_QTY).alias("qty_c1"),
        F.bool_or(F.coalesce(c1, F.lit(False))).alias("any_c1"),
        F.count(F.lit(1)).alias("lines"),
    ]
    if local_currency:
        amt = F.col("sal_amt_wtax")
        aggs += [
            F.sum(amt).cast(_AMOUNT).alias("amt"),
            F.sum(F.when(c1, amt)).cast(_AMOUNT).alias("amt_c1"),
            F.sum(F.when(promo, amt)).cast(_AMOUNT).alias("amt_promo"),
        ]
    if items:
        # Items seldom repeat within a sale; dealt by sale alone, the rows stay in place for the header join.
        # Where that makes large tasks, their number follows the number of lines, so that each needs the same memory.
        tasks = lines.count() // LINES_PER_TASK + 1
        number = [tasks] if tasks > lines.sparkSession.sparkContext.defaultParallelism else []
        return lines.repartition(*number, *TRX_KEY).groupBy(*TRX_KEY, "item_key").agg(*aggs)
    return lines.groupBy(*TRX_KEY).agg(*aggs)


def _card_households(header: DataFrame, card: DataFrame) -> DataFrame:
    """Headers of card-based countries with the household of their card.

    Adds ``account_key``, ``member_card`` (a non-sentinel card matched) and the
    weight ``w``: the number of sentinel card rows for sentinel headers (1 when
    there is none), 1 otherwise; other headers are repeated by the join itself.
    """
    cards = card.select("card_key", "account_key", F.lit(True).alias("member_card"))
    key = F.col("card_key")
    regular = (
        header.where(key.isNotNull() & (key != F.lit(SENTINEL_CARD)))
        .join(cards, "card_key", "left")
        .withColumn("member_card", F.coalesce(F.col("member_card"), F.lit(False)))
        .withColumn("w", F.lit(1))
    )
    sentinel_rows = card.where(F.col("card_key") == F.lit(SENTINEL_CARD)).agg(F.count(F.lit(1))).scalar()
    anonymous = header.where(key.isNull() | (key == F.lit(SENTINEL_CARD))).select(
        "*",
        F.lit(None).cast("string").alias("account_key"),
        F.lit(False).alias("member_card"),
        F.when(key == F.lit(SENTINEL_CARD), F.greatest(sentinel_rows, F.lit(1)))
        .otherwise(F.lit(1))
        .cast("int")
        .alias("w"),
    )
    return regular.unionByName(anonymous)


def enriched_headers(
    header: DataFrame, card: DataFrame, profiles: Sequence[CountryProfile], scope: Scope
) -> DataFrame:
    rule_cols = sorted(set().union(*[p.rule_columns() for p in profiles]) - {"activity_type", "business_brand"})
    cols = TRX_KEY + ["activity_type", "business_brand", "card_key", "cust_id"] + rule_cols
    scoped = header.where(scope.dates(F.col("date_key"))).select(*cols)
    parts = []
    card_codes = [p.code for p in profiles if p.identity == CARD_IDENTITY]
    customer_codes = [p.code for p in profiles if p.identity == CUSTOMER_IDENTITY]
    if card_codes:
        parts.append(_card_households(scoped.where(F.col("country_key").isin(card_codes)), card))
    if customer_codes:
        parts.append(
            scoped.where(F.col("country_key").isin(customer_codes)).select(
                "*",
                F.lit(None).cast("string").alias("account_key"),
                F.lit(None).cast("boolean").alias("member_card"),
                F.lit(1).alias("w"),
            )
        )
    merged = reduce(DataFrame.unionByName, parts)
    return merged.drop("card_key").withColumn("has_header", F.lit(True))


def chain_dimension(sources: SalesSources) -> DataFrame:
    """Site to chain of its main store, broadcast when its row count is within bounds."""
    return broadcast_if_bounded(site_chains(sources.site, sources.store))


def sales_facts(
    sources: SalesSources,
    profiles: Sequence[CountryProfile],
    scope: Scope,
    mapping: Mapping[str, str] | None = None,
    local_currency: bool = False,
    dims: DataFrame | None = None,
    stores: bool = False,
    items: bool = False,
    rule_sets: Mapping[str, tuple] | None = None,
) -> DataFrame:
    """Kept sales of the scope at (transaction, header, card) grain, with measures.

    ``dims`` is the site-to-chain table (``site_chains``), size-checked for
    broadcast; plans with several fact scopes pass one in to check it once.

    Columns: the transaction key, ``Mois``, ``Country``, ``label``, ``has_header``,
    ``carded_trx``, ``rev``, ``carded_rev``, ``promo_rev``, ``qty``, ``carded_qty``,
    ``member_id``, ``in_member_set``, ``lines`` (and unconverted sums when ``local_currency``,
    the main store's ``store_key`` and ``chain_type_key`` when ``stores``). With ``items``
    a transaction has a row per ``item_key``, and ``carded_trx`` tells of that item's lines.
    ``rule_sets`` names sets of e-commerce rules to compare in place of the profiles' own: a
    sale then has a row for each set that keeps it, and ``Country`` holds the set's name.
    """
    mapping = DEFAULT_COUNTRY_MAPPING if mapping is None else mapping
    trx = transaction_sums(scoped_lines(sources.line, scope), local_currency, items)
    if dims is None:
        dims = chain_dimension(sources)
    store = ["store_key", "chain_type_key"] if stores else []
    trx = trx.join(dims.select("site_key", "country_key", "chain_type_desc", *(store or ["chain_type_key"])),
                   ["site_key", "country_key"])
    trx = trx.where(by_country(profiles, lambda p: p.chain_keep(), otherwise=False))

    if rule_sets:
        profiles = [replace(p, ecommerce_rules=sum(rule_sets.values(), ())) for p in profiles]  # for their columns
    hdr = enriched_headers(sources.header, sources.card, profiles, scope)
    rows = trx.join(hdr, TRX_KEY, "left")
    if rule_sets:
        kept = lambda rules: by_country(profiles, lambda p: replace(p, ecommerce_rules=rules).header_keep(), otherwise=False)
        names = [F.when(kept(rules), F.lit(name)) for name, rules in rule_sets.items()]
        rows = rows.withColumn("rule_set", F.explode(F.array_compact(F.array(*names))))
    else:
        rows = rows.where(by_country(profiles, lambda p: p.header_keep(), otherwise=False))

    has_header = F.coalesce(F.col("has_header"), F.lit(False))
    w = F.coalesce(F.col("w"), F.lit(1)).cast(_WEIGHT)
    cust = F.col("cust_id").isNotNull()

    def carded(p: CountryProfile, line_value: str, all_value: str) -> Column:
        if p.identity == CARD_IDENTITY:
            return F.col(line_value) * w
        return F.when(cust, F.col(all_value) * w)

    def member(p: CountryProfile) -> Column:
        if p.identity == CARD_IDENTITY:
            return F.when(F.col("member_card"), F.col("account_key"))
        return F.col("cust_id")

    def in_set(p: CountryProfile) -> Column:
        if p.identity == CARD_IDENTITY:
            return F.coalesce(F.col("member_card"), F.lit(False))
        return F.lit(True)

    def carded_trx(p: CountryProfile) -> Column:
        flag = F.col("any_c1") if p.identity == CARD_IDENTITY else cust
        return has_header & flag

    measures = {
        "Mois": month_trunc(F.col("date_key")),
        "Country": F.col("rule_set") if rule_sets else country_recode(F.col("country_key"), mapping),
        "label": F.when(F.col("activity_type") == F.lit("ECM"), F.lit(ECOMMERCE_LABEL)).otherwise(
            F.col("chain_type_desc")
        ),
        "has_header": has_header,
        "carded_trx": F.coalesce(by_country(profiles, carded_trx), F.lit(False)),
        "rev": F.col("eur") * w,
        "carded_rev": by_country(profiles, lambda p: carded(p, "eur_c1", "eur")),
        "promo_rev": F.col("eur_promo") * w,
        "qty": F.col("qty") * w,
        "carded_qty": by_country(profiles, lambda p: carded(p, "qty_c1", "qty")),
        "member_id": by_country(profiles, member),
        "in_member_set": F.coalesce(by_country(profiles, in_set), F.lit(False)),
        "lines": F.col("lines") * w.cast("long"),
    }
    if local_currency:
        measures.update({
            "amt": F.col("amt") * w,
            "carded_amt": by_country(profiles, lambda p: carded(p, "amt_c1", "amt")),
            "promo_amt": F.col("amt_promo") * w,
        })
    return rows.select(*TRX_KEY, *store, *(["item_key"] if items else []), *[expr.alias(name) for name, expr in measures.items()])
