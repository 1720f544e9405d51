"""Per-measure views of one month's report and the household retention sets.

Measures read the sales of their month alone; retention jobs read the household
sets of the two 12-month windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import to_month
from ..operators.kpis import TOTAL_LEVEL
from ..operators.retention import activity_masks, history_base, member_months
from ..plans.report import build_parts, month_measures, report_for_months
from ..profiles import resolve_profiles
from ..schemas import TOTAL_LABEL
from .common import DEFAULT_MONTH, sources

KEY = ["Mois", "Country", "Enseigne"]


def _report(spark, source_dir, month, country="ITA", **kw) -> DataFrame:
    return report_for_months(sources(spark, source_dir), [to_month(month)], [country], **kw)


def _measures(spark, source_dir, month, country="ITA", **kw) -> DataFrame:
    return month_measures(sources(spark, source_dir), [to_month(month)], [country], **kw)


def chain_rollup(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """All base measures at chain level plus the country's Total Group row."""
    return _measures(spark, source_dir, month, country, households=True).select(
        *KEY, "CA_Tous_Clients", "CA_Porteurs", "CA_promo", "Nb_transactions_Tous_Clients",
        "Nb_transactions_porteurs", "Nb_foyers", "nb_articles", "nb_articles_porteur",
    )


def revenue_eur(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Euro revenue, each line at its own rate, per chain and total."""
    return _measures(spark, source_dir, month, country).select(*KEY, "CA_Tous_Clients")


def cardholder_revenue(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Revenue of carded lines per chain and total; NULL where there is none."""
    return _measures(spark, source_dir, month, country).select(*KEY, "CA_Porteurs")


def promo_revenue(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Promotional revenue per chain and total; NULL where there is none."""
    return _measures(spark, source_dir, month, country).select(*KEY, "CA_promo")


def local_currency_revenue(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA",
                           local_currency: bool = False) -> DataFrame:
    """Unconverted revenue placeholders: NULL by default, unconverted sums when opted in."""
    return _measures(spark, source_dir, month, country, local_currency=local_currency).select(
        *KEY, "CA_Tous_Clients_local", "CA_Porteurs_local", "CA_promo_local"
    )


def transaction_count(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Distinct transactions with a header, per chain and total."""
    return _measures(spark, source_dir, month, country).select(*KEY, "Nb_transactions_Tous_Clients")


def cardholder_transaction_count(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                                 country: str = "ITA") -> DataFrame:
    """Distinct transactions with a carded line, per chain and total."""
    return _measures(spark, source_dir, month, country).select(*KEY, "Nb_transactions_porteurs")


def household_count(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Distinct households buying, per chain and total."""
    return _measures(spark, source_dir, month, country, households=True).select(*KEY, "Nb_foyers")


def article_counts(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Articles sold, all lines and carded lines, rounded half away from zero."""
    return _measures(spark, source_dir, month, country).select(*KEY, "nb_articles", "nb_articles_porteur")


def loyalty_ratios(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Card revenue share, card transaction share, visit frequency, average carded basket."""
    return _measures(spark, source_dir, month, country, households=True).select(
        *KEY, "Taux_CA_encarte", "Taux_transactions_encartees", "Frequence_porteurs", "Panier_moyen_Porteurs"
    )


def total_label(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Chain rows and the country subtotal named Total Group; no month-only level."""
    return _measures(spark, source_dir, month, country).select(*KEY, "CA_Tous_Clients", "Nb_transactions_Tous_Clients")


def report_projection(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """The report rows in the fixed 23-column shape."""
    return _report(spark, source_dir, month, country)


def attach_retention(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Stable, gained and lost households attached to the month's chain and total rows."""
    return _report(spark, source_dir, month, country).select(
        *KEY, "nb_foyers_constants", "nb_foyers_gagnes", "nb_foyers_perdus"
    )


# -- household sets -----------------------------------------------------------------------


def _retention(spark, source_dir, month, country):
    parts = build_parts(sources(spark, source_dir), [to_month(month)], resolve_profiles([country]))
    r = parts.retention
    enseigne = F.when(F.col("level") == TOTAL_LEVEL, F.lit(TOTAL_LABEL)).otherwise(F.col("label"))
    keep = (F.col("level") == TOTAL_LEVEL) | F.col("label").isNotNull()
    return r.where(keep).withColumn("Enseigne", enseigne)


def stable_households(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Households active in both 12-month windows, per chain and for the country."""
    r = _retention(spark, source_dir, month, country)
    return r.where(F.col("nb_foyers_constants").isNotNull()).select("Country", "Enseigne", "nb_foyers_constants")


def gained_households(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Households active in the current window but not the prior one."""
    r = _retention(spark, source_dir, month, country)
    return r.where(F.col("nb_foyers_gagnes").isNotNull()).select("Country", "Enseigne", "nb_foyers_gagnes")


def lost_households(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Households active in the prior window but not the current one."""
    r = _retention(spark, source_dir, month, country)
    return r.where(F.col("nb_foyers_perdus").isNotNull()).select("Country", "Enseigne", "nb_foyers_perdus")


def union_levels(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Stable, gained and lost counts stacked long, chain and Total Group rows side by side."""
    r = _retention(spark, source_dir, month, country)
    classes = [("stable", "nb_foyers_constants"), ("gained", "nb_foyers_gagnes"), ("lost", "nb_foyers_perdus")]
    stacked = r.select(
        "Country",
        "Enseigne",
        F.explode(F.array(*[F.struct(F.lit(k).alias("class"), F.col(c).alias("households")) for k, c in classes])).alias("x"),
    )
    return stacked.where(F.col("x.households").isNotNull()).select(
        F.col("x.class").alias("class"), "Country", "Enseigne", F.col("x.households").cast("bigint").alias("households")
    )


def _member_masks(spark, source_dir, month, country):
    month = to_month(month)
    parts = build_parts(sources(spark, source_dir), [month], resolve_profiles([country]))
    base = history_base([month])
    masks = activity_masks(member_months(parts.member_facts), base)
    r = (month.year - base.year) * 12 + month.month - base.month
    block = (1 << 12) - 1
    return masks.select(
        "*",
        (F.col("mask").bitwiseAND(F.lit(block << (r - 11))) != 0).alias("cur"),
        (F.col("mask").bitwiseAND(F.lit(block << (r - 23))) != 0).alias("prior"),
    )


def active_members_by_chain(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Distinct (window, member, country, chain) of the current and prior 12-month windows."""
    m = _member_masks(spark, source_dir, month, country).where(F.col("level") != TOTAL_LEVEL)
    windows = F.explode(F.array(
        F.when(F.col("cur"), F.lit("current")), F.when(F.col("prior"), F.lit("prior"))
    )).alias("window")
    return m.select(windows, "member_id", "Country", F.col("label").alias("Enseigne")).where(F.col("window").isNotNull())


def active_members_by_country(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                              country: str = "ITA") -> DataFrame:
    """Distinct (window, member, country) of the two windows, whatever the chain."""
    m = _member_masks(spark, source_dir, month, country).where(F.col("level") == TOTAL_LEVEL)
    windows = F.explode(F.array(
        F.when(F.col("cur"), F.lit("current")), F.when(F.col("prior"), F.lit("prior"))
    )).alias("window")
    return m.select(windows, "member_id", "Country").where(F.col("window").isNotNull())


def members_in_both(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Members active at the same chain (or in the country, as Total Group) in both windows."""
    m = _member_masks(spark, source_dir, month, country)
    both = F.col("cur") & F.col("prior") & F.col("member_id").isNotNull()
    labelled = (F.col("level") == TOTAL_LEVEL) | F.col("label").isNotNull()
    enseigne = F.when(F.col("level") == TOTAL_LEVEL, F.lit(TOTAL_LABEL)).otherwise(F.col("label"))
    return m.where(both & labelled).select("member_id", "Country", enseigne.alias("Enseigne"))


def members_only_in(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Members of one window without an equal entry in the other, both directions and levels.

    NULL members and NULL labels never equal anything, so they always qualify.
    """
    m = _member_masks(spark, source_dir, month, country)
    unmatched = F.col("member_id").isNull() | ((F.col("level") != TOTAL_LEVEL) & F.col("label").isNull())
    enseigne = F.when(F.col("level") == TOTAL_LEVEL, F.lit(TOTAL_LABEL)).otherwise(F.col("label"))
    directions = F.explode(F.array(
        F.when(F.col("cur") & (~F.col("prior") | unmatched), F.lit("current_only")),
        F.when(F.col("prior") & (~F.col("cur") | unmatched), F.lit("prior_only")),
    )).alias("direction")
    return m.select(directions, "member_id", "Country", enseigne.alias("Enseigne")).where(
        F.col("direction").isNotNull()
    )


def household_flow_by_chain(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, country: str = "ITA") -> DataFrame:
    """Households by the chain they used in the prior window and the one they use now.

    Members are first grouped by their (prior chains, current chains) signature,
    so chain pairs are generated per signature, never per member.
    """
    m = _member_masks(spark, source_dir, month, country).where(
        (F.col("level") != TOTAL_LEVEL) & F.col("member_id").isNotNull() & F.col("label").isNotNull()
    )
    per_member = m.groupBy("Country", "member_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("prior"), F.col("label")))).alias("from_chains"),
        F.array_sort(F.collect_set(F.when(F.col("cur"), F.col("label")))).alias("to_chains"),
    )
    signatures = per_member.where((F.size("from_chains") > 0) & (F.size("to_chains") > 0)).groupBy(
        "Country", "from_chains", "to_chains"
    ).agg(F.count(F.lit(1)).alias("n"))
    pairs = signatures.select(
        "Country", F.explode("from_chains").alias("from_chain"), "to_chains", "n"
    ).select("Country", "from_chain", F.explode("to_chains").alias("to_chain"), "n")
    return pairs.groupBy("Country", "from_chain", "to_chain").agg(F.sum("n").cast("bigint").alias("households"))

