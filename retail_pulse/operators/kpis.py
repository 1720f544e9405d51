"""Monthly measures per chain label and per country total.

Chain rows and the country total need distinct transaction counts at both
levels.  Rather than ``COUNT(DISTINCT)`` under grouping sets (which expands
every fact row once per level and per distinct expression), the facts — already
hash-partitioned on the transaction key by the header join — are reduced
without any shuffle to one row per transaction holding its per-label parts (at
most one per chain label) and its own total.  Exploding those parts feeds one
aggregation over ``(Mois, Country, level, label)`` in which every transaction
counts once per label and once in the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import round_to_long, safe_divide
from ..schemas import TRX_KEY

SUM_COLUMNS = ["rev", "carded_rev", "promo_rev", "qty", "carded_qty"]
LOCAL_COLUMNS = ["amt", "carded_amt", "promo_amt"]

CHAIN_LEVEL = 0
TOTAL_LEVEL = 1


def sum_columns(df: DataFrame) -> list[str]:
    return SUM_COLUMNS + [c for c in LOCAL_COLUMNS if c in df.columns]


def measures(facts: DataFrame) -> DataFrame:
    """Exact measures per (Mois, Country, level, label).

    ``level`` is 0 for chain rows (``label`` may be NULL) and 1 for the country
    total (``label`` NULL); ``trx`` and ``carded_trx`` count distinct transactions.
    A label may be of any type, such as a struct of chain and store.
    """
    sums = sum_columns(facts)
    per_label = facts.groupBy(*TRX_KEY, "Mois", "Country", "label").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.bool_or("has_header").alias("has_header"),
        F.bool_or("carded_trx").alias("carded_trx"),
    )

    def part(level: int, label):
        return F.struct(
            F.lit(level).alias("level"),
            label.alias("label"),
            *[F.col(c).alias(c) for c in sums],
            F.col("has_header").alias("has_header"),
            F.col("carded_trx").alias("carded_trx"),
        )

    per_trx = per_label.groupBy(*TRX_KEY, "Mois", "Country").agg(
        F.collect_list(part(CHAIN_LEVEL, F.col("label"))).alias("parts"),
        *[F.sum(c).alias(c) for c in sums],
        F.bool_or("has_header").alias("has_header"),
        F.bool_or("carded_trx").alias("carded_trx"),
    )
    exploded = per_trx.select(
        "Mois",
        "Country",
        F.explode(
            F.concat(F.col("parts"), F.array(part(TOTAL_LEVEL, F.lit(None).cast(facts.schema["label"].dataType))))
        ).alias("p"),
    ).select("Mois", "Country", "p.*")
    return exploded.groupBy("Mois", "Country", "level", "label").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.count_if("has_header").alias("trx"),
        F.count_if("carded_trx").alias("carded_trx"),
    )


def shape_measures(df: DataFrame) -> DataFrame:
    """Exact sums to report types: money as double, articles rounded to bigint."""
    out = df.select(
        "*",
        F.col("rev").cast("double").alias("CA_Tous_Clients"),
        F.col("carded_rev").cast("double").alias("CA_Porteurs"),
        F.col("promo_rev").cast("double").alias("CA_promo"),
        F.col("trx").cast("bigint").alias("Nb_transactions_Tous_Clients"),
        F.col("carded_trx").cast("bigint").alias("Nb_transactions_porteurs"),
        round_to_long(F.col("qty")).alias("nb_articles"),
        round_to_long(F.col("carded_qty")).alias("nb_articles_porteur"),
    )
    if "amt" in df.columns:
        out = out.select(
            "*",
            F.col("amt").cast("double").alias("CA_Tous_Clients_local"),
            F.col("carded_amt").cast("double").alias("CA_Porteurs_local"),
            F.col("promo_amt").cast("double").alias("CA_promo_local"),
        )
    return out


def loyalty_ratios(df: DataFrame) -> DataFrame:
    """Card revenue share, card transaction share, visit frequency and average basket."""
    return df.select(
        "*",
        safe_divide(F.col("CA_Porteurs"), F.col("CA_Tous_Clients")).alias("Taux_CA_encarte"),
        safe_divide(F.col("Nb_transactions_porteurs"), F.col("Nb_transactions_Tous_Clients")).alias(
            "Taux_transactions_encartees"
        ),
        safe_divide(F.col("Nb_transactions_porteurs"), F.col("Nb_foyers")).alias("Frequence_porteurs"),
        safe_divide(F.col("CA_Porteurs"), F.col("Nb_transactions_porteurs")).alias("Panier_moyen_Porteurs"),
    )
