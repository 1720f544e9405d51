"""Items that a household has not bought yet but households with the same main chain buy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .households import known_members
from .joins import broadcast_if_bounded

# Households of the whole country that weigh as much as a chain's own in an item's score.
COUNTRY_WEIGHT = 200


def household_baskets(facts: DataFrame, month: dt.date) -> DataFrame:
    """Per household its main chain, all items it bought and those of ``month``; the catalogue bounds both lists."""
    bought = known_members(facts).where("trx_type = 'S' and item_key is not null")
    return bought.groupBy("Country", "member_id").agg(
        F.coalesce(F.mode("label", True), F.lit("")).alias("home"),
        F.collect_set("item_key").alias("items"),
        F.collect_set(F.when(F.col("Mois") == F.lit(month), F.col("item_key"))).alias("recent"))


def ranked_items(baskets: DataFrame) -> DataFrame:
    """Items still on sale by the share of a chain's households that buy them, best first from place 1.

    The country's share steadies the score where a chain has few households. Ties go by item.
    """
    buyers = baskets.select("Country", "home", F.explode("items").alias("item_key")).groupBy("Country", "home", "item_key").agg(F.count(F.lit(1)).alias("own"))
    on_sale = baskets.select("Country", F.explode("recent").alias("item_key")).distinct()
    homes = baskets.groupBy("Country", "home").agg(F.count(F.lit(1)).alias("households"))
    countries = homes.groupBy("Country").agg(F.sum("households").alias("all_households"))
    everywhere = buyers.groupBy("Country", "item_key").agg(F.sum("own").alias("all")).join(on_sale, ["Country", "item_key"])
    scored = everywhere.join(F.broadcast(homes.join(countries, "Country")), "Country").join(buyers, ["Country", "home", "item_key"], "left")
    share = F.col("all") / F.col("all_households") * COUNTRY_WEIGHT
    score = (F.coalesce("own", F.lit(0)) + share) / (F.col("households") + COUNTRY_WEIGHT)
    best = Window.partitionBy("Country", "home").orderBy(F.desc("score"), "item_key")
    return scored.select("Country", "home", "item_key", score.alias("score")).withColumn("place", F.row_number().over(best))


def recommendations(baskets: DataFrame, ranked: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` best placed items of its main chain's list that each household never bought.

    A household meets only the places of its own items and the ``count`` first places that those leave free,
    never the whole list. Both inputs are read twice.
    """
    ranked = broadcast_if_bounded(ranked)
    own = baskets.select("Country", "home", "member_id", F.explode("items").alias("item_key"))
    taken = own.join(ranked, ["Country", "home", "item_key"]).groupBy("Country", "home", "member_id").agg(F.collect_list("place").alias("taken"))
    households = baskets.select("Country", "home", "member_id").join(taken, ["Country", "home", "member_id"], "left")
    taken = F.coalesce("taken", F.array().cast("array<int>"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size(taken) + count), taken), 1, count)
    offers = households.select("Country", "home", "member_id", F.posexplode(free).alias("at", "place"))
    return offers.join(ranked, ["Country", "home", "place"]).select("Country", "member_id", (F.col("at") + 1).alias("rank"), "item_key", "score")
