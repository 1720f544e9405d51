"""Analyses of items and sites from sales lines alone: promotions, baskets and unusual days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import current_window_bounds
from ..functions.scalars import euro
from ..schemas import TOTAL_LABEL, TRX_KEY

BASELINE_DAYS = 28
# Days per bucket of the range join; a promotion and its baseline reach into two or three.
BUCKET_DAYS = 32
# Baskets that one task mines for frequent sets; its trees are held in memory.
BASKETS_PER_TASK = 50_000


def promotion_uplift(line: DataFrame, promotions: DataFrame) -> DataFrame:
    """Quantity per day during each promotion against the four weeks before.

    ``promotions`` has country_key, item_key, promo_start and promo_end (both included). A line counts in
    every promotion and baseline that it falls into. Lines are first summed by day; promotions meet them by
    country, item and bucket of days, so no item's whole history is compared with all its promotions.
    """
    bucket = lambda day: F.expr(f"unix_date({day}) div {BUCKET_DAYS}")
    daily = line.groupBy("country_key", "item_key", "date_key").agg(F.sum("sal_unit_qty").alias("qty")).withColumn("bucket", bucket("date_key"))
    plans = promotions.select("country_key", "item_key", "promo_start", "promo_end").distinct().withColumn("from", F.date_sub("promo_start", BASELINE_DAYS))
    reached = plans.withColumn("bucket", F.explode(F.sequence(bucket("`from`"), bucket("promo_end"))))
    promoted = F.col("date_key") >= F.col("promo_start")
    total = lambda part: F.coalesce(F.sum(F.when(part, F.col("qty"))), F.lit(0)).cast("double")
    sold = reached.join(daily, ["country_key", "item_key", "bucket"]).where(F.col("date_key").between(F.col("from"), F.col("promo_end"))).groupBy(
        "country_key", "item_key", "promo_start", "promo_end").agg(total(promoted).alias("promo_qty"), total(~promoted).alias("baseline_qty"))
    days = F.datediff("promo_end", "promo_start") + 1
    uplift = F.when(F.col("baseline_qty") > 0, F.col("promo_qty") / days / (F.col("baseline_qty") / BASELINE_DAYS))
    return sold.withColumn("uplift", uplift)


def frequent_baskets(line: DataFrame, share: float = 0.0001, least: int = 5) -> DataFrame:
    """Items often bought in one sale, with each in turn as the consequence of the others.

    A set is frequent when at least ``share`` of all baskets, and at least ``least``, hold all of it.
    """
    items = line.where("trx_type = 'S' and item_key is not null").dropna(subset=TRX_KEY)
    baskets = items.groupBy(*TRX_KEY).agg(F.collect_set("item_key").alias("items")).select("items")
    n = baskets.count()
    needed = max(least, -int(-share * n // 1))
    tasks = n // BASKETS_PER_TASK + 1
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(n, 1)), minConfidence=1.0, numPartitions=tasks).fit(baskets.repartition(tasks))
    sets = model.freqItemsets.where(F.col("freq") >= needed).select(F.array_sort("items").alias("items"), "freq")
    rules = sets.where(F.size("items") > 1).select("items", F.explode("items").alias("consequent"), F.col("freq").alias("baskets")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    causes = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_antecedent"))
    effects = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("with_consequent"))
    confidence = F.col("baskets") / F.col("with_antecedent")
    return rules.join(causes, "antecedent").join(effects, "consequent").select(
        "antecedent", "consequent", "baskets", (F.col("baskets") / n).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("with_consequent") / n)).alias("lift"))


def median(values: Column) -> Column:
    """The middle of an array's values; of an even number the mean of the middle two."""
    at = lambda ordered, place: F.get(ordered, F.floor(place / 2).cast("int"))
    middle = lambda ordered: (at(ordered, F.size(ordered) - 1) + at(ordered, F.size(ordered))) / 2
    return F.transform(F.array(F.sort_array(values)), middle)[0]


def site_revenue_outliers(line: DataFrame, days: int = 90, least: int = 20, factor: float = 8.0, smallest: float = 0.01) -> DataFrame:
    """Days on which a site's revenue is far from that of its sales days among the ``days`` before.

    Far means beyond ``factor`` times the median distance from the median, and beyond ``smallest``. Days
    with fewer than ``least`` earlier ones are not judged.
    """
    revenue = F.sum(euro()).cast("double").alias("revenue")
    daily = line.where("country_key is not null and site_key is not null").groupBy("country_key", "site_key", "date_key").agg(revenue).where("revenue is not null")
    before = Window.partitionBy("country_key", "site_key").orderBy(F.unix_date("date_key")).rangeBetween(-days, -1)
    judged = daily.withColumn("recent", F.collect_list("revenue").over(before)).where(F.size("recent") >= least)
    level = lambda typical: F.struct(typical.alias("typical"), median(F.transform("recent", lambda x: F.abs(x - typical))).alias("spread"))
    # As columns added in turn, Spark would put the median's whole expression in place of its name, and sort once per value.
    judged = judged.select("*", F.inline(F.transform(F.array(median(F.col("recent"))), level)))
    distance = F.abs(F.col("revenue") - F.col("typical"))
    return judged.where((distance > factor * F.col("spread")) & (distance > smallest)).select(
        "country_key", "site_key", "date_key", "revenue", "typical", "spread", F.size("recent").alias("sales_days"))


def price_volume_bridge(facts: DataFrame, month: dt.date) -> DataFrame:
    """Why a chain's revenue changed between the two 12-month windows: volume, price, new and dropped items.

    ``facts`` holds the sales per item of both windows that end with ``month``. Items sold in both windows
    are split into volume (at the prior price) and price; where a quantity is not positive, or the item is
    not known, the change is ``other_effect``. The country's total adds up its chains and unnamed chains.
    """
    current = F.col("Mois") >= F.lit(current_window_bounds(month)[0])
    total = lambda column, part: F.coalesce(F.sum(F.when(part, F.col(column))), F.lit(0)).cast("double")
    items = facts.groupBy("Country", "label", "item_key").agg(
        total("rev", ~current).alias("r0"), total("rev", current).alias("r1"),
        total("qty", ~current).alias("q0"), total("qty", current).alias("q1"),
        F.bool_or(~current).alias("was"), F.bool_or(current).alias("is"))
    known, both = F.col("item_key").isNotNull(), F.col("was") & F.col("is")
    kind = F.when(known & both & (F.col("q0") > 0) & (F.col("q1") > 0), "kept").when(known & ~F.col("was"), "new").when(known & ~F.col("is"), "dropped").otherwise("other")
    at_prior_price = F.col("q1") * F.col("r0") / F.col("q0")
    effects = {
        "volume_effect": ("kept", at_prior_price - F.col("r0")), "price_effect": ("kept", F.col("r1") - at_prior_price),
        "new_items": ("new", F.col("r1")), "dropped_items": ("dropped", -F.col("r0")), "other_effect": ("other", F.col("r1") - F.col("r0")),
    }
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == of, effect)), F.lit(0.0)).alias(name) for name, (of, effect) in effects.items()]
    chains = items.withColumn("kind", kind).groupBy("Country", "label").agg(
        F.sum("r0").alias("revenue_prior"), F.sum("r1").alias("revenue_current"), *sums)
    columns = ["revenue_prior", "revenue_current", *effects]
    whole = chains.groupBy("Country", F.lit(TOTAL_LABEL).alias("label")).agg(*[F.sum(c).alias(c) for c in columns])
    return chains.where("label is not null").unionByName(whole).select("Country", F.col("label").alias("Enseigne"), *columns)
