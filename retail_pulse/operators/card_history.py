"""The newest card a household held at the time of each sale (an as-of join)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..profiles import SENTINEL_CARD
from ..schemas import TRX_KEY


def newest_card_periods(card: DataFrame) -> DataFrame:
    """Per household and date of issue: the newest card from then on (``since``) until the next date (``until``).

    Of cards issued on one day the greatest key counts. The last period has no end.
    """
    issued = card.where("account_key is not null and issued_on is not null").where(F.col("card_key") != SENTINEL_CARD)
    newest = issued.groupBy("account_key", F.col("issued_on").alias("since")).agg(F.max("card_key").alias("newest_card"))
    following = F.lead("since").over(Window.partitionBy("account_key").orderBy("since"))
    return newest.withColumn("until", following)


def card_at_sale(header: DataFrame, card: DataFrame) -> DataFrame:
    """One row per transaction, card and household, with the newest card the household had by then.

    Periods of a household do not overlap, so each sale meets at most one; a sale before the first card
    has none. The join is by household with the dates as a condition, so adaptive execution can split a
    household with very many sales.
    """
    sales = header.where(F.col("card_key") != SENTINEL_CARD).select(*TRX_KEY, "card_key").distinct()
    households = card.where("account_key is not null").select("card_key", "account_key").distinct()
    periods = newest_card_periods(card).withColumnRenamed("account_key", "holder")
    held = (F.col("account_key") == F.col("holder")) & (F.col("date_key") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("date_key") < F.col("until")))
    return sales.join(households, "card_key").join(periods, held, "left").select(
        *TRX_KEY, "card_key", "account_key", "newest_card", F.col("since").alias("newest_issued_on"),
        (F.col("newest_card") == F.col("card_key")).alias("on_newest_card"))
