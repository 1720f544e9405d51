"""Household activity and retention over rolling 12-month windows.

A member set is the distinct (member, country, label) triples of the kept
member rows sold in a window; the country set drops the label.  For report
month M the current window is M-11..M and the prior one M-23..M-12.

Instead of building two sets per report month and joining them, each
(country, label, member) is reduced once to a bitmask of the months it was
active in (``bit_or`` with map-side partial aggregation, one shuffle).  Every
report month then reads its windows from the mask with two bitwise ANDs, so a
multi-month backfill costs one aggregation, and the counts follow the set
semantics exactly:

* stable: non-NULL members in both windows; no row when there are none;
* gained: non-NULL members in the current window only; the row exists when some
  current entry has no prior match, and a NULL member always lacks a match;
* lost: the mirror image of gained.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import add_months, months_between
from .kpis import CHAIN_LEVEL, TOTAL_LEVEL

WINDOW_MONTHS = 12
MASK_MONTHS = 63  # bits of a long without its sign
HISTORY_MONTHS = 2 * WINDOW_MONTHS - 1  # months before M that the prior window reaches back


def month_index(month: Column, base: dt.date) -> Column:
    """Whole months from ``base`` to ``month``."""
    return F.year(month) * 12 + F.month(month) - (base.year * 12 + base.month)


def history_base(report_months: Sequence[dt.date]) -> dt.date:
    return add_months(min(report_months), -HISTORY_MONTHS)


def member_months(facts: DataFrame) -> DataFrame:
    """Kept member rows reduced to (Country, label, member_id, Mois)."""
    return facts.where(F.col("in_member_set")).select("Country", "label", "member_id", "Mois")


def label_masks(members: DataFrame, base: dt.date) -> DataFrame:
    """One bitmask of active months per (Country, label, member_id), combined map-side.

    Even the NULL member of anonymous sales therefore arrives as a handful of rows.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), month_index(F.col("Mois"), base))
    return members.groupBy("Country", "label", "member_id").agg(F.bit_or(bit).alias("mask"))


def with_country_masks(chain: DataFrame) -> DataFrame:
    """The label masks (level 0), and their union per member as the country's (level 1)."""
    per_member = chain.groupBy("Country", "member_id").agg(
        F.collect_list(F.struct(F.lit(CHAIN_LEVEL).alias("level"), F.col("label"), F.col("mask"))).alias("parts"),
        F.bit_or("mask").alias("mask"),
    )
    no_label = F.lit(None).cast(chain.schema["label"].dataType)
    total = F.struct(F.lit(TOTAL_LEVEL).alias("level"), no_label.alias("label"), F.col("mask"))
    return per_member.select(
        "Country", "member_id", F.explode(F.concat(F.col("parts"), F.array(total))).alias("p")
    ).select("Country", "member_id", "p.level", "p.label", "p.mask")


def activity_masks(members: DataFrame, base: dt.date) -> DataFrame:
    """Per (Country, member_id): active-month bitmasks per label and overall."""
    return with_country_masks(label_masks(members, base))


def _window_grid(report_months: Sequence[dt.date], base: dt.date) -> Column:
    block = (1 << WINDOW_MONTHS) - 1
    cells = []
    for m in report_months:
        r = months_between(m, base)
        cells.append(
            F.struct(
                F.lit(m).alias("Mois"),
                F.lit(1 << r).cast("long").alias("now_bits"),
                F.lit(block << (r - WINDOW_MONTHS + 1)).cast("long").alias("cur_bits"),
                F.lit(block << (r - HISTORY_MONTHS)).cast("long").alias("prior_bits"),
            )
        )
    return F.array(*cells)


def window_flags(masks: DataFrame, report_months: Sequence[dt.date], base: dt.date) -> DataFrame:
    """One row per (report month, Country, level, label, member) active in either window."""
    g = F.explode(_window_grid(report_months, base)).alias("g")
    mask = F.col("mask")
    flagged = masks.select("Country", "level", "label", "member_id", "mask", g).select(
        F.col("g.Mois").alias("Mois"),
        "Country",
        "level",
        "label",
        "member_id",
        (mask.bitwiseAND(F.col("g.now_bits")) != 0).alias("now"),
        (mask.bitwiseAND(F.col("g.cur_bits")) != 0).alias("cur"),
        (mask.bitwiseAND(F.col("g.prior_bits")) != 0).alias("prior"),
    )
    return flagged.where(F.col("cur") | F.col("prior"))


def retention_counts(flags: DataFrame) -> DataFrame:
    """Households, stable, gained and lost per (Mois, Country, level, label)."""
    known = F.col("member_id").isNotNull()
    unknown = F.col("member_id").isNull()
    cur, prior, now = F.col("cur"), F.col("prior"), F.col("now")
    agg = flags.groupBy("Mois", "Country", "level", "label").agg(
        F.count_if(known & now).alias("households"),
        F.count_if(known & cur).alias("current_members"),
        F.count_if(known & prior).alias("prior_members"),
        F.count_if(known & cur & prior).alias("stable_n"),
        F.count_if(known & cur & ~prior).alias("gained_n"),
        F.bool_or(cur & (~prior | unknown)).alias("gained_any"),
        F.count_if(known & prior & ~cur).alias("lost_n"),
        F.bool_or(prior & (~cur | unknown)).alias("lost_any"),
    )
    return agg.select(
        "Mois",
        "Country",
        "level",
        "label",
        "households",
        "current_members",
        "prior_members",
        F.when(F.col("stable_n") > 0, F.col("stable_n")).alias("nb_foyers_constants"),
        F.when(F.col("gained_any"), F.col("gained_n")).alias("nb_foyers_gagnes"),
        F.when(F.col("lost_any"), F.col("lost_n")).alias("nb_foyers_perdus"),
    )


def household_retention(facts: DataFrame, report_months: Sequence[dt.date]) -> DataFrame:
    """Household counts per (Mois, Country, level, label) for each report month.

    Level 0 rows are chain labels (a NULL label is a chain of its own); level 1
    is the country.  Only (month, label) pairs with a member active in either
    window have a row.
    """
    members, months = member_months(facts), sorted(report_months)
    parts = []
    while months:
        base = history_base(months)
        fitting = [m for m in months if months_between(m, base) < MASK_MONTHS]
        history = members.where(F.col("Mois").between(base, fitting[-1]))
        parts.append(retention_counts(window_flags(activity_masks(history, base), fitting, base)))
        months = months[len(fitting) :]
    return reduce(DataFrame.unionByName, parts)
