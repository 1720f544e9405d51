"""Row filters: report month and windows, countries, and the exclusion rules.

Date filters are plain half-open ranges on ``date_key`` so they push down to
the Parquet scan; exclusions keep SQL three-valued logic, so a row whose test
is NULL is dropped like one whose test is TRUE.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import current_window_bounds, in_months, prior_window_bounds, report_month_bounds
from ..profiles import CountryProfile


def month_filter(lines: DataFrame, month: dt.date) -> DataFrame:
    """Lines sold in ``month``; landing time plays no part."""
    return lines.where(in_months(F.col("date_key"), *report_month_bounds(month)))


def current_window_filter(lines: DataFrame, month: dt.date) -> DataFrame:
    """Lines sold in months M-11 .. M."""
    return lines.where(in_months(F.col("date_key"), *current_window_bounds(month)))


def prior_window_filter(lines: DataFrame, month: dt.date) -> DataFrame:
    """Lines sold in months M-23 .. M-12."""
    return lines.where(in_months(F.col("date_key"), *prior_window_bounds(month)))


def country_filter(lines: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Lines of the listed source countries, compared exactly; an empty list keeps nothing."""
    codes = list(codes)
    if not codes:
        return lines.where(F.lit(False))
    return lines.where(F.col("country_key").isin(codes))


def exclude_chain_key(rows: DataFrame, keys: Iterable[str] = ("CAC",)) -> DataFrame:
    """Drop stores with an excluded chain key, and stores with a NULL key."""
    keys = list(keys)
    keep = F.col("chain_type_key").isNotNull()
    if keys:
        keep = keep & ~F.col("chain_type_key").isin(keys)
    return rows.where(keep)


def exclude_chain_types(rows: DataFrame, chains: Iterable[str]) -> DataFrame:
    """Drop listed chain names (exact case) and stores without a chain name."""
    chains = list(chains)
    keep = F.col("chain_type_desc").isNotNull()
    if chains:
        keep = keep & ~F.col("chain_type_desc").isin(chains)
    return rows.where(keep)


def exclude_brands(rows: DataFrame, brands: Iterable[str]) -> DataFrame:
    """Drop listed brands case-insensitively, and NULL brands; an empty list drops nothing."""
    profile = CountryProfile("ANY", "ANY", "customer", excluded_chain_keys=(), excluded_brands=tuple(brands))
    return rows.where(profile.header_keep())


def exclude_ecommerce_rules(rows: DataFrame, rules: Iterable[Mapping[str, str]]) -> DataFrame:
    """Drop ``ECM`` rows matching any rule (an AND of ``column = value`` tests).

    A row stays only when the test is certainly FALSE; empty rules are skipped.
    """
    packed = tuple(tuple(rule.items()) for rule in rules)
    profile = CountryProfile("ANY", "ANY", "customer", excluded_chain_keys=(), ecommerce_rules=packed)
    return rows.where(profile.header_keep())
