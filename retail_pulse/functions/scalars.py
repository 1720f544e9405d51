"""Scalar column helpers used across the report and the operational queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..profiles import SENTINEL_CARD
from ..schemas import TRX_KEY


def composite_key(prefix: str = "") -> Column:
    """``country|date|site|trx|type|source`` with the date as YYYY-MM-DD; NULL if any part is."""
    parts = [F.col(prefix + c) for c in TRX_KEY]
    parts[1] = F.date_format(parts[1], "yyyy-MM-dd")
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(p)
    return F.concat(*pieces)


def lower_in(column: Column, values) -> Column:
    """Case-insensitive membership; NULL for a NULL input."""
    return F.lower(column).isin([v.lower() for v in values])


def safe_divide(x: Column, y: Column) -> Column:
    """``x / y`` as double, NULL when ``y`` is 0 or NULL or ``x`` is NULL."""
    return F.try_divide(x.cast("double"), y.cast("double"))


def round_to_long(x: Column) -> Column:
    """Round halves away from zero (decimal HALF_UP), then cast to bigint."""
    return F.round(x, 0).cast("bigint")


def card_member(card_key: Column, account_key: Column) -> Column:
    """Household of a matched card; NULL for the anonymous sentinel."""
    return F.when(card_key != F.lit(SENTINEL_CARD), account_key)


def like_match(column: Column, pattern: str) -> Column:
    """SQL LIKE: ``_`` is any one character, ``%`` any run; case-sensitive."""
    return column.like(pattern)


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def age_hours(created_at: Column, as_of) -> Column:
    """Whole hours from ``created_at`` to ``as_of``, truncated toward zero.

    Computed on epoch microseconds, so the session time zone plays no part.
    """
    elapsed = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(created_at)
    return (elapsed / F.lit(MICROS_PER_HOUR)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def at_or_after_utc_midnight(ts: Column, day: Column) -> Column:
    """``ts`` is at or after 00:00 UTC of the date ``day``."""
    return F.unix_micros(ts) >= F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY)


def euro(amount: str = "sal_amt_wtax", rate: str = "euro_rate") -> Column:
    """Exact decimal product of the amount and its own conversion rate."""
    return F.col(amount) * F.col(rate)
