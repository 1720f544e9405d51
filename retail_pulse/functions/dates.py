"""Month arithmetic: truncation, shifts, the two 12-month windows, month ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The longest backfill: end at most this many months after start.
MAX_RANGE_GAP_MONTHS = 36


def to_month(value) -> dt.date:
    """First day of the month of a date, datetime or ISO string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return value.replace(day=1)


def add_months(month: dt.date, n: int) -> dt.date:
    """``month`` (a first of month) shifted by ``n`` whole months."""
    index = month.year * 12 + month.month - 1 + n
    return dt.date(index // 12, index % 12 + 1, 1)


def months_between(a: dt.date, b: dt.date) -> int:
    """Whole months from ``b`` to ``a`` for first-of-month dates."""
    return (a.year - b.year) * 12 + a.month - b.month


def month_range(start, end) -> list[dt.date]:
    """Every month of the inclusive range, after truncating both bounds.

    Rejects a start after the end and a gap above 36 months.
    """
    s, e = to_month(start), to_month(end)
    if s > e:
        raise ValueError(f"start month {s} is after end month {e}")
    gap = months_between(e, s)
    if gap > MAX_RANGE_GAP_MONTHS:
        raise ValueError(f"range {s}..{e} spans {gap} months, more than {MAX_RANGE_GAP_MONTHS}")
    return [add_months(s, i) for i in range(gap + 1)]


def month_trunc(column: Column) -> Column:
    """First day of the month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(column, "month")


def month_shift(column: Column, n: int | Column) -> Column:
    """Same day ``n`` calendar months earlier, clamped to the month's last day."""
    return F.add_months(column, -n if isinstance(n, int) else -n)


def in_months(column: Column, first: dt.date, last_exclusive: dt.date) -> Column:
    """Half-open date range; plain bounds push down to the Parquet scan."""
    return (column >= F.lit(first)) & (column < F.lit(last_exclusive))


def report_month_bounds(month: dt.date) -> tuple[dt.date, dt.date]:
    return month, add_months(month, 1)


def current_window_bounds(month: dt.date) -> tuple[dt.date, dt.date]:
    """Months M-11 .. M."""
    return add_months(month, -11), add_months(month, 1)


def prior_window_bounds(month: dt.date) -> tuple[dt.date, dt.date]:
    """Months M-23 .. M-12."""
    return add_months(month, -23), add_months(month, -11)


def last_complete_months(as_of, n: int) -> list[dt.date]:
    """The ``n`` complete months before the month of ``as_of``."""
    current = to_month(as_of)
    return [add_months(current, -i) for i in range(n, 0, -1)]


def resolve_refresh_range(as_of, start=None, end=None, last_n: int | None = None) -> list[dt.date]:
    """Explicit bounds if both are set, else the last ``last_n`` complete months,
    else the last complete month; validated like a backfill range."""
    if start is not None and end is not None:
        return month_range(start, end)
    if last_n is not None:
        if last_n < 1:
            raise ValueError("last_n must be at least 1")
        months = last_complete_months(as_of, last_n)
    else:
        months = last_complete_months(as_of, 1)
    return month_range(months[0], months[-1])


def month_country_grid(spark, start, end, countries):
    """(month, country) for every month of a validated inclusive range and every country.

    The month list comes from ``sequence`` over the truncated bounds; the grid
    is months times countries, a few hundred rows at most, built JVM-side.
    """
    from pyspark.sql import functions as F

    months = month_range(start, end)
    codes = list(dict.fromkeys(countries))
    if not codes:
        raise ValueError("no country requested")
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(months[0]), F.lit(months[-1]), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return grid.select("month", F.explode(F.array(*[F.lit(c) for c in codes])).alias("country"))
