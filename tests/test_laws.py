"""Laws of the report: chains add up, retention classes add up, a backfill
equals its single months, and the range and country rules."""

import datetime as dt

import pytest

from retail_pulse.functions.dates import month_range, resolve_refresh_range
from retail_pulse.jobs import analysis
from retail_pulse.plans.report import report_for_months
from retail_pulse.sources.tables import SalesSources

M = dt.date(2024, 6, 1)


def test_consistency_laws_hold(spark, sf001):
    rows = analysis.report_consistency_check(spark, sf001).collect()
    assert {r["Country"] for r in rows} == {"IT", "SP"}
    assert all(r["revenue_ok"] and r["retention_ok"] for r in rows)


def test_backfill_equals_single_months(spark, sf0001):
    sources = SalesSources.load(spark, sf0001)
    months = [dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 6, 1)]
    together = sorted(tuple(r) for r in report_for_months(sources, months, ["ITA", "ESP"]).collect())
    apart = sorted(
        tuple(r) for m in months for r in report_for_months(sources, [m], ["ITA", "ESP"]).collect()
    )
    assert together == apart


def test_country_rows_do_not_depend_on_other_countries(spark, sf0001):
    sources = SalesSources.load(spark, sf0001)
    both = report_for_months(sources, [M], ["ITA", "ESP"]).where("Country = 'IT'")
    alone = report_for_months(sources, [M], ["ITA"])
    assert sorted(tuple(r) for r in both.collect()) == sorted(tuple(r) for r in alone.collect())


def test_month_range_rules():
    assert month_range("2024-01-15", "2024-03-02") == [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    assert len(month_range("2021-01-01", "2024-01-01")) == 37
    with pytest.raises(ValueError):
        month_range("2024-03-01", "2024-01-01")
    with pytest.raises(ValueError):
        month_range("2021-01-01", "2024-02-01")


def test_refresh_range_choice():
    assert resolve_refresh_range("2025-01-10", last_n=3) == [dt.date(2024, 10, 1), dt.date(2024, 11, 1),
                                                             dt.date(2024, 12, 1)]
    assert resolve_refresh_range("2025-01-10") == [dt.date(2024, 12, 1)]
    assert resolve_refresh_range("2025-01-10", "2024-02-01", "2024-03-01", last_n=3) == [
        dt.date(2024, 2, 1), dt.date(2024, 3, 1)]


def test_month_country_grid(spark):
    from retail_pulse.functions.dates import month_country_grid

    rows = month_country_grid(spark, "2024-11-20", "2025-02-03", ["ITA", "ESP", "ITA"]).collect()
    assert sorted((r["month"], r["country"]) for r in rows) == sorted(
        (dt.date(y, m, 1), c) for y, m in [(2024, 11), (2024, 12), (2025, 1), (2025, 2)] for c in ("ITA", "ESP")
    )
    with pytest.raises(ValueError):
        month_country_grid(spark, "2024-01-01", "2023-01-01", ["ITA"])
