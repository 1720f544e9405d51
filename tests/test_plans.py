"""Physical plans: date filters reach the Parquet scan, no Python runs per row,
and the number of fact scans does not grow with the number of months."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from retail_pulse.functions.dates import month_range
from retail_pulse.jobs import measures, sales
from retail_pulse.plans.report import build_parts, report_for_months
from retail_pulse.profiles import resolve_profiles
from retail_pulse.sources.tables import SalesSources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan)) or plan.count(f"{table}.parquet")


def test_month_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(sales.month_filter(spark, sf0001))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date_key,2024-06-01)" in plan
    assert "LessThan(date_key,2024-07-01)" in plan


def test_report_plan_has_no_python_and_pushes_dates(spark, sf0001):
    df = report_for_months(SalesSources.load(spark, sf0001), [dt.date(2024, 6, 1)], ["ITA", "ESP"])
    plan = _plan(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "GreaterThanOrEqual(date_key" in plan


def test_fact_scans_do_not_grow_with_months(spark, sf0001, scratch):
    sources = SalesSources.load(spark, sf0001)
    year = [dt.date(2023, m, 1) for m in range(1, 13)]
    one = _plan(report_for_months(sources, [dt.date(2024, 6, 1)], ["ITA", "ESP"]))
    separate = _plan(report_for_months(sources, year, ["ITA", "ESP"]))
    shared = _plan(report_for_months(sources, year, ["ITA", "ESP"], facts_folder=f"{scratch}/facts"))
    for table in ("trx_line", "trx_header"):
        assert _scans(separate, table) == _scans(one, table)
        assert _scans(shared, table) == 0  # both branches read the stored facts


@pytest.mark.parametrize("job", [measures.revenue_eur, measures.household_count, measures.loyalty_ratios])
def test_measures_read_their_month_only(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert set(re.findall(r"GreaterThanOrEqual\(date_key,([\d-]+)\)", plan)) == {"2024-06-01"}


def test_cards_are_joined_in_one_pass(spark, sf0001):
    assert _scans(_plan(sales.member_identity(spark, sf0001)), "trx_line") == 1


def test_stored_facts_have_few_files(spark, sf0001, scratch):
    months = month_range("2023-01-01", "2024-12-01")
    build_parts(SalesSources.load(spark, sf0001), months, resolve_profiles(["ITA", "ESP"]), facts_folder=f"{scratch}/facts")
    files = spark.read.parquet(f"{scratch}/facts").select(F.input_file_name().alias("file"), "Mois").distinct()
    assert files.count() <= 2 * files.select("Mois").distinct().count()
