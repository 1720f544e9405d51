"""Analyses over the monthly report: shares, year over year, consistency laws,
approximate households, basket quantiles, identity groups and churn scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import add_months, month_range, to_month
from ..operators import analysis, card_history, churn, households, identity, item_sales
from ..operators import recommendations as offers
from ..operators.activity_store import ActivityStore, load_bounds
from ..operators.enrich import Scope, sales_facts, scoped_lines
from ..plans.report import assemble, attach_retention, build_parts, month_measures
from ..plans.report import store_level_report as report_by_store
from ..profiles import SPAIN, SPAIN_CHANNEL_RULES, resolve_profiles
from ..session import checkpoint_dir, remove_work_dir, work_dir
from ..sinks.report_table import path_exists
from .common import DEFAULT_COUNTRIES, DEFAULT_MONTH, sources, table
from .report import backfill_report


def chain_revenue_share(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                        countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Each chain's share of its country's revenue and cardholder revenue."""
    report = month_measures(sources(spark, source_dir), [to_month(month)], countries)
    return analysis.chain_revenue_share(report)


def store_level_report(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                       countries=DEFAULT_COUNTRIES) -> DataFrame:
    """The month's report with a row per main store, for chain labels that hide several formats."""
    return report_by_store(sources(spark, source_dir), month, countries)


def repeat_inflation_report(spark: SparkSession, source_dir: str, start="2022-01-01", end="2024-12-01",
                            countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Reported revenue per month, country and chain against the same lines taken once."""
    months, profiles = month_range(start, end), resolve_profiles(countries)
    scope = Scope(months[0], add_months(months[-1], 1), tuple(p.code for p in profiles))
    tables = sources(spark, source_dir)
    return analysis.repeat_inflation(sales_facts(tables, profiles, scope), scoped_lines(tables.line, scope))


def year_over_year_kpis(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                        countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Revenue, transactions and households against the same month a year earlier."""
    m = to_month(month)
    prev = add_months(m, -12)
    report = month_measures(sources(spark, source_dir), [prev, m], countries, households=True)
    return analysis.year_over_year(report, m, prev)


def report_consistency_check(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                             countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Per country: chains add up to the total; retention classes add up to active households."""
    m = to_month(month)
    parts = build_parts(sources(spark, source_dir), [m], resolve_profiles(countries))
    return analysis.consistency_check(assemble(parts), households.window_members(parts.member_facts, m))


def approx_household_count(spark: SparkSession, source_dir: str, start="2022-01-01", end="2024-12-01",
                           countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Estimated households per month, country and chain (and total) over a long range."""
    months = month_range(start, end)
    profiles = resolve_profiles(countries)
    scope = Scope(months[0], add_months(months[-1], 1), tuple(p.code for p in profiles))
    facts = sales_facts(sources(spark, source_dir), profiles, scope)
    return analysis.approx_households(facts)


def approx_basket_quantiles(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                            country: str = "ITA") -> DataFrame:
    """Carded baskets per chain and total with approximate median, p90 and p99 values."""
    m = to_month(month)
    profiles = resolve_profiles([country])
    facts = sales_facts(sources(spark, source_dir), profiles, Scope(m, add_months(m, 1), (country,)))
    return analysis.basket_quantiles(facts)


def household_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts and customer ids seen on the same transactions, grouped into components."""
    return identity.identity_components(table(spark, source_dir, "trx_header"), table(spark, source_dir, "loyalty_card"))


def household_member_months(spark: SparkSession, source_dir: str, month: dt.date,
                            countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Revenue, visits and chains per known household and month, for the 36 months
    ending with ``month`` (scoring window, training window and held-out window)."""
    profiles = resolve_profiles(countries)
    scope = Scope(add_months(month, -3 * churn.WINDOW + 1), add_months(month, 1), tuple(p.code for p in profiles))
    return churn.member_months(sales_facts(sources(spark, source_dir), profiles, scope))


def household_churn_model(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                          countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Households active in the 12 months ending with ``month``, scored by their risk
    of being lost over the next 12 months (logistic regression trained on the
    window a year earlier, whose following year is observed)."""
    m = to_month(month)
    checkpoint_dir(spark)
    monthly = household_member_months(spark, source_dir, m, countries).checkpoint(eager=True)
    return churn.score_households(monthly, m)


def retention_revenue_bridge(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                             countries=DEFAULT_COUNTRIES) -> DataFrame:
    """How stable, gained and lost households explain the change in household revenue
    between the two 12-month windows, per chain and country."""
    m = to_month(month)
    profiles = resolve_profiles(countries)
    scope = Scope(add_months(m, -23), add_months(m, 1), tuple(p.code for p in profiles))
    return households.retention_revenue_bridge(sales_facts(sources(spark, source_dir), profiles, scope), m)


def household_cohort_retention(spark: SparkSession, source_dir: str, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Households by month of first purchase: how many still buy, and for how much, in each later month."""
    profiles = resolve_profiles(countries)
    every_sale = Scope(None, None, tuple(p.code for p in profiles))
    return households.cohort_retention(sales_facts(sources(spark, source_dir), profiles, every_sale))


ECOMMERCE_RULE_SETS = {"none": (), "brand": SPAIN.ecommerce_rules, "channel": SPAIN_CHANNEL_RULES}


def ecommerce_rule_impact(spark: SparkSession, source_dir: str, start="2022-01-01", end="2024-12-01") -> DataFrame:
    """Spain's monthly totals without e-commerce exclusions and under either set of them."""
    facts = work_dir(spark, "rule-facts")
    try:
        parts = build_parts(sources(spark, source_dir), month_range(start, end), [SPAIN], facts_folder=facts, rule_sets=ECOMMERCE_RULE_SETS)
        return analysis.rule_set_totals(attach_retention(parts.measures, parts.retention)).checkpoint()
    finally:
        remove_work_dir(spark, facts)


def report_archive_drift(spark: SparkSession, source_dir: str, start="2023-01-01", end="2024-12-01") -> DataFrame:
    """Freshly computed report rows against the archived ones, measure by measure, to size a reload."""
    months = month_range(start, end)
    archived = table(spark, source_dir, "report_archive").where(F.col("Mois").between(months[0], months[-1]))
    return analysis.archive_drift(backfill_report(spark, source_dir, start, end), archived)


def household_card_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest card each household held at every sale on a loyalty card."""
    return card_history.card_at_sale(table(spark, source_dir, "trx_header"), table(spark, source_dir, "loyalty_card"))


def incremental_retention(spark: SparkSession, source_dir: str, start="2023-01-01", end="2024-12-01", first_load="2024-10-01",
                          countries=DEFAULT_COUNTRIES, store: str | None = None) -> DataFrame:
    """Stable, gained and lost households of a month range, kept up to date load by load.

    The first load takes in all that landed before ``first_load``, each later one a month of landed sales.
    Pass the same ``store`` again to add only what has landed since.
    """
    tables = sources(spark, source_dir)
    activity = ActivityStore(spark, store or work_dir(spark, "household-activity"), resolve_profiles(countries), month_range(start, end))
    since = None
    for until in load_bounds(tables, dt.date.fromisoformat(str(first_load))):
        if not activity.has(until):
            activity.take_in(tables, since, until)
        since = until
    return activity.retention()


def household_visit_spells(spark: SparkSession, source_dir: str, max_gap: int = 90, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """When each household bought regularly, and how long it paused in between; returns do not count."""
    profiles = resolve_profiles(countries)
    every_sale = Scope(None, None, tuple(p.code for p in profiles))
    return households.visit_spells(sales_facts(sources(spark, source_dir), profiles, every_sale).where("trx_type = 'S'"), max_gap)


def household_overlap_sketches(spark: SparkSession, source_dir: str, start="2021-01-01", end="2024-12-01",
                               countries=DEFAULT_COUNTRIES, summaries: str | None = None) -> DataFrame:
    """Households that any two quarters share, estimated from monthly summaries.

    The summaries are written to ``summaries``; where they are there already, no sales are read.
    """
    location = summaries or work_dir(spark, "household-summaries")
    if not path_exists(spark, location):
        profiles, first, last = resolve_profiles(countries), to_month(start), to_month(end)
        scope = Scope(first, add_months(last, 1), tuple(p.code for p in profiles))
        households.monthly_summaries(sales_facts(sources(spark, source_dir), profiles, scope)).write.parquet(location)
    return households.quarter_overlap(spark.read.parquet(location))


def frequent_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items often bought together, and how strongly the others lead to each one."""
    return item_sales.frequent_baskets(table(spark, source_dir, "trx_line"))


def site_revenue_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a site's revenue is far from its recent level."""
    return item_sales.site_revenue_outliers(table(spark, source_dir, "trx_line"))


def household_segments(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """How recently, how often and for how much each household bought in the last 12 months, each scored from 1 to 5."""
    m, profiles = to_month(month), resolve_profiles(countries)
    scope = Scope(add_months(m, -11), add_months(m, 1), tuple(p.code for p in profiles))
    checkpoint_dir(spark)
    return households.household_segments(households.household_activity(sales_facts(sources(spark, source_dir), profiles, scope)).checkpoint())


def revenue_price_volume_bridge(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Each chain's revenue change between two years, split into price, volume, new and dropped items."""
    m, profiles = to_month(month), resolve_profiles(countries)
    scope = Scope(add_months(m, -23), add_months(m, 1), tuple(p.code for p in profiles))
    return item_sales.price_volume_bridge(sales_facts(sources(spark, source_dir), profiles, scope, items=True), m)


def household_item_recommendations(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Ten items for each household that it did not buy in the last 12 months, for offers in the coming month."""
    m, profiles = to_month(month), resolve_profiles(countries)
    scope = Scope(add_months(m, -11), add_months(m, 1), tuple(p.code for p in profiles))
    checkpoint_dir(spark)
    baskets = offers.household_baskets(sales_facts(sources(spark, source_dir), profiles, scope, items=True), m).checkpoint()
    return offers.recommendations(baskets, offers.ranked_items(baskets).checkpoint())
