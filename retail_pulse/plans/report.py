"""The monthly loyalty report as one DataFrame plan for any months and countries.

``report_for_months`` scans the sales of ``min(months) - 23`` .. ``max(months)``
once for all requested countries, whatever the number of months, and returns
the 23-column report: one row per (month, country, chain label) with kept
sales, plus one ``Total Group`` row per (month, country).  A Spanish store
without a chain name gives a second ``Total Group`` row with its own measures
and the country's retention.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import add_months, month_range, months_between, to_month
from ..operators.enrich import Scope, chain_dimension, sales_facts
from ..operators.kpis import CHAIN_LEVEL, TOTAL_LEVEL, loyalty_ratios, measures, shape_measures
from ..operators.retention import HISTORY_MONTHS, household_retention
from ..profiles import CountryProfile, resolve_profiles
from ..schemas import REPORT_FIELDS, TOTAL_LABEL
from ..sources.tables import SalesSources

DEFAULT_MONTH = dt.date(2024, 6, 1)


@dataclass
class ReportParts:
    """Intermediate frames of one report plan, for the per-measure queries."""

    kpi_facts: DataFrame      # kept sales of the report months
    member_facts: DataFrame   # kept sales of the report months and their 23-month history
    measures: DataFrame       # exact measures per (Mois, Country, level, label)
    retention: DataFrame      # households and retention per (Mois, Country, level, label)


def build_parts(
    sources: SalesSources,
    months: Sequence[dt.date],
    profiles: Sequence[CountryProfile],
    mapping: Mapping[str, str] | None = None,
    local_currency: bool = False,
    facts_folder: str | None = None,
    stores: bool = False,
    rule_sets: Mapping[str, tuple] | None = None,
) -> ReportParts:
    """Facts, measures and household counts of the report months.

    The measures scan only the report months (pushed into the Parquet scan), the
    households their 23-month history as well. Over long ranges the two overlap
    almost entirely: with ``facts_folder`` the facts are computed once, written
    there by month, and both read them back. The folder belongs to the caller.
    ``stores`` keeps each sale's main store in the facts. ``rule_sets`` compares sets of e-commerce
    rules, each in the place of a country (see ``sales_facts``).
    """
    months = sorted({to_month(m) for m in months})
    codes = tuple(p.code for p in profiles)
    # Measures read only the report months (a plain date range, pushed into the
    # scan); households read the 23 months of history before them as well.
    contiguous = len(months) == months_between(months[-1], months[0]) + 1
    kpi_scope = Scope(months[0], add_months(months[-1], 1), codes, None if contiguous else tuple(months))
    member_scope = Scope(add_months(months[0], -HISTORY_MONTHS), add_months(months[-1], 1), codes)
    dims = chain_dimension(sources)
    member_facts = sales_facts(sources, profiles, member_scope, mapping, local_currency, dims, stores, rule_sets=rule_sets)
    if facts_folder:
        # Rows of a month are brought together first, in as many files as its size calls for.
        member_facts.hint("rebalance", "Mois").write.partitionBy("Mois").parquet(facts_folder)
        member_facts = member_facts.sparkSession.read.schema(member_facts.schema).parquet(facts_folder)
        kpi_facts = member_facts.where(F.col("Mois").isin(months))
    else:
        kpi_facts = sales_facts(sources, profiles, kpi_scope, mapping, local_currency, dims, stores, rule_sets=rule_sets)
    return ReportParts(kpi_facts, member_facts, measures(kpi_facts), household_retention(member_facts, months))


def project_report(df: DataFrame) -> DataFrame:
    """The 23 report columns in order and type; missing columns are typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        (F.col(name) if name in present else F.lit(None)).cast(dtype).alias(name)
        for name, dtype, _ in REPORT_FIELDS
    ])


RETENTION = ["nb_foyers_constants", "nb_foyers_gagnes", "nb_foyers_perdus"]


def attach_retention(measured: DataFrame, retention: DataFrame) -> DataFrame:
    """Measures with households and retention, labelled for the report.

    Chain rows take their label's retention and the total row the country's; a
    chain row without a label is shown as a second Total Group with its own
    measures and households but the country's retention.  Retention of a label
    without sales in the month has no measure row and is dropped.
    """
    m, r = measured.alias("m"), retention.alias("r")
    joined = m.join(
        r,
        (F.col("m.Mois") == F.col("r.Mois"))
        & (F.col("m.Country") == F.col("r.Country"))
        & (F.col("m.level") == F.col("r.level"))
        & F.col("m.label").eqNullSafe(F.col("r.label")),
        "left",
    ).select("m.*", "r.households", *[F.col("r." + c) for c in RETENTION])
    slice_ = Window.partitionBy("Mois", "Country")
    is_total = F.col("level") == F.lit(TOTAL_LEVEL)
    unlabelled = is_total | F.col("label").isNull()
    return joined.select(
        *[c for c in joined.columns if c not in RETENTION and c != "households"],
        F.when(is_total, F.lit(TOTAL_LABEL)).otherwise(F.coalesce(F.col("label"), F.lit(TOTAL_LABEL))).alias(
            "Enseigne"
        ),
        F.coalesce(F.col("households"), F.lit(0)).alias("Nb_foyers"),
        *[
            F.when(unlabelled, F.max(F.when(is_total, F.col(c))).over(slice_)).otherwise(F.col(c)).alias(c)
            for c in RETENTION
        ],
    )


def assemble(parts: ReportParts) -> DataFrame:
    """The 23-column report from the measures and the household counts."""
    rows = attach_retention(parts.measures, parts.retention)
    return project_report(loyalty_ratios(shape_measures(rows)))


def report_for_months(
    sources: SalesSources,
    months: Iterable,
    countries: Iterable[str] | None = None,
    profiles: Mapping[str, CountryProfile] | None = None,
    mapping: Mapping[str, str] | None = None,
    local_currency: bool = False,
    facts_folder: str | None = None,
) -> DataFrame:
    """The report for every listed month and country, in one plan."""
    resolved = resolve_profiles(countries, profiles)
    months = list(months)
    if not months:
        raise ValueError("no report month")
    return assemble(build_parts(sources, months, resolved, mapping, local_currency, facts_folder))


def month_measures(
    sources: SalesSources,
    months: Iterable,
    countries: Iterable[str] | None = None,
    local_currency: bool = False,
    households: bool = False,
) -> DataFrame:
    """The report without retention, from the sales of the report months alone.

    Households are counted only on request; without them their columns are not meaningful.
    """
    resolved, months = resolve_profiles(countries), sorted({to_month(m) for m in months})
    scope = Scope(months[0], add_months(months[-1], 1), tuple(p.code for p in resolved), tuple(months))
    facts = sales_facts(sources, resolved, scope, None, local_currency, chain_dimension(sources))
    measured = measures(facts)
    if households:
        rows = attach_retention(measured, household_retention(facts, months)).drop(*RETENTION)
    else:
        label = F.when(F.col("level") == TOTAL_LEVEL, F.lit(TOTAL_LABEL)).otherwise(F.coalesce("label", F.lit(TOTAL_LABEL)))
        rows = measured.withColumns({"Enseigne": label, "Nb_foyers": F.lit(None).cast("long")})
    return project_report(loyalty_ratios(shape_measures(rows)))


def monthly_report(sources: SalesSources, month=DEFAULT_MONTH, country: str = "ITA", **kw) -> DataFrame:
    """One month, one country: the card-based (ITA) or customer-based (ESP) report."""
    return report_for_months(sources, [to_month(month)], [country], **kw)


def multi_country_report(sources: SalesSources, month=DEFAULT_MONTH, countries=("ITA", "ESP"), **kw) -> DataFrame:
    """One month for every listed country under its own rules; unknown countries fail."""
    return report_for_months(sources, [to_month(month)], countries, **kw)


# The report's measures and retention that are also given for single stores.
STORE_MEASURES = [name for name, _, _ in REPORT_FIELDS
                  if name not in ("Mois", "Country", "Enseigne", "Families", "Seniors") and not name.endswith("_local")]


def store_level_report(sources: SalesSources, month=DEFAULT_MONTH, countries=("ITA", "ESP")) -> DataFrame:
    """One month's report with a row per main store below each chain.

    ``level`` is total, chain or store. Distinct counts and retention of a store
    are computed from its own sales, so only its sums add up to the chain's; a
    household that moves between two stores of a chain is gained by one and lost
    by the other. A store's e-commerce sales form a row of their own.
    """
    months = [to_month(month)]
    parts = build_parts(sources, months, resolve_profiles(countries), stores=True)
    nothing = F.lit(None).cast("string")
    chains = attach_retention(parts.measures, parts.retention).withColumns({
        "store_key": nothing, "chain_type_key": nothing,
        "level": F.when(F.col("level") == TOTAL_LEVEL, "total").otherwise("chain"),
    }).drop("label")

    store = F.struct("label", "store_key", "chain_type_key")
    measured = measures(parts.kpi_facts.withColumn("label", store)).where(F.col("level") == CHAIN_LEVEL)
    members = household_retention(parts.member_facts.withColumn("label", store), months).where(F.col("level") == CHAIN_LEVEL)
    per_store = measured.join(
        members.select("Mois", "Country", "label", "households", *RETENTION), ["Mois", "Country", "label"], "left"
    ).withColumns({
        "level": F.lit("store"),
        "Enseigne": F.coalesce("label.label", F.lit(TOTAL_LABEL)),
        "store_key": F.col("label.store_key"),
        "chain_type_key": F.col("label.chain_type_key"),
        "Nb_foyers": F.coalesce("households", F.lit(0)),
    }).drop("label", "households")
    rows = loyalty_ratios(shape_measures(chains.unionByName(per_store)))
    return rows.select("Mois", "Country", "level", "Enseigne", "store_key", "chain_type_key",
                       *STORE_MEASURES)


def backfill_report(sources: SalesSources, start, end, countries=("ITA", "ESP"), **kw) -> DataFrame:
    """Every month of an inclusive, validated range (at most 36 months apart)."""
    resolve_profiles(countries, kw.get("profiles"))
    return report_for_months(sources, month_range(start, end), countries, **kw)
