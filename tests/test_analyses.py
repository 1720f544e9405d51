"""Analyses without a fixed result: checked against brute force, exact
counts, rank bounds and held-out accuracy."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from retail_pulse.jobs import analysis, measures
from retail_pulse.operators import identity

M = dt.date(2024, 6, 1)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_identity_components_match_union_find(spark, sf001):
    header = spark.read.parquet(f"{sf001}/trx_header.parquet")
    card = spark.read.parquet(f"{sf001}/loyalty_card.parquet")
    edges = [(r["a"], r["b"]) for r in identity.identity_edges(header, card).collect()]
    expected = _union_find(edges)
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = {(r["node_type"] + ":" + r["node_id"]): (r["group_id"], r["group_size"])
           for r in identity.identity_components(header, card).collect()}
    assert got == {n: (root, sizes[root]) for n, root in expected.items()}


def test_identity_components_on_a_long_chain(spark):
    # Made-up links forming one path of 40 nodes, the worst case for label propagation.
    links = [(f"a{i:02d}", f"c{i:02d}") for i in range(20)] + [(f"a{i + 1:02d}", f"c{i:02d}") for i in range(19)]
    header = spark.createDataFrame([(f"k{i}", c) for i, (_, c) in enumerate(links)], "card_key string, cust_id string")
    card = spark.createDataFrame([(f"k{i}", a) for i, (a, _) in enumerate(links)], "card_key string, account_key string")
    rows = identity.identity_components(header, card).collect()
    assert len(rows) == 40
    assert {r["group_id"] for r in rows} == {"account:a00"}
    assert {r["group_size"] for r in rows} == {40}


def test_approx_households_close_to_exact(spark, sf001):
    approx = analysis.approx_household_count(spark, sf001, "2024-04-01", "2024-06-01")
    exact = []
    for m in ["2024-04-01", "2024-05-01", "2024-06-01"]:
        for country in ("ITA", "ESP"):
            exact += measures.household_count(spark, sf001, m, country).collect()
    est = {(r["Mois"], r["Country"], r["Enseigne"]): r["households_est"] for r in approx.collect()}
    truth = {}
    for r in exact:
        key = (r["Mois"], r["Country"], r["Enseigne"])
        truth[key] = max(truth.get(key, 0), r["Nb_foyers"])  # Spain's unnamed chain row also reads Total Group
    assert set(est) == set(truth)
    good = sum(1 for k, n in truth.items() if abs(est[k] - n) <= (0.05 * n if n >= 100 else 5))
    assert good >= 0.95 * len(truth)


def test_basket_quantiles_within_rank_bounds(spark, sf001):
    q = {r["Enseigne"]: r for r in analysis.approx_basket_quantiles(spark, sf001).collect()}
    # Exact baskets from the line-level definition.
    from retail_pulse.operators.enrich import Scope, sales_facts
    from retail_pulse.profiles import resolve_profiles
    from retail_pulse.sources.tables import SalesSources

    facts = sales_facts(SalesSources.load(spark, sf001), resolve_profiles(["ITA"]),
                        Scope(M, dt.date(2024, 7, 1), ("ITA",)))
    keys = ["country_key", "date_key", "site_key", "trx_key", "trx_type", "rec_src"]
    per_label = facts.groupBy(*keys, "label").agg(F.sum("carded_rev").alias("v"), F.bool_or("carded_trx").alias("c"))
    chains = per_label.where("c").select("label", F.col("v").cast("double").alias("v")).collect()
    totals = per_label.where("c").groupBy(*keys).agg(F.sum("v").cast("double").alias("v")).collect()
    values = {"Total Group": sorted(r["v"] for r in totals if r["v"] is not None)}
    counts = {"Total Group": len(totals)}
    for r in chains:
        values.setdefault(r["label"], []).append(r["v"])
        counts[r["label"]] = counts.get(r["label"], 0) + 1
    assert set(q) == set(values)
    for label, vals in values.items():
        vals = sorted(v for v in vals if v is not None)
        assert q[label]["baskets"] == counts[label]
        n = len(vals)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = vals[max(0, math.floor((p - 0.01) * n) - 1)]
            hi = vals[min(n - 1, math.ceil((p + 0.01) * n))]
            assert lo <= q[label][col] <= hi, (label, col)


def test_churn_scores_are_probabilities_and_beat_chance(spark, sf001):
    from retail_pulse.jobs.analysis import household_member_months
    from retail_pulse.operators import churn

    monthly = household_member_months(spark, sf001, M).checkpoint(eager=True)
    model = churn.train(monthly, M)
    auc = model.holdout_auc(monthly)
    assert auc == auc and auc > 0.6
    scored = churn.score_households(monthly, M)
    stats = scored.agg(F.min("churn_score"), F.max("churn_score"), F.count(F.lit(1))).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    active = monthly.where((F.col("Mois") >= F.lit(dt.date(2023, 7, 1))) & (F.col("Mois") <= F.lit(M)))
    assert stats[2] == active.select("Country", "member_id").distinct().count()


def test_year_over_year_pairs_labels(spark, sf001):
    rows = analysis.year_over_year_kpis(spark, sf001).collect()
    assert rows
    for r in rows:
        if r["revenue"] is not None and r["revenue_prev"]:
            assert r["revenue_growth"] == pytest.approx(r["revenue"] / r["revenue_prev"] - 1)
    assert sum(1 for r in rows if r["Enseigne"] == "Total Group") >= 2
