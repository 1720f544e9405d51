"""Analyses of stages, items, sites and households against plain Python, on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import median

from pyspark.sql import functions as F

from retail_pulse.jobs import analysis
from retail_pulse.operators import item_sales
from retail_pulse.operators.concurrency import stage_concurrency
from retail_pulse.operators.enrich import Scope, sales_facts
from retail_pulse.profiles import resolve_profiles
from retail_pulse.sources.tables import SalesSources

DAY = 24 * 3_600_000
KEY = "country_key string, date_key date, site_key string, trx_key string, trx_type string, rec_src string"


def test_stages_running_at_once(spark):
    rng = random.Random(1)
    rows = [(s, s + rng.choice([0, 1, 1800, 7_200_000, DAY, 3 * DAY])) for s in (20_000 * DAY + rng.randrange(0, 9 * DAY, 1_800_000) for _ in range(60))]
    rows += [(None, 5), (0, 9), (20_100 * DAY, 20_100 * DAY + 5), (20_100 * DAY + 5, 20_100 * DAY + 7), (20_001 * DAY, None)]
    ran = [(a, b) for a, b in rows if a and b and b > a]
    moments = sorted({x for r in ran for x in r} | {d * DAY for a, b in ran for d in range(a // DAY, b // DAY + 1)})
    expected = {}
    for at, after in zip(moments, [*moments[1:], moments[-1]]):
        running = sum(a <= at < b for a, b in ran)
        if running:
            peak, first, busy = expected.get(at // DAY, (0, 0, 0))
            expected[at // DAY] = (*((running, at) if running > peak else (peak, first)), busy + after - at)
    found = stage_concurrency(spark.createDataFrame(rows, "start_ms long, end_ms long")).collect()
    assert {((r.day - dt.date(1970, 1, 1)).days): tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert stage_concurrency(spark.createDataFrame([], "start_ms long, end_ms long")).count() == 0


def test_uplift_equals_a_plain_comparison_without_a_cross_join(spark):
    rng = random.Random(2)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(200))
    sales = [(rng.choice(["ITA", "ESP", None]), rng.choice("abc"), day(), rng.choice([None, Decimal("1.5"), Decimal(-1), Decimal(3)])) for _ in range(400)]
    plans = {(rng.choice(["ITA", "ESP"]), rng.choice("abcd"), s, s + dt.timedelta(days=rng.choice([0, 6, 13, 50]))) for s in (day() for _ in range(40))}
    expected = {}
    for country, item, start, end in plans:
        near = [(d, q or 0) for c, i, d, q in sales if (c, i) == (country, item) and start - dt.timedelta(days=28) <= d <= end]
        if near:
            promo, base = (float(sum(q for d, q in near if (d >= start) == part)) for part in (True, False))
            expected[country, item, start, end] = (promo, base, promo / ((end - start).days + 1) / (base / 28) if base > 0 else None)
    line = spark.createDataFrame(sales, "country_key string, item_key string, date_key date, sal_unit_qty decimal(12,3)")
    found = item_sales.promotion_uplift(line, spark.createDataFrame(list(plans), "country_key string, item_key string, promo_start date, promo_end date"))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()} == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_rules_equal_exhaustive_counts(spark):
    rng = random.Random(3)
    baskets = [{rng.choice("abcdefg") for _ in range(rng.randint(1, 5))} for _ in range(90)]
    rows = [("ITA", dt.date(2024, 1, 1), "1", str(i), "S", "POS", item) for i, b in enumerate(baskets) for item in [*b, *b, None]]
    rows += [("ITA", dt.date(2024, 1, 1), "1", "r", "R", "POS", "a"), (None, dt.date(2024, 1, 1), "1", "n", "S", "POS", "a")]
    times = Counter(s for b in baskets for k in range(1, 6) for s in combinations(sorted(b), k))
    expected = {}
    for items, n in times.items():
        for last in items if len(items) > 1 and n >= 9 else ():
            rest = tuple(i for i in items if i != last)
            expected[rest, last] = (n, n / 90, n / times[rest], n / times[rest] / (times[last,] / 90))
    found = item_sales.frequent_baskets(spark.createDataFrame(rows, f"{KEY}, item_key string"), share=0.095).collect()
    assert {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in found} == expected and len(expected) > 20


def test_baskets_are_mined_in_tasks_of_bounded_size(spark, monkeypatch):
    settings, mine = [], item_sales.FPGrowth
    monkeypatch.setattr(item_sales, "FPGrowth", lambda **given: settings.append(given) or mine(**given))
    monkeypatch.setattr(item_sales, "BASKETS_PER_TASK", 10)
    rows = [("ITA", dt.date(2024, 1, 1), "1", str(i), "S", "POS", item) for i in range(45) for item in "ab"]
    found = item_sales.frequent_baskets(spark.createDataFrame(rows, f"{KEY}, item_key string")).collect()
    assert settings[0]["numPartitions"] == 5 and [r.baskets for r in found] == [45, 45]


def test_unusual_revenue_days(spark):
    rng = random.Random(4)
    first = dt.date(2024, 1, 1)
    amounts = {(s, d): Decimal(rng.randint(900, 1100)) for s in ("1", "2", None) for d in range(220) if rng.random() < 0.6 and not 90 < d < 130}
    amounts |= {("1", 60): Decimal(9000), ("2", 200): Decimal(1), ("2", 201): None}
    line = spark.createDataFrame([("ITA", s, first + dt.timedelta(days=d), a, Decimal(1)) for (s, d), a in amounts.items()],
                                 "country_key string, site_key string, date_key date, sal_amt_wtax decimal(18,2), euro_rate decimal(12,6)")
    expected = set()
    for (site, day), amount in amounts.items():
        recent = [float(a) for (s, d), a in amounts.items() if s == site and day - 90 <= d < day and a is not None]
        if site and amount is not None and len(recent) >= 20:
            typical = median(recent)
            spread = median(abs(x - typical) for x in recent)
            if abs(float(amount) - typical) > max(8 * spread, 0.01):
                expected.add(("ITA", site, first + dt.timedelta(days=day), float(amount), typical, spread, len(recent)))
    assert {tuple(r) for r in item_sales.site_revenue_outliers(line).collect()} == expected and len(expected) >= 2
    plan = item_sales.site_revenue_outliers(line)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") == 2 and "array_sort(" not in plan  # one sort for each of a day's two medians


def test_overlap_of_quarters_from_stored_summaries(spark, sf0001, scratch):
    stored = f"{scratch}/summaries"
    found = {tuple(r)[:4]: tuple(r)[4:] for r in analysis.household_overlap_sketches(spark, sf0001, summaries=stored).collect()}
    profiles = resolve_profiles(["ITA", "ESP"])
    facts = sales_facts(SalesSources.load(spark, sf0001), profiles, Scope(dt.date(2021, 1, 1), dt.date(2025, 1, 1), ("ITA", "ESP")))
    members = defaultdict(set)
    for country, label, quarter, member in facts.where("member_id is not null").select("Country", "label", F.trunc("Mois", "quarter"), "member_id").distinct().collect():
        members[country, "Total Group", quarter].add(member)
        if label:
            members[country, label, quarter].add(member)
    pairs = {(*a[:2], a[2], b[2]): (len(members[a] | members[b]), len(members[a] & members[b])) for a in members for b in members if a[:2] == b[:2] and a[2] < b[2]}
    assert set(found) == set(pairs)
    close = [all(abs(x - y) <= max(5, 0.05 * pairs[k][0]) for x, y in zip(found[k], pairs[k])) for k in pairs]
    assert sum(close) >= 0.95 * len(close)
    again = analysis.household_overlap_sketches(spark, "/no/sales/here", summaries=stored)
    assert again.count() == len(found)
