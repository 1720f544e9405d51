"""Household scores, revenue bridges, recommendations and the cleaned sales table against plain Python, on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from retail_pulse.jobs import sales
from retail_pulse.operators import enrich, item_sales, recommendations

JUNE = dt.date(2024, 6, 1)
FACTS = ("Country string, label string, member_id string, in_member_set boolean, Mois date, trx_type string, item_key string, "
         "rev decimal(28,8), qty decimal(28,3)")


def made_up_facts(spark, months=24, rows=900):
    rng = random.Random(6)
    found = []
    for _ in range(rows):
        back = rng.randrange(months)
        found.append((rng.choice(["IT", "SP"]), rng.choice(["Hyper", "Super", None]), rng.choice([None, *map(str, range(25))]), rng.random() < 0.9,
                      dt.date(2024 - (back + 6) // 12 if back > 5 else 2024, (5 - back) % 12 + 1, 1), rng.choice("SSSR"),
                      rng.choice([None, *(f"i{min(int(rng.expovariate(0.1)), 60)}" for _ in range(9))]),
                      rng.choice([None, Decimal("1.25"), Decimal(3), Decimal(-1), Decimal(8)]), rng.choice([None, Decimal(1), Decimal(2), Decimal(-1)])))
    return found, spark.createDataFrame(found, FACTS)


def test_bridge_explains_the_change_item_by_item(spark):
    rows, facts = made_up_facts(spark)
    cells = defaultdict(lambda: [0.0, 0.0, 0.0, 0.0, set()])
    for country, label, _, _, month, _, item, rev, qty in rows:
        now = month >= dt.date(2023, 7, 1)
        cell = cells[country, label, item]
        cell[now] += float(rev or 0)
        cell[2 + now] += float(qty or 0)
        cell[4].add(now)
    expected = defaultdict(lambda: [0.0] * 7)
    for (country, label, item), (r0, r1, q0, q1, seen) in cells.items():
        effects = [0.0] * 5
        if item and len(seen) == 2 and q0 > 0 and q1 > 0:
            effects[:2] = (q1 - q0) * r0 / q0, r1 - q1 * r0 / q0
        elif item and seen == {True}:
            effects[2] = r1
        elif item and seen == {False}:
            effects[3] = -r0
        else:
            effects[4] = r1 - r0
        for row in {label, "Total Group"} - {None}:
            expected[country, row] = [a + b for a, b in zip(expected[country, row], [r0, r1, *effects])]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in item_sales.price_volume_bridge(facts, JUNE).collect()}
    assert found.keys() == expected.keys()
    for key, values in found.items():
        assert all(abs(a - b) < 1e-6 for a, b in zip(values, expected[key]))
        assert abs(sum(values[2:]) - (values[1] - values[0])) < 1e-6 and any(values[2:])


def test_offers_are_the_best_items_that_a_household_never_bought(spark):
    rows, facts = made_up_facts(spark, months=12)
    bought, chains, on_sale = defaultdict(set), defaultdict(Counter), defaultdict(set)
    for country, label, who, member, month, kind, item, *_ in rows:
        if who and member and kind == "S" and item:
            bought[country, who].add(item)
            chains[country, who].update([label] if label else [])
            if month == JUNE:
                on_sale[country].add(item)
    home = {h: min(c, key=lambda x: (-c[x], x)) if c else "" for h, c in chains.items()}
    weight, expected = recommendations.COUNTRY_WEIGHT, {}
    for (country, who), own in bought.items():
        all_ = [h for h in bought if h[0] == country]
        near = [h for h in all_ if home[h] == home[country, who]]
        score = {i: (sum(i in bought[h] for h in near) + sum(i in bought[h] for h in all_) / len(all_) * weight) / (len(near) + weight) for i in on_sale[country] - own}
        for rank, item in enumerate(sorted(score, key=lambda i: (-score[i], i))[:10], 1):
            expected[country, who, rank] = (item, score[item])
    baskets = recommendations.household_baskets(facts, JUNE)
    found = recommendations.recommendations(baskets, recommendations.ranked_items(baskets)).collect()
    assert len(found) == len(expected) > 100
    for r in found:
        item, score = expected[r.Country, r.member_id, r["rank"]]
        assert r.item_key == item and abs(r.score - score) < 1e-12


def test_single_months_of_the_cleaned_table_can_be_replaced(spark, sf0001, scratch):
    location = f"{scratch}/sales"
    whole = sales.clean_sales_build(spark, sf0001, location=location)
    before = whole.where("date_key is not null").groupBy(F.trunc("date_key", "month").alias("m")).count().collect()

    def stamp():
        names = spark.read.parquet(location).select(F.col("sale_month").alias("m"), F.input_file_name().alias("file")).distinct()
        return {r.m: r.files for r in names.groupBy("m").agg(F.array_sort(F.collect_list("file")).alias("files")).collect()}

    files = stamp()
    again = sales.clean_sales_build(spark, sf0001, ["2024-03-01", "2023-11-01"], location)
    assert {m for m, names in stamp().items() if names != files[m]} == {dt.date(2024, 3, 1), dt.date(2023, 11, 1)}
    assert {tuple(r) for r in again.groupBy(F.trunc("date_key", "month").alias("m")).count().collect()} >= {tuple(r) for r in before}


def test_tasks_that_sum_items_grow_in_number_with_the_lines(spark, sf0001, monkeypatch):
    lines = spark.read.parquet(f"{sf0001}/trx_line.parquet")
    monkeypatch.setattr(enrich, "LINES_PER_TASK", 100)
    assert enrich.transaction_sums(lines, items=True).rdd.getNumPartitions() == lines.count() // 100 + 1
