"""Queries over rows that land late or change over time: stored activity, streamed matches and card histories."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retail_pulse.functions.dates import add_months
from retail_pulse.jobs import streaming
from retail_pulse.operators.card_history import card_at_sale
from retail_pulse.schemas import SOURCE_SCHEMAS, TRX_KEY
from retail_pulse.streaming.header_match import matched_lines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_streamed_header_match_equals_the_batch_match_and_survives_restarts(spark, sf0001, scratch):
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("trx_line", "trx_header")}
    cuts = {"trx_line": [0.3, 0.5, 1.0], "trx_header": [0.1, 0.9, 1.0]}
    state = os.path.join(scratch, "state")
    for turn in range(3):
        for name, df in tables.items():
            place = F.percent_rank().over(Window.orderBy("load_ts"))
            low = cuts[name][turn - 1] if turn else -1
            part = df.withColumn("place", place).where((F.col("place") > low) & (F.col("place") <= cuts[name][turn])).drop("place")
            part.coalesce(1).write.mode("append").parquet(os.path.join(scratch, f"{name}.parquet"))
        found = streaming.streaming_header_match(spark, scratch, state)
    latest = min(df.agg(F.max("load_ts")).first()[0] for df in tables.values())
    over = F.col("load_ts") + F.expr("interval 45 days") < F.lit(latest)
    expected = matched_lines(tables["trx_line"], tables["trx_header"]).where(F.col("has_header") | over)
    assert expected.where("has_header").count() > 1000 and expected.where("not has_header").count() > 10
    assert found.select(expected.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(found.select(expected.columns)).count() == 0
    assert streaming.streaming_header_match(spark, scratch, state).count() == found.count()


def test_a_line_that_lands_behind_the_others_still_meets_its_header(spark, scratch):
    at = lambda day: dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    loads = [([("x", at(300))], [("a", at(0)), ("x", at(300))]), ([("a", at(10)), ("b", at(20))], [("x", at(310))]), ([("y", at(320))], [("y", at(370))])]
    for turn, load in enumerate(loads):
        for name, rows in zip(("trx_line", "trx_header"), load):
            schema = SOURCE_SCHEMAS[name]
            known = {"country_key": "ITA", "date_key": at(0).date(), "site_key": "1", "trx_type": "S", "rec_src": "POS"}
            df = spark.createDataFrame([tuple((known | {"trx_key": key, "load_ts": ts}).get(c) for c in schema.names) for key, ts in rows], schema)
            df.coalesce(1).write.mode("append").parquet(os.path.join(scratch, f"{name}.parquet"))
        found = streaming.streaming_header_match(spark, scratch, os.path.join(scratch, "state"))
        expected = [("x", at(300))], [("a", at(0)), ("b", None), ("x", at(300)), ("x", at(310))], [("a", at(0)), ("b", None), ("x", at(300)), ("x", at(310))]
        assert sorted((r.trx_key, r.header_load_ts) for r in found.collect()) == expected[turn]
    assert not os.path.exists(os.path.join(scratch, "state", "checkpoint", "state"))  # no waiting row is held in memory


def test_newest_card_at_each_sale(spark):
    rng = random.Random(4)
    day = lambda: rng.choice([None, *(dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in range(12))])
    cards = [(str(rng.randint(0, 30)), rng.choice(["a", "b", "c", None]), "ITA", "ACTIVE", day()) for _ in range(40)] + [("-1", "a", "ITA", "ACTIVE", dt.date(2024, 1, 1))]
    headers = [(rng.choice(["ITA", None]), dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 12)), "s", str(i % 70), "S", "POS", rng.choice([None, "-1", str(rng.randint(0, 33))]))
               for i in range(140)]
    expected = set()
    for *key, card in headers:
        for number, account, *_ in cards:
            if card == number != "-1" and account:
                held = max(((c[4], c[0]) for c in cards if c[1] == account and c[0] != "-1" and c[4] and c[4] <= key[1]), default=None)
                expected.add((*key, card, account, held and held[1], held and held[0], held and held[1] == card))
    header = spark.createDataFrame(headers, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SOURCE_SCHEMAS["trx_header"].fields if f.name in [*TRX_KEY, "card_key"]))
    found = card_at_sale(header, spark.createDataFrame(cards, SOURCE_SCHEMAS["loyalty_card"])).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
