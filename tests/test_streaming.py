"""Streaming monitors: restarts neither skip nor double-count, and the final
result equals the batch aggregate."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from retail_pulse.jobs import streaming
from retail_pulse.streaming import monitors


def _landing_folder(spark, sf0001, scratch, parts):
    """Copy the lines into ``parts`` files in landing order, plus the dimensions."""
    lines = spark.read.parquet(f"{sf0001}/trx_line.parquet")
    ordered = lines.withColumn("_part", F.ntile(parts).over(Window.orderBy("load_ts")))
    chunks = [ordered.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]
    for name in ("site_dim", "store_dim"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return lines, chunks


def _land(chunk, scratch, i):
    target = os.path.join(scratch, "landing", f"part{i}")
    chunk.coalesce(1).write.parquet(target)
    src = [f for f in os.listdir(target) if f.endswith(".parquet")][0]
    os.makedirs(os.path.join(scratch, "trx_line.parquet"), exist_ok=True)
    os.replace(os.path.join(target, src), os.path.join(scratch, "trx_line.parquet", f"part-{i}.parquet"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_chain_revenue_survives_restart(spark, sf0001, scratch):
    lines, chunks = _landing_folder(spark, sf0001, scratch, 3)
    state = os.path.join(scratch, "state")
    _land(chunks[0], scratch, 0)
    _land(chunks[1], scratch, 1)
    streaming.streaming_chain_revenue(spark, scratch, state)
    _land(chunks[2], scratch, 2)
    streaming.streaming_chain_revenue(spark, scratch, state)
    result = streaming.streaming_chain_revenue(spark, scratch, state)  # nothing new: unchanged
    site = spark.read.parquet(f"{sf0001}/site_dim.parquet")
    store = spark.read.parquet(f"{sf0001}/store_dim.parquet")
    expected = monitors.chain_revenue_aggregate(lines, site, store)
    got, want = _rows(result), _rows(expected.select(*result.columns))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:3] == b[:3] and a[4] == b[4] and abs((a[3] or 0) - (b[3] or 0)) < 1e-6


def test_late_line_monitor_survives_restart(spark, sf0001, scratch):
    lines, chunks = _landing_folder(spark, sf0001, scratch, 2)
    state = os.path.join(scratch, "state")
    _land(chunks[0], scratch, 0)
    streaming.streaming_late_line_monitor(spark, scratch, state)
    _land(chunks[1], scratch, 1)
    result = streaming.streaming_late_line_monitor(spark, scratch, state)
    expected = monitors.late_line_aggregate(lines)
    got, want = _rows(result), _rows(expected.select(*result.columns))
    assert [r[:4] for r in got] == [r[:4] for r in want]
