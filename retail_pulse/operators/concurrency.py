"""How many plan stages ran at once (a sweep over their starts and ends)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def stage_concurrency(stage_log: DataFrame) -> DataFrame:
    """Per UTC day with a running stage: the peak, when it is first reached, and the milliseconds with any stage.

    Starts count up and ends count down. The running total is taken hour by hour: one pass over the hours
    gives the number of stages each begins with, and every hour is then swept by itself.
    """
    ran = stage_log.where("start_ms != 0 and end_ms != 0 and end_ms > start_ms")
    steps = F.explode(F.array(F.struct(F.col("start_ms").alias("ms"), F.lit(1).alias("step")), F.struct(F.col("end_ms").alias("ms"), F.lit(-1).alias("step"))))
    hour = F.expr(f"ms div {HOUR_MS}").alias("hour")
    changes = ran.select(steps.alias("e")).groupBy("e.ms").agg(F.sum("e.step").alias("step")).select("ms", "step", hour)
    by_hour = changes.groupBy("hour").agg(F.sum("step").alias("step"))
    # The hours in between begin with what the last one left running, one row for each hour of the calendar.
    order = Window.orderBy("hour")
    carried = by_hour.select("hour", (F.sum("step").over(order)).alias("running"), F.lead("hour").over(order).alias("next"))
    first = by_hour.select("hour", F.lit(0).cast("long").alias("running")).orderBy("hour").limit(1)
    begins = carried.where("next is not null").select(F.explode(F.expr("sequence(hour + 1, next)")).alias("hour"), "running").unionByName(first)
    marks = begins.select((F.col("hour") * HOUR_MS).alias("ms"), F.col("running").alias("step"), "hour")
    moments = changes.unionByName(marks).groupBy("hour", "ms").agg(F.sum("step").alias("step"))
    within = Window.partitionBy("hour").orderBy("ms")
    until = F.coalesce(F.lead("ms").over(within), (F.col("hour") + 1) * HOUR_MS)
    spans = moments.select("ms", F.sum("step").over(within).alias("running"), (until - F.col("ms")).alias("length")).where("running > 0")
    day = F.date_from_unix_date(F.expr(f"cast(ms div {24 * HOUR_MS} as int)")).alias("day")
    peak = F.max(F.struct("running", (-F.col("ms")).alias("at")))
    return spans.groupBy(day).agg(peak.alias("peak"), F.sum("length").alias("busy_ms")).select(
        "day", F.col("peak.running").alias("peak_stages"), (-F.col("peak.at")).alias("peak_ms"), "busy_ms")
