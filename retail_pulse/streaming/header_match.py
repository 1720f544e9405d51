"""Sales lines paired with their transaction headers as both land.

Each micro-batch adds its rows to a table of landed rows, joins them with those that landed near them, and
appends the new pairs to the result. A line without a header is given up once both tables have gone on for
longer than the wait. A batch writes folders of its own and the checkpoint holds the files read, so a batch
that is run again after a stop replaces what it wrote, and a restart neither loses nor repeats a pair.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import TRX_KEY
from .monitors import table_stream

LINE_COLUMNS = ["line_num", "item_key", "sal_amt_wtax", "euro_rate", "card_flag", "load_ts"]
HEADER_COLUMNS = ["activity_type", "card_key", "cust_id", "business_brand"]
PAIR_COLUMNS = [*TRX_KEY, *LINE_COLUMNS, *HEADER_COLUMNS, "header_load_ts", "has_header"]
DAY = 86_400_000_000  # microseconds


def landing(load_ts: str = "load_ts") -> Column:
    return F.unix_micros(F.col(load_ts))


def with_headers(lines: DataFrame, headers: DataFrame, wait_days: int) -> DataFrame:
    """All columns of the lines and, as ``header_..`` where both have them, of the headers that match them."""
    header = headers.withColumnsRenamed({c: f"header_{c}" for c in headers.columns if c not in HEADER_COLUMNS})
    near = F.abs(landing() - landing("header_load_ts")) <= wait_days * DAY
    same = reduce(and_, [F.col(c) == F.col(f"header_{c}") for c in TRX_KEY])
    return lines.join(header, same & near, "left_outer").withColumn("has_header", F.col("header_load_ts").isNotNull())


def matched_lines(lines: DataFrame, headers: DataFrame, wait_days: int = 45) -> DataFrame:
    """Each line with every header that has its key and landed at most ``wait_days`` before or after it.

    Lines without such a header come once, with ``has_header`` false.
    """
    header = headers.select(*TRX_KEY, *HEADER_COLUMNS, "load_ts")
    return with_headers(lines.select(*TRX_KEY, *LINE_COLUMNS), header, wait_days).select(*PAIR_COLUMNS)


def match_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landed: str, result: str, wait_days: int) -> None:
    """Add a batch of landed rows, and write the pairs and the lines given up that it brings about.

    Rows that landed before take part if they are near the new ones, or still waited when the batch began.
    """
    wait, folder = wait_days * DAY, f"batch={batch_id}"
    batch.write.mode("overwrite").parquet(f"{landed}/rows/{folder}")
    latest = lambda of: F.max(F.when(of, landing()))
    first, *new = spark.read.parquet(f"{landed}/rows/{folder}").agg(
        F.min(landing()), latest(F.col("is_line")), latest(~F.col("is_line"))).first()
    old = spark.read.parquet(f"{landed}/latest/batch={batch_id - 1}").first() if batch_id else (None, None)
    both = tuple(max((t for t in pair if t is not None), default=None) for pair in zip(old, new))
    spark.createDataFrame([both], "line long, header long").coalesce(1).write.mode("overwrite").parquet(f"{landed}/latest/{folder}")

    # Lines from before this time were given up by earlier batches, or are by this one; none are while a table has no rows.
    gone, going = (None if None in times else min(times) - wait for times in (old, both))
    rows = spark.read.parquet(f"{landed}/rows").where(F.col("batch") <= batch_id)
    if gone is not None and first is not None:
        rows = rows.where(F.col("load_ts") >= F.timestamp_micros(F.lit(min(gone, first) - wait)))
    lines = rows.where("is_line").select(*TRX_KEY, *LINE_COLUMNS, "batch")
    headers = rows.where("not is_line").select(*TRX_KEY, *HEADER_COLUMNS, "load_ts", "batch")
    is_new = F.col("batch") == batch_id
    waited = F.lit(True) if gone is None else is_new | (landing() >= gone)
    given_up = F.lit(False) if going is None else waited & (landing() < going)
    found = F.when(F.col("has_header"), is_new | (F.col("header_batch") == batch_id)).otherwise(given_up)
    with_headers(lines, headers, wait_days).where(found).select(*PAIR_COLUMNS).write.mode("overwrite").parquet(f"{result}/{folder}")


def start_header_match(spark: SparkSession, line_path: str, header_path: str, landed: str, result: str, checkpoint: str,
                       wait_days: int = 45, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append matched lines, and lines given up, to the result table as files land."""
    lines, headers = (table_stream(spark, path, max_files_per_trigger) for path in (line_path, header_path))
    rows = lines.select(*TRX_KEY, *LINE_COLUMNS, F.lit(True).alias("is_line")).unionByName(
        headers.select(*TRX_KEY, *HEADER_COLUMNS, "load_ts", F.lit(False).alias("is_line")), allowMissingColumns=True)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: match_batch(spark, batch, batch_id, landed, result, wait_days))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
