"""Tables of sales kept by month of sale, so that single months can be replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH = "sale_month"


def replace_months(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    """Write ``rows`` in place of the months that they were sold in; returns the whole table.

    The table is created if absent. Months without new rows stay as they are. Rows of a month are brought
    together before they are written, in as many files as its size calls for.
    """
    by_month = rows.withColumn(MONTH, F.trunc("date_key", "month")).hint("rebalance", MONTH)
    by_month.write.partitionBy(MONTH).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(location)
    return spark.read.schema(by_month.schema).parquet(location).select(*rows.columns)
