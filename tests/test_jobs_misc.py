"""Reruns of failed slices, source checks, typed parameters and exclusion rules."""

import datetime as dt
import os

import pytest
import tiny
from pyspark.sql import functions as F

from retail_pulse.jobs import sales
from retail_pulse.operators import filters
from retail_pulse.sinks import report_table as sink
from retail_pulse.sources.tables import SITE_REVENUE_SQL, SalesSources, as_declared, check_sources, parameterized_query

RUN_SCHEMA = (
    "run_id string, month date, country string, success boolean, row_count bigint, "
    "started_at timestamp, finished_at timestamp, error string"
)
ARCHIVE_SCHEMA = sink.REPORT_SCHEMA


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tiny-ops"))
    tiny.write(spark, folder)
    t = dt.datetime
    runs = [  # made-up attempts: June's ITA slice failed last, ESP succeeded, May never finished
        ("r1", dt.date(2024, 6, 1), "ITA", True, 3, t(2024, 7, 1, 1), t(2024, 7, 1, 2), None),
        ("r2", dt.date(2024, 6, 1), "ITA", False, None, t(2024, 7, 2, 1), t(2024, 7, 2, 2), "boom"),
        ("r2", dt.date(2024, 6, 1), "ESP", True, 3, t(2024, 7, 2, 1), t(2024, 7, 2, 3), None),
        ("r2", dt.date(2024, 6, 1), "ESP", True, 3, t(2024, 7, 2, 1), t(2024, 7, 2, 3), None),
        ("r3", dt.date(2024, 5, 1), "ESP", True, None, t(2024, 7, 3, 1), None, None),
    ]
    spark.createDataFrame(runs, RUN_SCHEMA).write.parquet(os.path.join(folder, "run_log.parquet"))
    spark.createDataFrame([], ARCHIVE_SCHEMA).write.parquet(os.path.join(folder, "report_archive.parquet"))
    return folder


def test_source_checks(spark, tiny_dir):
    sources = SalesSources.load(spark, tiny_dir)
    check_sources(sources)
    missing = SalesSources(sources.line.drop("euro_rate"), sources.header, sources.card, sources.site, sources.store)
    with pytest.raises(ValueError):
        check_sources(missing)
    text = sources.line.withColumn("sal_amt_wtax", F.col("sal_amt_wtax").cast("string"))
    with pytest.raises(TypeError):
        check_sources(SalesSources(text, sources.header, sources.card, sources.site, sources.store))
    upper = sources.line.withColumnRenamed("card_flag", "CARD_FLAG")
    check_sources(SalesSources(upper, sources.header, sources.card, sources.site, sources.store))


def test_parameters_are_bound_not_spliced(spark, tiny_dir):
    spark.read.parquet(f"{tiny_dir}/trx_line.parquet").createOrReplaceTempView("tiny_lines")
    params = {"line_table": "tiny_lines", "month": dt.date(2024, 6, 1)}
    assert parameterized_query(spark, SITE_REVENUE_SQL, {**params, "country": "ITA"}).count() == 4
    assert parameterized_query(spark, SITE_REVENUE_SQL, {**params, "country": "ITA' OR '1'='1"}).count() == 0
    with pytest.raises(Exception):
        parameterized_query(spark, SITE_REVENUE_SQL, params).collect()


def test_exclusion_rules_keep_three_valued_logic(spark):
    rows = spark.createDataFrame(
        [("ECM", "alcampo"), (None, "alcampo"), (None, "main"), ("STORE", "alcampo"), ("ECM", "Alcampo"),
         ("ECM", None)],
        "activity_type string, business_brand string",
    )
    kept = filters.exclude_ecommerce_rules(rows, [{"business_brand": "alcampo", "activity_type": "ECM"}, {}]).collect()
    assert sorted((r[0] or "", r[1] or "") for r in kept) == [("", "main"), ("ECM", "Alcampo"), ("STORE", "alcampo")]
    assert filters.exclude_ecommerce_rules(rows, []).count() == 6
    brands = spark.createDataFrame([("SupEco",), (" supeco",), (None,), ("x",)], "business_brand string")
    assert sorted(r[0] for r in filters.exclude_brands(brands, ["supeco"]).collect()) == [" supeco", "x"]
    assert filters.exclude_brands(brands, []).count() == 4


def test_country_filter_empty_list_keeps_nothing(spark, tiny_dir):
    assert sales.country_filter(spark, tiny_dir, []).count() == 0
    assert sales.country_filter(spark, tiny_dir, ["ESP"]).count() == 6


def test_declared_columns_are_checked_before_any_job_runs(spark, tiny_dir):
    header = SalesSources.load(spark, tiny_dir).header
    wide = header.withColumnRenamed("card_key", "CARD_KEY").withColumn("own", F.lit(1))
    assert as_declared(wide, "trx_header").columns == [*header.columns, "own"]
    with pytest.raises(TypeError, match="card_key is bigint"):
        as_declared(header.withColumn("card_key", F.lit(1).cast("long")), "trx_header")
    with pytest.raises(ValueError, match="cust_id"):
        as_declared(header.drop("cust_id"), "trx_header")
    line = SalesSources.load(spark, tiny_dir).line.withColumn("euro_rate", F.lit(1.5))
    assert dict(as_declared(line, "trx_line").dtypes)["euro_rate"] == "decimal(12,6)"
