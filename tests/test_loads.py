"""Loads that fail midway, either overwrite mode, months without sales, and long spans of months."""

import datetime as dt
import os

import pytest
import tiny
from pyspark.sql import functions as F
from test_sinks import M, _row, _sorted, table

from retail_pulse.jobs import audits, measures, streaming
from retail_pulse.plans.report import report_for_months
from retail_pulse.schemas import REPORT_SCHEMA
from retail_pulse.sinks import report_table as sink
from retail_pulse.sources.tables import SalesSources


@pytest.fixture(params=["static", "dynamic"])
def overwrite_mode(spark, request):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", request.param)
    yield
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_deletes_in_either_mode(spark, table, overwrite_mode):
    before = _sorted(sink.read_report(spark, table))
    sink.delete_where(spark, table, (F.col("Country") == "SP") | (F.col("CA_Tous_Clients") == 2.0))
    assert _sorted(sink.read_report(spark, table)) == [r for r in before if r[1] != "SP" and r[3] != 2.0]
    sink.delete_where(spark, table, F.lit(None).cast("boolean"))
    sink.delete_where(spark, table, F.lit(True))
    assert sink.read_report(spark, table).count() == 0


def test_truncating_in_either_mode(spark, table, overwrite_mode):
    new = [_row(M, "SP", "Hyper", 7.0), _row(dt.date(2024, 7, 1), "IT", "Hyper", 8.0)]
    sink.write_query_result(spark, spark.createDataFrame(new, REPORT_SCHEMA), table)
    assert _sorted(sink.read_report(spark, table)) == [(M, "SP", "Hyper", 7.0), (dt.date(2024, 7, 1), "IT", "Hyper", 8.0)]


def test_a_failed_write_leaves_the_old_rows(spark, table, monkeypatch):
    before = _sorted(sink.read_report(spark, table))
    write = sink._writer
    broken = F.when(F.col("Enseigne").isNotNull(), F.raise_error(F.lit("disk full"))).cast("string")
    monkeypatch.setattr(sink, "_writer", lambda rows: write(rows.withColumn("Enseigne", F.coalesce(broken, "Enseigne"))))
    with pytest.raises(Exception, match="disk full"):
        sink.delete_where(spark, table, F.col("CA_Tous_Clients") == 2.0)
    with pytest.raises(Exception, match="disk full"):
        sink.write_query_result(spark, spark.createDataFrame([_row(M, "IT", "Hyper", 7.0)], REPORT_SCHEMA), table)
    assert _sorted(sink.read_report(spark, table)) == before


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    return tiny.write(spark, str(tmp_path_factory.mktemp("tiny")))


def test_monitors_that_find_nothing_give_no_rows(spark, tiny_dir):
    assert streaming.streaming_late_line_monitor(spark, tiny_dir).count() == 0
    assert "reason" in audits.line_quarantine(spark, tiny_dir).columns
    assert audits.line_quarantine(spark, tiny_dir).count() == 0


def test_months_far_apart_equal_single_runs(spark, sf0001):
    sources = SalesSources.load(spark, sf0001)
    months = [dt.date(2021, 2, 1), dt.date(2022, 5, 1), dt.date(2024, 11, 1)]
    together = sorted(map(repr, report_for_months(sources, months, ["ITA", "ESP"]).collect()))
    assert together == sorted(repr(r) for m in months for r in report_for_months(sources, [m], ["ITA", "ESP"]).collect())


@pytest.mark.parametrize("job", [measures.chain_rollup, measures.loyalty_ratios, measures.total_label, measures.article_counts])
def test_measures_equal_the_report(spark, sf001, job):
    rows = job(spark, sf001)
    whole = measures.report_projection(spark, sf001).select(rows.columns)
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, whole.collect()))


def test_validated_lines_are_written_without_sorting_them(spark, sf0001, scratch, monkeypatch):
    monkeypatch.delattr("pyspark.sql.readwriter.DataFrameWriter.partitionBy")  # it would sort all lines by status
    target = os.path.join(scratch, "validated")
    found = audits.line_quarantine(spark, sf0001, target)
    written = {status: spark.read.parquet(f"{target}/status={status}") for status in ("clean", "quarantined")}
    assert sum(df.count() for df in written.values()) == spark.read.parquet(f"{sf0001}/trx_line.parquet").count()
    assert written["clean"].where("reasons != ''").isEmpty() and found.select("reasons").distinct().count() > 1
