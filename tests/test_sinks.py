"""Loading the report table: slice replacement, append, delete, dispositions, staging."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retail_pulse.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from retail_pulse.sinks import report_table as sink

M = dt.date(2024, 6, 1)


def _row(month, country, chain, revenue):
    values = {c: None for c in REPORT_COLUMNS}
    values.update(Mois=month, Country=country, Enseigne=chain, CA_Tous_Clients=revenue)
    return tuple(values[c] for c in REPORT_COLUMNS)


@pytest.fixture()
def table(spark, scratch):
    location = f"{scratch}/report"
    rows = [
        _row(M, "IT", "Hyper", 1.0), _row(M, "IT", "Super", 2.0), _row(M, "SP", "Super", 3.0),
        _row(dt.date(2024, 5, 1), "IT", "Hyper", 4.0), _row(dt.date(2024, 5, 1), "IT", "Hyper", 4.0),
    ]
    sink.partitioned_write(spark.createDataFrame(rows, REPORT_SCHEMA), location)
    return location


def _sorted(df):
    return sorted(tuple(r) for r in df.select("Mois", "Country", "Enseigne", "CA_Tous_Clients").collect())


def test_replace_slices_replaces_only_present_slices(spark, table):
    staged = spark.createDataFrame([_row(M, "IT", "Hyper", 10.0)], REPORT_SCHEMA)
    counts = sink.replace_slices(spark, staged, table)
    assert [(c.month, c.country, c.staged, c.loaded) for c in counts] == [(M, "IT", 1, 1)]
    after = _sorted(sink.read_report(spark, table))
    assert after == sorted([
        (M, "IT", "Hyper", 10.0), (M, "SP", "Super", 3.0),
        (dt.date(2024, 5, 1), "IT", "Hyper", 4.0), (dt.date(2024, 5, 1), "IT", "Hyper", 4.0),
    ])  # Super disappears from (M, IT); other slices, duplicates included, stay
    again = sink.replace_slices(spark, staged, table)
    assert [(c.staged, c.loaded) for c in again] == [(1, 1)]
    assert _sorted(sink.read_report(spark, table)) == after


def test_empty_staged_rows_change_nothing(spark, table):
    before = _sorted(sink.read_report(spark, table))
    assert sink.replace_slices(spark, spark.createDataFrame([], REPORT_SCHEMA), table) == []
    assert _sorted(sink.read_report(spark, table)) == before


def test_staged_rows_are_taken_by_name(spark, table):
    staged = spark.createDataFrame([_row(M, "SP", "Hyper", 7.0)], REPORT_SCHEMA)
    shuffled = staged.select(*reversed(staged.columns))
    sink.replace_slices(spark, shuffled, table)
    assert (M, "SP", "Hyper", 7.0) in _sorted(sink.read_report(spark, table))


def test_append_keeps_everything(spark, table):
    before = _sorted(sink.read_report(spark, table))
    sink.append_rows(spark.createDataFrame([_row(M, "IT", "Hyper", 1.0)], REPORT_SCHEMA), table)
    assert _sorted(sink.read_report(spark, table)) == sorted(before + [(M, "IT", "Hyper", 1.0)])


def test_delete_where_keeps_false_and_unknown(spark, table):
    pred = (F.col("Country") == "SP") | (F.col("CA_Tous_Clients") > F.lit(None).cast("double"))
    sink.delete_where(spark, table, pred)
    assert all(r[1] != "SP" for r in _sorted(sink.read_report(spark, table)))
    assert len(_sorted(sink.read_report(spark, table))) == 4


def test_dispositions(spark, table, scratch):
    rows = spark.createDataFrame([_row(M, "IT", "Hyper", 1.0)], REPORT_SCHEMA)
    with pytest.raises(FileNotFoundError):
        sink.write_query_result(spark, rows, f"{scratch}/missing", create_disposition="never")
    with pytest.raises(ValueError):
        sink.write_query_result(spark, rows, table, write_disposition="empty")
    sink.write_query_result(spark, rows, table)
    assert _sorted(sink.read_report(spark, table)) == [(M, "IT", "Hyper", 1.0)]


def test_partitions_hold_one_slice(spark, table):
    files = spark.read.parquet(table).select(F.input_file_name().alias("f"), "Mois", "Country").distinct()
    per_file = files.groupBy("f").agg(F.count(F.lit(1)).alias("n")).collect()
    assert all(r["n"] == 1 for r in per_file)


def test_staging_table_is_named_tagged_and_dropped(spark):
    rows = spark.createDataFrame([_row(M, "IT", "Hyper", 1.0)], REPORT_SCHEMA)
    name = sink.stage_result(spark, rows, "ITA", M, suffix="t1")
    assert name.endswith("temp_data_ITA_20240601_t1")
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert "expiration_timestamp" in props and "2024-06" in props["description"]
    sink.stage_result(spark, rows.union(rows), "ITA", M, suffix="t1")
    assert spark.table(name).count() == 2
    sink.drop_staging(spark, name)
    assert not spark.catalog.tableExists(name)


def test_slices_without_a_month_or_country_are_deleted_and_replaced(spark, table):
    before = _sorted(sink.read_report(spark, table))
    odd = spark.createDataFrame([_row(M, None, "Hyper", 1.0), _row(None, "IT", "Hyper", 2.0), _row(M, "A/B=c", "Hyper", 3.0)], REPORT_SCHEMA)
    assert [s.loaded for s in sink.replace_slices(spark, odd, table)] == [1, 1, 1]
    sink.delete_where(spark, table, F.col("Country").isNull() | F.col("Mois").isNull() | (F.col("Country") == "A/B=c"))
    assert _sorted(sink.read_report(spark, table)) == before
    sink.append_rows(odd, table)
    sink.write_query_result(spark, odd.limit(1), table)
    assert sink.read_report(spark, table).count() == 1


def test_audited_load_counts_rows_as_it_writes_them(spark, table, monkeypatch):
    written = []
    stage = sink.stage_rows
    monkeypatch.setattr(sink, "stage_rows", lambda *a: written.append(1) or stage(*a))
    rows = spark.createDataFrame([_row(M, "IT", "Hyper", 9.0), _row(M, "IT", "Super", 8.0)], REPORT_SCHEMA)
    audit = sink.load_audit(spark, rows, table, M, ["ITA", "ESP"])
    assert [tuple(r) for r in audit.collect()] == [(M, "IT", 2, 2, False, True), (M, "SP", 0, 1, True, False)]
    assert len(written) == 1
    empty = sink.load_audit(spark, rows.limit(0), table, M, ["ITA"])
    assert [tuple(r) for r in empty.collect()] == [(M, "IT", 0, 2, True, False)]
