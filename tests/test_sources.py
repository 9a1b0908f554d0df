"""Avro exports, dated folders, view names, documents and table writes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from escalade.sources.avro import avro_scan, avro_scan_dated, avro_write, dated_export_glob
from escalade.sources.documents import NOTES_SCHEMA, json_document_scan, json_document_write
from escalade.sources.export_tree import export_tree_scan, rows_per_export_file
from escalade.schema import ESCALATION_COLUMNS


def _place(spark, df, folder, name):
    """Write ``df`` as one Avro file and give it an export name (made-up layout for the test)."""
    tmp = folder + "/.staging-" + name
    avro_write(df.coalesce(1), tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))


def test_dated_scan_suffix_and_extensionless(spark, scratch):
    day = f"{scratch}/support.escalation_report/20240102"
    _place(spark, spark.createDataFrame([(1,)], "v int"), day, "p0_XFR_FINAL")
    _place(spark, spark.createDataFrame([(2,), (3,)], "v int"), day, "p1_XFR")
    _place(spark, spark.createDataFrame([(4,)], "v int"), day, "p2_XFR.avro")
    assert dated_export_glob(scratch, "support.escalation_report", "20240102", "_XFR").endswith("/20240102/*_XFR")
    got = sorted(r.v for r in avro_scan_dated(spark, scratch, "20240102", "_XFR").collect())
    assert got == [2, 3]
    assert sorted(r.v for r in avro_scan_dated(spark, scratch, "20240102", "_XFR_FINAL").collect()) == [1]
    assert sorted(r.v for r in avro_scan(spark, scratch, recursive=True).collect()) == [1, 2, 3, 4]
    with pytest.raises(ValueError):
        dated_export_glob(scratch, "x", "2024-01-02", "_XFR")


def test_export_tree_and_file_counts(spark, tables, scratch):
    esc = spark.read.parquet(f"{tables}/escalations.parquet").limit(40)
    _place(spark, esc.where("SR_Num is null or SR_Num >= '1-1005'"), f"{scratch}/support.escalation_report/20240101", "a_XFR")
    _place(spark, esc.where("SR_Num < '1-1005'"), f"{scratch}/support.escalation_report/20240102", "b.avro")
    back = export_tree_scan(spark, scratch)
    assert back.columns == list(ESCALATION_COLUMNS) and back.count() == 40
    assert rows_per_export_file(back).agg(F.sum("rows")).first()[0] == 40


def test_documents_with_missing_fields(spark, tables, scratch):
    notes = spark.read.parquet(f"{tables}/request_notes.parquet")
    json_document_write(notes, f"{scratch}/docs")
    sample = open([os.path.join(f"{scratch}/docs", f) for f in os.listdir(f"{scratch}/docs") if f.endswith(".json")][0]).readline()
    back = json_document_scan(spark, f"{scratch}/docs")
    assert back.schema == NOTES_SCHEMA
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, notes.collect()), key=str)
    assert "null" not in sample


def test_day_without_files_is_empty(spark, scratch):
    from escalade.schema import ESCALATION_SCHEMA

    empty = avro_scan_dated(spark, scratch, "20240315", "_XFR", empty_schema=ESCALATION_SCHEMA)
    assert empty.count() == 0 and empty.schema == ESCALATION_SCHEMA
    with pytest.raises(Exception):
        avro_scan_dated(spark, scratch, "20240315", "_XFR").count()


def test_missing_connectors_fail_clearly(spark):
    from escalade.sources.documents import document_scan
    from escalade.streaming.broker import kafka_source

    with pytest.raises(Exception) as mongo:
        document_scan(spark, "mongodb://localhost:1/db", "notes").count()
    assert "mongodb" in str(mongo.value).lower()
    with pytest.raises(Exception) as kafka:
        kafka_source(spark, "localhost:1", "sr-events")
    assert "kafka" in str(kafka.value).lower()
