"""Latest rows per key, enrichment, recoding, defaults and the report."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from escalade.operators.records import (
    add_constant_columns,
    fill_defaults,
    latest_per_key,
    left_enrich,
    parse_constant_spec,
    recode_status,
)
from escalade.plans.report import escalation_report, escalation_report_job
from escalade.schema import ESCALATION_COLUMNS, REPORT_COLUMNS
from escalade.session import scoped_conf

# Made-up history rows covering ties, NULL keys and versions, and junk text.
HISTORY = [
    ("A", "2024-01-01 09\\:00\\:00", "Pending"),
    ("A", "2024-01-02 09\\:00\\:00", "Closed"),
    ("B", "2024-01-03 09\\:00\\:00", "closed"),
    ("B", "2024-01-03 09\\:00\\:00", None),
    ("C", None, "Closed"),
    (None, "2024-01-04 09\\:00\\:00", "Closed"),
    ("D", "2024-01-05 09\\:00\\:00", "Closed"),
    ("D", "junk", "Pending"),
]


def history_df(spark, rows=HISTORY):
    short = spark.createDataFrame(rows, "SR_Num string, Date_Time_of_Escalation string, Status string")
    others = [c for c in ESCALATION_COLUMNS if c not in short.columns]
    return short.select("*", *[F.lit(None).cast("string").alias(c) for c in others]).select(*ESCALATION_COLUMNS)


def test_latest_per_key_keeps_ties_and_drops_nulls(spark):
    got = latest_per_key(history_df(spark), "SR_Num", "Date_Time_of_Escalation")
    rows = sorted((r.SR_Num, r.Date_Time_of_Escalation, str(r.Status)) for r in got.collect())
    assert rows == sorted([
        ("A", "2024-01-02 09\\:00\\:00", "Closed"),
        ("B", "2024-01-03 09\\:00\\:00", "closed"),
        ("B", "2024-01-03 09\\:00\\:00", "None"),
        ("D", "junk", "Pending"),
    ])


def test_repeated_rows_all_stay(spark):
    rows = HISTORY[:2] + [HISTORY[1]]
    got = latest_per_key(history_df(spark, rows), "SR_Num", "Date_Time_of_Escalation")
    assert got.count() == 2


def test_status_recode_is_exact(spark):
    df = spark.createDataFrame([("Closed",), ("closed",), (" Closed",), ("CLOSED",), (None,), ("Pending",)], "s string")
    got = [r[0] for r in df.select(recode_status(F.col("s"))).collect()]
    assert got == ["Closed", "Opened", "Opened", "Opened", "Opened", "Opened"]


def test_fill_defaults_keeps_empty_values(spark):
    df = spark.createDataFrame([(None, ""), ("", None)], "a string, b string")
    got = fill_defaults(df, {"a": "", "b": "NA"}).collect()
    assert [tuple(r) for r in got] == [("", ""), ("", "NA")]


def test_constant_spec():
    assert parse_constant_spec("origin|export, ,checked|''") == [("origin", "export"), ("checked", "")]
    with pytest.raises(ValueError):
        parse_constant_spec("broken")


def test_constant_columns(spark):
    rows = add_constant_columns(spark.range(2), "origin|export,checked|''").collect()
    assert [tuple(r) for r in rows] == [(0, "export", ""), (1, "export", "")]


def test_left_enrich_repeats_and_keeps(spark):
    facts = spark.createDataFrame([("A",), ("B",), (None,)], "k string")
    lookup = spark.createDataFrame([("A", 1), ("A", 2)], "k string, v int")
    got = sorted((r.k or "", r.v or 0) for r in left_enrich(facts, lookup, "k", ["v"]).collect())
    assert got == [("", 0), ("A", 1), ("A", 2), ("B", 0)]


def test_report_edge_cases(spark):
    notes = spark.createDataFrame(
        [("n1", "A", None, "cause", "", None, ""), ("n2", "D", "x", None, None, "dev", None),
         ("n3", "D", "y", None, None, None, None)],
        "_id string, SR_Num string, Functional_Area string, Root_Cause string, Owner string, "
        "Dev_Team_Info string, Support_Team_Info string",
    )
    report = escalation_report(history_df(spark), notes, as_of="2024-07-01 00:00:00")
    assert tuple(report.columns) == REPORT_COLUMNS
    rows = {(r.SR_Num, r.Functional_Area): r for r in report.collect()}
    a = rows[("A", "")]
    assert (a.Date_Time_of_Escalation, a.Status, a.Root_Cause, a.Owner, a.Dev_Team_Info, a.Support_Team_Info) == (
        "2024-01-02 09:00:00", "Closed", "cause", "", "NA", "")
    assert rows[("B", "")].Status == "Opened" and rows[("B", "")].Dev_Team_Info == "NA"
    assert rows[("D", "x")].Date_Time_of_Escalation is None and rows[("D", "y")].Dev_Team_Info == "NA"
    assert report.count() == 5
    assert {r.Updated_Datetime for r in report.collect()} == {"2024-07-01 00:00:00"}


def test_latest_rows_equal_brute_force_on_tables(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/escalations.parquet").select("SR_Num", "Date_Time_of_Escalation", "source_path").collect()]
    best = {}
    for key, version, _ in rows:
        if key is not None and version is not None:
            best[key] = max(best.get(key, ""), version)
    history = spark.createDataFrame(rows, "SR_Num string, Date_Time_of_Escalation string, source_path string")
    got = latest_per_key(history, "SR_Num", F.col("Date_Time_of_Escalation"))
    assert sorted(map(tuple, got.collect())) == sorted(r for r in rows if r[0] in best and r[1] == best[r[0]])


def test_tied_latest_rows_of_one_key_spread_over_tasks(spark):
    # Made-up rows: one request's latest row repeated 800 times, plus ordinary requests.
    rows = [("HOT", "2024-01-02", "Open")] * 800 + [("HOT", "2024-01-01", "Open")] * 50
    rows += [(f"R{i}", f"2024-01-0{1 + i % 5}", "Open") for i in range(200)]
    history = spark.createDataFrame(rows, "k string, v string, s string").repartition(20, "k", F.rand(1))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    with scoped_conf(spark, settings):
        got = latest_per_key(history, "k", "v").select("k", F.spark_partition_id().alias("task")).collect()
    assert len(got) == 1000
    tasks = collections.Counter(r.task for r in got if r.k == "HOT")
    assert len(tasks) >= 5 and max(tasks.values()) <= 400
