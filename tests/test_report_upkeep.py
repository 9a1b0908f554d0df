"""The stored report: any split of the days gives the same result, and merging again changes nothing."""

from __future__ import annotations

import os
import random

import pytest

from escalade.plans.archive import escalation_archive_write
from escalade.plans.report_upkeep import StoredReport, merge_export_days, report_change_log, request_changes
from escalade.schema import ESCALATION_COLUMNS


def exports(spark, rows):
    """Export rows made up for the test from ``(request, day, escalation text, further columns)``."""
    path = "/lake/support.escalation_report/{}/EscalationExport_p01_20240101000000000_XFR_FINAL"
    whole = [{"SR_Num": r, "Date_Time_of_Escalation": t, "source_path": path.format(day) if day else "/lake/other", **more} for r, day, t, more in rows]
    return spark.createDataFrame([tuple(w.get(c) for c in ESCALATION_COLUMNS) for w in whole], ", ".join(f"{c} string" for c in ESCALATION_COLUMNS))


HISTORY = [
    ("a", "20240101", "2", {}), ("a", "20240102", "2", {}), ("a", "20240102", "1", {}), ("a", "20240103", "3", {}), ("a", "20240103", "3", {}),
    ("a", "20240104", "1", {}), ("b", "20240103", "TBD", {}), ("b", "20240104", "2024", {}), (None, "20240101", "9", {}), ("c", "20240101", None, {}),
    ("c", None, "5", {}),
]
EXPECTED = {("a", "3", 2, "20240101", "20240103", 2), ("b", "TBD", 1, "20240103", "20240103", 1)}


@pytest.mark.parametrize("stops", [[], ["20240102"], ["20240101", "20240102", "20240103"], ["20231231", "20240103"]])
def test_any_split_into_runs_gives_the_same_report(spark, scratch, stops):
    archive, store = f"{scratch}/archive", f"{scratch}/store"
    escalation_archive_write(exports(spark, HISTORY), archive)
    merged = [day for stop in [*stops, None] for day in merge_export_days(spark, archive, store, until=stop)]
    assert merged == ["20240101", "20240102", "20240103", "20240104"]
    assert {tuple(r) for r in request_changes(spark, store).collect()} == EXPECTED
    assert merge_export_days(spark, archive, store) == []
    assert len(StoredReport(store).rows.read(spark).columns) == 48


def test_run_reads_only_new_days_and_repeats_a_failed_one(spark, scratch):
    archive, store = f"{scratch}/archive", f"{scratch}/store"
    escalation_archive_write(exports(spark, HISTORY), archive)
    merge_export_days(spark, archive, store, until="20240102")
    for day in ("20240101", "20240102"):
        for name in os.listdir(f"{archive}/export_day={day}"):
            with open(f"{archive}/export_day={day}/{name}", "w") as file:
                file.write("deliberately unreadable: merged days must not be read again")
    merge_export_days(spark, archive, store)
    os.rename(f"{store}/days/batch_id=1", f"{scratch}/lost")  # as if the run had failed just before its end
    assert merge_export_days(spark, archive, store) == ["20240103", "20240104"]
    assert {tuple(r) for r in request_changes(spark, store).collect()} == EXPECTED


def test_day_older_than_a_merged_one_is_refused(spark, scratch):
    escalation_archive_write(exports(spark, [("a", "20240102", "1", {})]), f"{scratch}/archive")
    merge_export_days(spark, f"{scratch}/archive", f"{scratch}/store")
    os.mkdir(f"{scratch}/archive/export_day=20240101")
    with pytest.raises(ValueError, match="20240101"):
        merge_export_days(spark, f"{scratch}/archive", f"{scratch}/store")


def test_change_log_follows_the_latest_rows(spark):
    rows = [
        ("a", "20240101", "1", {"Status": "Open", "Priority": "P1"}), ("a", "20240102", "2", {"Status": "Closed", "Priority": "P1"}),
        ("a", "20240103", "1", {"Status": "Open", "Priority": "P9"}), ("a", "20240104", "2", {"Status": " Closed", "Priority": "P2"}),
        ("a", "20240105", "3", {"Status": "Closed"}), ("b", "20240105", "3", {"Status": "Closed"}),
    ]
    log = report_change_log(exports(spark, random.Random(1).sample(rows, 6)), ["Status", "Priority"])
    assert {tuple(r) for r in log.collect()} == {
        ("a", "20240102", "Status", "Opened", "Closed"), ("a", "20240104", "Status", "Closed", "Opened"), ("a", "20240104", "Priority", "P1", "P2"),
        ("a", "20240105", "Status", "Opened", "Closed"), ("a", "20240105", "Priority", "P2", None),
    }
