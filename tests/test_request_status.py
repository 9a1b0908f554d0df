"""Status jobs on small made-up tables, with results written by hand."""

from __future__ import annotations

import datetime as dt
import json

from escalade.plans.request_status import daily_open_requests, export_stream_reconciliation, request_reopen_counts, sla_breaches_by_tier
from escalade.streaming.broker import BROKER_RECORD_SCHEMA

# Made up for the test: offset, request, event time, status; late and repeated records included.
CHANGES = [
    (0, "a", "2024-03-01T10:00:00Z", "Opened"),
    (1, "a", "2024-03-01T11:00:00Z", "Closed"),
    (2, "a", "2024-03-01T12:00:00Z", "Reopened"),
    (3, "a", "2024-03-01T13:00:00Z", "Closed"),
    (4, "a", "2024-03-04T01:00:00+02:00", "Opened"),  # still 3 March in UTC
    (4, "a", "2024-03-04T01:00:00+02:00", "Opened"),
    (7, "b", "2024-03-03T09:00:00Z", "Closed"),
    (6, "b", "2024-03-03T09:00:00Z", "Opened"),  # same time: the offset decides
    (8, "b", "2024-03-05T09:00:00Z", "Closed"),
    (9, "c", "2024-03-05T09:00:00Z", None),
    (10, None, "2024-03-05T09:00:00Z", "Closed"),
    (11, "c", "no time", "Closed"),
]


def records(spark, changes=CHANGES):
    rows = []
    for offset, request, time, status in changes:
        value = json.dumps({"sr_num": request, "event_time": time, "type": "status_change", "status": status})
        rows.append(("sr-events", 0, offset, None, None, bytearray(value.encode())))
    return spark.createDataFrame(rows, BROKER_RECORD_SCHEMA)


def test_reopenings_within_and_across_days(spark):
    assert {tuple(r) for r in request_reopen_counts(records(spark)).collect()} == {("a", 5, 2), ("b", 3, 0)}


def test_backlog_of_every_day(spark):
    day = lambda n: dt.date(2024, 3, n)
    found = sorted(tuple(r) for r in daily_open_requests(records(spark)).collect())
    assert found == [(day(1), 0, 1), (day(2), 0, 1), (day(3), 1, 1), (day(4), 1, 1), (day(5), 1, 1)]
    assert daily_open_requests(records(spark, [])).count() == 0


def test_sources_agree_or_not(spark):
    exports = [("a", "2024-03-02 00:00:00", "Closed"), ("a", "2024-03-01 00:00:00", "Opened"), ("b", "2024-03-01 00:00:00", "Closed"), ("b", "2024-03-01 00:00:00", None), ("d", "2024", "Closed"), ("e", None, "Closed"), (None, "2024", "Closed")]
    table = spark.createDataFrame(exports, "SR_Num string, Date_Time_of_Escalation string, Status string")
    found = {tuple(r) for r in export_stream_reconciliation(table, records(spark)).collect()}
    assert found == {("a", "Closed", "Opened", False), ("b", "Opened", "Closed", False), ("d", "Closed", None, None)}


def test_breaches_count_once_in_each_tier(spark):
    start = "2024-03-01 00:00:00"
    exports = [
        ("1", "x", start, "2024-03-11 00:00:00"),  # exactly 240 hours
        ("2", "x", "2024\\-03-01 00:00:00", "2024-03-11 00:00:01"),
        ("2", "x", start, None),
        ("3", "twice", start, "2024-03-09 00:00:00"),
        ("4", "nobody", start, "2024-03-02 00:00:00"),
        ("5", None, start, "2024-03-02 00:00:00"),
        ("6", "x", start, "never"),
        (None, "x", start, "2024-03-02 00:00:00"),
    ]
    table = spark.createDataFrame(exports, "SR_Num string, Account string, SR_Created_Date string, Closed string")
    accounts = spark.createDataFrame([("x", "Gold"), ("twice", "Gold"), ("twice", "Platinum"), ("twice", "Tin"), (None, "Gold")], "account_name string, tier string")
    found = {tuple(r) for r in sla_breaches_by_tier(table, accounts).collect()}
    assert found == {("Gold", 240, 3, 1), ("Platinum", 168, 1, 1), ("Tin", None, 1, None), (None, None, 2, None)}
