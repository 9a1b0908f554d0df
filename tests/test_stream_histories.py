"""Bursts and status histories: late events, restarts, replays and what a read touches."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import numpy as np
from escalade.streaming.broker import BROKER_RECORD_SCHEMA, file_source
from escalade.streaming.bursts import joined_intervals, run_escalation_bursts
from escalade.streaming.history import run_status_history

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def record(offset: int, hours: float, **fields) -> tuple:
    """A broker record made up for the test."""
    event = {"sr_num": "1-1", "event_time": (START + timedelta(hours=hours)).isoformat().replace("+00:00", "Z")} | fields
    return "sr-events", 0, offset, START, None, bytearray(json.dumps(event).encode())


def arriving(spark, folder, records):
    """Add one file of records to the source and read the source as a stream."""
    spark.createDataFrame(records, BROKER_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return file_source(spark, folder, max_files_per_trigger=1)


def test_late_escalation_joins_two_bursts_after_a_restart(spark, scratch):
    at = lambda offset, hours, **fields: record(offset, hours, **{"type": "escalation"} | fields)

    def found(*records):
        rows = run_escalation_bursts(arriving(spark, f"{scratch}/in", records), f"{scratch}/ck", f"{scratch}/t", gap_hours=24, min_escalations=2)
        hours = lambda t: (t.replace(tzinfo=timezone.utc) - START) / timedelta(hours=1)
        return sorted((r.sr_num, hours(r.started_at), hours(r.ended_at), r.escalations) for r in rows.collect())

    assert found(at(1, 0), at(2, 0), at(3, 48.5), at(4, 60), at(5, 500), at(5, 500), at(6, 1, sr_num="1-2")) == [("1-1", 0, 0, 2), ("1-1", 48.5, 60, 2)]
    # Exactly a day after the first burst, half an hour over a day before the second.
    assert found(at(7, 24), at(1, 0)) == [("1-1", 0, 24, 3), ("1-1", 48.5, 60, 2)]
    assert found(at(8, 30), at(9, 2, type="note"), at(10, 2, type="Escalation"), at(11, 2, event_time="soon")) == [("1-1", 0, 60, 6)]


def test_intervals_do_not_depend_on_the_order_of_events():
    pick = random.Random(1)
    for _ in range(50):
        times = [pick.randrange(100) for _ in range(12)]
        found = np.zeros((0, 3), np.int64)
        for t in times:
            found = joined_intervals(np.vstack([found, [[t, t, 1]]]), 5)
        whole = sorted(times)
        cuts = [0, *[i for i in range(1, 12) if whole[i] - whole[i - 1] > 5], 12]
        assert found.tolist() == [[whole[a], whole[b - 1], b - a] for a, b in zip(cuts, cuts[1:])]


def test_late_change_splits_a_period(spark, scratch):
    at = lambda offset, hours, status: record(offset, hours, type="status_change", status=status)
    run = lambda *records: [
        (r.period, r.status, r.valid_from.hour, r.valid_to and r.valid_to.hour)
        for r in run_status_history(arriving(spark, f"{scratch}/in", records), f"{scratch}/ck", f"{scratch}/c", f"{scratch}/p").orderBy("period").collect()
    ]
    assert run(at(1, 1, "Open"), at(2, 5, "Open"), at(3, 9, "Closed")) == [(1, "Open", 1, 9), (2, "Closed", 9, None)]
    assert run(at(4, 3, "Closed")) == [(1, "Open", 1, 3), (2, "Closed", 3, 5), (3, "Open", 5, 9), (4, "Closed", 9, None)]
