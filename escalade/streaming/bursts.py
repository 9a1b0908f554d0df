"""Bursts of escalations: requests that are escalated again and again at short intervals.

A request's escalations are kept in state as intervals of event time.  An escalation
within ``gap`` of an interval extends it, and one between two intervals can join them, so
the intervals depend on the events alone and not on the order in which they arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from escalade.streaming.broker import RECORD_ID, decode_ticket_events
from escalade.streaming.state import run_to_end
from escalade.streaming.tables import KeyedTable

BURST_COLUMNS = "sr_num string, started_at timestamp, ended_at timestamp, escalations bigint"
_INTERVALS = "sr_num string, starts array<bigint>, ends array<bigint>, counts array<bigint>"


def joined_intervals(intervals: np.ndarray, gap: int) -> np.ndarray:
    """Rows ``(start, end, count)`` with those no more than ``gap`` apart made into one."""
    if not len(intervals):
        return intervals
    starts, ends, counts = intervals[np.argsort(intervals[:, 0], kind="stable")].T
    reach = np.maximum.accumulate(ends)
    first = np.flatnonzero(np.append(True, starts[1:] - reach[:-1] > gap))
    return np.column_stack([starts[first], np.maximum.reduceat(ends, first), np.add.reduceat(counts, first)])


def escalation_intervals(records: DataFrame, gap_micros: int) -> DataFrame:
    """A stream with all intervals of every request that a micro-batch touched.

    Redelivered records are dropped first.  A request's state holds one interval per
    burst, so it is bounded by the time span over the gap, however many escalations
    there are.
    """

    def update(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        intervals = np.frombuffer(state.get[0], np.int64).reshape(-1, 3) if state.exists else np.zeros((0, 3), np.int64)
        for batch in batches:
            at = batch["at"].to_numpy(np.int64)
            intervals = joined_intervals(np.vstack([intervals, np.column_stack([at, at, np.ones_like(at)])]), gap_micros)
        state.update((intervals.tobytes(),))
        starts, ends, counts = intervals.T
        yield pd.DataFrame({"sr_num": [key[0]], "starts": [starts], "ends": [ends], "counts": [counts]})

    events = decode_ticket_events(records).where("type = 'escalation' and sr_num is not null and event_time is not null")
    distinct = events.select(*RECORD_ID, "sr_num", F.unix_micros("event_time").alias("at")).dropDuplicates(list(RECORD_ID))
    return distinct.select("sr_num", "at").groupBy("sr_num").applyInPandasWithState(
        update, _INTERVALS, "intervals binary", "update", GroupStateTimeout.NoTimeout
    )


def bursts(intervals: DataFrame, min_escalations: int) -> DataFrame:
    """One row per interval with at least ``min_escalations`` escalations."""
    each = intervals.select("sr_num", F.explode(F.arrays_zip("starts", "ends", "counts")).alias("i"))
    return each.where(F.col("i.counts") >= min_escalations).select(
        "sr_num", F.timestamp_micros("i.starts").alias("started_at"), F.timestamp_micros("i.ends").alias("ended_at"), F.col("i.counts").alias("escalations")
    )


def run_escalation_bursts(
    records: DataFrame, checkpoint: str, table_path: str, gap_hours: float = 24, min_escalations: int = 3
) -> DataFrame:
    """Run the stream to the end of its input and return the bursts found so far.

    A request's escalation more than ``gap_hours`` after its previous one starts a new burst.
    A later run on the same checkpoint must use the same gap; ``min_escalations`` may change.
    """
    table = KeyedTable(table_path, ["sr_num"])
    stream = escalation_intervals(records, round(gap_hours * 3_600_000_000))
    run_to_end(stream, checkpoint, table.write_batch)
    return bursts(table.read(records.sparkSession, stream.schema), min_escalations)
