"""One history per request from exports, notes and the ticket stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.functions.timestamps import parse_compact_timestamp, strip_backslashes, utc_timestamp
from escalade.operators.ordered import carry_forward, ranked
from escalade.session import read_table
from escalade.streaming.broker import RECORD_ID, decode_ticket_events
from escalade.streaming.history import status_changes


def escalated_at() -> Column:
    """The escalation time of an export row as a UTC instant."""
    return utc_timestamp(strip_backslashes("Date_Time_of_Escalation"))


def status_at_escalation(history: DataFrame, records: DataFrame) -> DataFrame:
    """Every export row with the status its request had in the ticket stream at that moment.

    Escalations and status changes are put in one order of time and the last status is
    carried forward.  A change at exactly the time of the escalation counts.  A request
    with very many rows spreads over tasks by time.
    """
    changes = status_changes(records).select(
        "sr_num", F.col("event_time").alias("at"), F.lit(0).alias("side"), F.col("offset").alias("o"), F.col("partition").alias("p"), F.col("topic").alias("t"),
        F.struct("status", F.col("event_time").alias("since")).alias("state"),
    )
    rows = history.select(F.col("SR_Num").alias("sr_num"), "source_path", escalated_at().alias("at"))
    placeable = F.col("sr_num").isNotNull() & F.col("at").isNotNull()
    spread = F.xxhash64(F.monotonically_increasing_id())
    both = rows.where(placeable).select("sr_num", "source_path", "at", F.lit(1).alias("side"), spread.alias("o")).unionByName(changes, allowMissingColumns=True)
    known = carry_forward(both, "sr_num", ["at", "side", "o", "p", "t"], "state").where("side = 1")
    found = known.unionByName(rows.where(~placeable), allowMissingColumns=True)
    return found.select(
        F.col("sr_num").alias("SR_Num"), "source_path", F.col("at").alias("escalated_at"),
        F.col("state.status").alias("stream_status"), F.col("state.since").alias("status_since"),
    )


def request_timeline(history: DataFrame, notes: DataFrame, records: DataFrame) -> DataFrame:
    """Every dated event of every request from all three sources, numbered in order of time.

    Events at the same time share a position.  Repeated export rows and redelivered records are one event.
    """
    exported = history.select("SR_Num", "Status", escalated_at().alias("at")).distinct()
    events = decode_ticket_events(records).dropDuplicates(list(RECORD_ID))
    detail = F.coalesce("status", "group", F.col("minutes").cast("string"), F.col("severity").cast("string"))
    event = lambda request, at, source, kind, detail: [
        F.col(request).alias("sr_num"), at.alias("at"), F.lit(source).alias("source"), kind.alias("kind"), detail.alias("detail")
    ]
    every = (
        exported.select(*event("SR_Num", F.col("at"), "export", F.lit("escalation"), F.col("Status")))
        .unionByName(notes.select(*event("SR_Num", parse_compact_timestamp("Last_Modified"), "notes", F.lit("document"), F.col("Root_Cause"))))
        .unionByName(events.select(*event("sr_num", F.col("event_time"), "stream", F.col("type"), detail)))
    )
    placed = ranked(every.where("at is not null"), "sr_num", "at", "position")
    return placed.select("sr_num", F.col("position").cast("bigint").alias("position"), "at", "source", "kind", "detail")


def status_at_escalation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticket-stream status of every escalated request at the moment of the escalation."""
    return status_at_escalation(read_table(spark, tables_dir, "escalations"), read_table(spark, tables_dir, "ticket_messages"))


def request_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything known about every request in one history."""
    return request_timeline(*[read_table(spark, tables_dir, t) for t in ("escalations", "request_notes", "ticket_messages")])
