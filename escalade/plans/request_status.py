"""How requests move between open and closed: reopenings, daily backlog, agreement of sources, targets.

Status changes of the ticket stream are first summed up per request and UTC day.
A request with very many events is thereby spread over its days, and what follows
works on at most one row per request and day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escalade.functions.timestamps import hours_between, strip_backslashes, utc_timestamp
from escalade.operators.skew import salted_join
from escalade.session import read_table
from escalade.streaming.broker import RECORD_ID, decode_ticket_events

CLOSED = "Closed"
#: Hours from creation to closure that each account tier is promised.
TARGET_HOURS = {"Platinum": 168, "Gold": 240, "Silver": 336, "Bronze": 480}


def _day_before(column: str) -> Column:
    """The value of ``column`` on the request's previous day with status changes."""
    return F.lag(column).over(Window.partitionBy("sr_num").orderBy("day"))


def _reopened(before: Column, after: Column) -> Column:
    return F.coalesce((before == CLOSED) & (after != CLOSED), F.lit(False))


def daily_status(records: DataFrame) -> DataFrame:
    """``sr_num, day, changes, reopens, first_status, last_status`` per request and UTC day with status changes.

    Records follow each other by event time, then offset, partition and topic,
    whenever they arrived; redeliveries count once.  ``reopens`` are those within the day.
    """
    events = decode_ticket_events(records).where("type = 'status_change' AND sr_num IS NOT NULL AND event_time IS NOT NULL AND status IS NOT NULL")
    events = events.select(*RECORD_ID, "sr_num", "event_time", "status").dropDuplicates(list(RECORD_ID))
    events = events.withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int")))
    order = ("event_time", "offset", "partition", "topic")
    before = F.lag("status").over(Window.partitionBy("sr_num", "day").orderBy(*order))
    return (
        events.withColumn("reopened", _reopened(before, F.col("status")))
        .groupBy("sr_num", "day")
        .agg(
            F.count("*").alias("changes"),
            F.count_if("reopened").alias("reopens"),
            F.min_by("status", F.struct(*order)).alias("first_status"),
            F.max_by("status", F.struct(*order)).alias("last_status"),
        )
    )


def request_reopen_counts(records: DataFrame) -> DataFrame:
    """Per request: its status changes, and how many of them lead from Closed to another status."""
    overnight = _reopened(_day_before("last_status"), F.col("first_status"))
    days = daily_status(records).withColumn("overnight", overnight.cast("long"))
    return days.groupBy("sr_num").agg(F.sum("changes").alias("status_changes"), F.sum(F.col("reopens") + F.col("overnight")).alias("reopens"))


def daily_open_requests(records: DataFrame) -> DataFrame:
    """Open and closed requests at the end of every UTC day from the first status change to the last."""
    closed = (F.col("last_status") == CLOSED).cast("long")
    days = daily_status(records).select("sr_num", "day", closed.alias("closed"), (1 - closed).alias("open"))
    moved = [(F.col(c) - F.coalesce(_day_before(c), F.lit(0))).alias(c) for c in ("open", "closed")]
    moves = days.select("day", *moved).groupBy("day").agg(F.sum("open").alias("open"), F.sum("closed").alias("closed"))
    span = moves.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row a day is left, so the running totals need no partitions.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(f"{c}_requests") for c in ("open", "closed")]
    return calendar.join(moves, "day", "left").select("day", *totals)


def export_stream_reconciliation(escalations: DataFrame, records: DataFrame) -> DataFrame:
    """Per request: its latest status in the exports and in the ticket stream, and whether they agree.

    Both are ``Closed`` or ``Opened``.  In the exports a request is closed only if
    all rows of its latest escalation time say so.
    """
    shown = lambda still_open: F.when(still_open, "Opened").otherwise(CLOSED)
    latest = F.max(F.struct("Date_Time_of_Escalation", (~F.col("Status").eqNullSafe(CLOSED)).alias("open")))
    exported = (
        escalations.where("SR_Num IS NOT NULL AND Date_Time_of_Escalation IS NOT NULL")
        .groupBy(F.col("SR_Num").alias("sr_num"))
        .agg(latest.alias("latest"))
        .select("sr_num", shown(F.col("latest.open")).alias("export_status"))
    )
    streamed = daily_status(records).groupBy("sr_num").agg(F.max_by("last_status", "day").alias("status"))
    streamed = streamed.select("sr_num", shown(F.col("status") != CLOSED).alias("stream_status"))
    return exported.join(streamed, "sr_num", "full").withColumn("agrees", F.col("export_status") == F.col("stream_status"))


def sla_breaches_by_tier(escalations: DataFrame, accounts: DataFrame, targets: Mapping[str, int] = TARGET_HOURS) -> DataFrame:
    """Per account tier: closed requests, and those that took longer than the tier's target.

    A request counts once in each tier of its accounts, and under a null tier if
    it has none.  Tiers without a target have null breaches.
    """
    rows = escalations.where("SR_Num IS NOT NULL")
    requests = (
        rows.groupBy("SR_Num")
        .agg(F.min(utc_timestamp(strip_backslashes("SR_Created_Date"))).alias("created"), F.max(utc_timestamp(strip_backslashes("Closed"))).alias("closed"))
        .where("created IS NOT NULL AND closed IS NOT NULL")
    )
    # A few accounts hold a large part of the requests.
    named = rows.where("Account IS NOT NULL").select("SR_Num", "Account").distinct()
    tiers = salted_join(named, accounts.select(F.col("account_name").alias("Account"), "tier").distinct(), "Account", how="inner").select("SR_Num", "tier").distinct()
    target = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])[F.col("tier")].cast("int")
    late = hours_between(F.col("created"), F.col("closed")) > F.col("target_hours")
    return (
        requests.join(tiers, "SR_Num", "left")
        .withColumn("target_hours", target)
        .groupBy("tier", "target_hours")
        .agg(F.count("*").alias("closed_requests"), F.count_if(late).alias("late"))
        .select("tier", "target_hours", "closed_requests", F.when(F.col("target_hours").isNotNull(), F.col("late")).alias("breaches"))
    )


def request_reopen_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each request of the ticket stream was reopened."""
    return request_reopen_counts(read_table(spark, tables_dir, "ticket_messages"))


def daily_open_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog at the end of each day, from the ticket stream."""
    return daily_open_requests(read_table(spark, tables_dir, "ticket_messages"))


def export_stream_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether exports and ticket stream agree on each request's status."""
    return export_stream_reconciliation(read_table(spark, tables_dir, "escalations"), read_table(spark, tables_dir, "ticket_messages"))


def sla_breaches_by_tier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed requests that missed the target of their account's tier."""
    return sla_breaches_by_tier(read_table(spark, tables_dir, "escalations"), read_table(spark, tables_dir, "accounts"))
