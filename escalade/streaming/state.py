"""Stateful ticket streams: keyed state in RocksDB, written to the tables of ``streaming.tables``.

Each micro-batch of an update-mode query carries the new value of every key it touched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from escalade.session import scoped_conf
from escalade.streaming.broker import RECORD_ID, decode_ticket_events, quarantine
from escalade.streaming.tables import AppendTable, KeyedTable, empty_table

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Settings applied when a stateful query starts; the provider is then
# recorded in the checkpoint, and a restart keeps the recorded one.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    stateful: bool = True,
) -> StreamingQuery:
    """Process all input available now in micro-batches, then stop.

    The RocksDB provider is set only while the query starts, so the
    caller's session settings stay as they were.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
    )
    with scoped_conf(stream.sparkSession, STATE_CONF if stateful else {}):
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def keyed_aggregate_stream(
    stream: DataFrame, keys: Sequence[str], aggs: Sequence, checkpoint: str, table_path: str
) -> DataFrame:
    """Keep running aggregates per key in state and upsert them into a keyed table.

    Works for any number of keys: state lives in RocksDB on the executors,
    and each micro-batch writes only the keys it changed.
    """
    result = stream.groupBy(*keys).agg(*aggs)
    table = KeyedTable(table_path, keys)
    run_to_end(result, checkpoint, table.write_batch)
    return table.read(stream.sparkSession, result.schema)


def latest_per_key_stream(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    checkpoint: str,
    table_path: str,
) -> DataFrame:
    """Keep each key's current record: the greatest ``order`` tuple, one row per key.

    The streaming form of latest rows; rows with a NULL in the first
    ``order`` column are ignored.  Arrival order does not matter, and a
    repeated record cannot change a maximum.
    """
    current = (
        stream.where(F.col(order[0]).isNotNull())
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])).alias("__r"))
        .select(*keys, *[F.col(f"__r.{c}").alias(c) for c in values])
    )
    table = KeyedTable(table_path, keys)
    run_to_end(current, checkpoint, table.write_batch)
    return table.read(stream.sparkSession, current.schema)


def distinct_records(records: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Drop redelivered records; the ids seen so far are kept in state.

    Without a window every id is remembered (exact for any delay, state
    grows with the stream).  With ``redelivery_window`` (for example
    ``"2 days"``) an id is forgotten once the broker time has moved that
    far past it, which bounds state when redeliveries are known to be prompt.
    """
    ids = list(RECORD_ID)
    if redelivery_window is None:
        return records.dropDuplicates(ids)
    return records.withWatermark("timestamp", redelivery_window).dropDuplicatesWithinWatermark(ids)


def request_activity(records: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Running per-request totals over distinct good records with a request key.

    Records are decoded first and deduplicated on their ids with only the
    decoded fields the totals need, so raw payloads never reach the shuffle.
    """
    decoded = decode_ticket_events(records).select(
        *RECORD_ID, "broker_time", "sr_num", "type", "minutes", "event_time"
    )
    if redelivery_window is None:
        events = decoded.dropDuplicates(list(RECORD_ID))
    else:
        events = decoded.withWatermark("broker_time", redelivery_window).dropDuplicatesWithinWatermark(
            list(RECORD_ID)
        )
    events = events.where(F.col("sr_num").isNotNull())
    return events.groupBy("sr_num").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("type") == "escalation").alias("escalations"),
        F.coalesce(F.sum(F.when(F.col("type") == "time_logged", F.col("minutes"))), F.lit(0))
        .cast("bigint").alias("minutes_logged"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


ACTIVITY_COLUMNS = ("sr_num", "messages", "escalations", "minutes_logged", "first_event_time", "last_event_time")


def run_request_activity(records: DataFrame, checkpoint: str, table_path: str) -> DataFrame:
    """Run the activity stream to the end of its input and return the keyed table."""
    table = KeyedTable(table_path, ["sr_num"])
    stream = request_activity(records)
    run_to_end(stream, checkpoint, table.write_batch)
    return table.read(records.sparkSession, stream.schema).select(*ACTIVITY_COLUMNS)


def _recency(only_when=None):
    """Ordering of records: event time, then offset, partition and topic.

    With ``only_when``, other records get no ordering and are ignored by ``max_by``.
    """
    order = F.struct("event_time", "offset", "partition", "topic")
    return order if only_when is None else F.when(only_when, order)


LATEST_COLUMNS = ("sr_num", "event_time", "type", "status", "group", "topic", "partition", "offset")


def latest_request_state(records: DataFrame) -> DataFrame:
    """Current record per request: greatest event time, ties to offset, partition, topic.

    Redeliveries are identical, so they cannot change a maximum and need
    no deduplication state.
    """
    events = decode_ticket_events(records).where(
        F.col("sr_num").isNotNull() & F.col("event_time").isNotNull()
    )
    record = F.struct(*[F.col(c) for c in LATEST_COLUMNS[1:]])
    return events.groupBy("sr_num").agg(F.max_by(record, _recency()).alias("r")).select(
        "sr_num", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS[1:]]
    )


def run_latest_request_state(records: DataFrame, checkpoint: str, table_path: str) -> DataFrame:
    table = KeyedTable(table_path, ["sr_num"])
    stream = latest_request_state(records)
    run_to_end(stream, checkpoint, table.write_batch)
    return table.read(records.sparkSession, stream.schema).select(*LATEST_COLUMNS)


def run_dedup(records: DataFrame, checkpoint: str, table_path: str) -> DataFrame:
    """Keep one copy of each record id across micro-batches and restarts."""
    table = AppendTable(table_path)
    run_to_end(distinct_records(records), checkpoint, table.write_batch, output_mode="append")
    return table.read(records.sparkSession, records.schema)


def run_decode(records: DataFrame, checkpoint: str, good_path: str, bad_path: str) -> DataFrame:
    """Decode the stream; good events and quarantined records go to two tables per batch."""
    good, bad = AppendTable(good_path), AppendTable(bad_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        good.write_batch(decode_ticket_events(batch), batch_id)
        bad.write_batch(quarantine(batch), batch_id)

    run_to_end(records, checkpoint, on_batch, output_mode="append", stateful=False)
    return good.read(records.sparkSession, decode_ticket_events(records).schema)


def request_status_and_group(records: DataFrame) -> DataFrame:
    """Per request: status of its latest status change and group of its latest assignment."""
    events = decode_ticket_events(records).where(
        F.col("sr_num").isNotNull() & F.col("event_time").isNotNull()
    )
    is_status = F.col("type") == "status_change"
    is_assign = F.col("type") == "assignment"
    return events.groupBy("sr_num").agg(
        F.max_by(F.col("status"), _recency(is_status)).alias("status"),
        F.max_by(F.col("group"), _recency(is_assign)).alias("group"),
        F.count_if(is_status).alias("status_changes"),
    )


def group_backlog(per_request: DataFrame) -> DataFrame:
    """Open and total requests per group, from each request's current status and group."""
    counted = per_request.where(F.col("status_changes") > 0)
    is_open = F.col("status").isNull() | (F.col("status") != "Closed")
    return counted.groupBy("group").agg(
        F.count_if(is_open).alias("open_requests"), F.count(F.lit(1)).alias("requests")
    )


def run_group_backlog(records: DataFrame, checkpoint: str, state_path: str, result_path: str) -> DataFrame:
    """Keep per-request state in the stream; rewrite the group counts after every batch."""
    spark = records.sparkSession
    per_request = KeyedTable(state_path, ["sr_num"])
    result = f"{result_path.rstrip('/')}"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        per_request.write_batch(batch, batch_id)
        group_backlog(per_request.read(spark)).write.mode("overwrite").parquet(result)

    stream = request_status_and_group(records)
    run_to_end(stream, checkpoint, on_batch)
    try:
        return spark.read.parquet(result).select("group", "open_requests", "requests")
    except AnalysisException:
        return group_backlog(empty_table(spark, stream.schema))
