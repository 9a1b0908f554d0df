"""The status history of every request, as a table of periods kept from the ticket stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from escalade.streaming.broker import RECORD_ID, decode_ticket_events
from escalade.streaming.state import run_to_end
from escalade.streaming.tables import KeyedTable, VersionedTable

#: Order of a request's records.
ORDER = ("event_time", "offset", "partition", "topic")
PERIOD_COLUMNS = ("sr_num", "period", "status", "valid_from", "valid_to")


def status_changes(records: DataFrame) -> DataFrame:
    """Status changes that name a request, a time and a status; redeliveries stay."""
    events = decode_ticket_events(records).where("type = 'status_change'").select("sr_num", *ORDER, "status")
    return events.dropna(subset=["sr_num", "event_time", "status"])


def status_periods(changes: DataFrame) -> DataFrame:
    """Successive equal statuses of a request as one period each, without gaps or overlaps."""
    in_order = Window.partitionBy("sr_num").orderBy(*ORDER)
    starts = changes.withColumn("before", F.lag("status").over(in_order)).where("before is null or before <> status")
    return starts.select(
        "sr_num", F.row_number().over(in_order).cast("bigint").alias("period"), "status",
        F.col("event_time").alias("valid_from"), F.lead("event_time").over(in_order).alias("valid_to"),
    )


def run_status_history(records: DataFrame, checkpoint: str, changes_path: str, periods_path: str, merge_every: int = 20) -> DataFrame:
    """Run the stream to the end of its input and return all periods.

    A late change can split a period or join two, so the changes themselves are kept, one
    row per record.  After each batch the periods of the requests it touched are made anew
    and replace their old ones; other requests are not written again.  Both tables merge
    their old batches.
    """
    changes = KeyedTable(changes_path, RECORD_ID, merge_every)
    periods = VersionedTable(periods_path, ["sr_num"], merge_every=merge_every)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes.write_batch(batch.dropDuplicates(list(RECORD_ID)), batch_id)
        touched = spark.read.parquet(changes.batch_folder(batch_id)).select("sr_num").distinct()
        periods.write_batch(status_periods(changes.read(spark).join(touched, "sr_num", "left_semi")), batch_id)

    stream = status_changes(records)
    run_to_end(stream, checkpoint, on_batch, output_mode="append", stateful=False)
    return periods.read(records.sparkSession, status_periods(stream.sparkSession.createDataFrame([], stream.schema)).schema).select(*PERIOD_COLUMNS)
