"""Broker records and the ticket events they carry.

``decode_ticket_events`` works on batch and streaming DataFrames alike.
A value is good when it is a UTF-8 JSON object; anything else (truncated
JSON, arrays, scalars, empty values) is bad and goes to the quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from escalade.functions.text import json_object
from escalade.functions.timestamps import parse_iso_timestamp

# Columns of a broker record, as the Kafka source delivers them.
BROKER_RECORD_SCHEMA = StructType([
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
])

RECORD_ID = ("topic", "partition", "offset")

# Fields of a ticket event; read as text first so that a field of an
# unexpected JSON type never makes the whole record unreadable.
EVENT_FIELDS = ("sr_num", "event_time", "type", "status", "group", "minutes", "severity")
_EVENT = StructType([StructField(f, StringType(), True) for f in EVENT_FIELDS])

DECODED_COLUMNS = ("topic", "partition", "offset", "broker_time", "sr_num", "event_time", "type",
                   "status", "group", "minutes", "severity")


def kafka_source(
    spark: SparkSession, bootstrap_servers: str, topics: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read broker records from Kafka as a stream (needs the Kafka connector jar)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in BROKER_RECORD_SCHEMA.fields])


def file_source(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Broker records arriving as files in ``folder``, read as a stream with a declared schema.

    New files are picked up in later micro-batches; the checkpoint records
    which files were read, so a restart reads only new ones.
    """
    reader = spark.readStream.schema(BROKER_RECORD_SCHEMA).format(file_format)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _parsed(records: DataFrame) -> DataFrame:
    """Add the event ``__j`` and whether the value is valid UTF-8 that holds one JSON object and nothing else."""
    text = F.try_validate_utf8(F.col("value").cast("string"))
    return records.withColumn("__j", json_object(text, _EVENT)).withColumn("__good", F.col("__j").isNotNull())


def decode_ticket_events(records: DataFrame, keep_bad: bool = False) -> DataFrame:
    """Typed ticket events of the good records (all redeliveries kept).

    ``event_time`` is ISO-8601 with an optional fraction and ``Z`` or an
    offset, read as a UTC instant; other text gives NULL.  With
    ``keep_bad=True`` bad records stay too, flagged by ``is_good``.
    """
    p = _parsed(records)
    if not keep_bad:
        p = p.where(F.col("__good"))
    j = "__j."
    cols = [
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
        F.col(j + "sr_num").alias("sr_num"),
        parse_iso_timestamp(F.col(j + "event_time"), any_fraction=True).alias("event_time"),
        F.col(j + "type").alias("type"),
        F.col(j + "status").alias("status"),
        F.col(j + "group").alias("group"),
        F.col(j + "minutes").try_cast("int").alias("minutes"),
        F.col(j + "severity").try_cast("int").alias("severity"),
    ]
    if keep_bad:
        cols.append(F.col("__good").alias("is_good"))
    return p.select(*cols)


def quarantine(records: DataFrame) -> DataFrame:
    """Bad records with their id and raw value, for inspection and replay."""
    return _parsed(records).where(~F.col("__good")).select("topic", "partition", "offset", "value")


def event_time_text(records: DataFrame) -> DataFrame:
    """Every record with the raw ``event_time`` text of its value (NULL for bad values)."""
    p = _parsed(records)
    raw = F.when(F.col("__good"), F.col("__j.event_time"))
    return p.select("topic", "partition", "offset", raw.alias("event_time_text"))


def late_message_audit(records: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Per UTC broker day: distinct records, dated good records, late ones and their share.

    Redeliveries (equal topic, partition, offset) count once; they are
    dropped after decoding, so only ids and two times cross the shuffle.
    A dated record is late when its broker time exceeds its event time by
    more than ``lateness``.
    """
    events = (
        decode_ticket_events(records, keep_bad=True)
        .select(*RECORD_ID, "broker_time", "event_time", "is_good")
        .dropDuplicates(list(RECORD_ID))
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("broker_time")) / F.lit(86400)).cast("int"))
    dated = F.col("is_good") & F.col("event_time").isNotNull()
    late = dated & (F.col("broker_time") > F.col("event_time") + F.expr(f"INTERVAL {lateness}"))
    return (
        events.groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(dated).alias("dated"),
            F.count_if(late).alias("late"),
        )
        .withColumn("late_share", F.when(F.col("dated") > 0, F.col("late") / F.col("dated")))
    )
