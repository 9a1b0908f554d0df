"""Ticket streams: restarts, replays, deduplication and state."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from escalade.streaming.broker import BROKER_RECORD_SCHEMA, decode_ticket_events, file_source, quarantine
from escalade.streaming.state import KeyedTable, request_activity, run_dedup, run_request_activity
from tests.helpers import multiset


def records(spark, tables):
    return spark.read.parquet(f"{tables}/ticket_messages.parquet").select(*BROKER_RECORD_SCHEMA.fieldNames())


def test_restart_equals_one_run_in_either_order(spark, tables, scratch):
    all_records = records(spark, tables)
    cut = F.col("timestamp") < F.lit("2024-04-01 00:00:00").cast("timestamp")
    batch = request_activity(all_records)
    expected = multiset(batch.select(*sorted(batch.columns)).collect())
    for order, name in (((cut, ~cut), "forward"), ((~cut, cut), "reverse")):
        base = os.path.join(scratch, name)
        for part in order:
            all_records.where(part).write.mode("append").parquet(f"{base}/source")
            result = run_request_activity(file_source(spark, f"{base}/source"), f"{base}/ck", f"{base}/table")
        assert multiset(result.select(*sorted(result.columns)).collect()) == expected
    assert any(n.startswith("batch_id=1") for n in os.listdir(f"{scratch}/forward/table"))


def test_rocksdb_state_store_is_recorded(spark, tables, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    records(spark, tables).write.parquet(f"{scratch}/source")
    run_request_activity(file_source(spark, f"{scratch}/source"), f"{scratch}/ck", f"{scratch}/table")
    metadata = open(os.path.join(scratch, "ck", "offsets", "0")).read()
    assert "RocksDBStateStoreProvider" in metadata
    assert spark.conf.get(key, None) == before


def test_replayed_batch_changes_nothing(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ["k"])
    b0 = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    b1 = spark.createDataFrame([("a", 2)], "k string, v int")
    table.write_batch(b0, 0)
    table.write_batch(b1, 1)
    table.write_batch(b1, 1)
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 2), ("b", 1)]


def test_dedup_keeps_one_copy_and_distinct_payloads(spark, tables, scratch):
    recs = records(spark, tables)
    recs.write.parquet(f"{scratch}/source")
    got = run_dedup(file_source(spark, f"{scratch}/source", max_files_per_trigger=1), f"{scratch}/ck", f"{scratch}/t")
    assert got.count() == recs.dropDuplicates(["topic", "partition", "offset"]).count()


def test_decode_quarantines_bad_values(spark):
    # Made-up broker records: a good one, a truncated one and a JSON array.
    rows = [("t", 0, 1, None, None, b'{"sr_num":"1-1","event_time":"2024-02-11T09:05:33+02:00","minutes":5}'),
            ("t", 0, 2, None, None, b'{"sr_num":"1-'),
            ("t", 0, 3, None, None, b"[1,2]")]
    df = spark.createDataFrame(rows, BROKER_RECORD_SCHEMA)
    good = decode_ticket_events(df).collect()
    assert [(r.offset, r.sr_num, r.minutes) for r in good] == [(1, "1-1", 5)]
    assert sorted(r.offset for r in quarantine(df).collect()) == [2, 3]


def test_empty_stream_gives_empty_tables(spark, scratch):
    os.makedirs(f"{scratch}/source")
    source = file_source(spark, f"{scratch}/source")
    got = run_request_activity(source, f"{scratch}/ck", f"{scratch}/t")
    assert got.count() == 0 and "messages" in got.columns


def test_decode_and_dedup_resume_without_loss_or_repeats(spark, tables, scratch):
    from escalade.streaming.state import run_decode

    recs = records(spark, tables)
    cut = F.col("partition") < 6
    for part in (recs.where(cut), recs.where(~cut)):
        part.write.mode("append").parquet(f"{scratch}/source")
        good = run_decode(file_source(spark, f"{scratch}/source"), f"{scratch}/ck", f"{scratch}/good", f"{scratch}/bad")
        distinct = run_dedup(file_source(spark, f"{scratch}/source"), f"{scratch}/ck2", f"{scratch}/dedup")
    assert multiset(good.collect()) == multiset(decode_ticket_events(recs).collect())
    bad = spark.read.parquet(f"{scratch}/bad").drop("batch_id")
    assert multiset(bad.collect()) == multiset(quarantine(recs).collect())
    assert distinct.count() == recs.dropDuplicates(["topic", "partition", "offset"]).count()
