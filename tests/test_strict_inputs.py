"""Odd inputs with results written by hand: broker values, event times, numbers, labels, joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from escalade.functions.text import decimal_number
from escalade.functions.timestamps import parse_iso_timestamp
from escalade.operators.skew import hot_key_counts, measured_bytes, pinned_join
from escalade.plans.predictors import request_labels
from escalade.streaming.broker import BROKER_RECORD_SCHEMA, decode_ticket_events, quarantine

# Made up for the test: values a broker might carry, good and deliberately corrupted.
VALUES = [
    (b'{"sr_num": "1-1"}', True),
    (b' {"sr_num": "1-1", "minutes": 5} ', True),
    (b'{}', True),
    (b"{'sr_num': '1-1'}", False),
    (b'{"minutes": NaN}', False),
    (b'{"sr_num": "1-1"} trailing', False),
    (b'{"sr_num": "1-1"}, {"sr_num": "1-2"}', False),
    (b'{"sr_num": "1-1"', False),
    (b'{"sr_num": "1-1"}] trailing', False),
    (b'{"sr_num": "1-1"}, {"sr_num": "1-2"}] trailing', False),
    (b'{"sr_num": "1-1"}, 5', False),
    (b'{"sr_num": ["1-1"]}', True),
    (b'\xff\xfe{"sr_num": "1-1"}', False),
    (b'[{"sr_num": "1-1"}]', False),
    (b'5', False),
    (b'null', False),
    (b'', False),
    (None, False),
]


def test_only_single_json_objects_are_good(spark):
    rows = [("sr-events", 0, i, None, None, value and bytearray(value)) for i, (value, _) in enumerate(VALUES)]
    records = spark.createDataFrame(rows, BROKER_RECORD_SCHEMA)
    good = {r.offset for r in decode_ticket_events(records).collect()}
    assert good == {i for i, (_, fine) in enumerate(VALUES) if fine}
    assert {r.offset for r in quarantine(records).collect()} == set(range(len(VALUES))) - good


@pytest.mark.parametrize(
    ("text", "any_fraction", "micros"),
    [
        ("1970-01-01T00:00:01Z", False, 1_000_000),
        ("1970-01-01T00:00:01.250Z", False, 1_250_000),
        ("1970-01-01T00:00:01.5Z", False, 1_500_000),
        ("1970-01-01T00:00:01.25-01:00", False, 3_601_250_000),
        ("1970-01-01T00:00:01.Z", False, None),
        ("1970-01-01T00:00:01.250001Z", True, 1_250_001),
        ("1970-01-01T02:00:01.5+02:00", True, 1_500_000),
        ("1970-01-01T00:00:01.250001Z", False, None),
        ("1970-01-01t00:00:01z", True, None),
        ("+12024-01-01T00:00:01Z", False, None),
        ("1970-02-30T00:00:01Z", True, None),
    ],
)
def test_event_time_shapes(spark, text, any_fraction, micros):
    row = spark.createDataFrame([(text,)], "t string").select(F.unix_micros(parse_iso_timestamp("t", any_fraction=any_fraction))).first()
    assert row[0] == micros


def test_number_with_line_break_is_other_text(spark):
    rows = spark.createDataFrame([("12",), ("12.5",), ("12\n",)], "t string").select(decimal_number("t").alias("n")).collect()
    assert [r.n for r in rows] == [12.0, 12.5, None]


def test_equally_frequent_causes_take_the_smallest_text(spark):
    notes = spark.createDataFrame([("1", "bbb"), ("1", "aaa"), ("2", "a"), ("2", "bb"), ("2", "bb")], "SR_Num string, Root_Cause string")
    assert {r.SR_Num: r.root_cause for r in request_labels(notes).collect()} == {"1": "aaa", "2": "bb"}


def test_too_large_broadcast_is_refused_by_name(spark):
    left = spark.range(3).withColumnRenamed("id", "k")
    right = left.withColumn("text", F.repeat(F.lit("é"), 5000)).withColumn("more", F.array(F.lit(None), F.lit("x")))
    assert 30_000 < measured_bytes(right) < 31_000
    with pytest.raises(ValueError, match="merge"):
        pinned_join(left, right, "k", strategy="broadcast", max_broadcast_bytes=30_000)
    assert pinned_join(left, right, "k", strategy="broadcast").count() == 3


def test_any_share_defines_hot_keys(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    hot, total = hot_key_counts(keys, "k", share=0.00001)
    assert total == 3 and {k[0]: n for k, n in hot} == {"a": 2, "b": 1}
