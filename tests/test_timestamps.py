"""Date and time parsing, cleaning and rendering."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from escalade.functions import timestamps as T

UTC = dt.timezone.utc


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(expr(F.col("s")).alias("r")).collect()[0]["r"]


def test_iso_instant_keeps_milliseconds_and_offsets(spark):
    got = one(spark, "2019-03-16T16:54:42.968Z", T.parse_iso_timestamp)
    assert got.astimezone(UTC).replace(tzinfo=None) == dt.datetime(2019, 3, 16, 16, 54, 42, 968000)
    got = one(spark, "2024-02-11T09:05:33+02:00", T.parse_iso_timestamp)
    assert got.astimezone(UTC).replace(tzinfo=None) == dt.datetime(2024, 2, 11, 7, 5, 33)


def test_compact_and_millis(spark):
    got = one(spark, "20200810080247", T.parse_compact_timestamp)
    assert got.astimezone(UTC).replace(tzinfo=None) == dt.datetime(2020, 8, 10, 8, 2, 47)
    got = one(spark, "20200810080247000", T.parse_compact_millis)
    assert got.astimezone(UTC).replace(tzinfo=None) == dt.datetime(2020, 8, 10, 8, 2, 47)
    assert one(spark, "202401020304056", T.parse_compact_millis) is None
    assert one(spark, "20241312063015", T.parse_compact_timestamp) is None


def test_render_month_year_day(spark):
    out = one(spark, "20200810080247", lambda c: T.format_wall_clock(T.local_timestamp(c, "yyyyMMddHHmmss"), "MM-yyyy-dd HH"))
    assert out == "08-2020-10 08"
    instant = one(spark, "20200810080247", lambda c: T.format_timestamp(T.parse_compact_timestamp(c), "MM-yyyy-dd HH"))
    assert instant == "08-2020-10 08"


@pytest.mark.parametrize("text,expected", [
    ("03/04/2024", dt.date(2024, 3, 4)),
    ("1/2/2024 10:11", dt.date(2024, 1, 2)),
    ("02/30/2024", None),
    ("2024-01-02 03\\:04\\:05", None),
    ("junk", None),
    ("", None),
    (None, None),
])
def test_month_first_dates(spark, text, expected):
    assert one(spark, text, T.parse_month_first_date) == expected


def test_day_first_epoch_and_back(spark):
    assert one(spark, "03/04/2024", T.day_first_epoch) == 1712102400
    assert one(spark, "03/04/2024", lambda c: T.epoch_to_date(T.day_first_epoch(c))) == dt.date(2024, 4, 3)
    assert one(spark, "3/4/2024", T.day_first_epoch) is None


@pytest.mark.parametrize("text,expected", [
    ("2024-01-02 03\\:04\\:05", "2024-01-02 03:04:05"),
    ("2024-01-02 03:04:05", "2024-01-02 03:04:05"),
    ("2024-02-30 03:04:05", None),
    ("2024-1-02 03:04:05", None),
    ("TBD", None),
    ("#N/A", None),
    ("", None),
    (None, None),
])
def test_clean_timestamp(spark, text, expected):
    assert one(spark, text, T.clean_timestamp) == expected


def test_cast_date_is_total(spark):
    assert one(spark, "01/02/2024", T.cast_date) is None
    assert one(spark, "2024-01-02", T.cast_date) == dt.date(2024, 1, 2)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_results_do_not_depend_on_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:30 on 2024-03-10 does not exist on New York clocks; the text must survive.
        assert one(spark, "2024-03-10 02\\:30\\:00", T.clean_timestamp) == "2024-03-10 02:30:00"
        got = one(spark, "2024-02-11T09:05:33+02:00", lambda c: F.unix_seconds(T.parse_iso_timestamp(c)))
        assert got == int(dt.datetime(2024, 2, 11, 7, 5, 33, tzinfo=UTC).timestamp())
        assert one(spark, "03/04/2024", T.day_first_epoch) == 1712102400
        assert one(spark, "2024-03-10 02\\:30\\:00", T.cleaned_date) == dt.date(2024, 3, 10)
        assert one(spark, "2024-03-10 02:30:00", lambda c: T.format_wall_clock(T.local_timestamp(c), "yyyyMMddHHmmss")) == "20240310023000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ansi_mode_bad_text_gives_null(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert one(spark, "2024-02-30 01:02:03", T.clean_timestamp) is None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)),
                min_size=1, max_size=40))
def test_clean_round_trip(spark, values):
    texts = [v.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S") for v in values]
    df = spark.createDataFrame([(t.replace(":", "\\:"), t) for t in texts], "escaped string, text string")
    out = df.select("text", T.clean_timestamp(F.col("escaped")).alias("once"))
    out = out.select("text", "once", T.clean_timestamp(F.col("once")).alias("twice")).collect()
    assert all(r["once"] == r["text"] and r["twice"] == r["text"] for r in out)


def test_literal_z_reads_the_wall_clock_in_the_session_zone(spark):
    text = "2019-03-16T16:54:42.968Z"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        honoured = one(spark, text, lambda c: F.unix_millis(T.parse_iso_timestamp(c)))
        assert one(spark, text, lambda c: F.unix_millis(T.parse_iso_timestamp(c, literal_z=True))) == honoured
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        literal = one(spark, text, lambda c: F.unix_millis(T.parse_iso_timestamp(c, literal_z=True)))
        assert honoured - literal == 9 * 3600 * 1000
        assert one(spark, text, lambda c: F.unix_millis(T.parse_iso_timestamp(c))) == honoured
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
