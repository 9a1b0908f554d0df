"""Ordered operators on hot keys, account summaries and the clustered archive, against brute force."""

from __future__ import annotations

import math
import random
import statistics

from pyspark.sql import functions as F

from escalade.operators.ordered import carry_forward, ranked
from escalade.plans.account_summaries import account_period_summaries_job, add_exports, period_summaries
from escalade.plans.archive import archive_lookup, clustered_archive_lookups, clustered_archive_write
from escalade.schema import ESCALATION_COLUMNS
from escalade.sources.exports import export_day_text
from tests.helpers import multiset


def test_hot_key_spreads_and_keeps_its_last_value(spark):
    pick = random.Random(4)
    rows = [(pick.choice("aaaaab"), t, pick.choice([None, None, t])) for t in pick.sample(range(5000), 2000)] + [(None, 1, 1)]
    got = carry_forward(spark.createDataFrame(rows, "k string, t int, v int").repartition(7), "k", ["t"], "v")
    expected, last = [], {}
    for k, t, v in sorted(r for r in rows if r[0]):
        last[k] = v if v is not None else last.get(k)
        expected.append((k, t, last[k]))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_rank_counts_earlier_rows_over_all_ranges(spark):
    pick = random.Random(5)
    rows = [(pick.choice("aaaab"), pick.randrange(300)) for _ in range(1500)]
    got = ranked(spark.createDataFrame(rows, "k string, t int"), "k", "t", "place").collect()
    assert sorted(map(tuple, got)) == sorted((k, t, 1 + sum(a == k and b < t for a, b in rows)) for k, t in rows)


def test_summaries_add_up_over_any_period(spark, scratch):
    row = lambda day, account, request, open_days: (f"2024-01-{day:02} 10\\:00\\:00", account, request, open_days)
    exports = "Date_Time_of_Escalation string, Account string, SR_Num string, Days_Open string"
    add_exports(spark.createDataFrame([row(1, "a", "1", "12"), row(1, "a", "1", "12.0"), row(2, "a", "2", "x"), row(3, None, None, None)], exports), scratch, 0)
    late = spark.createDataFrame([row(1, "a", "3", "2"), row(2, "a", "1", "40"), ("TBD", "a", "9", "1")], exports)
    for _ in range(2):  # adding a batch again changes nothing
        add_exports(late, scratch, 1)
    got = period_summaries(spark, scratch, [("2024-01-01", "2024-01-01"), ("2024-01-01", "2024-01-31")]).collect()
    assert {(r.last_day.day, r.Account, r.rows, r.est_requests, r.median_days_open) for r in got} == {
        (1, "a", 3, 2, 12.0), (31, "a", 5, 3, 12.0), (31, None, 1, 0, None)
    }


def test_summaries_of_all_exports_are_close(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = spark.read.parquet(f"{tables}/escalations.parquet")
    day = F.to_date(F.try_to_timestamp(F.replace("Date_Time_of_Escalation", F.lit("\\"), F.lit("")), F.lit("yyyy-MM-dd HH:mm:ss")))
    held = {}
    for r in rows.select(day.alias("day"), "Account", "SR_Num", F.when(F.col("Days_Open").rlike(r"^\d+(\.\d+)?$"), F.col("Days_Open").try_cast("double")).alias("n")).where("day is not null").collect():
        held.setdefault(r.Account, []).append(r)
    got = account_period_summaries_job(spark, tables).collect()
    for r in got:
        own = [x for x in held[r.Account] if r.first_day <= x.day <= r.last_day]
        requests, numbers = len({x.SR_Num for x in own} - {None}), [x.n for x in own if x.n is not None]
        assert r.rows == len(own) and abs(r.est_requests - requests) <= 0.05 * requests
        assert r.median_days_open == (statistics.median_low(numbers) if numbers else None)
    assert sum(r.rows for r in got if (r.last_day - r.first_day).days > 40) == sum(map(len, held.values()))


def test_lookups_open_few_files_and_find_all_rows(spark, data_root, scratch):
    history = spark.read.parquet(f"{data_root}/sf0.1/escalations.parquet").select(*ESCALATION_COLUMNS)
    for files in (4, 64):  # the second write replaces the first
        archive = clustered_archive_write(history, f"{scratch}/archive", files)
    assert multiset(archive.select(*ESCALATION_COLUMNS).collect()) == multiset(history.collect())
    report = clustered_archive_lookups(spark, f"{scratch}/archive").collect()
    files = report[0].archive_files
    assert 48 <= files <= 72
    for by in ("request", "day"):
        opened = [r.files for r in report if r.lookup == by]
        assert sum(opened) / len(opened) <= 3 * math.sqrt(files)
    for r in random.Random(1).sample([r for r in report if r.lookup == "request"], 2) + [r for r in report if r.lookup == "day"][:2]:
        found = archive_lookup(spark, f"{scratch}/archive", r.lookup, r.value)
        assert found.count() == r.rows and len(found.inputFiles()) == r.files
    assert archive_lookup(spark, f"{scratch}/archive", "day", "19990101").count() == 0
    days = history.groupBy(export_day_text("source_path").alias("d")).count().where("d is not null").collect()
    assert {r.value: r.rows for r in report if r.lookup == "day"} == {r.d: r["count"] for r in days}
