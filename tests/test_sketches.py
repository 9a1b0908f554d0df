"""Bounded-memory sketches: heavy hitters, distinct counts and quantiles."""

from __future__ import annotations

import collections

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from escalade.operators.sketches import heavy_hitters
from escalade.plans.analytics import approx_distinct_requests_by_account_job, days_open_quantiles_by_product_job
from escalade.plans.skew_jobs import approx_hot_requests_job


def test_heavy_hitters_guarantee(spark):
    # Made-up keys: one holds a third of the rows, a few are warm, the rest are cold.
    keys = ["hot"] * 3000 + [f"warm{i}" for i in range(5) for _ in range(150)] + [f"c{i}" for i in range(5000)]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)] * 10, "k string").repartition(6)
    phi, eps = 0.01, 0.001
    got = {r.k: r.est_rows for r in heavy_hitters(df, "k", phi, eps).collect()}
    true = collections.Counter(keys)
    n = len(keys)
    assert {k for k, c in true.items() if c >= phi * n} <= set(got)
    assert all(true[k] >= (phi - eps) * n for k in got)
    assert all(abs(got[k] - true[k]) <= eps * n for k in got)


def test_approx_hot_requests_guarantee(spark, tables):
    esc = spark.read.parquet(f"{tables}/escalations.parquet").where(F.col("SR_Num").isNotNull())
    n = esc.count()
    true = {r.SR_Num: r["count"] for r in esc.groupBy("SR_Num").count().collect()}
    got = {r.SR_Num: r.est_rows for r in approx_hot_requests_job(spark, tables).collect()}
    assert {k for k, c in true.items() if c >= 0.01 * n} <= set(got)
    assert all(true[k] >= 0.009 * n and abs(got[k] - true[k]) <= 0.001 * n for k in got)


def test_approx_distinct_within_five_percent(spark, tables):
    esc = spark.read.parquet(f"{tables}/escalations.parquet")
    exact = {r.Account: r.n for r in esc.groupBy("Account").agg(F.countDistinct("SR_Num").alias("n")).collect()}
    got = {r.Account: r.est_requests for r in approx_distinct_requests_by_account_job(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert (got[k] == 0) if e == 0 else abs(got[k] - e) <= 0.05 * e


def test_quantiles_rank_error(spark, tables):
    esc = spark.read.parquet(f"{tables}/escalations.parquet")
    values = collections.defaultdict(list)
    for r in esc.select("Product", "Days_Open").collect():
        text = r.Days_Open
        if text is not None and text.replace(".", "", 1).isdigit():
            values[r.Product].append(float(text))
    for r in days_open_quantiles_by_product_job(spark, tables).collect():
        vals = sorted(values.get(r.Product, []))
        assert r.n == len(vals)
        if not vals:
            assert r.p50 is None and r.p90 is None
            continue
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert v in vals
            assert below <= q * len(vals) + 0.01 * len(vals)
            assert at_or_below >= q * len(vals) - 0.01 * len(vals)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=400), min_size=50, max_size=3000),
       st.integers(min_value=1, max_value=8))
def test_heavy_hitters_property(spark, values, parts):
    keys = [f"k{v % 37}" if v % 3 else f"k{v}" for v in values]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    phi, eps = 0.05, 0.01
    got = {r.k: r.est_rows for r in heavy_hitters(df, "k", phi, eps).collect()}
    true = collections.Counter(keys)
    n = len(keys)
    assert {k for k, c in true.items() if c >= phi * n} <= set(got)
    assert all(true[k] >= (phi - eps) * n and abs(got[k] - true[k]) <= eps * n for k in got)
