"""Hot keys, partition skew and salted joins and aggregations."""

from __future__ import annotations

import collections
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from escalade.operators.skew import (
    hot_key_salted_join,
    hot_key_values,
    hot_keys,
    partition_skew,
    pinned_join,
    random_bucket,
    replicate_dimension,
    salt_column,
    salted_aggregate,
    salted_join,
)

def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


@settings(max_examples=6, deadline=None)
@given(
    facts=st.lists(st.tuples(st.sampled_from(["k1", "k2", "a_b", None]), st.integers(0, 3)), max_size=30),
    dims=st.lists(st.tuples(st.sampled_from(["k1", "k2", "a_b", "k9", None]), st.integers(0, 9)), max_size=8),
    buckets=st.integers(1, 7),
    how=st.sampled_from(["inner", "left", "left_semi", "left_anti"]),
)
def test_salted_joins_equal_plain_joins(spark, facts, dims, buckets, how):
    fact = spark.createDataFrame(facts, "key string, v int")
    dim = spark.createDataFrame(dims, "key string, w int")
    plain = rows(fact.join(dim, "key", how))
    assert rows(salted_join(fact, dim, "key", buckets, how)) == plain
    assert rows(hot_key_salted_join(fact, dim, "key", buckets, share=0.2, how=how)) == plain


def test_salted_join_rejects_outer_joins(spark):
    requests = spark.range(3).withColumnRenamed("id", "request")
    with pytest.raises(ValueError):
        salted_join(requests, requests, "request", 4, how="full")


def test_existing_salt_column_and_two_column_keys(spark):
    fact = spark.createDataFrame([(1, "x", 5), (1, "x", 6), (2, "y", 7)], "a int, b string, salt int")
    dim = spark.createDataFrame([(1, "x", "one"), (2, "y", "two")], "a int, b string, name string")
    got = salted_join(fact, dim, ["a", "b"], 3).select("a", "b", "salt", "name")
    assert rows(got) == collections.Counter({(1, "x", 5, "one"): 1, (1, "x", 6, "one"): 1, (2, "y", 7, "two"): 1})


def test_hot_keys_are_bounded_and_ordered(spark):
    df = spark.createDataFrame([("h",)] * 50 + [("w",)] * 5 + [(f"c{i}",) for i in range(45)], "k string")
    assert hot_key_values(df, "k", 0.04) == [("h",), ("w",)] or sorted(hot_key_values(df, "k", 0.04)) == [("h",), ("w",)]
    top = hot_keys(df, "k", min_rows=2, top=5).collect()
    assert [(r.k, r.rows) for r in top] == [("h", 50), ("w", 5)]


def test_salt_laws(spark):
    df = spark.createDataFrame([("hot", i) for i in range(2000)] + [("hot", 1)], "k string, v int")
    salted = df.select("k", "v", salt_column(df, 10).alias("salt"))
    first, second = salted.collect(), salted.collect()
    assert first == second
    counts = collections.Counter(r.salt for r in first)
    assert set(counts) == set(range(10)) and max(counts.values()) <= 0.2 * len(first)
    same = [r.salt for r in first if r.v == 1]
    assert len(set(same)) == 1


def test_random_bucket_is_uniform(spark):
    df = spark.range(20000).select(random_bucket(19, 123456).alias("b"))
    counts = collections.Counter(r.b for r in df.collect())
    assert set(counts) == set(range(19))
    assert all(0.8 / 19 <= n / 20000 <= 1.2 / 19 for n in counts.values())


def test_replicate_dimension(spark):
    df = spark.range(3)
    assert replicate_dimension(df, 4).count() == 12


def test_salted_aggregate_equals_plain(spark):
    data = [("a", 1.0), ("a", 2.0), ("b", None), (None, 4.0), ("a", None)] * 7
    df = spark.createDataFrame(data, "k string, x double")
    got = salted_aggregate(df, "k", {"n": ("count_rows", None), "s": ("sum", "x"), "m": ("max", "x"),
                                     "avg": ("avg", "x"), "c": ("count", "x")}, buckets=5)
    plain = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"), F.max("x").alias("m"),
                                F.avg("x").alias("avg"), F.count("x").alias("c"))
    assert rows(got.select("k", "n", "s", "m", "avg", "c")) == rows(plain)


def _murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Reference Murmur3 as Spark applies it to strings: tail bytes mixed one by one, sign-extended."""
    def mix_k(k):
        k = (k * 0xCC9E2D51) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * 0x1B873593) & 0xFFFFFFFF

    def mix_h(h, k):
        h ^= mix_k(k)
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        return (h * 5 + 0xE6546B64) & 0xFFFFFFFF

    h = seed
    whole = len(data) - len(data) % 4
    for i in range(0, whole, 4):
        h = mix_h(h, int.from_bytes(data[i:i + 4], "little"))
    for b in data[whole:]:
        h = mix_h(h, (b - 256 if b > 127 else b) & 0xFFFFFFFF)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_partition_skew_matches_brute_force(spark):
    # Made-up keys with accents, a NULL, a hot key and odd lengths.
    keys = ["1-1950000017"] * 30 + ["1-100", "ñandú", "a", "ab", "abc", "abcd", "abcde", None, None] * 3
    df = spark.createDataFrame([(k,) for k in keys], "SR_Num string")
    got = {r.partition: (r.rows, r.ratio_to_median) for r in partition_skew(df, "SR_Num", 7).collect()}
    expected = collections.Counter(
        (42 if k is None else _murmur3_x86_32(k.encode("utf-8"))) % 7 for k in keys
    )
    median = statistics.median(expected.values())
    assert {p: n for p, (n, _) in got.items()} == dict(expected)
    assert all(abs(r - expected[p] / median) < 1e-9 for p, (_, r) in got.items())


@pytest.mark.parametrize("strategy,node", [
    ("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin"),
])
def test_pinned_join_uses_strategy(spark, strategy, node):
    left = spark.range(2000).select((F.col("id") % 50).alias("k"), F.col("id").alias("v"))
    right = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
    joined = pinned_join(left, right, "k", "inner", strategy)
    joined.collect()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert node in plan
    assert joined.count() == 2000


def test_salt_jobs_laws_on_tables(spark, data_root):
    from escalade.plans.skew_jobs import random_salt_job, salt_assignment_job

    tables = f"{data_root}/sf0.1"
    hot = [r.salt for r in salt_assignment_job(spark, tables).where(F.col("SR_Num") == "1-1950000017").collect()]
    counts = collections.Counter(hot)
    assert len(hot) >= 1000 and set(counts) == set(range(10)) and max(counts.values()) <= 0.2 * len(hot)
    rand = collections.Counter(r.salt for r in random_salt_job(spark, tables).collect())
    n = sum(rand.values())
    assert n >= 10000 and set(rand) == set(range(19))
    assert all(0.8 / 19 <= c / n <= 1.2 / 19 for c in rand.values())


def test_partition_skew_job_matches_brute_force(spark, tables):
    from escalade.plans.skew_jobs import partition_skew_job

    keys = [r.SR_Num for r in spark.read.parquet(f"{tables}/escalations.parquet").select("SR_Num").collect()]
    expected = collections.Counter(
        (42 if k is None else _murmur3_x86_32(k.encode("utf-8"))) % 200 for k in keys
    )
    got = {r.partition: r.rows for r in partition_skew_job(spark, tables).collect()}
    assert got == dict(expected)


def test_bucket_counts_follow_hot_key_size(spark):
    from escalade.operators.skew import buckets_for

    assert buckets_for(1000, 3000, 300) == 100
    assert buckets_for(1, 3000, 300) == 2
    assert buckets_for(3000, 3000, 8) == 8
    # Made-up fact: one key with a third of the rows, one warm key, many cold ones.
    rows = [("hot", i) for i in range(600)] + [("warm", i) for i in range(60)] + [(f"c{i}", i) for i in range(1140)]
    fact = spark.createDataFrame(rows, "k string, v int")
    dim = spark.createDataFrame([("hot", 1), ("warm", 2), ("c1", 3), ("hot", 4)], "k string, w int")
    for how in ("inner", "left"):
        got = hot_key_salted_join(fact, dim, "k", buckets=None, share=0.02, how=how)
        assert rows_of(got) == rows_of(fact.join(dim, "k", how))


def rows_of(df):
    return collections.Counter(tuple(r) for r in df.select(sorted(df.columns)).collect())
