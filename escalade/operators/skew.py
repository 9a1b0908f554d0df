"""Skew handling: find hot keys, measure partition skew, and salt joins and
aggregations so that one key holding a large share of rows spreads over
many tasks.

Salting recipe: give each fact row a bucket in ``0..buckets-1``, copy each
matching dimension row once per bucket, and join on key and bucket.  The
bucket is a hash of the fact row's columns (not of the key alone, which
would keep the key in one bucket), so identical rows share a bucket and a
rerun gives the same buckets whatever the partitioning.

Only inner, left, semi and anti joins are salted: for full and right joins
an unmatched dimension row would appear once per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

SALTABLE_JOINS = {"inner", "left", "left_outer", "leftouter", "left_semi", "semi", "leftsemi",
                  "left_anti", "anti", "leftanti"}
JOIN_STRATEGIES = {"broadcast": "broadcast", "merge": "merge", "sort_merge": "merge",
                   "shuffle_hash": "shuffle_hash"}
# Largest dimension side a caller may pin to a broadcast join.
MAX_BROADCAST_BYTES = 256 << 20
_SALT = "__salt"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _pairs(keys) -> list[tuple[str, str]]:
    """Normalise ``"k"``, ``["a", "b"]`` or ``[("left", "right")]`` to key pairs."""
    out = []
    for k in _keys(keys) if not isinstance(keys, (list, tuple)) else keys:
        out.append((k, k) if isinstance(k, str) else (k[0], k[1]))
    return out


def _hashable(df: DataFrame, by: Sequence[str] | None) -> list[Column]:
    names = list(by) if by is not None else [
        f.name for f in df.schema.fields if not isinstance(f.dataType, MapType)
    ]
    return [F.col(n) for n in names]


def salt_column(df: DataFrame, buckets: int, seed: int = 42, by: Sequence[str] | None = None) -> Column:
    """Deterministic bucket ``0..buckets-1`` from a hash of ``by`` (default: all columns)."""
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    return F.pmod(F.xxhash64(F.lit(seed), *_hashable(df, by)), F.lit(buckets)).cast("int")


def random_bucket(buckets: int, seed: int) -> Column:
    """Seeded uniform integer ``0..buckets-1``; values change with the data layout."""
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    return F.floor(F.rand(seed) * F.lit(buckets)).cast("int")


def replicate_dimension(df: DataFrame, buckets: int, salt_col: str = "salt") -> DataFrame:
    """Copy every row once per bucket ``0..buckets-1`` (a generator, not a join)."""
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))


def _check_how(how: str) -> None:
    if how.lower() not in SALTABLE_JOINS:
        raise ValueError(
            f"join type {how!r} cannot be salted: unmatched dimension rows would repeat per bucket"
        )


def _align_dim_keys(dim: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    for left, right in pairs:
        if left != right:
            if left in dim.columns:
                raise ValueError(f"dimension already has a column named {left!r}")
            dim = dim.withColumnRenamed(right, left)
    return dim


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    keys,
    buckets: int = 10,
    how: str = "left",
    seed: int = 42,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Join on key and salt; the rows equal the plain join of the same type.

    Every dimension row is copied ``buckets`` times.  ``keys`` is a column
    name, a list of names, or a list of ``(fact_column, dim_column)`` pairs;
    the output carries the fact's key columns.
    """
    _check_how(how)
    pairs = _pairs(keys)
    fact_keys = [left for left, _ in pairs]
    salted_fact = fact.withColumn(_SALT, salt_column(fact, buckets, seed, by))
    copies = replicate_dimension(_align_dim_keys(dim, pairs), buckets, _SALT)
    return salted_fact.join(copies, fact_keys + [_SALT], how).drop(_SALT)


def hot_key_counts(
    df: DataFrame, keys: str | Sequence[str], share: float = 0.01
) -> tuple[list[tuple[tuple, int]], int]:
    """Non-null keys holding at least ``share`` of all rows, with their counts, and the row total.

    At most ``1 / share`` keys can qualify, so the list is small by
    construction; it is brought to the driver once and used as literals on
    both sides of a join, which guarantees both sides agree on it.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie above 0 and at most at 1")
    key_cols = _keys(keys)
    total = df.count()
    threshold = share * total
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key_cols])
    hot = (
        df.where(not_null)
        .groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") >= F.lit(threshold))
    )
    return [(tuple(row[k] for k in key_cols), int(row["__rows"])) for row in hot.collect()], total


def hot_key_values(
    df: DataFrame, keys: str | Sequence[str], share: float = 0.01
) -> list[tuple]:
    """Non-null keys holding at least ``share`` of all rows (see ``hot_key_counts``)."""
    return [key for key, _ in hot_key_counts(df, keys, share)[0]]


def buckets_for(count: int, total: int, partitions: int) -> int:
    """Buckets that spread ``count`` rows to about one average shuffle partition each."""
    if total <= 0:
        return 1
    return max(2, min(partitions, math.ceil(count * partitions / total)))


def _is_hot(df: DataFrame, key_cols: list[str], hot: list[tuple]) -> Column:
    """True for rows whose key is in the hot list (a hash-set lookup, never NULL)."""
    if not hot:
        return F.lit(False)
    types = dict(df.dtypes)
    if len(key_cols) == 1:
        k = key_cols[0]
        return F.coalesce(F.col(k).isin([F.lit(h[0]).cast(types[k]) for h in hot]), F.lit(False))
    row = F.struct(*[F.col(k) for k in key_cols])
    values = [F.struct(*[F.lit(v).cast(types[k]).alias(k) for k, v in zip(key_cols, h)]) for h in hot]
    return F.coalesce(row.isin(values), F.lit(False))


def hot_key_salted_join(
    fact: DataFrame,
    dim: DataFrame,
    keys,
    buckets: int | None = 10,
    share: float = 0.01,
    how: str = "left",
    seed: int = 42,
    by: Sequence[str] | None = None,
    hot: list[tuple] | None = None,
) -> DataFrame:
    """Salt only the hot keys: cold rows keep bucket 0 and one dimension copy.

    Rows without a key, which only left and anti joins keep, are spread over all partitions.

    The rows equal the plain join of the same type for any ``share`` and
    ``buckets``.  Hot keys are found on the fact side with ``hot_key_counts``
    unless the caller passes them as ``hot``.  ``buckets=None`` sizes each
    hot key's bucket count to its row count: a key with a third of all
    rows is spread over about a third of the shuffle partitions, so no
    join task receives more than an average partition's worth of it.
    """
    _check_how(how)
    pairs = _pairs(keys)
    fact_keys = [left for left, _ in pairs]
    counts: dict[tuple, int] = {}
    total = 0
    if hot is None:
        found, total = hot_key_counts(fact, fact_keys, share)
        counts = dict(found)
        hot = list(counts)
    dim_aligned = _align_dim_keys(dim, pairs)
    if buckets == 1 or not hot and how.lower() in ("inner", "left_semi", "semi", "leftsemi"):
        return fact.join(dim_aligned, fact_keys, how)
    width = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if buckets is None:
        if hot and not counts:
            found, total = hot_key_counts(fact, fact_keys, share)
            counts = dict(found)
        per_key = {key: buckets_for(counts.get(key, 0), total, width) for key in hot}
    else:
        per_key = {key: buckets for key in hot}
    hash_salt = F.xxhash64(F.lit(seed), *_hashable(fact, by))
    # A NULL key matches nothing, so its rows may go anywhere.
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in fact_keys])
    fact_salt = F.when(no_key, F.pmod(hash_salt, F.lit(width)).cast("int")).otherwise(F.lit(0))
    dim_copies = F.array(F.lit(0))
    for n in sorted(set(per_key.values())):
        group = [key for key, b in per_key.items() if b == n]
        fact_salt = F.when(_is_hot(fact, fact_keys, group), F.pmod(hash_salt, F.lit(n)).cast("int")).otherwise(fact_salt)
        dim_copies = F.when(_is_hot(dim_aligned, fact_keys, group), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(dim_copies)
    salted_fact = fact.withColumn(_SALT, fact_salt)
    copies = dim_aligned.withColumn(_SALT, F.explode(dim_copies))
    return salted_fact.join(copies, fact_keys + [_SALT], how).drop(_SALT)


def hot_keys(
    df: DataFrame, keys: str | Sequence[str], min_rows: int = 2, top: int = 20
) -> DataFrame:
    """The most repeated non-null keys and their row counts, most rows first.

    Counting pre-aggregates in every map task, so a hot key costs one
    partial count per task; the final top-``top`` is a bounded sort.
    """
    key_cols = _keys(keys)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key_cols])
    return (
        df.where(not_null)
        .groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= F.lit(min_rows))
        .orderBy(F.col("rows").desc(), *[F.col(k).asc() for k in key_cols])
        .limit(top)
    )


def partition_of(keys: Sequence[str] | str, partitions: int) -> Column:
    """Shuffle partition a row goes to under hash partitioning on ``keys``.

    Spark's ``hash`` is 32-bit Murmur3 (x86, seed 42), the same function its
    hash partitioner uses; a NULL key hashes to the seed.
    """
    return F.pmod(F.hash(*[F.col(k) for k in _keys(keys)]), F.lit(partitions)).cast("int")


def partition_skew(df: DataFrame, keys: str | Sequence[str], partitions: int = 200) -> DataFrame:
    """Rows per non-empty partition and each partition's ratio to the median.

    The median is taken over at most ``partitions`` per-partition counts,
    so the single window it needs is bounded by the partition count.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    counts = df.groupBy(partition_of(keys, partitions).alias("partition")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    median = F.percentile(F.col("rows"), F.lit(0.5)).over(Window.partitionBy())
    return counts.withColumn("ratio_to_median", F.col("rows") / median)


_PARTIALS = {"sum", "count", "min", "max", "avg", "count_rows"}


def salted_aggregate(
    df: DataFrame,
    keys: str | Sequence[str],
    aggs: Mapping[str, tuple[str, str | None]],
    buckets: int = 10,
    seed: int = 42,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate in two steps: per key and salt, then per key.

    ``aggs`` maps output names to ``(function, column)`` with a mergeable
    function: ``sum``, ``count`` (non-null values), ``count_rows`` (column
    ignored), ``min``, ``max`` or ``avg`` (carried as sum and count).
    """
    key_cols = _keys(keys)
    first, second = [], []
    for name, (fn, column) in aggs.items():
        if fn not in _PARTIALS:
            raise ValueError(f"{fn!r} is not a mergeable aggregate")
        p = f"__p_{name}"
        c = F.col(column) if column else None
        if fn == "sum":
            first.append(F.sum(c).alias(p))
            second.append(F.sum(p).alias(name))
        elif fn == "count":
            first.append(F.count(c).alias(p))
            second.append(F.sum(p).cast("bigint").alias(name))
        elif fn == "count_rows":
            first.append(F.count(F.lit(1)).alias(p))
            second.append(F.sum(p).cast("bigint").alias(name))
        elif fn in ("min", "max"):
            first.append(getattr(F, fn)(c).alias(p))
            second.append(getattr(F, fn)(p).alias(name))
        else:
            first.append(F.sum(c).alias(p + "_s"))
            first.append(F.count(c).alias(p + "_n"))
            second.append((F.sum(p + "_s") / F.sum(p + "_n")).alias(name))
    salted = df.withColumn(_SALT, salt_column(df, buckets, seed, by))
    partial = salted.groupBy(*key_cols, _SALT).agg(*first)
    return partial.groupBy(*key_cols).agg(*second)


def measured_bytes(df: DataFrame) -> int:
    """About how much memory the values of ``df`` take, from one pass over them."""
    fixed = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "float": 4}
    sizes = []
    for name, kind in df.dtypes:
        column = F.col(f"`{name}`")
        if kind in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(column), F.lit(0)) + 16)
        elif kind.startswith(("array", "map", "struct")):
            sizes.append(F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0)))
        else:
            sizes.append(F.lit(fixed.get(kind, 8)))
    return df.select(reduce(lambda a, b: a + b, sizes, F.lit(8)).cast("long").alias("n")).agg(F.sum("n")).first()[0] or 0


def pinned_join(
    left: DataFrame,
    right: DataFrame,
    keys,
    how: str = "inner",
    strategy: str = "merge",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join with a caller-chosen strategy: ``broadcast``, ``merge`` or ``shuffle_hash``.

    The hint goes on the right side.  A broadcast is only pinned after the
    right side is measured to hold at most ``max_broadcast_bytes``;
    beyond that the call fails and names the other strategies, which any
    size survives.  The rows never depend on the strategy.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}")
    hint = JOIN_STRATEGIES[strategy]
    if hint == "broadcast" and (size := measured_bytes(right)) > max_broadcast_bytes:
        raise ValueError(f"the right side has {size} bytes, too many to broadcast; use 'merge' or 'shuffle_hash'")
    pairs = _pairs(keys)
    aligned = _align_dim_keys(right, pairs)
    return left.join(aligned.hint(hint), [lk for lk, _ in pairs], how)
