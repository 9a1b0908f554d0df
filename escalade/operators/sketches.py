"""Bounded-memory sketches.

Heavy hitters use mergeable Misra-Gries summaries (Misra and Gries 1982;
Agarwal et al., "Mergeable Summaries", 2012): every task folds its rows,
batch by batch, into at most ``k`` counters, so task memory is bounded by
``k`` plus one Arrow batch whatever the data size.  A summary
under-counts any key by at most ``n / (k + 1)`` for ``n`` rows summarised,
and summaries add: summing the task summaries per key under-counts by at
most ``N / (k + 1)`` in total.  The sum is a Spark aggregation over at most
``k`` rows per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escalade.session import cut_lineage

_TOTAL = "__total"


def _fold(counters: pd.Series, batch: pd.Series, k: int) -> pd.Series:
    """Add a batch of key counts to the counters and prune back to ``k`` keys.

    Misra-Gries pruning: subtract the (k+1)-th largest count from every
    counter and keep the positive ones.
    """
    merged = counters.add(batch, fill_value=0) if len(counters) else batch
    if len(merged) <= k:
        return merged
    cut = merged.nlargest(k + 1).iloc[-1]
    merged = merged - cut
    return merged[merged > 0]


def misra_gries_summaries(df: DataFrame, key: str, k: int) -> DataFrame:
    """One summary per task: ``(key, count)`` rows, plus a row with the task's total.

    The total row has a NULL key and ``__total`` set; NULL keys are not counted.
    """
    out_schema = f"{key} string, cnt long, {_TOTAL} long"

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            keys = pdf[key].dropna()
            total += len(keys)
            if len(keys):
                counters = _fold(counters, keys.value_counts(), k)
        rows = pd.DataFrame({key: counters.index.astype(str), "cnt": counters.values.astype("int64")})
        rows[_TOTAL] = pd.Series([None] * len(rows), dtype="Int64")
        tail = pd.DataFrame({key: [None], "cnt": [0], _TOTAL: pd.Series([total], dtype="Int64")})
        yield pd.concat([rows, tail], ignore_index=True)

    return df.select(F.col(key).cast("string").alias(key)).mapInPandas(summarise, out_schema)


def heavy_hitters(df: DataFrame, key: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Keys whose share of non-null rows may reach ``phi``, with estimated counts.

    Every key with at least ``phi * N`` rows is reported, none with fewer
    than ``(phi - eps) * N``, and each estimate lies within ``eps * N`` of
    the true count (``N`` = rows with a non-null key).
    """
    if not (0 < eps < phi <= 1):
        raise ValueError("need 0 < eps < phi <= 1")
    k = math.ceil(1.0 / eps)
    summaries = misra_gries_summaries(df, key, k)
    # Written once and read twice, so the input is summarised in a single pass.
    merged = cut_lineage(
        summaries.groupBy(key).agg(F.sum("cnt").alias("est_rows"), F.sum(_TOTAL).alias("__n"))
    )
    # N is one number; it is joined to the at most k·tasks candidate keys as a literal.
    total = merged.where(F.col(key).isNull()).select("__n").first()
    n = int(total[0]) if total and total[0] is not None else 0
    return (
        merged.where(F.col(key).isNotNull() & (F.col("est_rows") >= F.lit((phi - eps) * n)))
        .select(key, F.col("est_rows").cast("bigint").alias("est_rows"))
    )
