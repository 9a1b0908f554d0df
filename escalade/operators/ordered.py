"""Ordered computations within keys of any size.

A window over a key runs in one task.  These operators deal rows out by ranges of key and
order instead, so a key with a large share of all rows spreads over many tasks.  Each range is
worked on alone, and what it needs of earlier ranges is one small row per key and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escalade.session import cut_lineage

_RANGE = "__range"


def _dealt(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    # The ranges are sampled, so the result is stored: all later steps must see the same ones.
    return cut_lineage(rows.repartitionByRange(key, *order).withColumn(_RANGE, F.spark_partition_id()))


def _with_earlier(rows: DataFrame, key: str, summary: Column, over: Column) -> DataFrame:
    """``rows`` with ``__earlier``: ``over`` the ``__sum`` of the key's earlier ranges."""
    sums = rows.groupBy(_RANGE, key).agg(summary.alias("__sum"))
    before = Window.partitionBy(key).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(sums.withColumn("__earlier", over.over(before)).drop("__sum"), [_RANGE, key])


def carry_forward(rows: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """Replace ``value`` by the key's last one that is not null, up to and including the row itself.

    ``order`` should tell rows apart.  Rows equal in key and order stay together and take
    any of their values.  Rows with a null key are left out.
    """
    dealt = _dealt(rows.where(F.col(key).isNotNull()), key, order)
    latest = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    known = _with_earlier(dealt, key, latest, F.last("__sum", ignorenulls=True))
    so_far = Window.partitionBy(_RANGE, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return known.withColumn(value, F.coalesce(F.last(value, ignorenulls=True).over(so_far), "__earlier")).select(*rows.columns)


def ranked(rows: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Add ``name``: 1 plus the number of the key's rows with a smaller ``order``.  Rows with a null key are left out."""
    dealt = _dealt(rows.where(F.col(key).isNotNull()), key, [order])
    known = _with_earlier(dealt, key, F.count("*"), F.sum("__sum"))
    within = F.rank().over(Window.partitionBy(_RANGE, key).orderBy(order))
    return known.withColumn(name, within + F.coalesce("__earlier", F.lit(0))).select(*rows.columns, name)
