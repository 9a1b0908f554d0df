"""Intermediate tables in the shared folder, and connected groups over links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escalade.session import run_dir


class Workspace:
    """Tables that one run of an operator writes below the shared folder.

    A written table cuts the lineage: a lost executor reads it again instead of
    repeating the work behind it.  ``drop`` removes tables of this run that no
    later step reads.
    """

    def __init__(self, spark: SparkSession, purpose: str, compression: str = "snappy"):
        self.spark = spark
        self.compression = compression
        self.path = run_dir(spark, purpose)
        self._made: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new table and return it as read back."""
        path = f"{self.path}/{len(self._made)}"
        df.write.option("compression", self.compression).parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._made[len(self._made)] = path
        out._table_path = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``save`` of this workspace returned."""
        jvm = self.spark._jvm
        for table in tables:
            if (path := getattr(table, "_table_path", None)) in self._made.values():
                where = jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
        self.release()

    def release(self) -> None:
        """Let go of the shuffle files of finished steps.

        Spark removes them once the driver's JVM has collected the plans that made
        them, which by itself may come long after a step has been written.
        """
        self.spark._jvm.System.gc()


def connected_groups(work: Workspace, links: DataFrame) -> DataFrame:
    """``(node, top)`` for every node of ``links (a, b)``; ``top`` is the smallest node it reaches.

    The graph is contracted: each round, every node is replaced by the neighbour
    (or itself) whose hash of that round is smallest, which shrinks any graph by a
    constant share on average, long chains included.  The rounds' mappings are
    then followed back.  Stars and dense groups vanish in two rounds or so.
    Every join reads two written tables, so adaptive planning can split a hub that
    holds a large part of the links.
    """
    edges = work.save(links.select("a", "b").where("a <> b").distinct())
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), F.col(c)), F.col(c).alias("node"))
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = work.save(
            sides.groupBy(F.col("a").alias("node"))
            .agg(F.min(order("b")).alias("best"), F.first(order("a")).alias("own"))
            .select("node", F.least("best", "own")["node"].alias("to"))
        )
        moved = (
            edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("a_to")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("b_to")), "b")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .where("a <> b")
            .distinct()
        )
        steps.append(step)
        edges = work.save(moved)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("top"))
    found = steps[-1]
    for step in reversed(steps[:-1]):
        later = found.select(F.col("node").alias("to"), F.col("to").alias("end"))
        found = work.save(step.join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to")))
    tops = work.save(found.groupBy("to").agg(F.min("node").alias("top")))
    return work.save(found.join(tops, "to").select("node", "top"))


def smallest_reached(rows: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``rows`` rows of one task, the smallest row that the pairs ``a, b`` connect it to."""
    top = np.arange(rows)
    while len(a):
        before = top.copy()
        low = np.minimum(top[a], top[b])
        np.minimum.at(top, before[a], low)
        np.minimum.at(top, before[b], low)
        top = top[top]
        if (top == before).all():
            break
    return top


def numbered(work: Workspace, rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, from 0 in ``order`` within their group, and ``size``, the rows of the group.

    ``rows`` is a written table, as it is read twice.  It is dealt by ranges of group and order,
    so a group of any size spreads over many tasks; only each group's number of rows per range is summed up.
    Nulls form a group, and come first in the order.
    """
    keys = [group, *order]
    dealt = work.save(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("range_no", F.spark_partition_id())
        .withColumn("row_no", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    )
    runs = dealt.groupBy("range_no", group).agg(F.min("row_no").alias("first_no"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    runs = runs.select(
        F.col("range_no").alias("run_range"), F.col(group).alias("run_group"), F.sum("n").over(whole).alias("size"),
        (F.sum("n").over(whole.orderBy("range_no")) - F.col("n") - F.col("first_no")).alias("shift"),
    )
    same = (F.col("range_no") == F.col("run_range")) & F.col(group).eqNullSafe(F.col("run_group"))
    return dealt.join(runs, same).select(*rows.columns, (F.col("row_no") + F.col("shift")).alias("position"), "size")
