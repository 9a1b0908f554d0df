"""Mixing sources to target weights.

Every document gets a hash.  A source takes the documents whose hash lies below
its threshold once more than the others, so a larger budget always takes all that
a smaller one took.  Thresholds come from histograms: sizes are summed by source
and hash bucket, the bucket where the running sum meets the budget is found, and
only that bucket is looked at more finely.  Nothing is sorted by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escalade.llm.tables import Workspace
from escalade.session import read_table

#: Bits of the hash that one histogram resolves, and the number of histograms.
BUCKET_BITS, LEVELS = 12, 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Words of a text as a long; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``(source, weight)``: the weights in turn over the distinct sources by code point, null last.

    The order is over one row per source, not over documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``(source, source_size, target)``: all sizes shared out by weight.

    ``sizes`` is ``(source, source_size)`` with one row per source.  No target
    exceeds ``max_repeats`` times its source's size; the excess is shared among the
    others by weight until none is above.  Sources reach that cap in the order of
    size over weight, so one pass in that order settles all.  A source without a
    weight gets nothing.
    """
    weights = weights.select(F.col("source").alias("of"), F.col("weight").cast("double"))
    rows = sizes.join(weights, F.col("source").eqNullSafe(F.col("of"))).withColumn("cap", (F.col("source_size") * max_repeats).cast("double"))
    every = Window.partitionBy(F.lit(0))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.where("weight > 0").withColumns({
        "left": F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)),
        "weight_left": F.sum("weight").over(onward),
    })
    share = F.col("left") / F.col("weight_left")
    level = F.min(F.when(F.col("cap") > F.col("weight") * share, F.struct(F.col("cap") / F.col("weight"), share.alias("share")))).over(every)["share"]
    settled = rows.select(F.col("source").alias("of"), F.least("cap", F.coalesce(F.col("weight") * level, F.col("cap"))).alias("target"))
    return sizes.join(settled, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"))


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - BUCKET_BITS * (level + 1))


def mix(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs``: ``doc_id, source, size, source_size, target, repeats, taken`` and the ``carry`` columns.

    ``weights`` is ``(source, weight)``; by default 5, 2 and 1 in turn.  ``repeats``
    is how often the mix takes the row, 0 to ``max_repeats``, and ``taken`` its words
    over all repeats.  A source's taken words differ from its target by at most half
    of the document at its threshold.

    The hash covers id and text, so reruns agree and rows equal in both share one
    fate.  Null text has size 0; null is a source like any other.  An empty table
    gives an empty result.
    """
    work = Workspace(docs.sparkSession, "mixing")
    sized = work.save(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("hash"), *carry))
    first = work.save(sized.groupBy("source", _bucket(0).alias("bucket")).agg(F.sum("size").alias("size")))
    sizes = first.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = cyclic_weights(sizes) if weights is None else weights
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    targets = work.save(
        source_targets(sizes, weights, max_repeats)
        .withColumn("whole", whole.cast("int"))
        .withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    )

    # Per source, the bucket in which the running sum passes the budget; then the same within it.
    running = Window.partitionBy("source").orderBy("bucket")
    histogram, spare = first, targets.select("source", "budget")
    for level in range(LEVELS):
        if level:
            inside = sized.select("source", "size", _bucket(level - 1).alias("within"), _bucket(level).alias("bucket"))
            edge = spare.select(F.col("source").alias("of"), F.col("within").alias("edge"))
            histogram = inside.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("within") == F.col("edge"))).groupBy("source", "bucket").agg(F.sum("size").alias("size"))
        budgets = spare.select(F.col("source").alias("of"), "budget")
        passed = (
            histogram.join(budgets, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("before", F.sum("size").over(running) - F.col("size"))
            .where(F.col("before") + F.col("size") > F.col("budget"))
        )
        spare = work.save(
            passed.groupBy("source")
            .agg(F.min(F.struct("bucket", "before", "size", "budget")).alias("at"))
            .select("source", F.col("at.bucket").alias("within"), (F.col("at.budget") - F.col("at.before")).alias("budget"), F.col("at.size").alias("size"))
        )
    # The last bucket is taken whole if that comes nearer to the target than leaving it.
    last = F.col("within") + F.when(F.col("budget") * 2 > F.col("size"), 1).otherwise(0)
    thresholds = spare.select(F.col("source").alias("of"), last.alias("threshold"))

    # Joined by source and first bucket, so that a source with many documents is spread out.
    plan = first.drop("size").join(targets.withColumnRenamed("source", "t"), F.col("source").eqNullSafe(F.col("t")))
    plan = work.save(plan.join(thresholds, F.col("source").eqNullSafe(F.col("of")), "left").select(F.col("source").alias("in"), "bucket", "source_size", "target", "whole", "threshold"))
    extra = F.when(F.col("threshold").isNull(), F.col("target") > F.col("whole") * F.col("source_size")).otherwise(_bucket(LEVELS - 1) < F.col("threshold"))
    repeats = F.least(F.lit(max_repeats), F.col("whole") + extra.cast("int"))
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("in")) & (_bucket(0) == F.col("bucket")))
        .withColumn("repeats", repeats)
        .select("doc_id", "source", "size", "source_size", "target", "repeats", (F.col("repeats") * F.col("size")).alias("taken"), *carry)
    )


def mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes from it."""
    return mix(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")
