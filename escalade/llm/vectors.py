"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes every vector to the signs of its projections on random
directions, sorts all vectors by those bits and compares each with its neighbours
in that order, exactly, by cosine.  Close vectors share long runs of leading bits,
so they lie near each other in some pass.  The number of passes follows from the
number of vectors, so that the chance to find a pair stays the same at any size.

Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escalade.llm.tables import Workspace, connected_groups, smallest_reached
from escalade.session import read_table

#: Neighbours: every vector meets those of its own block of the order and of the next.
BLOCK = 512
#: Blocks that one group of rows holds, besides the first of the next group.
BLOCKS_TOGETHER = 8
SIGN_BITS = 60


def passes_for(vectors: int, min_cosine: float, recall: float = 0.98) -> int:
    """Passes after which a pair of just ``min_cosine`` has met with probability ``recall``.

    A pair meets in a pass if its first ``log2(vectors / BLOCK)`` signs agree, each
    with probability ``1 - angle / pi``.
    """
    bits = max(0.0, math.log2(max(vectors, 1) / BLOCK))
    met = (1 - math.acos(min_cosine) / math.pi) ** bits
    return 1 if met >= recall else math.ceil(math.log(1 - recall) / math.log(1 - met))


def _matrix(vectors) -> np.ndarray:
    """Unit vectors in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _sign_keys(vectors: DataFrame, passes: int) -> DataFrame:
    """``(node, pass, size, key)``: the leading signs of every vector in every pass."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch.embedding.map(len)):
                unit = _matrix(rows.embedding)
                for i in range(passes):
                    directions = np.random.default_rng((i, size)).standard_normal((size, SIGN_BITS))
                    keys = (unit @ directions > 0) @ (1 << np.arange(SIGN_BITS - 1, -1, -1, dtype=np.int64))
                    yield pd.DataFrame({"node": rows.node, "pass": i, "size": size, "key": keys})

    return vectors.select("node", "embedding").mapInPandas(of_batches, "node long, pass int, size int, key long")


def _ordered_blocks(work: Workspace, keys: DataFrame, vectors: int) -> DataFrame:
    """``(node, blocks)``: for each vector the number of its block in every pass."""
    # A sorted table numbers its rows by partition, so the rows before each partition give the rank.
    ordered = keys.orderBy("pass", "size", "key", F.xxhash64("node", "pass")).select("node", "pass", F.monotonically_increasing_id().alias("at"))
    ordered = work.save(ordered.select("node", "pass", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("row")))
    before = ordered.groupBy("part").count().select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    rank = F.col("before") + F.col("row") - F.col("pass") * F.lit(vectors)
    placed = ordered.join(F.broadcast(before), "part").select("node", F.struct("pass", F.floor(rank / BLOCK).cast("int").alias("block")).alias("place"))
    return placed.groupBy("node").agg(F.sort_array(F.collect_list("place"))["block"].alias("blocks"))


def _compare(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links within one group of blocks: ``node, links, top`` for every row that has any.

    ``links`` counts only pairs that no earlier pass has brought together, so the
    counts of all passes add up without the pairs being kept.
    """
    this, first = int(rows["pass"].iloc[0]), int(rows.group.iloc[0]) * BLOCKS_TOGETHER
    rows = rows.sort_values("node", ignore_index=True)
    blocks = np.stack(rows.blocks.to_numpy())
    sizes = rows.embedding.map(len).to_numpy()
    copies, links = rows.copies.to_numpy(), np.zeros(len(rows), np.int64)
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        unit = _matrix(rows.embedding.iloc[own])
        for block in range(first, first + BLOCKS_TOGETHER):
            here = np.flatnonzero(blocks[own, this] == block)
            near = np.concatenate([here, np.flatnonzero(blocks[own, this] == block + 1)])
            a, b = np.nonzero(unit[here] @ unit[near].T >= min_cosine)
            a, b = a[b > a], b[b > a]
            a, b = own[here[a]], own[near[b]]
            found_a.append(a)
            found_b.append(b)
            new = (np.abs(blocks[a, :this] - blocks[b, :this]) > 1).all(axis=1)
            np.add.at(links, a[new], copies[b[new]])
            np.add.at(links, b[new], copies[a[new]])
    top = smallest_reached(len(rows), np.concatenate(found_a), np.concatenate(found_b))
    nodes = rows.node.to_numpy()
    out = pd.DataFrame({"node": nodes, "links": links, "top": nodes[top]})
    return out[(out.links > 0) | (out.node != out.top)]


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9, recall: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding)``.

    Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing, and so do vectors of different length.  ``n_links`` counts the
    other rows found at ``min_cosine`` or more; ``component_id`` is the smallest id
    in reach, itself included.  In a group of many thousand distinct close vectors
    a vector meets only its neighbours of each pass, so ``n_links`` is then a lower
    bound, while the group stays whole.  A null id is a component of its own and
    links with nothing.  Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    valid = rows.where("vec_id IS NOT NULL").where(finite).withColumn("same", F.xxhash64("embedding"))
    distinct = work.save(valid.groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")))
    total = distinct.count()
    placed = distinct.join(_ordered_blocks(work, _sign_keys(distinct, passes_for(total, min_cosine, recall)), total), "node")

    group = lambda block: F.floor(block / BLOCKS_TOGETHER).cast("int")
    # The first block of a group also closes the group before it.
    places = F.flatten(F.transform("blocks", lambda block, i: F.transform(F.array_distinct(F.array(group(block), group(F.greatest(block - 1, F.lit(0))))), lambda g: F.struct(i.alias("pass"), g.alias("group")))))
    dealt = placed.select("node", "copies", "embedding", "blocks", F.explode(places).alias("place")).select("node", "copies", "embedding", "blocks", "place.pass", "place.group")
    met = work.save(dealt.groupBy("pass", "group").applyInPandas(lambda part: _compare(part, min_cosine), "node long, links long, top long"))

    groups = connected_groups(work, met.select(F.col("node").alias("a"), F.col("top").alias("b")))
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    classes = distinct.select("same", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
    classes = work.save(classes.select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("found"), F.coalesce("top", "node").alias("top")))
    same = F.when(F.col("vec_id").isNotNull() & finite, F.xxhash64("embedding"))
    joined = rows.select("vec_id", same.alias("same")).join(classes, "same", "left")
    component = F.coalesce("top", "vec_id")
    return joined.select("vec_id", F.coalesce("found", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with their links at cosine 0.9 or more and their group."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
