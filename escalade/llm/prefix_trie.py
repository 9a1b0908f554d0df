"""The prefix trie of all conversations: how much text they share, and where they part.

A node is a distinct sequence of first turns.  It is named by a digest of that sequence,
from which the digest of its parent follows.  Counts of members are plain aggregations over
all prefixes.  Sums over subtrees are made in shards of conversations: each distinct digest of a
shard gets a slot by a minimal perfect hash, values are scattered into flat arrays, and added to
the parents' slots from the deepest level up.  A node's own value enters in one
shard only, that of its smallest member, where all its ancestors are too, so shards just add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escalade.llm.tables import Workspace
from escalade.llm.words import scrambled

#: Prefixes that one task holds as flat arrays, about 100 bytes each.
SHARD_PREFIXES = 1_000_000

NODE = ["a", "b"]
PLACE = [*NODE, "parent_a", "parent_b", "depth"]


class SlotTable:
    """A minimal perfect hash: ``n`` distinct keys of two 64-bit halves get the slots 0 to ``n - 1``.

    Keys alone in their cell of a table get the next slots; those that collide go on to a
    table of their own.  Each slot remembers its key, so a key that is not in the table is told as such.
    """

    def __init__(self, keys: np.ndarray):
        self.tables: list[np.ndarray] = []
        self.keys = np.zeros_like(keys)
        taken = 0
        while len(keys):
            cells = self._cells(keys, len(self.tables), 2 * len(keys))
            alone = np.bincount(cells, minlength=2 * len(keys)) == 1
            table = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            placed = alone[cells]
            self.keys[table[cells[placed]]] = keys[placed]
            self.tables.append(table)
            taken += int(placed.sum())
            keys = keys[~placed]

    @staticmethod
    def _cells(keys: np.ndarray, round_no: int, size: int) -> np.ndarray:
        return (scrambled(keys[:, 0] + scrambled(keys[:, 1] + np.uint64(round_no))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        found, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for round_no, table in enumerate(self.tables):
            slot = table[self._cells(keys[open_], round_no, len(table))]
            found[open_[slot >= 0]] = slot[slot >= 0]
            open_ = open_[slot < 0]
        known = found >= 0
        known[known] = (self.keys[found[known]] == keys[known]).all(axis=1)
        return np.where(known, found, -1)


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """Sums of ``leaves`` and ``saved`` over the subtree of each distinct node of one shard."""
    column = lambda name: shard.column(name).to_numpy()
    keys, parents = (np.column_stack([column(c) for c in pair]).view(np.uint64) for pair in (NODE, ("parent_a", "parent_b")))
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    new = np.ones(len(order), bool)
    new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
    one_each = order[new]
    table = SlotTable(keys[one_each])
    slots, at = table.slots(keys), table.slots(keys[one_each])
    parent, depth = np.full(len(at), -1), np.zeros(len(at), np.int64)
    parent[at], depth[at] = table.slots(parents[one_each]), column("depth")[one_each]
    sums = np.zeros((len(at), 2), np.int64)
    np.add.at(sums, slots, np.column_stack([column("leaves"), column("saved")]))
    by_depth = np.argsort(depth, kind="stable")
    levels = np.searchsorted(depth[by_depth], np.arange(depth.max() + 2))
    for level in range(depth.max(), 0, -1):
        nodes = by_depth[levels[level] : levels[level + 1]]
        np.add.at(sums, parent[nodes], sums[nodes])
    names = table.keys.view(np.int64)
    return pa.table({"a": names[:, 0], "b": names[:, 1], "leaves": sums[:, 0], "saved": sums[:, 1]})


def _prefixes(work: Workspace, turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """One row per conversation and depth: the node's and its parent's digest, the last turn's length, and whether it ends there."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    hashed = work.save(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.xxhash64(F.lit(i), *said).alias(f"turn_{n}") for i, n in enumerate(NODE)], F.length(said[1]).cast("long").alias("chars")
    ))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "turn_a", "turn_b")
    placed = hashed.withColumn("depth", F.row_number().over(in_order).cast("long")).withColumn("ends", F.lead("chars").over(in_order).isNull())
    for i, n in enumerate(NODE):
        placed = placed.withColumn(f"step_{n}", F.xxhash64(F.lit(i), "depth", f"turn_{n}"))
    for n in NODE:
        placed = placed.withColumn(n, F.bit_xor(f"step_{n}").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        placed = placed.withColumn(f"parent_{n}", F.col(n).bitwiseXOR(F.col(f"step_{n}")))

    ids = hashed.select("conv_id", F.lit(False).alias("ends"))
    if others is not None:
        ids = ids.unionByName(others.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(True).alias("ends")))
    roots = ids.groupBy("conv_id").agg(F.bool_and("ends").alias("ends")).select("*", *[F.lit(0).cast("long").alias(c) for c in ("depth", "chars", *PLACE[:4])])
    return work.save(roots.unionByName(placed.select(roots.columns)))


def _id_list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id`` in ascending order, joined by commas.

    Ranges of ids are joined in tasks of their own first, so the task that hashes a node that
    very many conversations end at reads few, longer texts.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (c.to_numpy() for c in batch.columns)
            cuts = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1).tolist(), len(a)] if len(a) else [0]
            first = np.array(cuts[:-1], np.int64)
            names = ids.tolist()
            texts = [",".join(map(str, names[i:j])) for i, j in zip(cuts, cuts[1:])]
            yield pa.record_batch([pa.array(a[first]), pa.array(b[first]), pa.array(ids[first]), pa.array(texts, pa.string())], ["a", "b", "first_id", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3).to_pylist()):
                if (a, b) == current:
                    digest.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((*current, digest.hexdigest()))
                current, digest = (a, b), hashlib.sha256(ids.encode())
            yield batch_of(done)
        if current is not None:
            yield batch_of([(*current, digest.hexdigest())])

    def batch_of(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        types = pa.int64(), pa.int64(), pa.string()
        return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["a", "b", "ends_sha256"])

    ranges = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    texts = ranges.mapInArrow(joined, "a long, b long, first_id long, ids string")
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "first_id").mapInArrow(hashed, "a long, b long, ends_sha256 string")


def _shard(conv_id: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(conv_id), F.lit(shards)).cast("int").alias("shard")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns (conv_id, turn, role, text)``, the root included.

    ``conv_id`` is the node's smallest member and ``depth`` its number of turns.
    ``n_convs`` counts members, ``n_children`` and ``n_leaves`` nodes.  ``saved_tokens``
    is how many code points a cache of prefixes spares in the subtree.  ``ends_sha256``
    stands for the conversations that end at the node.

    Turns are taken by number, a null one first; equal numbers in a fixed order that depends on their content.
    Null roles and texts are empty.  Repeated rows are turns each.  Rows without a
    ``conv_id`` belong to no conversation.  ``conversations (conv_id)`` may name more, which have no turns and end at the root.
    Without any conversation there is no node.
    """
    work = Workspace(turns.sparkSession, "prefix-trie")
    prefixes = _prefixes(work, turns, conversations)
    nodes = work.save(
        prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.first(c).alias(c) for c in ("depth", "parent_a", "parent_b", "chars")])
    )
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = work.save(nodes.join(children, NODE, "left").fillna(0, "n_children"))

    shards = prefixes.count() // SHARD_PREFIXES + 1
    paths = prefixes.select(_shard("conv_id", shards), *PLACE, F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    values = nodes.select(_shard("conv_id", shards), *PLACE, (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    sums = paths.unionByName(values).groupBy("shard").applyInArrow(_subtree_sums, "a long, b long, leaves long, saved long")
    sums = work.save(sums.groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    ends = work.save(_id_list_digests(prefixes.where("ends").select(*NODE, "conv_id")))

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    related = nodes.where("depth > 0").join(parents, ["parent_a", "parent_b"]).unionByName(nodes.where("depth = 0"), allowMissingColumns=True)
    return related.join(sums, NODE).join(ends, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
