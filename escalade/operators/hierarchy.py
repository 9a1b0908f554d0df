"""Parent chains: resolve every node to the top of its chain.

Pointer jumping (Wyllie's list ranking): each round replaces every node's
pointer by its pointer's pointer and adds up the steps, so a chain of depth
``d`` resolves in about ``log2(d)`` rounds of one join each.  A round whose
set of unresolved nodes does not shrink proves that the rest lead into a
cycle: on a chain that reaches a root, the unresolved node nearest to it
resolves in every round.  Each round is checkpointed to cut its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escalade.session import cut_lineage


def resolve_roots(
    nodes: DataFrame,
    node: str = "account_id",
    parent: str = "parent_account_id",
) -> DataFrame:
    """``(node, root_<node>, depth)`` for every row of ``nodes`` (ids unique).

    A node whose parent is NULL or names no present node is a root (depth
    0).  Nodes on or leading into a cycle get NULL root and depth.
    """
    ids = nodes.select(F.col(node).alias("id"))
    edges = nodes.select(F.col(node).alias("id"), F.col(parent).alias("p"))
    # Step to the parent only when it exists; a root points to itself.
    present = ids.select(F.col("id").alias("p"), F.lit(True).alias("__present"))
    has_parent = F.coalesce(F.col("__present"), F.lit(False))
    state = edges.join(present, "p", "left").select(
        "id",
        F.when(has_parent, F.col("p")).otherwise(F.col("id")).alias("ptr"),
        F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        (~has_parent).alias("is_root"),
    )
    state = cut_lineage(state)
    unresolved = None
    while True:
        nxt = state.select(
            F.col("id").alias("ptr"),
            F.col("ptr").alias("ptr2"),
            F.col("dist").alias("dist2"),
            F.col("is_root").alias("ptr_is_root"),
        )
        stepped = cut_lineage(
            state.join(nxt, "ptr", "left").select(
                "id",
                F.col("ptr2").alias("ptr"),
                (F.col("dist") + F.col("dist2")).alias("dist"),
                "is_root",
                F.col("ptr_is_root").alias("__done"),
            )
        )
        open_now = stepped.where(~F.col("__done")).count()
        state = stepped.drop("__done")
        if open_now == 0 or open_now == unresolved:
            break
        unresolved = open_now
    roots = state.where(F.col("is_root")).select(F.col("id").alias("ptr"), F.lit(True).alias("__ok"))
    final = state.join(roots, "ptr", "left")
    ok = F.coalesce(F.col("__ok"), F.lit(False))
    return final.select(
        F.col("id").alias(node),
        F.when(ok, F.col("ptr")).alias(f"root_{node}"),
        F.when(ok, F.col("dist")).cast("int").alias("depth"),
    )
