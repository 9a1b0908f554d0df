"""A manifest that proves what a dataset holds, document by document.

Every document is a leaf.  The leaves of a source, and then the sources, are hashed in
runs of three into a tree with one root.  A document's proof is the digests beside its way
up; with them its text alone gives the root again, and a changed text gives another one.

Proofs are made by pointer jumping: at first every node knows the digests beside it,
below its parent.  Each round joins nodes with the ancestors they have reached and appends
what those know, which doubles the distance, so a tree of ``n`` documents takes
log log ``n`` rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escalade.llm.tables import Workspace, numbered

#: Nodes that are hashed together.
FAN = 3
#: Bytes of a digest.
WIDTH = 32

PATH = "array<struct<left: binary, right: binary>>"


def digest(content: Column) -> Column:
    """SHA-256 of text, as bytes."""
    return F.unhex(F.sha2(content, 256))


def as_text(digests: Column) -> Column:
    """Digests as lowercase hex digits, one after another."""
    return F.lower(F.hex(digests))


def leaf_digest(*fields: str | Column) -> Column:
    """The digest of a document's fields.  Null is told apart from every value, and no two lists of values read alike."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def root_from(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the digests beside its way up."""
    return F.aggregate(path, leaf, lambda below, beside: digest(as_text(F.concat(beside["left"], below, beside["right"]))))


def proof_digest(path: Column) -> Column:
    """One digest over all digests of a proof, as hex digits."""
    return F.sha2(as_text(F.aggregate(path, F.lit(b""), lambda upto, beside: F.concat(upto, beside["left"], beside["right"]))), 256)


def _paths(work: Workspace, leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trees over ``leaves (tree, at, size, digest, item)``.

    The first table is ``(tree, item, digest, path)`` for every leaf, the second ``(tree, top)``.
    """
    level, tops, beside = leaves, [], []
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        tops.append(level.where("size = 1").select("tree", F.col("digest").alias("top")))
        nodes = F.sort_array(F.collect_list(F.struct("at", "digest", "item")))
        runs = work.save(
            level.where("size > 1")
            .groupBy("tree", F.expr(f"at div {FAN}").alias("up"), F.expr(f"(size + {FAN - 1}) div {FAN}").alias("up_size"))
            .agg(nodes.alias("nodes"))
            .withColumn("run", F.aggregate("nodes", F.lit(b""), lambda upto, node: F.concat(upto, node["digest"])))
        )
        left = (F.col("node.at") % FAN * WIDTH).cast("int")
        path = F.struct(F.substring("run", F.lit(1), left).alias("left"), F.substring("run", left + WIDTH + 1, F.lit(FAN * WIDTH)).alias("right"))
        beside.append(runs.select("tree", "run", F.explode("nodes").alias("node")).select("tree", "node.*", F.array(path).alias("path")))
        level = runs.select("tree", F.col("up").alias("at"), F.col("up_size").alias("size"), digest(as_text(F.col("run"))).alias("digest"), F.lit(None).cast(leaves.schema["item"].dataType).alias("item"))
        most = -(-most // FAN)
    tops.append(level.where("size = 1").select("tree", F.col("digest").alias("top")))

    span = 1
    while span < len(beside):
        for low in range(0, len(beside) - span, 2 * span):
            above = beside[low + span].select("tree", F.col("at").alias("up"), F.col("path").alias("on"))
            here = beside[low].withColumn("up", F.expr(f"at div {FAN**span}"))
            beside[low] = work.save(here.join(above, ["tree", "up"], "left").withColumn("path", F.concat("path", F.coalesce("on", F.array().cast(PATH)))).drop("up", "on"))
        span *= 2
    lone = leaves.where("size = 1").withColumn("path", F.array().cast(PATH))
    found = [table.select("tree", "item", "digest", "path") for table in (lone, *beside[:1])]
    all_tops = tops[0]
    for more in tops[1:]:
        all_tops = all_tops.unionByName(more)
    return (found[0].unionByName(found[1]) if beside else found[0]), all_tops


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), **kept: Column) -> DataFrame:
    """``(doc_id, source, leaf, path, subroot, root)`` for every row of ``docs``, digests as bytes.

    The leaves of a source are ordered by ``doc_id``, then by digest; sources by name.  A null
    source is a source of its own and comes first, as a null ``doc_id`` does.  Repeated rows are leaves each.  A lone
    leaf is its source's subroot, and a lone subroot the root.  An empty table has no rows and no
    root.  ``kept`` names further columns to carry along.
    """
    work = Workspace(docs.sparkSession, "manifest")
    item = F.struct("doc_id", "source", *[value.alias(name) for name, value in kept.items()])
    hashed = work.save(docs.select("doc_id", "source", leaf_digest(*fields).alias("digest"), item.alias("item")))
    leaves = work.save(numbered(work, hashed, "source", ["doc_id", "digest"]))

    sources = work.save(leaves.groupBy("source").agg(F.max("size").alias("leaves")).withColumn("all", F.lit(0)))
    trees = work.save(numbered(work, sources, "all", ["source"]).select(F.col("source").alias("name"), F.col("position").alias("tree"), F.col("size").alias("trees")))
    in_trees = leaves.join(trees, F.col("source").eqNullSafe(F.col("name"))).select("tree", F.col("position").alias("at"), "size", "digest", "item")
    paths, tops = _paths(work, work.save(in_trees))

    subroots = tops.join(trees, "tree").select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.col("trees").alias("size"), F.col("top").alias("digest"), F.col("tree").alias("item"))
    above, roots = _paths(work, work.save(subroots))
    ends = work.save(above.join(roots.select("tree", F.col("top").alias("root")), "tree").select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("on"), "root"))
    return paths.join(ends, "tree").select("item.*", F.col("digest").alias("leaf"), F.concat("path", "on").alias("path"), "subroot", "root")


def verified(manifest: DataFrame, received: str) -> DataFrame:
    """The manifest as text, with the root that each document's ``received`` leaf digest gives and whether it is the root."""
    return manifest.select(
        "doc_id", *[as_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        proof_digest(F.col("path")).alias("proof_sha256"),
        as_text(root_from(F.col(received), F.col("path"))).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
