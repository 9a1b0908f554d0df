"""The manifest against trees built in plain Python, and what a change to a document does."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from escalade.llm.manifest import build_manifest, leaf_digest, verified
from tests.llm.rows import documents

FIELDS = ("doc_id", "source", "text")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def top_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def checked(docs, *received):
    return verified(build_manifest(docs, FIELDS, received=leaf_digest(*(received or FIELDS))), "received").orderBy("doc_id").collect()


@pytest.mark.parametrize("count", [1, 3, 4, 28])
def test_roots_equal_trees_built_by_hand(spark, count):
    texts = [None if i % 5 == 1 else f"é{i}" for i in range(count)]
    source = {i: [None, "b", "a", "ü"][i % 4] if i < 12 else "b" for i in range(count)}
    rows = checked(documents(spark, texts, source=source))
    leaves = [leaf_of(i, source[i], texts[i]) for i in range(count)]
    names = sorted(set(source.values()), key=lambda s: (s is not None, (s or "").encode()))
    subroots = {name: top_of([leaves[i] for i in range(count) if source[i] == name]) for name in names}
    assert [(r.leaf, r.subroot) for r in rows] == [(leaves[i], subroots[source[i]]) for i in range(count)]
    assert {r.root for r in rows} == {top_of(list(subroots.values()))}
    assert all(r.verified and r.folded_root == r.root for r in rows)


def test_proofs_hold_the_digests_beside_the_way_up(spark):
    rows = checked(documents(spark, list("abcde"), source=dict.fromkeys(range(5), "s")))
    a, b, c, d, e = (r.leaf for r in rows)
    first, second = sha(a + b + c), sha(d + e)
    assert [r.proof_sha256 for r in rows] == [sha(b + c + second), sha(a + c + second), sha(a + b + second), sha(e + first), sha(d + first)]


def test_only_changed_documents_fail(spark):
    docs = documents(spark, ["ab", "axb", None, "", "x" * 2_000_000])
    rows = checked(docs, "doc_id", "source", F.replace("text", F.lit("x"), F.lit("")))
    assert [r.verified for r in rows] == [True, False, True, True, False]


def test_repeated_rows_and_null_ids_are_leaves(spark):
    docs = documents(spark, ["a", "b"]).select(F.when(F.col("doc_id") > 0, F.col("doc_id")).alias("doc_id"), "text", "source", "size", "row")
    rows = checked(docs.unionByName(docs))
    assert [r.doc_id for r in rows] == [None, None, 1, 1] and all(r.verified for r in rows)
    assert rows[0].root == top_of([leaf_of(None, None, "a")] * 2 + [leaf_of(1, None, "b")] * 2)


def test_no_documents_have_no_root(spark):
    assert checked(documents(spark, [])) == []
