"""The prefix trie against one built in plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from escalade.llm import prefix_trie as module
from escalade.llm.prefix_trie import SlotTable, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, a string, depth long"


def nodes_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def found(spark, conversations, extra=()):
    rows = [(c, t, *turn, "x", 5) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in (*conversations, None)], "conv_id long")
    return sorted(map(tuple, prefix_trie(spark.createDataFrame([*rows, *extra], TURNS), ids).collect()), key=str)


def test_nodes_equal_a_trie_built_by_hand(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_PREFIXES", 40)
    pick = random.Random(5)
    said = [("user", "hi"), ("assistant", "höllo"), ("user", ""), ("", "user")]  # turns made up for the test
    conversations = {i: pick.choices(said, k=pick.randrange(6)) for i in range(120)}
    conversations |= {i: [said[0]] * 4 for i in range(500, 560)} | {999: pick.choices(said, k=300)}
    assert found(spark, conversations) == nodes_by_hand(conversations)


def test_nulls_are_empty_and_rows_without_conversation_are_left_out(spark):
    # Turns made up for the test.
    extra = [(7, None, None, None, "x", 5), (7, 1, "user", "b", "x", 5), (None, 0, "user", "c", "x", 5)]
    assert found(spark, {}, extra) == nodes_by_hand({7: [("", ""), ("user", "b")]})


def test_no_conversations_have_no_nodes(spark):
    assert found(spark, {}) == []


def test_slots_are_minimal_and_know_their_keys():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    table = SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000])) == list(range(4000))
    assert (table.slots(keys[4000:]) == -1).all()
    assert len(SlotTable(keys[:0]).slots(keys[:3])) == 3
