"""Packing against whole-text tokenisation and against the fewest sequences there can be."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from escalade.llm.packing import best_fit_plan, pack_documents, pack_documents_job
from tests.llm.rows import documents, sentences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def placed(plan, counts, capacity):
    """Every piece's place under ``plan``, filled sequence by sequence without gaps or overlaps."""
    room = {}
    for i, (length, first, sequence, together, offset) in enumerate(plan):
        later = [f for n, f, *_ in plan[i + 1 :] if n == length]
        for k in range((later[0] if later else counts[length]) - first):
            room.setdefault(sequence + k // together, []).append((offset + k % together * length, length))
    for pieces in room.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return room


@pytest.mark.parametrize("seed", range(8))
def test_every_piece_gets_a_place_of_its_own(seed):
    pick = random.Random(seed)
    counts = {length: pick.choice([1, 2, 3, 50]) for length in pick.sample(range(1, 101), 30)}
    room = placed(best_fit_plan(counts, 100), counts, 100)
    assert sum(map(len, room.values())) == sum(counts.values())
    least = max(-(-sum(n * c for n, c in counts.items()) // 100), sum(c for n, c in counts.items() if 2 * n > 100))
    assert len(room) <= 1.1 * least + 1


def test_large_pieces_pair_with_the_longest_that_fits():
    assert len(placed(best_fit_plan({60: 2, 40: 1, 35: 1}, 100), {60: 2, 40: 1, 35: 1}, 100)) == 2
    assert len(placed(best_fit_plan({50: 5}, 100), {50: 5}, 100)) == 3
    assert best_fit_plan({}, 100) == []


def test_plan_stays_small_however_many_pieces_there_are():
    pick = random.Random(1)
    counts = {length: pick.randrange(10**9, 10**12) for length in range(1, 2049)}
    assert len(best_fit_plan(counts, 2048)) < 50_000


def test_packed_documents_hold_the_ids_of_whole_texts(spark):
    texts = [None, "", " \n", "Don't  stop\tHERE now ̸x", "é" * 3000, "a b " * 900, "x", "x", *sentences(3, 40, 60)]
    rows = {(r.doc_id, r.piece): r for r in pack_documents(documents(spark, texts), FILE, 128).collect()}
    tokenizer, ends = Tokenizer.from_file(FILE), {}
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 128)):
            row, part = rows.pop((doc_id, piece)), ids[start : start + 128]
            assert (row.start, row.length, row.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))
            ends.setdefault(row.sequence_id, []).append((row.offset, row.offset + row.length))
    assert not rows
    for spans in ends.values():
        spans.sort()
        assert [a for a, _ in spans] == [0, *(b for _, b in spans[:-1])] and spans[-1][1] <= 128


def test_no_documents_give_no_pieces(spark):
    assert pack_documents(documents(spark, []), FILE).count() == 0


def test_all_documents_are_packed(spark, tables):
    rows = pack_documents_job(spark, tables).toPandas()
    assert rows.doc_id.nunique() == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert rows.groupby("sequence_id").length.sum().max() <= 2048
