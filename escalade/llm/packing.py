"""Documents packed into training sequences of a fixed number of tokens.

Lengths are whole numbers up to the capacity, so the best fit of any number of
documents can be planned on how many pieces each length has.  Pieces above a third of
the capacity go at most two to a sequence: each takes the longest partner that fits,
longest first.  Shorter ones then fill the tightest room left, longest first.  The plan
says for runs of equally long pieces where they go; tasks look their pieces up in it.
"""

from __future__ import annotations

import bisect
import functools
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from escalade.llm.tables import Workspace
from escalade.llm.words import text_pieces, word_bounds, word_hashes
from escalade.session import read_table

#: The id that ends every document.
END_ID = 0
#: Distinct words whose ids a worker remembers from task to task, about 40 bytes each.
REMEMBERED_WORDS = 2_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of texts, word by word: every distinct word is tokenised once.

    This gives the ids of the whole text for tokenizers that never join anything across white space.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        """No words: their sorted keys, where their ids start and how many they are, and all ids in a row."""
        self.keys, self.starts, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Tokenise words as one text, a blank after each, and tell by the offsets which ids are whose."""
        sizes = ends - starts + 1
        upto = np.cumsum(sizes)
        text = data[np.minimum(np.repeat(starts - upto + sizes, sizes) + np.arange(sizes.sum()), len(data) - 1)]
        text[upto - 1] = ord(" ")
        characters = np.cumsum(text & 0xC0 != 0x80)
        (found,) = self.tokenizer.encode_batch([text.tobytes().decode()], add_special_tokens=False)
        begins = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found))
        counts = np.bincount(np.searchsorted(characters[upto - 1], begins, "right"), minlength=len(keys))
        firsts = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, np.array(found.ids, "<u4")])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts, self.sizes = keys[order], np.concatenate([self.starts, firsts])[order], np.concatenate([self.sizes, counts])[order]

    def of_texts(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text of ``data``, with ``END_ID`` last."""
        starts, ends, first = word_bounds(data, offsets)
        keys, at, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED_WORDS:
            self._forget()
        new = np.searchsorted(self.keys, keys) == np.searchsorted(self.keys, keys, "right")
        if new.any():
            self._learn(keys[new], data, starts[at[new]], ends[at[new]])
        own = np.searchsorted(self.keys, keys)[which]
        counts = self.sizes[own]
        upto = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(self.starts[own] - upto[:-1], counts) + np.arange(upto[-1])]
        for begin, end in zip(upto[first[:-1]], upto[first[1:]]):
            yield np.append(ids[begin:end], np.array([END_ID], "<u4"))


@functools.lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(Tokenizer.from_str(definition))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """All documents as pieces of at most ``capacity`` ids; only longer documents are cut.

    Besides the columns of ``PIECES`` come ``task`` and ``nth``: the piece is number
    ``nth`` of its length in that task, from 0.
    """
    with open(tokenizer_file, encoding="utf-8") as text:
        definition = docs.sparkSession.sparkContext.broadcast(text.read())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = _word_ids(definition.value), [0] * (capacity + 1)
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows, out = [], []
            for row, _, data, offsets in text_pieces(batch.column(1)):
                for i, ids in enumerate(words.of_texts(data, offsets), row):
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        rows.append(i)
                        out.append((piece, start, len(part), zlib.crc32(part.tobytes()), seen[len(part)]))
                        seen[len(part)] += 1
            piece, start, length, crc, nth = np.array(out, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), piece.astype(np.int32), start, length, crc, np.full(len(rows), task), nth]
            yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of_batches, f"{PIECES}, task long, nth long")


def best_fit_plan(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: ``(length, first, sequence, together, offset)``, given how many there are of each length.

    From piece number ``first`` of its length on, ``together`` pieces share a sequence,
    from ``offset`` on, beginning with ``sequence``.  A sequence's room shrinks below the length
    just put there, so it is visited a few times at most, and the plan's size depends on the
    capacity alone.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    left, placed, sequences = dict(counts), defaultdict(int), 0
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> runs of sequences: first, how many

    def put(length: int, count: int, sequence: int, together: int, offset: int) -> None:
        plan.append((length, placed[length], sequence, together, offset))
        placed[length] += count
        left[length] -= count

    large = sorted((length for length in counts if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((p for p in large if p <= min(length, capacity - length) and left[p] > (p == length)), None)
            count = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            put(length, count, sequences, 1, 0)
            if partner is not None:
                put(partner, count, sequences, 1, length)
            rooms[capacity - length - (partner or 0)].append((sequences, count))
            sequences += count

    sizes = sorted(rooms)
    for length in sorted((length for length in counts if 3 * length <= capacity), reverse=True):
        while left[length]:
            tightest = bisect.bisect_left(sizes, length)
            if tightest == len(sizes):
                new = -(-left[length] // (capacity // length))
                rooms[capacity].append((sequences, new))
                sizes.append(capacity)
                sequences += new
            room = sizes[tightest]
            first, run = rooms[room].pop()
            together = min(room // length, left[length])
            filled = min(run, left[length] // together)
            put(length, filled * together, first, together, capacity - room)
            if filled < run:
                rooms[room].append((first + filled, run - filled))
            if not rooms[room]:
                sizes.pop(tightest)
            rest = room - together * length
            if not rooms[rest]:
                bisect.insort(sizes, rest)
            rooms[rest].append((first, filled))
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there.

    Null and empty texts are documents of one id, the end.  Repeated rows are packed
    each time.  An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.save(token_pieces(docs, tokenizer_file, capacity))
    per_task = work.save(pieces.groupBy("task", "length").count())
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = np.array(best_fit_plan(counts, capacity), np.int64).reshape(-1, 5)
    shared = docs.sparkSession.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])
    earlier = per_task.select("task", "length", (F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")).alias("earlier"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequences, together, offsets = shared.value.T
        keys = (lengths << 48) + firsts
        for batch in batches:
            length, number = (np.asarray(batch.column(c)) for c in ("length", "number"))
            at = np.searchsorted(keys, (length << 48) + number, "right") - 1
            after = number - firsts[at]
            found = sequences[at] + after // together[at], offsets[at] + after % together[at] * length
            yield pa.record_batch([*batch.columns[:5], *map(pa.array, found)], [*batch.schema.names[:5], "sequence_id", "offset"])

    numbered = pieces.join(earlier, ["task", "length"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("nth")).alias("number"))
    return numbered.mapInArrow(of_batches, f"{PIECES}, sequence_id long, offset long")


def pack_documents_job(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens; the tokenizer is by default one in ``TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path)
