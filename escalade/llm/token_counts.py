"""How many word pieces greedy longest-match tokenisation gives, without making the pieces.

The vocabulary becomes a trie.  When no piece goes on with the next byte, the
automaton pops the pieces that the longest match yields so far and follows a
failure link to what is left of the word.  How many pieces each link pops is known
beforehand, so a word costs one step a byte and only a number is carried.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.llm.words import text_pieces, word_bounds, word_hashes
from escalade.session import read_table

#: Distinct words whose counts a task remembers.
REMEMBERED_WORDS = 300_000


class PieceCounter:
    """The automaton of a vocabulary of byte strings.

    ``word_start`` is put before every word; pieces that begin with it only match there.
    A word that the vocabulary cannot spell counts as one unknown piece.
    """

    def __init__(self, vocabulary: Iterable[bytes], word_start: bytes = b" "):
        self.word_start = word_start
        self.next: list[dict[int, int]] = [{}]
        ends = {0: False}
        for piece in vocabulary:
            node = 0
            for byte in piece:
                node = self.next[node].setdefault(byte, len(self.next))
                if node == len(self.next):
                    self.next.append({})
            ends[node] = bool(piece)
        self.fail, self.popped, self.rest = ([-1] * len(self.next) for _ in range(3))
        self.popped[0] = self.rest[0] = 0
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.next[parent].items():
                    below.append(node)
                    if ends.get(node):
                        self.popped[node], self.fail[node] = 1, 0
                    else:
                        count, at = self.popped[parent], self.fail[parent]
                        while at >= 0 and byte not in self.next[at]:
                            count, at = count + self.popped[at], self.fail[at]
                        self.popped[node], self.fail[node] = count, self.next[at][byte] if at >= 0 else -1
                    if self.fail[node] >= 0 and self.rest[self.fail[node]] >= 0:
                        self.rest[node] = self.popped[node] + self.rest[self.fail[node]]
            level = below

    def count(self, word: bytes) -> int:
        """Pieces of one word."""
        at, pieces = 0, 0
        for byte in self.word_start + word:
            while byte not in self.next[at]:
                pieces, at = pieces + self.popped[at], self.fail[at]
                if at < 0 or (at == 0 and byte not in self.next[0]):
                    return 1
            at = self.next[at][byte]
        return pieces + self.rest[at] if self.rest[at] >= 0 else 1


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 string and its rank a line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every row of ``docs``; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}
        for batch in batches:
            words, tokens = np.zeros((2, batch.num_rows), np.int64)
            for row, last, data, offsets in text_pieces(batch.column(1)):
                starts, ends, first = word_bounds(data, offsets)
                distinct, at, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
                counts = np.zeros(len(distinct), np.int64)
                for i, (key, start, end) in enumerate(zip(distinct.tolist(), starts[at].tolist(), ends[at].tolist())):
                    if (n := known.get(key)) is None:
                        n = known[key] = shared.value.count(data[start:end].tobytes())
                    counts[i] = n
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                summed = np.append(0, np.cumsum(counts[which]))
                words[row:last], tokens[row:last] = np.diff(first), np.diff(summed[first])
            yield pa.record_batch([batch.column(0), pa.array(words), pa.array(tokens)], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of_batches, "doc_id long, n_words long, n_tokens long")


def count_tokens_job(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Word-piece lengths of all documents; the vocabulary is a rank file, by default one in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, tables_dir, "documents"), PieceCounter(read_vocabulary(path)))
