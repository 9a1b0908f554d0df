"""Removal of long passages that an earlier document already holds.

A window of ``length`` words is repeated if its words also stand in a document with
a smaller id.  Every word of a repeated window goes.

Each window is filed under the smallest hash of the short word runs inside it.
Equal windows share that key, and neighbouring windows mostly do, so a document
becomes a short list of segments.  Keys that occur in one document only are done
with.  Equal segments are settled by their smallest document.  Segments that share
a key but differ are the reference shards: a suffix automaton is built over each
shard's segments, document by document, and every next segment is streamed through
it; where the match reaches ``length`` words, a repeated window ends.

A key that very many differing segments share, as when a common passage shorter than a
window stands in different surroundings, would make too large a shard.  Its windows
are dealt out again by the hash of all their words, and the smallest document of
each is found by an aggregation, so no task holds them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.llm.tables import Workspace
from escalade.llm.words import range_hashes, sequence_hashes, text_pieces, word_bounds, word_hashes
from escalade.session import read_table

#: Differing segments of one key that one task searches; those of larger keys are compared window by window.
SHARD_SEGMENTS = 500


class SuffixAutomaton:
    """All runs of words of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]

    def _state(self, size: int, after: dict[bytes, int], link: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _copy(self, at: int, word: bytes, size: int) -> int:
        """Split off the shorter runs of the state that ``word`` leads to from ``at``."""
        old = self.next[at][word]
        new = self._state(size, dict(self.next[old]), self.link[old])
        self.link[old] = new
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def add(self, words: list[bytes]) -> None:
        """Add a sequence; runs do not reach across sequences."""
        last = 0
        for word in words:
            at = last
            if word in self.next[at]:
                known = self.next[at][word]
                last = known if self.size[known] == self.size[at] + 1 else self._copy(at, word, self.size[at] + 1)
                continue
            last = self._state(self.size[at] + 1, {}, 0)
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = last
                at = self.link[at]
            if at >= 0:
                known = self.next[at][word]
                self.link[last] = known if self.size[known] == self.size[at] + 1 else self._copy(at, word, self.size[at] + 1)

    def matches(self, words: list[bytes], length: int) -> list[int]:
        """Where runs of ``length`` words start that were added before."""
        at = matched = 0
        found = []
        for i, word in enumerate(words):
            while at and word not in self.next[at]:
                at = self.link[at]
                matched = self.size[at]
            if word in self.next[at]:
                at, matched = self.next[at][word], matched + 1
            if matched >= length:
                found.append(i - length + 1)
        return found


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _segments(docs: DataFrame, length: int) -> DataFrame:
    """``doc, doc_id, start, stop, key, seg``: runs of windows under one key; ``seg`` is a hash of their words."""
    short = max(1, 2 * length // 5)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            for row, _, data, offsets in text_pieces(batch.column(2)):
                starts, ends, first = word_bounds(data, offsets)
                if len(starts) < length:
                    continue
                words = word_hashes(data, starts, ends)
                keys = _sliding_minimum(sequence_hashes(words, short), length - short + 1)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                inside = text[: len(keys)] == text[length - 1 :]
                at = np.flatnonzero(inside)
                if not len(at):
                    continue
                new = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (keys[at[1:]] != keys[at[:-1]]) | (text[at[1:]] != text[at[:-1]])))
                begin, end = at[new], at[np.append(new[1:], len(at)) - 1] + length
                own = text[begin]
                columns = [names[0][row + own], names[1][row + own], begin - first[own], end - first[own], keys[begin].view(np.int64), range_hashes(words, begin, end).view(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], ["doc", "doc_id", "start", "stop", "key", "seg"])

    return docs.select("doc", "doc_id", "text").mapInArrow(of_batches, "doc long, doc_id long, start long, stop long, key long, seg long")


def _segment_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key, seg, doc_id, words`` with the words of every wanted ``(doc, doc_id, start, stop, key, seg)``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, doc_id, cuts in zip(batch.column(0), batch.column(1), batch.column(2)):
                words = text.as_py().encode().split()
                out += [(c["key"], c["seg"], doc_id.as_py(), b" ".join(words[c["start"] : c["stop"]])) for c in cuts.as_py()]
            yield pa.record_batch([pa.array(list(c), kind) for c, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["key", "seg", "doc_id", "words"])

    by_doc = wanted.groupBy("doc", "doc_id").agg(F.collect_list(F.struct("start", "stop", "key", "seg")).alias("cuts"))
    return docs.select("doc", "text").join(by_doc, "doc").select("text", "doc_id", "cuts").mapInArrow(of_batches, "key long, seg long, doc_id long, words binary")


def _shard_matches(segments: DataFrame, length: int) -> DataFrame:
    """``key, seg, at``: where repeated windows start in each segment, judged by smaller documents of its shard."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, document, seen, waiting = None, None, SuffixAutomaton(), []
        for batch in batches:
            found: list[tuple[int, int, list[int]]] = []
            for key, seg, doc_id, words in zip(*(c.to_pylist() for c in batch.columns)):
                if key != shard:
                    shard, document, seen, waiting = key, doc_id, SuffixAutomaton(), []
                if doc_id != document:
                    for earlier in waiting:
                        seen.add(earlier)
                    document, waiting = doc_id, []
                sequence = words.split()
                matched = seen.matches(sequence, length)
                if matched:
                    found.append((key, seg, matched))
                if len(matched) < len(sequence) - length + 1:
                    waiting.append(sequence)
            columns = zip(*found) if found else ([], [], [])
            yield pa.record_batch([pa.array(list(c), kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64())))], ["key", "seg", "at"])

    return segments.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(of_batches, "key long, seg long, at array<long>")


def _window_matches(work: Workspace, segments: DataFrame, length: int) -> DataFrame:
    """The same as ``_shard_matches``, for keys with any number of segments."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_pieces(batch.column(3).cast(pa.string())):
                starts, ends, first = word_bounds(data, offsets)
                windows = sequence_hashes(word_hashes(data, starts, ends), length).view(np.int64)
                text = np.repeat(np.arange(stop - row), np.diff(first))
                at = np.flatnonzero(text[: len(windows)] == text[length - 1 :]) if len(windows) else np.zeros(0, np.int64)
                own = [batch.column(i).to_numpy(zero_copy_only=False)[row + text[at]] for i in range(3)]
                yield pa.record_batch([pa.array(c) for c in (*own, at - first[text[at]], windows[at])], ["key", "seg", "doc_id", "at", "window"])

    windows = work.save(segments.mapInArrow(of_batches, "key long, seg long, doc_id long, at long, window long"))
    firsts = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    repeated = windows.join(work.save(firsts.select("window", "first_id")), "window").where("doc_id > first_id")
    return repeated.groupBy("key", "seg").agg(F.sort_array(F.collect_list("at")).alias("at"))


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` per row of ``docs``; ``text`` holds the kept words, joined by one space.

    Windows are judged on the input, not on what is left.  Null text has no words.
    Documents are compared by id: rows that share an id do not repeat each other.
    Rows with a null id come after all others.  Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "passages")
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    named = docs.select(F.xxhash64(doc_id, text).alias("doc"), F.coalesce(doc_id, F.lit((1 << 63) - 1)).alias("doc_id"), text.alias("text"), doc_id.alias("id"))
    segments = work.save(_segments(named, length))
    keys = segments.groupBy("key").agg(*[f("doc_id").alias(f"{n}_id") for n, f in (("low", F.min), ("high", F.max))], (F.min("seg") != F.max("seg")).alias("mixed"))
    keys = work.save(keys.where("low_id < high_id").select("key", "mixed"))
    work.release()
    shared = work.save(segments.join(keys, "key"))
    work.drop(segments)
    place = F.struct("doc_id", "doc", "start", "stop")
    firsts = work.save(shared.groupBy("key", "seg").agg(F.min(place).alias("first"), F.first("mixed").alias("mixed")).select("key", "seg", "first.*", "mixed"))
    mixed = firsts.where("mixed").drop("mixed")
    large = work.save(mixed.groupBy("key").count().where(F.col("count") > SHARD_SEGMENTS).select("key"))
    matches = _shard_matches(_segment_words(named, mixed.join(large, "key", "left_anti")), length)
    if not large.isEmpty():
        matches = matches.unionByName(_window_matches(work, _segment_words(named, mixed.join(large, "key", "left_semi")), length))
    matches = work.save(matches)
    work.release()

    # A segment seen in a smaller document goes whole; in its smallest document, what its shard has matched.
    judged = work.save(firsts.select("key", "seg", F.col("doc_id").alias("first_id")).join(matches, ["key", "seg"], "left"))
    spans = F.when(F.col("doc_id") > F.col("first_id"), F.array(F.struct("start", "stop"))).otherwise(
        F.transform("at", lambda i: F.struct((F.col("start") + i).alias("start"), (F.col("start") + i + length).alias("stop")))
    )
    spans = shared.select("doc", "doc_id", "start", "stop", "key", "seg").join(judged, ["key", "seg"]).select("doc", spans.alias("spans")).where("spans IS NOT NULL")
    cuts = work.save(spans.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans")))
    work.drop(shared, firsts, matches, judged)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if spans.is_valid:
                    depth = np.zeros(len(words) + 1, np.int64)
                    ends = spans.values.flatten()
                    np.add.at(depth, ends[0].to_numpy(), 1)
                    np.add.at(depth, ends[1].to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
                removed.append(sizes[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return named.join(cuts, "doc", "left").select("id", "text", "spans").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def remove_repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of 50 or more, and a digest of the kept text."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
