"""Near-duplicate documents by SimHash.

A document's fingerprint takes one vote per bit from every word shingle.  Two
fingerprints that differ in few bits belong to one group, and so does what they
reach through others.

Search: fingerprints are first dealt out by parts of their bits, chosen so that
any pair within the distance agrees in at least one choice of parts.  Each shard
is then searched exactly with a vantage-point tree: rows are halved by their
Hamming distance to one of them, each half is searched on its own, and only rows
that the triangle bound leaves near the border are compared across it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escalade.llm.tables import Workspace, connected_groups, smallest_reached
from escalade.session import read_table

#: Rows of one shard that are compared in one piece; larger shards are split into pairs of parts.
SHARD_ROWS = 1000
_PIECE = 1 << 20
#: Stand-ins for groups in which no document has an id lie above every real id.
_NAMELESS = 1 << 62


def _word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in runs, so that a very long text is never split up whole."""
    rest = b""
    for at in range(0, len(text), _PIECE):
        piece = rest + text[at : at + _PIECE].lower()
        words = piece.split()
        rest = b""
        if at + _PIECE < len(text) and words and piece.endswith(words[-1]):
            rest = words.pop()
        yield words
    if rest:
        yield [rest]


def _shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``length`` words, joined by single spaces."""
    found: list[np.ndarray] = []
    kept: list[bytes] = []
    for words in _word_runs(text):
        words = kept + words
        if len(words) >= length:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = [0, *ends[: len(words) - length].tolist()]
            stops = (ends[length - 1 :] - 1).tolist()
            digest = xxhash.xxh64_intdigest
            found.append(np.array([digest(joined[s:e], 42) for s, e in zip(starts, stops)], np.uint64))
            kept = words[len(words) - length + 1 :]
        else:
            kept = words
    if not found and kept:
        found.append(np.array([xxhash.xxh64_intdigest(b" ".join(kept), 42)], np.uint64))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def fingerprint(text: bytes, length: int) -> int:
    """A bit is set if over half the shingle hashes set it; no words give zero."""
    hashes = _shingle_hashes(text, length)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _row_name() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, doc, bits)`` for every row; null text counts as empty.

    ``doc`` is a hash of id and text, which names the row.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            bits = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.int64, len(texts))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(bits)], ["doc_id", "doc", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _row_name().alias("doc"))
    return rows.mapInArrow(of_batches, "doc_id long, doc long, bits long")


def block_masks(rows: int, max_bits: int, shard_rows: int = SHARD_ROWS) -> list[int]:
    """Bit masks such that any two 64-bit values within ``max_bits`` agree under at least one.

    The bits are cut into ``max_bits + k`` blocks and each mask keeps ``k`` of them.
    ``k`` rises with the number of rows, so that a shard of unrelated values stays
    small; the pairs found are the same for every ``k``.
    """
    k = 1
    while rows / 2.0 ** (64 * k // (max_bits + k)) > shard_rows and max_bits + k < 64:
        k += 1
    n = max_bits + k
    cuts = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, k)]


def _close_pairs(values: np.ndarray, rows: np.ndarray, max_bits: int, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Vantage-point search: append index pairs of ``rows`` whose values lie within ``max_bits``."""
    if len(rows) <= 64:
        near = np.bitwise_count(values[rows][:, None] ^ values[rows][None, :]) <= max_bits
        a, b = np.nonzero(np.triu(near, 1))
        found.append((rows[a], rows[b]))
        return
    away = np.bitwise_count(values[rows] ^ values[rows[0]]).astype(np.int64)
    border = int(np.median(away))
    if border == away.max():
        border -= 1
    inside = away <= border
    if not inside.any():  # all at one distance: nothing to prune
        for at in range(0, len(rows), 256):
            near = np.bitwise_count(values[rows[at : at + 256]][:, None] ^ values[rows][None, :]) <= max_bits
            a, b = np.nonzero(near)
            found.append((rows[at : at + 256][a], rows[b]))
        return
    inner, outer = rows[inside & (away > border - max_bits)], rows[~inside & (away <= border + max_bits)]
    if len(inner) and len(outer):
        a, b = np.nonzero(np.bitwise_count(values[inner][:, None] ^ values[outer][None, :]) <= max_bits)
        found.append((inner[a], outer[b]))
    _close_pairs(values, rows[inside], max_bits, found)
    _close_pairs(values, rows[~inside], max_bits, found)


def shard_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the shard's close pairs join, at most one per row: ``(row, smallest row of its group)``."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    _close_pairs(values, np.arange(len(values)), max_bits, found)
    a, b = (np.concatenate(side) for side in zip(*found))
    top = smallest_reached(len(values), a, b)
    moved = np.flatnonzero(top != np.arange(len(values)))
    return moved, top[moved]


def close_links(work: Workspace, prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between nodes of ``prints (node, bits)``, one row per distinct ``bits``.

    Exact: they connect all that pairs within ``max_bits`` connect.  A shard larger
    than ``SHARD_ROWS``, such as one of near copies, is cut into parts and every
    pair of parts is searched as a shard of its own.
    """
    masks = block_masks(prints.count(), max_bits)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))) for i, m in enumerate(masks)])
    rows = prints.select("node", "bits", F.explode(keys).alias("shard"))
    large = work.save(rows.groupBy("shard").count().where(F.col("count") > SHARD_ROWS).select("shard", F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.xxhash64("shard", F.least(x, own), F.greatest(x, own)))
    rows = rows.join(large, "shard", "left").select("node", "bits", F.explode(F.when(F.col("parts").isNull(), F.array("shard")).otherwise(pairs)).alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = [np.zeros(0, np.int64)] * 3

        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            node, bits, shard = columns
            cuts = np.flatnonzero(np.diff(shard)) + 1
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(shard)]):
                if stop - start > 1:
                    x, y = shard_links(bits[start:stop].view(np.uint64), max_bits)
                    a.append(node[start + x])
                    b.append(node[start + y])
            return pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

        for batch in batches:
            columns = [np.concatenate([old, new.to_numpy(zero_copy_only=False)]) for old, new in zip(left, batch.columns)]
            whole = int(np.searchsorted(columns[2], columns[2][-1])) if len(columns[2]) else 0
            left = [c[whole:] for c in columns]
            if whole:
                yield links([c[:whole] for c in columns])
        if len(left[2]):
            yield links(left)

    return rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long")


def near_duplicate_documents(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, doc, bits, top, component_id)`` per row of ``docs``: its fingerprint, group and smallest id in reach.

    Two fingerprints link at ``max_bits`` differing bits or fewer.  Texts without
    words, null included, share fingerprint zero and link like any others.  Rows
    that repeat an id stay, and count as one document.  A group in which every id
    is null has a null component; ``top`` names every group.  Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.save(fingerprints(docs, shingle_words))
    stand_in = F.lit(_NAMELESS) + F.shiftrightunsigned(F.xxhash64("bits"), 2)
    distinct = work.save(prints.groupBy("bits").agg(F.min("doc_id").alias("first")).select("bits", F.coalesce("first", stand_in).alias("node")))
    groups = connected_groups(work, close_links(work, distinct, max_bits))
    tops = work.save(
        distinct.join(groups, "node", "left")
        .select("bits", F.coalesce("top", "node").alias("top"))
        .select("bits", "top", F.when(F.col("top") < _NAMELESS, F.col("top")).alias("component_id"))
    )
    return prints.join(tops, "bits").select("doc_id", "doc", "bits", "top", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay when each group keeps the document with the smallest id.

    A null id comes after all others.  Of rows equal in id and text one stays.
    """
    found = near_duplicate_documents(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "doc")
    kept = found.groupBy("top").agg(F.min(order)["doc"].alias("doc")).select("doc")
    rows = docs.select(_row_name().alias("doc"), F.struct("*").alias("row")).join(kept, "doc", "left_semi")
    one = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return rows.withColumn("copy", one).where("copy = 1").select("row.*")


def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its 4-word SimHash as hex digits and its group within 4 bits."""
    found = near_duplicate_documents(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
