"""Benchmark decontamination: documents that hold the text of a test item.

An item counts as contained when at least a given share of its distinct word
shingles occurs in the document, however long the document is.  The search is by
min-hash sketches whose size depends on the item's: of an item with ``n``
shingles at most ``m = n - ceil(share * n)`` may be missing, so at least one of its
``m + 1`` smallest hashes occurs in every document that contains it.  Documents
are looked up against those few hashes only, and each hit is then verified on the
words themselves.  No contained item is missed and none is reported wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.llm.words import sequence_hashes, text_pieces, word_bounds, word_hashes
from escalade.session import read_table

#: Words of items that are searched in one pass over the documents.
BLOCK_WORDS = 1_000_000
_SLOTS = 1 << 16


@dataclass
class ItemIndex:
    """Items of one block, by shingle length: sorted sketch hashes and the items they belong to."""

    min_share: float
    items: list[tuple[int, list[bytes]]] = field(default_factory=list)
    sketches: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)


def index_items(items: list[tuple[int, str]], shingle_words: int = 5, min_share: float = 0.8) -> ItemIndex:
    """Build the sketches of ``(item_id, text)`` pairs.

    Items shorter than a shingle are one shingle of their own length; items without
    words match nothing.  Of items with the same words only the smallest id counts.
    """
    index = ItemIndex(min_share)
    parts: dict[int, list[tuple[np.ndarray, int]]] = {}
    seen: set[bytes] = set()
    for item_id, text in sorted(items, key=lambda item: (item[0] is None, item[0])):
        words = (text or "").encode().lower().split()
        joined = b" ".join(words)
        if not words or joined in seen:
            continue
        seen.add(joined)
        length = min(shingle_words, len(words))
        shingles = list(dict.fromkeys(b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)))
        data = np.frombuffer(joined, np.uint8)
        starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
        hashes = np.unique(sequence_hashes(word_hashes(data, starts, ends), length))
        missing = len(shingles) - int(np.ceil(min_share * len(shingles) - 1e-9))
        parts.setdefault(length, []).append((hashes[: missing + 1], len(index.items)))
        index.items.append((item_id, shingles))
    for length, found in parts.items():
        hashes = np.concatenate([h for h, _ in found])
        owners = np.repeat([i for _, i in found], [len(h) for h, _ in found])
        order = np.argsort(hashes, kind="stable")
        slots = np.zeros(_SLOTS, bool)
        slots[hashes & np.uint64(_SLOTS - 1)] = True
        index.sketches[length] = hashes[order], owners[order], slots
    return index


def search_texts(texts: pa.Array, index: ItemIndex) -> list[list[dict]]:
    """For each text the items it contains, as ``item_id`` and ``share`` of their shingles, by id."""
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for row, _, data, offsets in text_pieces(texts):
        starts, ends, first = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends, lower=True)
        candidates: set[tuple[int, int]] = set()
        for length, (sketch, owners, slots) in index.sketches.items():
            shingles = sequence_hashes(words, length)
            at = np.flatnonzero(slots[shingles & np.uint64(_SLOTS - 1)])
            low, high = (np.searchsorted(sketch, shingles[at], side) for side in ("left", "right"))
            hit = high > low
            at, low, high = at[hit], low[hit], high[hit]
            doc = np.searchsorted(first, at, "right") - 1
            inside = at + length <= first[doc + 1]
            for d, a, b in set(zip(doc[inside].tolist(), low[inside].tolist(), high[inside].tolist())):
                candidates.update((d, int(i)) for i in owners[a:b])
        spaced: tuple[int, bytes] = (-1, b"")
        for d, i in sorted(candidates):
            if spaced[0] != d:
                text = data[offsets[d] : offsets[d + 1]].tobytes().lower()
                spaced = d, b" " + b" ".join(text.split()) + b" "
            item_id, shingles = index.items[i]
            share = sum(b" " + s + b" " in spaced[1] for s in shingles) / len(shingles)
            if share >= index.min_share - 1e-9:
                found[row + d].append({"item_id": item_id, "share": share})
    return found


def _lookup(index: ItemIndex, spark: SparkSession):
    shared = spark.sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())]))

    @F.arrow_udf("array<struct<item_id: long, share: double>>")
    def contained(texts: pa.Array) -> pa.Array:
        return pa.array(search_texts(texts, shared.value), kind)

    return contained


def contained_items(text: Column, items: DataFrame, shingle_words: int = 5, min_share: float = 0.8) -> Column:
    """An array column: the items ``(item_id, share)`` of ``items (item_id, text)`` that a text contains.

    Items are broadcast in blocks of about ``BLOCK_WORDS`` words, each searched by
    a pass of its own, so any number of items can be searched for.  Null or empty
    texts, and an empty item table, give an empty array.
    """
    spark = items.sparkSession
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = 1 + words // BLOCK_WORDS
    text = text.cast("string")
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().toArrow()
        index = index_items(list(zip(rows["item_id"].to_pylist(), rows["text"].to_pylist())), shingle_words, min_share)
        found.append(_lookup(index, spark)(text))
    return F.concat(*found) if len(found) > 1 else found[0]


def contaminated_documents(docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_share: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, share)`` for every document and every item that it contains."""
    found = contained_items(F.col("text"), items, shingle_words, min_share)
    return docs.select("doc_id", F.explode(found).alias("item")).select("doc_id", "item.item_id", "item.share")


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain at least 0.8 of a benchmark item's 5-word shingles."""
    return contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
