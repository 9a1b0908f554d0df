"""Log-probabilities of documents under a backoff n-gram model of the corpus.

Every word has its add-half-smoothed share of the training tokens.  Every n-gram
that occurs in training is an arc of an automaton whose states are the words just
read; a state without an arc for the next word adds its backoff weight and fails
over to the state of its later words, in the end to the word's own share.

The model grows with the corpus and is nowhere held whole.  Texts are put into
batches of tokens.  Each batch sends its own n-grams, as sorted hashes, to the tasks
that count them by ranges of hashes, and gets back how often each occurs in training.
That is all it needs for the arcs and states that its texts pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.llm.language import held_out
from escalade.llm.tables import Workspace
from escalade.llm.words import sequence_hashes, text_pieces, word_bounds, word_hashes
from escalade.session import read_table

#: Text of one batch of documents.
BATCH_BYTES = 4 << 20
#: What a state read once leaves to words without an arc, and the power by which that falls as it is read more often.
LEFT_OVER, FALL = 0.8, 0.25
#: The token that ends every text.  No word has this hash but by chance.
END = 0x5EED


def _packed(values: np.ndarray) -> bytes:
    """The bytes of numbers, all lowest ones first, so that small numbers compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, dtype: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _packed_hashes(hashes: np.ndarray) -> bytes:
    """Sorted hashes as the steps between them."""
    return _packed(np.diff(hashes, prepend=np.uint64(0)))


def _unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch of texts: their ids, which are trained on, their numbers of tokens, the distinct words and each token's place among them."""
    ids, trained, sizes, tokens, held = [], [], [], [], 0

    def row() -> pa.RecordBatch:
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        columns = [[sum(ids, [])], [sum(trained, [])], [_packed(np.concatenate(sizes))], [_packed_hashes(words)], [_packed(places.astype(np.int32))]]
        types = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.binary(), pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["ids", "trained", "sizes", "words", "places"])

    for batch in batches:
        for start, stop, data, offsets in text_pieces(batch.column("text")):
            starts, ends, first = word_bounds(data, offsets)
            ids.append(batch.column("doc_id")[start:stop].to_pylist())
            trained.append(batch.column("trained")[start:stop].to_pylist())
            sizes.append(np.diff(first) + 1)
            tokens.append(np.insert(word_hashes(data, starts, ends, lower=True), first[1:], END))
            held += len(data)
            if held >= BATCH_BYTES:
                yield row()
                ids, trained, sizes, tokens, held = [], [], [], [], 0
    if ids:
        yield row()


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token hashes of a batch, how many tokens of the same text precede each, and each text's number of tokens."""
    sizes = _unpacked(row["sizes"])
    tokens = _unpacked_hashes(row["words"])[_unpacked(row["places"], np.int32)]
    return tokens, np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes


def _ngrams(tokens: np.ndarray, before: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams within texts as sorted hashes, where n-grams end, and which hash each has."""
    ends = np.flatnonzero(before >= length - 1)
    # 56 bits tell all n-grams apart but by rare chance, and take a seventh less room.
    found, which = np.unique(sequence_hashes(tokens, length)[ends - length + 1] >> np.uint64(8), return_inverse=True)
    return found, ends, which


def _counted(table: pa.Table) -> pa.Table:
    """For the n-grams of one range of hashes: how often all batches together train on each."""
    asked = [_unpacked_hashes(data) for data in table["ngrams"].to_pylist()]
    found, which = np.unique(np.concatenate(asked), return_inverse=True)
    count = np.bincount(which, np.concatenate([_unpacked(data) for data in table["counts"].to_pylist()]), len(found)).astype(np.int64)
    answers = np.split(count[which], np.cumsum([len(part) for part in asked])[:-1])
    # Sums over the range stand in one row only.
    once = np.arange(len(asked)) == 0
    return pa.table({
        "batch": table["batch"], "part": table["part"], "counts": pa.array([_packed(part) for part in answers], pa.binary()),
        "total": pa.array(once * count.sum()), "kinds": pa.array(once * np.count_nonzero(count)),
    })


def token_scores(seen: list[np.ndarray], before: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Log10 probability of each token, as the automaton reads it.

    ``seen[k]`` has how often the ``k + 1`` tokens up to each one occur in training,
    ``before`` how many tokens of its text precede it, ``share`` its own share.  The
    states are followed from the shortest up, for all tokens at once: an arc adds the
    word's share of what followed its state, and what the state leaves over goes by its failure arc.
    """
    found = share
    for length, counts in enumerate(seen[1:], 1):
        state = np.where(before >= length, np.roll(seen[length - 1], 1), 0)
        times = np.maximum(state, 1)
        left = np.where(state > 0, LEFT_OVER * times ** -FALL, 1.0)
        found = (1 - left) * counts / times + left * found
    return np.log10(found)


def score_documents(docs: DataFrame, training: Column, longest: int = 3) -> DataFrame:
    """Score every row of ``docs`` under a model of the rows that ``training`` selects.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` takes each token by its own share, ``score`` by the automaton.
    ``n_known`` counts tokens that occur in training.  A null or empty text is its
    end token alone.  Without training rows every token has the same small share.
    Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "scoring", compression="zstd")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("trained"))
    batches = rows.mapInArrow(_token_batches, "ids array<long>, trained array<boolean>, sizes binary, words binary, places binary")
    batches = work.save(batches.withColumn("batch", F.monotonically_increasing_id()))
    # A part has about as many n-grams as two batches.
    parts = 1 + batches.count() // 2
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 56) // parts)

    def counted(length: int) -> DataFrame:
        def ask(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in tables:
                for row in table.to_pylist():
                    tokens, before, sizes = _tokens(row)
                    found, ends, which = _ngrams(tokens, before, length)
                    counts = np.bincount(which, np.repeat(row["trained"], sizes)[ends], len(found)).astype(np.int64)
                    cuts = np.searchsorted(found, edges)
                    ngrams = [_packed_hashes(part) for part in np.split(found, cuts)]
                    counts = [_packed(part) for part in np.split(counts, cuts)]
                    columns = [pa.array(np.full(parts, row["batch"])), pa.array(np.arange(parts)), pa.array(ngrams, pa.binary()), pa.array(counts, pa.binary())]
                    yield pa.record_batch(columns, ["batch", "part", "ngrams", "counts"])

        asked = batches.select("batch", "trained", "sizes", "words", "places").mapInArrow(ask, "batch long, part long, ngrams binary, counts binary")
        return work.save(asked.where("length(ngrams) > 0").groupBy("part").applyInArrow(_counted, "batch long, part long, counts binary, total long, kinds long"))

    # One length after the other, single words last: a step's shuffle files may outlast the next step, and theirs are the smallest.
    answers: list[DataFrame] = []
    for length in range(longest, 0, -1):
        answers.insert(0, counted(length))
        work.release()
    total, kinds = answers[0].agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    work.release()

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        tokens, before, sizes = _tokens(row)
        starts = np.cumsum(sizes) - sizes
        told = sorted(answers.to_pylist(), key=lambda answer: answer["part"])
        seen = []
        for length in range(1, longest + 1):
            _, ends, which = _ngrams(tokens, before, length)
            counts = [_unpacked(answer["counts"]) for answer in told if answer["length"] == length]
            seen.append(np.zeros(len(tokens), np.int64))
            if counts:
                seen[-1][ends] = np.concatenate(counts)[which]
        share = (seen[0] + 0.5) / (total + 0.5 * (kinds + 1))
        scores = token_scores(seen, before, share)
        return pa.table({
            "doc_id": pa.array(row["ids"], pa.int64()), "n_tokens": pa.array(sizes), "n_known": pa.array(np.add.reduceat((seen[0] > 0).astype(np.int64), starts)),
            "base_score": pa.array(np.add.reduceat(np.log10(share), starts)), "score": pa.array(np.add.reduceat(scores, starts)),
        })

    told = reduce(DataFrame.unionByName, [part.select("batch", F.lit(length).alias("length"), "part", "counts") for length, part in enumerate(answers, 1)])
    scored = batches.groupBy("batch").cogroup(told.groupBy("batch")).applyInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; a fifth of the ids is held out from learning."""
    scored = score_documents(read_table(spark, tables_dir, "documents"), ~held_out(5, 1))
    return scored.select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
