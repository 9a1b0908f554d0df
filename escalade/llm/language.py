"""Language identification.

Texts become TF-IDF vectors of hashed character n-grams.  A multinomial logistic
regression is trained on them with follow-the-regularised-leader updates, whose
L1 part leaves most weights at zero and whose L2 part keeps the rest small.  A
temperature fitted on documents the training did not see makes the winning
probability an honest confidence.

Document frequencies cover every labelled row.  Only the regression itself is
fitted on a bounded sample, about ``SAMPLE_PER_LANGUAGE`` texts of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.session import read_table

FEATURES = 1 << 14
NGRAM_LENGTHS = (1, 2, 3)
SAMPLE_PER_LANGUAGE = 500
UNDETERMINED = "und"
_PIECE = 1 << 18
_DRAWS = 1_000_003


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of characters occurs in the lower-cased text."""
    counts = np.zeros(FEATURES, np.int64)
    longest = max(NGRAM_LENGTHS)
    for at in range(0, max(1, len(text)), _PIECE):
        # Each piece also sees the characters its last n-grams reach into.
        codes = np.frombuffer(text[at : at + _PIECE + longest - 1].lower().encode("utf-32-le", "replace"), np.uint32)
        last = at + _PIECE >= len(text)
        hashed = np.zeros(len(codes), np.uint32)
        for n in range(1, longest + 1):
            hashed = hashed[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] if n <= len(codes) else hashed[:0]
            if n in NGRAM_LENGTHS and len(hashed):
                own = hashed if last else hashed[:_PIECE]
                mixed = (own ^ (own >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
                counts += np.bincount(mixed >> np.uint32(18), minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    """A trained classifier: languages in order, IDF per feature, weights, bias and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        used = np.flatnonzero(counts)
        values = counts[used] * self.idf[used]
        return (values / np.linalg.norm(values)) @ self.weights[used] + self.bias if len(used) else self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for null or a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        chances = _softmax(self.logits(ngram_counts(text)) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit_regression(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    epochs: int = 5, rate: float = 1.0, smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.002,
) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal multinomial regression over sparse rows ``(features, values)``: weights and bias."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((smoothing + np.sqrt(n[at])) / rate + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = np.append(rows[i][0], FEATURES), np.append(rows[i][1], 1.0)
            w = weights(at)
            miss = _softmax(x @ w)
            miss[labels[i]] -= 1
            slope = x[:, None] * miss
            grown = n[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    tried = np.geomspace(0.05, 20, 200)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-300).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled (text, lang)``; rows with null text or lang are left out.

    Without any labelled row the model knows no language and predicts ``und``.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text IS NOT NULL AND lang IS NOT NULL")

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = 0, np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                held += ngram_counts(text.as_py()) > 0
                rows += 1
        yield pa.record_batch([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(held, rows))], ["feature", "docs"])

    counted = labelled.select("text").mapInArrow(presence, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs")).toPandas()
    frequency = np.zeros(FEATURES + 1)
    frequency[counted.feature] = counted.docs
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    # The sample: distinct texts whose hash lies below a threshold, set by the rows of their
    # language (one number each).  They go to the driver as sparse counts.
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    sizes = [F.lit(x) for row in labelled.groupBy("lang").count().collect() for x in (row.lang, float(row["count"]))]
    if not sizes:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), np.zeros(0))
    drawn = F.pmod("hash", F.lit(_DRAWS)) * F.create_map(*sizes)[F.col("lang")] < per_language * _DRAWS

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [ngram_counts(text.as_py()) for text in batch.column(2)]
            used = [np.flatnonzero(c) for c in counts]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([u.tolist() for u in used], pa.list_(pa.int32())), pa.array([c[u].tolist() for c, u in zip(counts, used)], pa.list_(pa.int64()))], ["lang", "hash", "features", "counts"])

    picked = hashed.where(drawn).dropDuplicates(["lang", "hash"]).select("lang", "hash", "text")
    sample = picked.mapInArrow(sparse, "lang string, hash long, features array<int>, counts array<long>").toPandas().sort_values(["hash", "lang"])
    languages = sorted(sample.lang.unique())
    labels = sample.lang.map({name: i for i, name in enumerate(languages)}).to_numpy()
    rows = []
    for features, counts in zip(sample.features, sample["counts"]):
        values = counts * idf[features]
        rows.append((np.asarray(features), values / (np.linalg.norm(values) or 1)))
    # A fifth calibrates the temperature; then all rows train the final weights.
    part = np.arange(len(rows)) % 5 == 4
    if not part.any():
        return LanguageModel(languages, idf, *fit_regression(rows, labels, len(languages)))
    weights, bias = fit_regression([rows[i] for i in np.flatnonzero(~part)], labels[~part], len(languages))
    unseen = np.array([rows[i][1] @ weights[rows[i][0]] + bias for i in np.flatnonzero(part)])
    temperature = fit_temperature(unseen, labels[part])
    return LanguageModel(languages, idf, *fit_regression(rows, labels, len(languages)), temperature)


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """A struct ``(lang, score)`` per text, for use in ``select`` and ``withColumn``."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predict(F.col(text).cast("string") if isinstance(text, str) else text)


def identify_languages(docs: DataFrame, training: Column | None = None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, learned from its own ``lang`` column.

    ``training`` restricts the rows to learn from.  Only the text is used to predict.
    """
    labelled = docs if training is None else docs.where(training)
    found = language_of("text", fit_language_model(labelled))
    return docs.select("doc_id", found.alias("found")).select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def held_out(modulus: int, remainder: int) -> Column:
    """Whether CRC-32 of the id's text leaves ``remainder``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus == remainder


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, ~held_out(4, 2))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
