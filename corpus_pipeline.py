"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it kept, written as Parquet, and all but the
last return the columns of ``documents``.  ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.llm.decontamination import contained_items
from escalade.llm.language import UNDETERMINED, fit_language_model, language_of
from escalade.llm.line_dedup import dedup_lines
from escalade.llm.mixing import mix
from escalade.llm.simhash import drop_near_duplicates
from escalade.llm.tables import Workspace
from escalade.session import read_table

#: Below this confidence no language is accepted.  Short clean texts stay well above it.
MIN_LANGUAGE_CONFIDENCE = 0.3


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters and null texts go."""
    found = language_of("text", fit_language_model(docs))
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= MIN_LANGUAGE_CONFIDENCE))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with lines that occurred before removed from their texts."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return docs.where(F.size(contained_items(F.col("text"), read_table(spark, sf_dir, "benchmark"))) == 0)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: documents it takes, with the number of repeats that brings each source to its share."""
    return mix(docs, carry=("text", "lang")).where("repeats > 0")


STAGES = [
    ("language identification", identified),
    ("line dedup", without_repeated_lines),
    ("near-duplicate documents", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir))
    return docs
