"""Recurring messages in driver logs, found without knowing their patterns.

Lines are sorted into a tree: by their number of words, then word by word through the
first few, which name the level, the component and the action.  Words with digits are values,
and so are words at a place that takes very many.  Within a leaf of the tree, a template
keeps the words that all lines share.  Only words per place and leaf are compared, so what
is shuffled depends on the number of different messages, not on the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escalade.session import read_table

VALUE = "<*>"
_TIME = r"^\d\d/\d\d/\d\d \d\d:\d\d:\d\d "


def _words(line: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(line, _TIME, ""), r"\s+"), lambda word: word != "")


def _leaves(heads: DataFrame, depth: int, max_words: int) -> DataFrame:
    """Each distinct ``head`` with the ``leaf`` it belongs to; places with over ``max_words`` words hold values."""
    heads = heads.withColumn("leaf", F.slice("head", 1, 1))
    for place in range(1, depth + 1):
        kinds = F.approx_count_distinct(F.get("head", place)).over(Window.partitionBy("leaf"))
        heads = heads.withColumn("word", F.when(kinds > max_words, F.lit(VALUE)).otherwise(F.get("head", place)))
        heads = heads.withColumn("leaf", F.when(F.col("word").isNull(), F.col("leaf")).otherwise(F.array_append("leaf", F.col("word"))))
    return heads.select("head", "leaf")


def log_templates(lines: DataFrame, depth: int = 3, max_words: int = 100) -> DataFrame:
    """One row per template of ``run_id, seq, line`` rows, with its lines and the runs they came from.

    A line matches its template in all words but ``<*>``, which stands for any one word.
    Rows equal in run and number are one line.
    """
    words = lines.select("run_id", "seq", _words(F.col("line")).alias("words"))
    first = F.transform(F.slice("words", 1, depth), lambda word: F.when(word.rlike(r"\d"), F.lit(VALUE)).otherwise(word))
    words = words.withColumn("head", F.concat(F.array(F.size("words").cast("string")), first))
    places = words.select("head", F.posexplode_outer("words").alias("place", "word")).groupBy("head", "place").agg(F.min("word").alias("least"), F.max("word").alias("most"))
    leaves = _leaves(words.select("head").distinct(), depth, max_words)
    shared = places.join(leaves, "head").groupBy("leaf", "place").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    text = F.when(F.col("least") == F.col("most"), F.col("least")).otherwise(F.lit(VALUE))
    in_order = F.array_sort(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", text.alias("word")))))
    templates = shared.groupBy("leaf").agg(F.array_join(in_order["word"], " ").alias("template"))
    counts = (
        words.select("run_id", "seq", "head").dropDuplicates(["run_id", "seq"]).groupBy("head", "run_id").count()
        .join(leaves, "head").groupBy("leaf").agg(F.sum("count").alias("lines"), F.countDistinct("run_id").alias("runs"))
    )
    return templates.join(counts, "leaf").select("template", "lines", "runs")


def log_templates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring messages of the driver logs, with how often each occurs."""
    return log_templates(read_table(spark, tables_dir, "job_log_lines"))
