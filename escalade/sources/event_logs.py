"""Log files read as numbered lines: Spark event logs and driver text logs.

An application's event log is one file, or (with rolling enabled) a folder
``eventlog_v2_<app>/`` of files ``events_<k>_<app>``.  ``read_event_log_lines``
gives ``app_id, file_name, line_no, event`` with ``line_no`` counting from 1
across an application's rolled files in order.  ``read_driver_log_lines``
gives ``pipeline, run_id, seq, line`` for driver logs laid out as
``<root>/<pipeline>/<run_id>[.log]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_event_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the event logs below ``path``, numbered per application.

    Lines are numbered within each file by their read order (a rolled file
    is bounded in size, so one file per window task is bounded too); the
    files of one application are then offset by the line counts of the
    files before them, a window over the small per-file count table.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true").text(path)
        .select(F.col("value").alias("event"), F.col("_metadata.file_path").alias("__path"))
        .withColumn("__pos", F.monotonically_increasing_id())
    )
    name = F.regexp_extract(F.col("__path"), r"([^/]+/[^/]+)$", 1)
    base = F.regexp_extract(F.col("__path"), r"([^/]+)$", 1)
    rolled = F.regexp_extract(base, r"^events_(\d+)_(.+)$", 2)
    app = F.when(rolled != "", rolled).otherwise(F.regexp_replace(base, r"\.(inprogress)$", ""))
    index = F.coalesce(F.regexp_extract(base, r"^events_(\d+)_", 1).try_cast("int"), F.lit(0))
    lines = raw.select(
        app.alias("app_id"),
        F.when(rolled != "", name).otherwise(base).alias("file_name"),
        index.alias("__index"),
        "__pos",
        "event",
    )
    within = lines.withColumn(
        "__n", F.row_number().over(Window.partitionBy("app_id", "file_name").orderBy("__pos"))
    )
    sizes = within.groupBy("app_id", "file_name", "__index").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy("app_id").orderBy("__index", "file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(before), F.lit(0)))
    return within.join(offsets.select("app_id", "file_name", "__offset"), ["app_id", "file_name"]).select(
        "app_id", "file_name", (F.col("__offset") + F.col("__n")).cast("bigint").alias("line_no"), "event"
    )


def _numbered(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file path and their 1-based number within the file."""
    raw = (
        spark.read.option("recursiveFileLookup", "true").text(path)
        .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("__path"))
        .withColumn("__pos", F.monotonically_increasing_id())
    )
    return raw.withColumn("__n", F.row_number().over(Window.partitionBy("__path").orderBy("__pos")))


def read_driver_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Driver log lines of ``<root>/<pipeline>/<run_id>[.log]`` files, numbered per run.

    One file holds one run, so numbering is a window over one file, whose
    size the run bounds.
    """
    lines = _numbered(spark, path)
    base = F.regexp_extract(F.col("__path"), r"([^/]+)$", 1)
    parent = F.regexp_extract(F.col("__path"), r"([^/]+)/[^/]+$", 1)
    return lines.select(
        parent.alias("pipeline"),
        F.regexp_replace(base, r"\.log$", "").alias("run_id"),
        F.col("__n").cast("bigint").alias("seq"),
        "line",
    )
