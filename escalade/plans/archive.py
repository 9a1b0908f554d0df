"""Archives of raw export rows: one partitioned by export day, one that serves lookups by request and by day alike."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from escalade.schema import ESCALATION_COLUMNS
from escalade.session import read_table, run_dir
from escalade.sources.exports import export_day_text
from escalade.sources.tables import table_write


def escalation_archive_write(history: DataFrame, path: str) -> DataFrame:
    """Write every row partitioned by ``export_day``, replacing any earlier run, and read it back.

    A rebalance on the day before the write gives each task few day
    folders; adaptive planning splits a large day over several tasks and
    merges small ones, so files stay near the advisory partition size.
    """
    rows = history.select(*ESCALATION_COLUMNS).withColumn(
        "export_day", export_day_text(F.col("source_path"))
    )
    table_write(rows.hint("rebalance", "export_day"), path, mode="overwrite", partition_by=["export_day"])
    schema = StructType(
        [StructField(c, StringType(), True) for c in ESCALATION_COLUMNS]
        + [StructField("export_day", StringType(), True)]
    )
    return history.sparkSession.read.schema(schema).parquet(path)


def escalation_archive_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every export row partitioned by export day; another write to the same path replaces the archive."""
    path = run_dir(spark, "escalation_archive")
    return escalation_archive_write(read_table(spark, tables_dir, "escalations"), path)


def clustered_archive_write(history: DataFrame, path: str, files: int = 64) -> DataFrame:
    """Write every row into about ``files`` files, each with a range of requests and of export days.

    Requests are cut into as many stripes as the root of ``files``, with equally many rows
    each, and every stripe is cut by day.  A lookup by either then meets about that many
    files.  A list of the files and their ranges is kept beside them, so that a lookup
    opens no others.  Another write to the same path replaces the archive.
    """
    rows = history.select(*ESCALATION_COLUMNS, export_day_text("source_path").alias("export_day"))
    stripes = rows.select("SR_Num").repartitionByRange(max(1, math.isqrt(files)), "SR_Num").groupBy(F.spark_partition_id()).agg(F.min("SR_Num").alias("first"))
    firsts = [r["first"] for r in stripes.collect() if r["first"] is not None]
    stripe = sum((F.coalesce(F.col("SR_Num") >= first, F.lit(False)).cast("int") for first in firsts), F.lit(0))
    table_write(rows.withColumn("stripe", stripe).repartitionByRange(files, "stripe", "export_day", "SR_Num").drop("stripe"), path, mode="overwrite")
    spark = history.sparkSession
    archive = spark.read.schema(rows.schema).parquet(path)
    ranges = archive.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in LOOKUPS.values() for f in (F.min, F.max)])
    table_write(ranges.coalesce(1), f"{path}/_ranges", mode="overwrite")
    return archive


#: What an archive can be looked up by, and the column that holds it.
LOOKUPS = {"request": "SR_Num", "day": "export_day"}


def archive_lookup(spark: SparkSession, path: str, by: str, value: str) -> DataFrame:
    """Rows of a clustered archive with one request or export day; only files whose range includes it are opened."""
    column = LOOKUPS[by]
    ranges = spark.read.parquet(f"{path}/_ranges").where((F.col(f"min_{column}") <= value) & (F.col(f"max_{column}") >= value))
    archive = spark.read.schema(", ".join(f"{c} string" for c in (*ESCALATION_COLUMNS, "export_day")))
    files = [r.file for r in ranges.select("file").collect()]
    return (archive.parquet(*files) if files else spark.createDataFrame([], archive.parquet(path).schema)).where(F.col(column) == value)


def clustered_archive_lookups(spark: SparkSession, path: str) -> DataFrame:
    """For every request and export day, its rows and how many of the archive's files a lookup opens.

    The ranges, one per file, are used as literals; their number is the one asked for when writing.
    """
    ranges = spark.read.parquet(f"{path}/_ranges").collect()
    archive = spark.read.parquet(path)

    def lookups(by: str, column: str) -> DataFrame:
        bounds = [(r[f"min_{column}"], r[f"max_{column}"]) for r in ranges if r[f"min_{column}"] is not None]
        held = F.array(*[F.struct(F.lit(low).alias("low"), F.lit(high).alias("high")) for low, high in bounds])
        counts = archive.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
        opened = F.size(F.filter(held, lambda file: (file["low"] <= F.col("value")) & (file["high"] >= F.col("value"))))
        return counts.select(F.lit(by).alias("lookup"), "value", "rows", opened.cast("bigint").alias("files"), F.lit(len(ranges)).cast("bigint").alias("archive_files"))

    return lookups("request", LOOKUPS["request"]).unionByName(lookups("day", LOOKUPS["day"]))


def clustered_archive_lookups_job(spark: SparkSession, tables_dir: str, files: int = 64) -> DataFrame:
    """Archive the exports for lookups by request or day, and show how many files each opens."""
    path = run_dir(spark, "clustered_archive")
    clustered_archive_write(read_table(spark, tables_dir, "escalations"), path, files)
    return clustered_archive_lookups(spark, path)
