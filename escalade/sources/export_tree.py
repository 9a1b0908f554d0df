"""Reading a tree of dated Avro export files as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.schema import ESCALATION_COLUMNS
from escalade.sources.avro import avro_scan


def export_tree_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every export file below ``root``, with or without ``.avro``, as one table.

    Files are read with the schema stored in them; no partition columns are
    derived from the dated folders (they are not ``key=value`` folders).
    """
    return avro_scan(spark, root, recursive=True).select(*ESCALATION_COLUMNS)


def rows_per_export_file(exports: DataFrame) -> DataFrame:
    """Rows read per export file, named by the ``source_path`` its rows carry."""
    return exports.groupBy("source_path").agg(F.count(F.lit(1)).alias("rows"))
