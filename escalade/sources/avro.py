"""Avro export files.

Spark's Avro reader ships as a separate module.  Clusters that load it by
package accept the short name ``avro``; where only the classes are on the
class path, the file-format class name works as well.  ``avro_format``
picks whichever the session accepts, once per session.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

AVRO_SHORT_NAME = "avro"
AVRO_CLASS_NAME = "org.apache.spark.sql.avro.AvroFileFormat"

_resolved: dict[int, str] = {}


def avro_format(spark: SparkSession) -> str:
    """Return a data source name the session can use for Avro."""
    key = id(spark.sparkContext)
    if key not in _resolved:
        probe = f"/nonexistent-{uuid.uuid4().hex}"
        try:
            spark.read.format(AVRO_SHORT_NAME).schema("x string").load(probe)
            _resolved[key] = AVRO_SHORT_NAME
        except Exception as exc:
            missing = "Failed to find data source" in str(exc) or "DATA_SOURCE_NOT_FOUND" in str(exc)
            _resolved[key] = AVRO_CLASS_NAME if missing else AVRO_SHORT_NAME
    return _resolved[key]


def avro_scan(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    recursive: bool = False,
    glob: str | None = None,
) -> DataFrame:
    """Read Avro files or folders with the schema embedded in the files.

    Files are read whatever their extension; ``glob`` narrows the file
    names read, ``recursive=True`` reads a whole tree (no partition
    discovery), and ``schema`` replaces the embedded schema.
    """
    reader = spark.read.format(avro_format(spark))
    if schema is not None:
        reader = reader.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths)


def dated_export_glob(root: str, folder: str, day: str, suffix: str) -> str:
    """Path glob for one day's export files of one suffix.

    ``<root>/<folder>/<yyyyMMdd>/*<suffix>``: the glob must match the whole
    file name, so ``_XFR`` does not select ``..._XFR_FINAL`` files and names
    ending in ``.avro`` match neither suffix.
    """
    if not (len(day) == 8 and day.isdigit()):
        raise ValueError(f"export day must be yyyyMMdd, got {day!r}")
    if any(ch in suffix for ch in "*?[]{}/"):
        raise ValueError(f"suffix must be plain text, got {suffix!r}")
    return f"{root.rstrip('/')}/{folder}/{day}/*{suffix}"


def avro_scan_dated(
    spark: SparkSession,
    root: str,
    day: str,
    suffix: str,
    folder: str = "support.escalation_report",
    schema: StructType | str | None = None,
    empty_schema: StructType | None = None,
) -> DataFrame:
    """Read one day's export files of one suffix; only those files are listed and read.

    A day without such files gives an empty table of ``empty_schema`` when
    one is given (a missing export is then a day without rows), and an
    error otherwise.
    """
    try:
        return avro_scan(spark, dated_export_glob(root, folder, day, suffix), schema=schema)
    except AnalysisException as exc:
        if empty_schema is not None and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], empty_schema)
        raise


def avro_write(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame as Avro files (no explicit codec: the session default)."""
    df.write.format(avro_format(df.sparkSession)).mode(mode).save(path)
