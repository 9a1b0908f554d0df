"""Document collections (the request-notes store) read as tables.

A live collection is read through the MongoDB Spark connector when its jar
is on the class path; an exported collection (one JSON document per line)
is read with ``read.json``.  Both take a declared schema so that fields
missing from a document read as NULL instead of shifting the inferred schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

NOTES_FIELDS = (
    "_id",
    "SR_Num",
    "Functional_Area",
    "Root_Cause",
    "Owner",
    "Dev_Team_Info",
    "Support_Team_Info",
    "Last_Modified",
)

NOTES_SCHEMA = StructType([StructField(name, StringType(), True) for name in NOTES_FIELDS])


def document_scan(
    spark: SparkSession,
    uri: str,
    collection: str,
    schema: StructType | None = NOTES_SCHEMA,
) -> DataFrame:
    """Read a MongoDB collection through the connector (``format("mongodb")``).

    Raises a clear error when the connector is not installed.
    """
    reader = spark.read.format("mongodb").option("connection.uri", uri).option(
        "collection", collection
    )
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load()
    except Exception as exc:
        if "mongodb" in str(exc).lower() and "data source" in str(exc).lower():
            raise RuntimeError(
                "the MongoDB Spark connector is not on the class path; "
                "read an exported collection with json_document_scan instead"
            ) from exc
        raise


def json_document_scan(
    spark: SparkSession, path: str, schema: StructType | None = NOTES_SCHEMA
) -> DataFrame:
    """Read exported documents, one JSON object per line, with a declared schema.

    Missing fields become NULL; empty strings, ``NA``, spaces and Unicode
    are kept as written.  Malformed lines give all-NULL rows (permissive mode).
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_document_write(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON documents; NULL fields are left out of each document."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)
