"""Table writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def table_write(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Store a result; Parquet by default.

    ``mode="overwrite"`` replaces the table at ``path`` (Spark removes the
    old files as part of the write), so a rerun leaves no duplicate rows.
    """
    writer = df.write.format(format).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
