"""Data-quality audits and path-derived facts of the exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.functions.timestamps import (
    DAY_FIRST,
    cleaned_date,
    parse_compact_timestamp,
    parse_date,
    parse_month_first_date,
    local_timestamp,
    strip_backslashes,
)
from escalade.schema import ESCALATION_COLUMNS
from escalade.session import read_table
from escalade.sources.catalog import view_name_column
from escalade.sources.exports import export_day, export_day_text, export_suffix, file_stamp_time


def _escalations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "escalations")


def row_digest(columns) -> Column:
    """SHA-256 of a row's canonical JSON text: equal exactly when the rows are equal.

    Field names are written with their values, so NULL, empty text and
    shifted values never encode alike; a collision of the 256-bit digest
    is not a practical concern.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def duplicate_export_rows(history: DataFrame) -> DataFrame:
    """Rows, distinct rows (over all 48 columns, NULL equal to NULL) and repeats per export day.

    Rows are compared by a 256-bit content digest, so only the export day
    and 32 bytes per row cross the shuffle instead of rows with descriptions
    thousands of words long; map-side partial counts collapse repeats first.
    """
    per_row = (
        history.select(
            export_day_text(F.col("source_path")).alias("export_day"),
            row_digest(ESCALATION_COLUMNS).alias("__digest"),
        )
        .groupBy("export_day", "__digest")
        .agg(F.count(F.lit(1)).alias("__copies"))
    )
    return (
        per_row.groupBy("export_day")
        .agg(F.sum("__copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
    )


def duplicate_export_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-exported duplicate rows per export day, compared over all 48 columns."""
    return duplicate_export_rows(_escalations(spark, tables_dir))


def export_day_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows and distinct requests per export day and file suffix."""
    return (
        _escalations(spark, tables_dir)
        .select(
            export_day_text(F.col("source_path")).alias("export_day"),
            export_suffix(F.col("source_path")).alias("suffix"),
            "source_path", "SR_Num",
        )
        .groupBy("export_day", "suffix")
        .agg(
            F.countDistinct("source_path").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("SR_Num").alias("requests"),
        )
    )


# Parse rule per audited column: the strict readers the report and jobs use.
def _rules():
    def sql_time(c: str):
        return local_timestamp(strip_backslashes(F.col(c)))

    return {
        "Closed": sql_time("Closed"),
        "SAM_Approved_Date": sql_time("SAM_Approved_Date"),
        "Customer_Closed_Date": sql_time("Customer_Closed_Date"),
        "SR_Created_Date": sql_time("SR_Created_Date"),
        "Date_Time_of_Escalation": sql_time("Date_Time_of_Escalation"),
        "Last_Activity_Date": parse_month_first_date(F.col("Last_Activity_Date")),
        "Targeted_Fix": parse_date(F.col("Targeted_Fix"), DAY_FIRST),
    }


def timestamp_parse_failures(history: DataFrame) -> DataFrame:
    """Per time column: NULL values, values the column's rule cannot read, and readable values.

    One pass computes all counts in a single aggregate; the one-row
    result is then turned into one row per column.
    """
    rules = _rules()
    aggs = []
    for i, (name, parsed) in enumerate(rules.items()):
        raw = F.col(name)
        aggs += [
            F.count_if(raw.isNull()).alias(f"n{i}"),
            F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"f{i}"),
            F.count_if(parsed.isNotNull()).alias(f"p{i}"),
        ]
    stacked = ", ".join(f"'{name}', n{i}, f{i}, p{i}" for i, name in enumerate(rules))
    return history.agg(*aggs).selectExpr(
        f"stack({len(rules)}, {stacked}) AS (column_name, null_values, failed_values, parsed_values)"
    )


def timestamp_parse_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per time column: NULL, unreadable and readable values under that column's rule."""
    return timestamp_parse_failures(_escalations(spark, tables_dir))


def export_view_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view name each distinct export path registers under."""
    paths = _escalations(spark, tables_dir).select("source_path").distinct()
    return paths.select("source_path", view_name_column(F.col("source_path")).alias("view_name"))


def export_file_stamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export day (folder) and exact file time (17-digit stamp) of every export file."""
    paths = _escalations(spark, tables_dir).select("source_path").distinct()
    return paths.select(
        "source_path",
        export_day(F.col("source_path")).alias("export_day"),
        file_stamp_time(F.col("source_path")).alias("file_time"),
    )


def app_start_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start time of each application from the 14-digit stamp in its id ``app-<stamp>-<n>``."""
    apps = read_table(spark, tables_dir, "spark_event_lines").select("app_id").distinct()
    stamp = F.regexp_extract(F.col("app_id"), r"app-([^-]*)", 1)
    return apps.select("app_id", parse_compact_timestamp(stamp).alias("started_at"))


def late_export_rows(history: DataFrame, grace_days: int = 1) -> DataFrame:
    """Per export day: rows, rows with a readable escalation date, rows exported late, longest lag.

    A row is late when its export day is more than ``grace_days`` after
    the date of its cleaned escalation time: re-exports and backfills that
    a daily report would otherwise attribute to the wrong day.
    """
    day = export_day(F.col("source_path"))
    escalated = cleaned_date(F.col("Date_Time_of_Escalation"))
    lag = F.datediff(day, escalated)
    rows = history.select(export_day_text(F.col("source_path")).alias("export_day"), lag.alias("lag"))
    return rows.groupBy("export_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("lag").alias("dated_rows"),
        F.count_if(F.col("lag") > F.lit(grace_days)).alias("late_rows"),
        F.max("lag").alias("max_lag_days"),
    )


def late_export_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export day, rows exported more than a day after their escalation."""
    return late_export_rows(_escalations(spark, tables_dir))
