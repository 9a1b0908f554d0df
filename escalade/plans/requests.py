"""Row-level and per-request views of the escalation exports and notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.functions.timestamps import (
    cleaned_date,
    clean_timestamp,
    day_first_epoch,
    epoch_to_date,
    render_canonical,
    parse_compact_timestamp,
    parse_month_first_date,
)
from escalade.operators.records import (
    add_constant_columns,
    fill_defaults,
    group_max,
    group_max_date,
    latest_per_key,
    recode_status,
)
from escalade.operators.skew import hot_key_salted_join
from escalade.schema import CLEANED_TIME_COLUMNS, ESCALATION_COLUMNS, NOTE_DEFAULTS
from escalade.session import read_table

NOTE_FIELDS = ("_id", "Functional_Area", "Root_Cause", "Owner", "Dev_Team_Info", "Support_Team_Info")


def _escalations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "escalations")


def request_history(history: DataFrame, sr: str) -> DataFrame:
    """Every export row of one request (exact key), repeated rows included."""
    return history.where(F.col("SR_Num") == F.lit(sr))


def request_history_job(spark: SparkSession, tables_dir: str, sr: str = "1-1950000017") -> DataFrame:
    """Every export row of one request, for inspecting its escalation history."""
    return request_history(_escalations(spark, tables_dir), sr)


def escalation_row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of export rows, repeated rows and NULL keys included."""
    return _escalations(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))


def text_max_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest raw activity text per request, compared as text (NULL key is a group)."""
    return group_max(_escalations(spark, tables_dir), "SR_Num", "Last_Activity_Date", "max_text")


def latest_activity_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest month-first activity date per request (NULL key is a group)."""
    return group_max_date(_escalations(spark, tables_dir), "SR_Num", "Last_Activity_Date")


def sort_desc(df: DataFrame, key: str, tiebreak: bool = True) -> DataFrame:
    """Global descending sort on ``key``, NULLs last.

    Rows with equal keys may come in any order, so a row hash breaks ties:
    the range partitioner can then split one hot key over many sort tasks
    instead of sorting all of its rows in one.
    """
    order = [F.col(key).desc_nulls_last()]
    if tiebreak:
        order.append(F.xxhash64(*[F.col(c) for c in df.columns]))
    return df.orderBy(*order)


def escalations_sorted_desc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All export rows in descending request-key order, NULL keys last."""
    return sort_desc(_escalations(spark, tables_dir), "SR_Num")


def preview(df: DataFrame, n: int, order_by: list) -> DataFrame:
    """First ``n`` rows under a total order: a bounded top-k, not a full sort."""
    return df.orderBy(*order_by).limit(n)


def top_requests_preview_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by descending key, escalation time and path, as a preview shows them."""
    rows = _escalations(spark, tables_dir).select(
        "SR_Num", "Date_Time_of_Escalation", "Status", "source_path"
    )
    order = [
        F.col("SR_Num").desc_nulls_last(),
        F.col("Date_Time_of_Escalation").desc_nulls_last(),
        F.col("source_path").asc(),
    ]
    return preview(rows, n, order)


def latest_escalation_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at their request's greatest raw escalation text, ties included."""
    return latest_per_key(_escalations(spark, tables_dir), "SR_Num", "Date_Time_of_Escalation")


def notes_enrichment(history: DataFrame, notes: DataFrame, buckets: int = 10, share: float = 0.01) -> DataFrame:
    """Every export row with the raw note fields of its request (left join, exact key).

    The hot request keys are salted so that no join task receives a hot
    key's rows alone; the rows equal the plain left join.
    """
    fact = history.select("SR_Num", "Date_Time_of_Escalation", "source_path")
    dim = notes.select("SR_Num", *NOTE_FIELDS)
    return hot_key_salted_join(fact, dim, "SR_Num", buckets=buckets, share=share, how="left").select(
        "SR_Num", "Date_Time_of_Escalation", "source_path", *NOTE_FIELDS
    )


def notes_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row with its request's raw note fields; unmatched rows kept."""
    return notes_enrichment(_escalations(spark, tables_dir), read_table(spark, tables_dir, "request_notes"))


def hot_key_salted_notes_join_job(
    spark: SparkSession, tables_dir: str, share: float = 0.01, buckets: int = 10
) -> DataFrame:
    """The notes left join with only the hot request keys salted; rows equal the plain join."""
    return notes_enrichment(
        _escalations(spark, tables_dir), read_table(spark, tables_dir, "request_notes"),
        buckets=buckets, share=share,
    )


def status_recode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw status next to the report's two-valued status (Closed or Opened)."""
    return _escalations(spark, tables_dir).select(
        "SR_Num", "Status", recode_status(F.col("Status")).alias("Report_Status")
    )


def notes_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes documents with missing fields replaced by the report's defaults."""
    notes = read_table(spark, tables_dir, "request_notes")
    return fill_defaults(notes, NOTE_DEFAULTS).select("_id", "SR_Num", *NOTE_DEFAULTS)


def constant_columns_job(spark: SparkSession, tables_dir: str, spec: str = "ipValue|0,newcol|''") -> DataFrame:
    """Every account row with literal text columns added from a ``name|value`` spec."""
    return add_constant_columns(read_table(spark, tables_dir, "accounts"), spec)


def escalation_time_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six export time columns cleaned to uniform ``yyyy-MM-dd HH:mm:ss`` text."""
    return _escalations(spark, tables_dir).select(
        "SR_Num", "source_path", *[clean_timestamp(F.col(c)).alias(c) for c in CLEANED_TIME_COLUMNS]
    )


def escalation_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date of every row's cleaned escalation time."""
    return _escalations(spark, tables_dir).select(
        "SR_Num", "source_path", cleaned_date(F.col("Date_Time_of_Escalation")).alias("escalation_date")
    )


def activity_dates_month_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's month-first activity text read as a date (never day-first)."""
    return _escalations(spark, tables_dir).select(
        "SR_Num", "Last_Activity_Date",
        parse_month_first_date(F.col("Last_Activity_Date")).alias("activity_date"),
    )


def targeted_fix_epochs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-first target-fix dates as Unix seconds of UTC midnight, and back as dates."""
    epoch = day_first_epoch(F.col("Targeted_Fix"))
    return _escalations(spark, tables_dir).select(
        "SR_Num", "Targeted_Fix", epoch.alias("fix_epoch"), epoch_to_date(epoch).alias("fix_date")
    )


def escalation_time_renderings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned escalation time rendered in the three patterns exports and reports use."""
    cleaned = clean_timestamp(F.col("Date_Time_of_Escalation"))
    return _escalations(spark, tables_dir).select(
        "SR_Num", "source_path",
        render_canonical(cleaned, "MM-yyyy-dd HH").alias("month_year_day"),
        render_canonical(cleaned, "yyyyMMddHHmmss").alias("compact"),
        render_canonical(cleaned, "yyyy-MM-dd HH:mm:ss").alias("readable"),
    )


def note_modified_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each notes document's compact 14-digit modification stamp read as a UTC instant."""
    notes = read_table(spark, tables_dir, "request_notes")
    return notes.select(
        "_id", "Last_Modified", parse_compact_timestamp(F.col("Last_Modified")).alias("modified_at")
    )
