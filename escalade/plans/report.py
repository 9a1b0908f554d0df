"""The escalation report: the latest escalation of every service request with
its notes, cleaned times, recoded status and an audit stamp (53 columns).

Plan shape: the latest rows are chosen with a ranking window whose partial
limit runs before the shuffle (see ``latest_per_key``); the surviving rows
keep their salt for the notes join, so a request with very many latest rows
stays spread over several tasks.  All cleaning is built-in expressions in one
projection.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.functions.timestamps import audit_timestamp, clean_timestamp, parse_month_first_date
from escalade.operators.records import SALT_BUCKETS, fill_defaults, latest_per_key, left_enrich, recode_status
from escalade.operators.skew import replicate_dimension
from escalade.schema import CLEANED_TIME_COLUMNS, ESCALATION_SCHEMA, NOTE_DEFAULTS, REPORT_COLUMNS
from escalade.session import read_table
from escalade.sources.avro import avro_scan_dated
from escalade.sources.catalog import temp_view


@dataclass(frozen=True)
class ReportSpec:
    """The role of each report column."""

    key: str = "SR_Num"
    version: str = "Date_Time_of_Escalation"
    cleaned: tuple[str, ...] = CLEANED_TIME_COLUMNS
    status: str = "Status"
    note_defaults: dict = field(default_factory=lambda: dict(NOTE_DEFAULTS))
    audit: str = "Updated_Datetime"
    columns: tuple[str, ...] = REPORT_COLUMNS


DEFAULT_SPEC = ReportSpec()


def escalation_report(
    history: DataFrame,
    notes: DataFrame,
    spec: ReportSpec = DEFAULT_SPEC,
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """Build the report from raw export rows and notes documents.

    * latest rows: per key, every row whose raw version text is the
      greatest (ties and repeated rows stay; NULL keys and versions drop);
    * notes: left join on the exact key, one row per matching document;
    * cleaned times: backslashes removed, strict ``yyyy-MM-dd HH:mm:ss``,
      else NULL;
    * status: ``Closed`` only for the exact text, else ``Opened``;
    * note defaults: NULL becomes ``''`` or ``'NA'``;
    * audit stamp: ``as_of`` or the query's start time.
    """
    latest = latest_per_key(history, spec.key, spec.version, salt_col="__salt")
    copies = replicate_dimension(notes.select(spec.key, *spec.note_defaults), SALT_BUCKETS, "__salt")
    enriched = left_enrich(latest, copies, [spec.key, "__salt"], list(spec.note_defaults))
    enriched = fill_defaults(enriched, spec.note_defaults)
    derived = {name: clean_timestamp(F.col(name)) for name in spec.cleaned}
    derived[spec.status] = recode_status(F.col(spec.status))
    derived[spec.audit] = audit_timestamp(as_of)
    return enriched.select(
        *[derived[c].alias(c) if c in derived else F.col(c) for c in spec.columns]
    )


def escalation_report_job(
    spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Report over the escalation and notes tables of ``tables_dir``.

    Both inputs are registered as SQL views (``escalations``,
    ``request_notes``) so analysts can query the same inputs the report used.
    """
    temp_view(read_table(spark, tables_dir, "escalations"), "escalations")
    temp_view(read_table(spark, tables_dir, "request_notes"), "request_notes")
    return escalation_report(spark.table("escalations"), spark.table("request_notes"), as_of=as_of)


def daily_export_report(
    spark: SparkSession,
    export_root: str,
    notes: DataFrame,
    day: str,
    suffix: str = "_XFR_FINAL",
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """The report over one day's export files of one suffix under ``export_root``.

    Only that day's folder is listed, and only files whose names end with
    ``suffix`` are read.
    """
    history = avro_scan_dated(spark, export_root, day, suffix, empty_schema=ESCALATION_SCHEMA)
    return escalation_report(history, notes, as_of=as_of)


def last_activity(history: DataFrame, sr: str, key: str = "SR_Num", column: str = "Last_Activity_Date") -> DataFrame:
    """Latest activity date of one request, reading month-first text as dates.

    The filter reaches the scan; no sort is needed before the maximum.
    """
    return (
        history.where(F.col(key) == F.lit(sr))
        .groupBy(key)
        .agg(F.max(parse_month_first_date(F.col(column))).alias(column))
    )


def last_activity_job(spark: SparkSession, tables_dir: str, sr: str = "1-1950000017") -> DataFrame:
    """Latest month-first activity date of one request (default the hot request)."""
    return last_activity(read_table(spark, tables_dir, "escalations"), sr)
