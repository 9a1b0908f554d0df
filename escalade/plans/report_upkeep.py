"""The escalation report kept up to date day by day, and what changed in it.

``merge_export_days`` adds the export days that arrived since the last run to a stored
report.  It reads those days only, so a daily run costs a day, not the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escalade.operators.records import latest_per_key, recode_status
from escalade.plans.archive import escalation_archive_write
from escalade.schema import ESCALATION_COLUMNS
from escalade.session import read_table, run_dir
from escalade.sources.exports import export_day_text
from escalade.streaming.tables import AppendTable, KeyedTable, VersionedTable, numbered_folders

REQUEST, VERSION = "SR_Num", "Date_Time_of_Escalation"
CHANGE_COLUMNS = f"{REQUEST} string, latest string, first_day string, changed_day string, changes bigint"
LOGGED_COLUMNS = ("Status", "Priority", "Severity", "Group_Name", "Account")


class StoredReport:
    """The latest rows of every request, when each request changed, and the days merged so far.

    The list of merged days is written last.  A run that fails before leaves batches that the
    next run overwrites, and reads nothing of them.
    """

    def __init__(self, path: str):
        self.rows = VersionedTable(f"{path}/rows", [REQUEST], VERSION)
        self.changes = KeyedTable(f"{path}/changes", [REQUEST])
        self.days = AppendTable(f"{path}/days")

    def merged_days(self, spark: SparkSession) -> list[str]:
        days = self.days.read(spark, spark.createDataFrame([], "export_day string").schema)
        return sorted(r.export_day for r in days.collect())


def _changes(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Change records of the requests in ``new``, brought forward from those stored."""
    days = new.groupBy(REQUEST, "export_day").agg(F.max(VERSION).alias("best"))
    known = days.join(stored, REQUEST, "left")
    earlier = Window.partitionBy(REQUEST).orderBy("export_day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest("latest", F.max("best").over(earlier))
    rose = known.withColumn("rose", F.coalesce(F.col("best") > before, F.lit(True)))
    return rose.groupBy(REQUEST).agg(
        F.greatest(F.max("best"), F.max("latest")).alias("latest"),
        F.least(F.min("first_day"), F.min("export_day")).alias("first_day"),
        F.greatest(F.max("changed_day"), F.max(F.when(F.col("rose"), F.col("export_day")))).alias("changed_day"),
        (F.coalesce(F.max("changes"), F.lit(0)) + F.count_if("rose")).alias("changes"),
    )


def merge_export_days(spark: SparkSession, archive: str, store: str, until: str | None = None) -> list[str]:
    """Merge the archive's export days up to ``until`` that the stored report lacks; return them.

    ``archive`` is a table partitioned by ``export_day``.  Merging a day again changes
    nothing.  A day older than one already merged is refused, as it would rewrite history.
    Rows without a request or an escalation time are left out.
    """
    report = StoredReport(store)
    merged = report.merged_days(spark)
    days = [f"{day:08d}" for day in numbered_folders(spark, archive, "export_day=")]
    new_days = [day for day in days if day not in merged and (until is None or day <= until)]
    if not new_days:
        return []
    if merged and new_days[0] < merged[-1]:
        raise ValueError(f"export day {new_days[0]} arrived after {merged[-1]} was merged; build the report anew")
    run = len(report.days.batches(spark))
    schema = ", ".join(f"{c} string" for c in (*ESCALATION_COLUMNS, "export_day"))
    new = spark.read.schema(schema).parquet(archive).where(F.col("export_day").between(new_days[0], new_days[-1])).dropna(subset=[REQUEST, VERSION])
    stored = report.changes.read(spark, spark.createDataFrame([], CHANGE_COLUMNS).schema, upto=run - 1)
    report.rows.write_batch(latest_per_key(new, REQUEST, VERSION).select(*ESCALATION_COLUMNS), run)
    report.changes.write_batch(_changes(new, stored), run)
    report.days.write_batch(spark.createDataFrame([(day,) for day in new_days], "export_day string"), run)
    return new_days


def request_changes(spark: SparkSession, store: str) -> DataFrame:
    """Per request: its greatest escalation text, its stored rows, and when and how often that text rose."""
    report = StoredReport(store)
    counts = report.rows.read(spark).groupBy(REQUEST).agg(F.count("*").alias("report_rows"))
    return report.changes.read(spark).join(counts, REQUEST).select(
        REQUEST, F.col("latest").alias(VERSION), "report_rows", "first_day", "changed_day", "changes"
    )


def incremental_report_merge_job(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Archive the exports by day, merge them into a stored report in several runs, and tell when each request changed."""
    out = run_dir(spark, "incremental_report_merge")
    archive, store = f"{out}/archive", f"{out}/report"
    escalation_archive_write(read_table(spark, tables_dir, "escalations"), archive)
    days = [f"{day:08d}" for day in numbered_folders(spark, archive, "export_day=")]
    for run in range(1, runs):
        merge_export_days(spark, archive, store, until=days[len(days) * run // runs])
    merge_export_days(spark, archive, store)
    return request_changes(spark, store)


def report_change_log(history: DataFrame, columns: Sequence[str] = LOGGED_COLUMNS) -> DataFrame:
    """Values that differ between a request's latest rows on one export day and on its export day before.

    A day's value is the greatest text among the latest rows exported so far.  Rows are
    reduced to one per request and day first, so a request has at most as many as there are days.
    """
    value = {c: recode_status(c) if c == "Status" else F.col(c) for c in columns}
    rows = history.select(REQUEST, VERSION, export_day_text("source_path").alias("export_day"), F.struct(*[v.alias(c) for c, v in value.items()]).alias("v"))
    rows = rows.dropna(subset=[REQUEST, VERSION, "export_day"])
    greatest = [F.max(f"v.{c}").alias(c) for c in columns]
    days = (
        rows.groupBy(REQUEST, "export_day", VERSION).agg(*greatest)
        .groupBy(REQUEST, "export_day").agg(F.max_by(F.struct(*columns), VERSION).alias("v"), F.max(VERSION).alias("best"))
    )
    in_order = Window.partitionBy(REQUEST).orderBy("export_day")
    days = days.withColumn("latest", F.max("best").over(in_order))
    same_latest = Window.partitionBy(REQUEST, "latest").orderBy("export_day")
    current = [F.max(F.when(F.col("best") == F.col("latest"), F.col(f"v.{c}"))).over(same_latest).alias(c) for c in columns]
    values = days.select(REQUEST, "export_day", *current)
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.lag(c).over(in_order).alias("old_value"), F.col(c).alias("new_value")) for c in columns
    ]
    compared = values.select(REQUEST, "export_day", F.lag("export_day").over(in_order).alias("before"), F.array(*pairs).alias("pairs"))
    return compared.where("before is not null").select(REQUEST, "export_day", F.inline("pairs")).where("not (old_value <=> new_value)")


def report_change_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in the report from one export day to the next, per request and column."""
    return report_change_log(read_table(spark, tables_dir, "escalations"))
