"""Requests and days open per account for any period, from small stored summaries.

Export rows are summarised once, per account and day of escalation.  Distinct requests are
kept as sketches and days open as counts per value, which both add up over any days, so a
period is answered without the exports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escalade.functions.text import decimal_number
from escalade.functions.timestamps import cleaned_date
from escalade.session import read_table, run_dir
from escalade.sources.exports import export_day_text
from escalade.streaming.tables import AppendTable

#: Log2 of the registers of a sketch.  Its standard error is 0.8%.
SKETCH_SIZE = 14

MONTHS = [("2024-01-01", "2024-01-31"), ("2024-02-01", "2024-02-29"), ("2024-03-01", "2024-03-31"),
          ("2024-04-01", "2024-04-30"), ("2024-05-01", "2024-05-31"), ("2024-06-01", "2024-06-30")]
DEFAULT_PERIODS = [*MONTHS, ("2024-01-01", "2024-06-30")]


def add_exports(new: DataFrame, store: str, batch_id: int) -> None:
    """Summarise export rows that arrived together; the same ``batch_id`` again replaces them.

    Rows without a readable escalation date are left out.
    """
    rows = new.select(cleaned_date("Date_Time_of_Escalation").alias("day"), "Account", "SR_Num", decimal_number("Days_Open").alias("days_open")).where("day is not null")
    per_day = rows.groupBy("day", "Account").agg(F.count("*").alias("rows"), F.hll_sketch_agg("SR_Num", SKETCH_SIZE).alias("requests"))
    AppendTable(f"{store}/accounts").write_batch(per_day, batch_id)
    values = rows.where("days_open is not null").groupBy("day", "Account", "days_open").agg(F.count("*").alias("n"))
    AppendTable(f"{store}/days_open").write_batch(values, batch_id)


def period_summaries(spark: SparkSession, store: str, periods: Sequence[tuple[str, str]] = DEFAULT_PERIODS) -> DataFrame:
    """Per period and account: rows, an estimate of its requests, and its median days open.

    Periods are pairs of first and last day and may overlap.  The median is a value that
    occurs; it is null when no row has a number.
    """
    bounds = F.array(*[F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day")) for a, b in periods])
    holding = F.explode(F.filter(bounds, lambda p: F.col("day").between(p["first_day"], p["last_day"]))).alias("period")
    group = ["period", "Account"]
    totals = AppendTable(f"{store}/accounts").read(spark).select("*", holding).groupBy(*group).agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("requests")).alias("est_requests")
    )
    values = AppendTable(f"{store}/days_open").read(spark).select("*", holding).groupBy(*group, "days_open").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*group)
    upto = values.select(*group, "days_open", F.sum("n").over(whole.orderBy("days_open")).alias("upto"), F.sum("n").over(whole).alias("all"))
    medians = upto.where("2 * upto >= all").groupBy(F.col("period").alias("p"), F.col("Account").alias("a")).agg(F.min("days_open").alias("median_days_open"))
    same = (F.col("period") == F.col("p")) & F.col("Account").eqNullSafe(F.col("a"))
    return totals.join(medians, same, "left").select("period.*", "Account", "rows", "est_requests", "median_days_open")


def account_period_summaries_job(spark: SparkSession, tables_dir: str, periods: Sequence[tuple[str, str]] = DEFAULT_PERIODS) -> DataFrame:
    """Summarise the exports, add the last export day as a batch of its own, and answer all periods."""
    store = run_dir(spark, "account_summaries")
    history = read_table(spark, tables_dir, "escalations").withColumn("export_day", export_day_text("source_path"))
    last = history.agg(F.max("export_day")).first()[0]
    is_last = F.col("export_day").eqNullSafe(F.lit(last))
    add_exports(history.where(~is_last), store, 0)
    add_exports(history.where(is_last), store, 1)
    return period_summaries(spark, store, periods)
