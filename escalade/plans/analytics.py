"""Service-desk analytics over the escalation exports and the account master."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.functions.text import decimal_number
from escalade.functions.timestamps import cleaned_date, hours_between, strip_backslashes, utc_timestamp
from escalade.operators.hierarchy import resolve_roots
from escalade.operators.records import latest_per_key
from escalade.operators.skew import salted_join
from escalade.session import read_table

# Business span of the exports.
SPAN_START = _dt.date(2024, 1, 1)
SPAN_END = _dt.date(2024, 6, 30)


def _escalations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "escalations")


def open_backlog_by_region(history: DataFrame) -> DataFrame:
    """Open and total requests per raw Region text, judged on each request's latest rows.

    A request whose tied latest rows differ in Region counts in each.
    """
    latest = latest_per_key(
        history.select("SR_Num", "Date_Time_of_Escalation", "Region", "Status"),
        "SR_Num", "Date_Time_of_Escalation",
    )
    is_open = F.col("Status").isNull() | (F.col("Status") != F.lit("Closed"))
    return latest.groupBy("Region").agg(
        F.countDistinct("SR_Num").alias("requests"),
        F.countDistinct(F.when(is_open, F.col("SR_Num"))).alias("open_requests"),
    )


def open_backlog_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and total requests per raw Region text, judged on each request's latest rows."""
    return open_backlog_by_region(_escalations(spark, tables_dir))


def reescalation_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: rows, distinct raw escalation times and distinct export files."""
    return (
        _escalations(spark, tables_dir)
        .where(F.col("SR_Num").isNotNull())
        .groupBy("SR_Num")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("Date_Time_of_Escalation").alias("escalation_times"),
            F.countDistinct("source_path").alias("export_files"),
        )
    )


def approx_distinct_requests_by_account_job(
    spark: SparkSession, tables_dir: str, register_bits: int = 14
) -> DataFrame:
    """HyperLogLog estimate of distinct requests per raw Account text.

    The sketch of a small group lists its values and is all but exact; that of a
    large one has ``2 ** register_bits`` registers (an error of about 1%),
    however many rows or requests it holds.
    """
    return (
        _escalations(spark, tables_dir)
        .groupBy("Account")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("SR_Num", register_bits)).alias("est_requests"))
    )


def days_open_quantiles_by_product_job(
    spark: SparkSession, tables_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of days open per raw Product text.

    ``percentile_approx`` keeps a bounded quantile summary per group; its
    rank error is at most ``n / accuracy``.
    """
    days = decimal_number(F.col("Days_Open"))
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (
        _escalations(spark, tables_dir)
        .groupBy("Product")
        .agg(F.count(days).alias("n"), q.alias("__q"))
        .select(
            "Product", "n",
            F.get(F.col("__q"), 0).cast("double").alias("p50"),
            F.get(F.col("__q"), 1).cast("double").alias("p90"),
        )
    )


def group_handoffs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct requests per (originating, destination) group pair."""
    return (
        _escalations(spark, tables_dir)
        .groupBy("Originating_Group", "Destination_Group")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("SR_Num").alias("requests"))
    )


def time_to_close_by_priority_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and longest creation-to-closure time in hours per raw Priority text."""
    created = utc_timestamp(strip_backslashes(F.col("SR_Created_Date")))
    closed = utc_timestamp(strip_backslashes(F.col("Closed")))
    rows = (
        _escalations(spark, tables_dir)
        .select("Priority", hours_between(created, closed).alias("hours"))
        .where(F.col("hours").isNotNull())
    )
    return rows.groupBy("Priority").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )


def account_day_grid(
    history: DataFrame,
    accounts: DataFrame,
    start: _dt.date = SPAN_START,
    end: _dt.date = SPAN_END,
) -> DataFrame:
    """Escalations per account name and calendar day, zero-filled over the span.

    The grid is generated per account with ``sequence`` (no join with a
    calendar); counts are pre-aggregated per (account, day) before they
    meet the grid, so a busy account costs one row per day.
    """
    names = accounts.select("account_name").distinct()
    grid = names.withColumn(
        "day", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
    )
    day = cleaned_date(F.col("Date_Time_of_Escalation"))
    counts = (
        history.select(F.col("Account").alias("account_name"), day.alias("day"))
        .where(F.col("account_name").isNotNull() & F.col("day").between(F.lit(start), F.lit(end)))
        .groupBy("account_name", "day")
        .agg(F.count(F.lit(1)).alias("escalations"))
    )
    return grid.join(counts, ["account_name", "day"], "left").select(
        "account_name", "day", F.coalesce(F.col("escalations"), F.lit(0)).cast("bigint").alias("escalations")
    )


def account_day_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Escalations per account name and day of the business span, zero-filled."""
    return account_day_grid(_escalations(spark, tables_dir), read_table(spark, tables_dir, "accounts"))


def account_tree_rollup(history: DataFrame, accounts: DataFrame, buckets: int = 10) -> DataFrame:
    """Escalations and distinct requests per top-level account, children rolled up.

    Export rows are matched to account rows on the exact name (a name
    registered twice counts under each of its accounts) and each account
    is resolved to the root of its parent chain; accounts on a cycle have
    no root and are left out.  Rows are pre-aggregated per (name, request)
    before the salted join, so a global account with a third of all
    requests spreads over ``buckets`` join tasks.
    """
    roots = resolve_roots(accounts.select("account_id", "parent_account_id"))
    names = accounts.select("account_id", "account_name").join(roots, "account_id", "inner").where(
        F.col("root_account_id").isNotNull()
    )
    per_request = (
        history.where(F.col("Account").isNotNull())
        .groupBy("Account", "SR_Num")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    matched = salted_join(per_request, names, [("Account", "account_name")], buckets=buckets, how="inner")
    root_names = accounts.select(F.col("account_id").alias("root_account_id"),
                                 F.col("account_name").alias("root_account_name"))
    totals = matched.groupBy("root_account_id").agg(
        F.countDistinct("account_id").alias("accounts"),
        F.sum("rows").cast("bigint").alias("escalations"),
        F.countDistinct("SR_Num").alias("requests"),
    )
    return totals.join(root_names, "root_account_id", "left").select(
        "root_account_id", "root_account_name", "accounts", "escalations", "requests"
    )


def account_tree_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Escalations, requests and active accounts per top-level account."""
    return account_tree_rollup(_escalations(spark, tables_dir), read_table(spark, tables_dir, "accounts"))
