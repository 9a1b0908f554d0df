"""Static-plan batch job: daily escalation totals per account, enriched from
the account master and written as a Parquet table.

Adaptive planning re-plans joins and partition counts at run time; for a
job whose runs must behave the same every day it is switched off, with a
fixed shuffle partition count, in a session that only this job uses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.functions.timestamps import cleaned_date
from escalade.session import read_table, run_dir
from escalade.sources.tables import table_write

ROLLUP_COLUMNS = ("Account", "escalation_date", "escalations", "requests", "account_id", "region", "tier")


def account_rollup(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily totals per raw Account text, left-joined to accounts on the exact name."""
    daily = (
        history.select("Account", "SR_Num", cleaned_date(F.col("Date_Time_of_Escalation")).alias("escalation_date"))
        .where(F.col("Account").isNotNull() & F.col("escalation_date").isNotNull())
        .groupBy("Account", "escalation_date")
        .agg(F.count(F.lit(1)).alias("escalations"), F.countDistinct("SR_Num").alias("requests"))
    )
    dim = accounts.select(F.col("account_name").alias("Account"), "account_id", "region", "tier")
    return daily.join(dim, "Account", "left").select(*ROLLUP_COLUMNS)


def static_plan_pipeline(
    spark: SparkSession,
    build: Callable[[SparkSession], DataFrame],
    out_path: str,
    shuffle_partitions: int | None = None,
    extra_conf: dict | None = None,
) -> DataFrame:
    """Write the result of ``build(session)`` with adaptive planning off, then read it back.

    ``session`` belongs to this job alone, so other jobs of the application keep
    their settings while it runs.  ``build`` must read its inputs through it.
    ``shuffle_partitions`` fixes every shuffle's width (default: the caller's
    configured count, used as is instead of being coalesced at run time).
    """
    own = spark.newSession()
    width = shuffle_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone"),
    }
    for key, value in (conf | (extra_conf or {})).items():
        own.conf.set(key, value)
    table_write(build(own), out_path, mode="overwrite")
    return spark.read.parquet(out_path)


def account_escalation_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-account totals enriched from the account master, written with a static plan."""
    return static_plan_pipeline(
        spark,
        lambda own: account_rollup(read_table(own, tables_dir, "escalations"), read_table(own, tables_dir, "accounts")),
        run_dir(spark, "account_escalation_rollup"),
    )
