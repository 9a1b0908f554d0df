"""Jobs that find and work around the hot request and account keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.functions.text import decimal_number, unsalt_key
from escalade.operators.sketches import heavy_hitters
from escalade.operators.skew import (
    hot_keys,
    partition_skew,
    pinned_join,
    random_bucket,
    replicate_dimension,
    salt_column,
    salted_aggregate,
    salted_join,
)
from escalade.session import read_table


def _escalations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "escalations")


def hot_requests_job(spark: SparkSession, tables_dir: str, top: int = 20, min_rows: int = 2) -> DataFrame:
    """The most repeated request keys and their row counts: the keys that skew joins."""
    return hot_keys(_escalations(spark, tables_dir), "SR_Num", min_rows=min_rows, top=top)


def approx_hot_requests_job(
    spark: SparkSession, tables_dir: str, phi: float = 0.01, eps: float = 0.001
) -> DataFrame:
    """Heavy-hitter request keys with estimated counts, in one bounded-memory pass."""
    return heavy_hitters(_escalations(spark, tables_dir), "SR_Num", phi=phi, eps=eps)


def partition_skew_job(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """Rows per hash partition of the request key and each partition's ratio to the median."""
    return partition_skew(_escalations(spark, tables_dir), "SR_Num", n)


def salted_account_join(history: DataFrame, accounts: DataFrame, buckets: int = 10) -> DataFrame:
    """Left join of export rows to the account master on the exact account name, salted.

    Every fact row is salted by a hash of its columns and the (small)
    account rows are copied per bucket, so the eight global accounts spread
    over ``buckets`` join tasks each.
    """
    fact = history.select("SR_Num", "Account", "Date_Time_of_Escalation", "source_path")
    dim = accounts.select("account_name", "account_id", "tier")
    return salted_join(fact, dim, [("Account", "account_name")], buckets=buckets, how="left").select(
        "SR_Num", "Account", "Date_Time_of_Escalation", "source_path", "account_id", "tier"
    )


def salted_account_join_job(spark: SparkSession, tables_dir: str, buckets: int = 10) -> DataFrame:
    """Export rows left-joined to accounts on the exact name with salted keys."""
    return salted_account_join(
        _escalations(spark, tables_dir), read_table(spark, tables_dir, "accounts"), buckets
    )


def salted_account_counts(history: DataFrame, buckets: int = 10) -> DataFrame:
    """Per raw Account text: rows and sum, maximum and mean of days open, in two salted steps."""
    rows = history.select("Account", decimal_number(F.col("Days_Open")).alias("days_open"), "SR_Num",
                          "source_path", "Date_Time_of_Escalation")
    out = salted_aggregate(
        rows,
        "Account",
        {
            "escalations": ("count_rows", None),
            "days_open_sum": ("sum", "days_open"),
            "days_open_max": ("max", "days_open"),
            "days_open_avg": ("avg", "days_open"),
        },
        buckets=buckets,
    )
    return out.select("Account", "escalations", "days_open_sum", "days_open_max", "days_open_avg")


def salted_account_counts_job(spark: SparkSession, tables_dir: str, buckets: int = 10) -> DataFrame:
    """Per-account rows and days-open sum, maximum and mean, aggregated in two salted steps."""
    return salted_account_counts(_escalations(spark, tables_dir), buckets)


def salt_assignment_job(spark: SparkSession, tables_dir: str, buckets: int = 10) -> DataFrame:
    """A salt per export row from a hash of all 48 columns: stable across reruns."""
    history = _escalations(spark, tables_dir)
    return history.select(
        "SR_Num", "Date_Time_of_Escalation", "source_path",
        salt_column(history, buckets).alias("salt"),
    )


def replicated_accounts_job(spark: SparkSession, tables_dir: str, buckets: int = 10) -> DataFrame:
    """Every account row copied once per salt bucket: the dimension side of a salted join."""
    accounts = read_table(spark, tables_dir, "accounts").select("account_id", "account_name")
    return replicate_dimension(accounts, buckets, "salt")


def random_salt_job(spark: SparkSession, tables_dir: str, buckets: int = 19, seed: int = 123456) -> DataFrame:
    """A seeded uniform random bucket per export row."""
    return _escalations(spark, tables_dir).select(
        "SR_Num", "source_path", random_bucket(buckets, seed).alias("salt")
    )


def pinned_strategy_join(
    history: DataFrame, accounts: DataFrame, strategy: str = "merge"
) -> DataFrame:
    """Inner join of export rows to accounts on the exact name with a pinned join strategy."""
    fact = history.select("SR_Num", "Account", "source_path")
    dim = accounts.select("account_name", "account_id", "region")
    return pinned_join(fact, dim, [("Account", "account_name")], "inner", strategy).select(
        "SR_Num", "Account", "source_path", "account_id", "region"
    )


def pinned_strategy_join_job(spark: SparkSession, tables_dir: str, strategy: str = "merge") -> DataFrame:
    """Export rows inner-joined to accounts with a caller-chosen join strategy."""
    return pinned_strategy_join(
        _escalations(spark, tables_dir), read_table(spark, tables_dir, "accounts"), strategy
    )


def unsalt_keys(salted: DataFrame, column: str = "salted_key", out: str = "SR_Num") -> DataFrame:
    """Recover original keys from ``key_salt`` text, removing only the last ``_digits``."""
    return salted.select(column, unsalt_key(F.col(column)).alias(out))
