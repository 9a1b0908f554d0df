"""Account master jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.operators.hierarchy import resolve_roots
from escalade.session import read_table


def account_roots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account resolved to the top of its parent chain, with its depth."""
    return resolve_roots(read_table(spark, tables_dir, "accounts"), "account_id", "parent_account_id")


def plain_name(name: Column | str) -> Column:
    """A name in lower case with single spaces; any Unicode white space counts as space."""
    return F.trim(F.lower(F.regexp_replace(name, r"\p{IsWhite_Space}+", " ")))


def match_account_names(escalations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account text of the exports: its rows, how many accounts bear that name, and the earliest created of them.

    Texts and accounts are counted per name before they meet, so a name that holds
    a large part of the rows is one row in the join.
    """
    typed = escalations.where("Account IS NOT NULL").groupBy("Account").agg(F.count("*").alias("rows"))
    earliest = F.min_by("account_id", F.struct(F.col("created_at").isNull(), "created_at", "account_id"))
    known = (
        accounts.where("account_name IS NOT NULL")
        .groupBy(plain_name("account_name").alias("name"))
        .agg(F.count("*").alias("candidates"), earliest.alias("account_id"))
    )
    found = typed.withColumn("name", plain_name("Account")).join(known, "name", "left")
    return found.select("Account", "rows", F.coalesce("candidates", F.lit(0)).alias("candidates"), "account_id")


def match_account_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account text of the exports with the account it names, whatever its case and spacing."""
    return match_account_names(read_table(spark, tables_dir, "escalations"), read_table(spark, tables_dir, "accounts"))
