"""Physical plans: pushdown, pruning, a single scan, pinned strategies, scoped settings."""

from __future__ import annotations

from pyspark.sql import functions as F

from escalade.operators.records import latest_per_key
from escalade.plans.report import escalation_report_job, last_activity
from escalade.plans.rollup import account_rollup, static_plan_pipeline
from escalade.session import scoped_conf


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_filter_and_columns_reach_the_scan(spark, tables):
    history = spark.read.parquet(f"{tables}/escalations.parquet")
    plan = formatted(last_activity(history, "1-1950000017"))
    assert "PushedFilters: [IsNotNull(SR_Num), EqualTo(SR_Num,1-1950000017)]" in plan
    assert "ReadSchema: struct<SR_Num:string,Last_Activity_Date:string>" in plan


def test_latest_rows_limit_runs_before_the_shuffle(spark, tables):
    history = spark.read.parquet(f"{tables}/escalations.parquet")
    plan = formatted(latest_per_key(history, "SR_Num", "Date_Time_of_Escalation"))
    head = plan.split("\n\n")[0]
    assert head.index("Exchange") < head.rindex("WindowGroupLimit")
    assert head.count("Scan parquet") == 2
    assert "ReadSchema: struct<SR_Num:string,Date_Time_of_Escalation:string>" in plan


def test_report_has_no_python_evaluation(spark, tables):
    plan = formatted(escalation_report_job(spark, tables, as_of="2024-07-01 00:00:00"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.split("\n\n")[0].count("Scan parquet") == 3


def test_rollup_plans_statically_in_a_session_of_its_own(spark, tables, scratch):
    seen = {}

    def build(session):
        df = account_rollup(session.read.parquet(f"{tables}/escalations.parquet"), session.read.parquet(f"{tables}/accounts.parquet"))
        seen["plan"] = formatted(df)
        seen["elsewhere"] = spark.conf.get("spark.sql.adaptive.enabled")
        return df

    before = spark.conf.get("spark.sql.adaptive.enabled")
    out = static_plan_pipeline(spark, build, f"{scratch}/rollup", shuffle_partitions=16)
    assert "AdaptiveSparkPlan" not in seen["plan"]
    assert seen["elsewhere"] == before == spark.conf.get("spark.sql.adaptive.enabled")
    on = account_rollup(spark.read.parquet(f"{tables}/escalations.parquet"), spark.read.parquet(f"{tables}/accounts.parquet"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, on.collect()), key=str)


def test_scoped_conf_unsets_what_was_unset(spark):
    key = "spark.sql.escalade.testSetting"
    with scoped_conf(spark, {key: "1"}):
        assert spark.conf.get(key) == "1"
    assert spark.conf.get(key, None) is None


def test_archive_round_trip_and_rerun(spark, tables, scratch):
    from escalade.plans.archive import escalation_archive_write
    from escalade.schema import ESCALATION_COLUMNS
    from tests.helpers import multiset

    history = spark.read.parquet(f"{tables}/escalations.parquet")
    escalation_archive_write(history, f"{scratch}/archive")
    back = escalation_archive_write(history, f"{scratch}/archive")
    assert back.columns == [*ESCALATION_COLUMNS, "export_day"]
    assert multiset(back.drop("export_day").collect()) == multiset(history.collect())
    days = {r.export_day for r in back.select("export_day").distinct().collect()}
    assert all(len(d) == 8 and d.isdigit() for d in days)
