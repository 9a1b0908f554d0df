"""Run times of batch jobs: where they go, when they shifted, and whether adaptive planning helps."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from escalade.functions.text import json_object
from escalade.functions.timestamps import utc_timestamp
from escalade.operators.signals import text_log_signals
from escalade.session import read_table

_text = lambda name: StructField(name, StringType())
_whole = lambda name: StructField(name, LongType())

_RUN = StructType([_text("Event"), _text("App Name"), _whole("Timestamp"), StructField("Spark Properties", StructType([_text("spark.sql.adaptive.enabled")]))])
_TASK = StructType([
    _text("Event"), _text("App Name"), _whole("Stage ID"), _whole("Stage Attempt ID"),
    StructField("Stage Info", StructType([_whole("Stage ID"), _whole("Stage Attempt ID"), _text("Stage Name")])),
    StructField("Task End Reason", StructType([_text("Reason")])), StructField("Task Metrics", StructType([_whole("Executor Run Time")])),
])


def _first(value: str, event: str):
    """A field of an application's first event of one kind."""
    return F.min_by(value, F.when(F.col("e.Event") == event, F.col("line_no")))


def adaptive_planning_comparison(events: DataFrame) -> DataFrame:
    """Per application name: runs and median minutes with adaptive planning on and off.

    It counts as on unless switched off in the run's properties.  Runs without a name,
    a start or an end are left out, as crashed ones have no run time.
    """
    parsed = events.select("app_id", "line_no", json_object(F.col("event"), _RUN).alias("e"))
    start, end = "SparkListenerApplicationStart", "SparkListenerApplicationEnd"
    runs = parsed.groupBy("app_id").agg(
        _first("e.`App Name`", start).alias("name"), _first("e.Timestamp", start).alias("start"), _first("e.Timestamp", end).alias("end"),
        _first("e.`Spark Properties`.`spark.sql.adaptive.enabled`", "SparkListenerEnvironmentUpdate").alias("adaptive"),
    ).dropna(subset=["name", "start", "end"])
    off = F.coalesce(F.lower("adaptive") == "false", F.lit(False))
    minutes = (F.col("end") - F.col("start")) / 60000
    return runs.groupBy("name").agg(
        F.count_if(~off).alias("runs_on"), F.count_if(off).alias("runs_off"),
        F.median(F.when(~off, minutes)).alias("median_minutes_on"), F.median(F.when(off, minutes)).alias("median_minutes_off"),
    ).withColumn("speedup_off", F.try_divide("median_minutes_on", "median_minutes_off"))


def stage_time_breakdown(events: DataFrame) -> DataFrame:
    """Task minutes per application and stage name, with those of repeated stages and failed tasks.

    Tasks are summed per stage attempt before names are looked up, so a long application ships few rows.
    """
    parsed = events.select("app_id", "line_no", json_object(F.col("event"), _TASK).alias("e"))
    event, info = F.col("e.Event"), F.col("e.`Stage Info`")
    names = parsed.where(event == "SparkListenerApplicationStart").groupBy("app_id").agg(F.min_by("e.`App Name`", "line_no").alias("name"))
    stages = parsed.where(event == "SparkListenerStageSubmitted").groupBy("app_id", info["Stage ID"].alias("stage"), info["Stage Attempt ID"].alias("attempt"))
    stages = stages.agg(F.min_by("e.`Stage Info`.`Stage Name`", "line_no").alias("stage_name"))
    minutes = F.coalesce(F.col("e.`Task Metrics`.`Executor Run Time`"), F.lit(0)) / 60000
    tasks = (
        parsed.where(event == "SparkListenerTaskEnd")
        .select(
            "app_id", "line_no", F.col("e.`Stage ID`").alias("stage"), F.col("e.`Stage Attempt ID`").alias("attempt"), minutes.alias("minutes"),
            F.coalesce(F.col("e.`Task End Reason`.Reason") != "Success", F.lit(True)).alias("failed"),
        )
        .dropDuplicates(["app_id", "line_no"])
        .groupBy("app_id", "stage", "attempt")
        .agg(F.count("*").alias("n"), F.sum("minutes").alias("minutes"), F.sum(F.when(F.col("failed"), F.col("minutes")).otherwise(0)).alias("failed"))
    )
    repeated = F.when(F.col("attempt") > 0, F.col("minutes")).otherwise(0.0)
    return tasks.join(stages, ["app_id", "stage", "attempt"], "left").join(names, "app_id", "left").groupBy("name", "stage_name").agg(
        F.countDistinct("app_id").alias("applications"), F.sum("n").alias("tasks"), F.sum("minutes").alias("task_minutes"),
        F.sum(repeated).alias("repeated_minutes"), F.sum("failed").alias("failed_minutes"),
    )


def phases(values: np.ndarray, min_runs: int, penalty: float) -> list[int]:
    """Where successive phases of a series start, with ``len(values)`` last.

    The cut is the one with the least sum of squared distances to each phase's mean, plus
    ``penalty`` per phase.  Ties take fewer phases, then the earlier cut.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.append(0, np.cumsum(v)) for v in (centred, centred**2))
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for i in [*range(n - min_runs, 0, -1), 0]:
        ends = np.append(np.arange(i + min_runs, n - min_runs + 1), n)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = spread + penalty + cost[ends]
        best = np.flatnonzero(total <= total.min() + 1e-9)
        best = best[np.argmin(count[ends[best]])]
        cost[i], count[i], following[i] = total[best], count[ends[best]] + 1, ends[best]
    starts = [0]
    while starts[-1] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def runtime_change_points(lines: DataFrame, min_runs: int = 3, penalty: float = 2) -> DataFrame:
    """Phases of steady run times per pipeline, from driver log lines.

    Runs are reduced to their start and their minutes by Spark; a task then cuts the few
    thousand runs that a pipeline has.  Times are compared on a log scale, so a
    slowdown by half counts alike for short and long jobs.
    """
    prefix = F.regexp_extract("line", r"^(\d\d/\d\d/\d\d \d\d:\d\d:\d\d)", 1)
    started = lines.select("pipeline", "run_id", F.unix_micros(utc_timestamp(F.concat(F.lit("20"), prefix), "yyyy/MM/dd HH:mm:ss")).alias("at"))
    minutes = text_log_signals(lines).where("kind = 'runtime'").groupBy("pipeline", "run_id").agg(F.max("value").alias("minutes"))
    runs = started.groupBy("pipeline", "run_id").agg(F.min("at").alias("at")).join(minutes, ["pipeline", "run_id"]).where("at is not null and minutes > 0")

    def cut(runs: pd.DataFrame) -> pd.DataFrame:
        runs = runs.sort_values(["at", "run_id"])
        logs = np.log2(runs["minutes"].to_numpy())
        starts = phases(logs, min_runs, penalty)
        rows = [
            (runs["pipeline"].iloc[0], k, runs["at"].iloc[a], b - a, 2 ** logs[a:b].mean()) for k, (a, b) in enumerate(zip(starts, starts[1:]), 1)
        ]
        return pd.DataFrame(rows, columns=["pipeline", "phase", "at", "runs", "typical_minutes"])

    found = runs.groupBy("pipeline").applyInPandas(cut, "pipeline string, phase int, at long, runs long, typical_minutes double")
    return found.select("pipeline", "phase", F.timestamp_micros("at").alias("started_at"), "runs", "typical_minutes")


def adaptive_planning_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median run times per application name with adaptive planning on and off."""
    return adaptive_planning_comparison(read_table(spark, tables_dir, "spark_event_lines"))


def stage_time_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each application's task time goes, and how much of it was lost."""
    return stage_time_breakdown(read_table(spark, tables_dir, "spark_event_lines"))


def runtime_change_points_job(spark: SparkSession, tables_dir: str, min_runs: int = 3, penalty: float = 2) -> DataFrame:
    """When each pipeline's run times shifted for good."""
    return runtime_change_points(read_table(spark, tables_dir, "job_log_lines"), min_runs, penalty)
