"""Instability signals from text logs and event logs, and the flags built on them."""

from __future__ import annotations

import glob
import json
import os
import subprocess
import sys
import textwrap

from pyspark.sql import functions as F

from escalade.operators.signals import event_log_signals, text_log_signals
from escalade.sources.event_logs import read_event_log_lines

# A made-up run, written in the shape of a driver log: four symptoms in one run.
SAMPLE_RUN = [
    "24/01/02 03:00:00 INFO ShufflePlanner: shuffle 3 partitions set to 200",
    "24/01/02 03:00:01 INFO AdaptivePlanner: skewed partition 17 in shuffle 3 (1820.0 MB, median 145.0 MB)",
    "24/01/02 03:00:02 INFO ShufflePlanner: shuffle 3 partitions set to 260",
    "24/01/02 03:00:03 INFO AdaptivePlanner: join 1 uses BroadcastHashJoin",
    "24/01/02 03:00:04 INFO BroadcastExchangeExec: broadcast of relation dim_account built, 480.3 MB",
    "24/01/02 03:00:05 INFO DAGScheduler: stage 42 attempt 1 submitted",
    "24/01/02 03:00:06 INFO BroadcastExchangeExec: broadcast of relation dim_account built, 482.1 MB",
    "24/01/02 03:00:07 INFO AdaptivePlanner: join 1 uses SortMergeJoin",
    "24/01/02 03:00:08 INFO DAGScheduler: stage 42 attempt 2 submitted",
    "24/01/02 03:00:09 WARN DriverMonitor: heap usage 89%",
    "\tat org.example.Job.run(Job.scala:10)",
    "INFO JobRunner: run finished in 124.8 min",
    "24/01/02 03:00:10 INFO SomethingElse: noise",
]


def sample_lines(spark):
    rows = [("p", "r1", i + 1, line) for i, line in enumerate(SAMPLE_RUN)]
    rows.append(("p", "r1", 2, SAMPLE_RUN[1]))
    return spark.createDataFrame(rows, "pipeline string, run_id string, seq long, line string")


def test_text_signals(spark):
    got = {(r.seq, r.kind, r.subject, r.value, r.detail) for r in text_log_signals(sample_lines(spark)).collect()}
    assert (1, "shuffle_partitions", "shuffle 3", 200.0, None) in got
    assert (2, "skew", "shuffle 3", 1820.0, None) in got
    assert (4, "join_strategy", "join 1", None, "BroadcastHashJoin") in got
    assert (5, "broadcast", "dim_account", 480.3, None) in got
    assert (9, "stage_attempt", "stage 42", 2.0, None) in got
    assert (10, "driver_memory", "driver", 89.0, None) in got
    assert (12, "runtime", "run", 124.8, None) in got
    assert len(got) == 11


def test_event_log_signals_from_made_up_events(spark):
    events = [
        {"Event": "SparkListenerApplicationStart", "App Name": "nightly", "Timestamp": 1_000_000},
        {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": {"spark.driver.memory": "2g"}},
        {"Event": "SparkListenerStageSubmitted", "Stage Info": {"Stage ID": 4, "Stage Attempt ID": 1}},
        {"Event": "SparkListenerTaskEnd", "Stage ID": 4, "Task End Reason": {"Reason": "FetchFailed"}},
        {"Event": "SparkListenerTaskEnd", "Stage ID": 4, "Task End Reason": {"Reason": "Success"}},
        {"Event": "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate", "executionId": 3,
         "sparkPlanInfo": {"nodeName": "AdaptiveSparkPlan", "children": [
             {"nodeName": "Project", "children": [{"nodeName": "BroadcastHashJoin", "children": []}]},
             {"nodeName": "SortMergeJoin", "children": []}]}},
        {"Event": "SparkListenerStageExecutorMetrics", "Executor ID": "driver",
         "Executor Metrics": {"JVMHeapMemory": 1 << 30}},
        {"Event": "SparkListenerApplicationEnd", "Timestamp": 1_000_000 + 30 * 60000},
    ]
    lines = [json.dumps(e) for e in events] + ['{"Event":"SparkListenerTaskEnd","Stage ID":4,"Ta']
    df = spark.createDataFrame([("app-1", i + 1, line) for i, line in enumerate(lines)],
                               "app_id string, line_no long, event string")
    got = {(r.kind, r.subject, r.value, r.detail) for r in event_log_signals(df).collect()}
    assert got == {
        ("stage_attempt", "stage 4", 2.0, None),
        ("task_failure", "stage 4", None, "FetchFailed"),
        ("join_strategy", "execution 3", None, "BroadcastHashJoin"),
        ("driver_memory", "driver", 50.0, None),
        ("runtime", "run", 30.0, None),
    }
    assert {r.pipeline for r in event_log_signals(df).collect()} == {"nightly"}


APP = textwrap.dedent("""
    import sys
    from pyspark.sql import SparkSession, functions as F
    spark = (SparkSession.builder.master("local[2]").appName("eventlog-probe")
             .config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.dir", sys.argv[1]).config("spark.eventLog.compress", "false").config("spark.sql.autoBroadcastJoinThreshold", "-1")
             .getOrCreate())
    a = spark.range(5000).withColumn("k", F.col("id") % 10)
    b = spark.range(10).withColumnRenamed("id", "k")
    a.join(b, "k").groupBy("k").count().collect()
    spark.stop()
""")


def test_event_log_signals_on_a_real_event_log(spark, scratch):
    logs = os.path.join(scratch, "eventlogs")
    os.makedirs(logs)
    script = os.path.join(scratch, "app.py")
    with open(script, "w") as f:
        f.write(APP)
    subprocess.run([sys.executable, script, "file://" + logs], check=True, timeout=300,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    files = [p for p in glob.glob(os.path.join(logs, "**", "*"), recursive=True) if os.path.isfile(p)]
    expected = sum(1 for path in files for _ in open(path))
    df = read_event_log_lines(spark, logs)
    numbers = sorted(r.line_no for r in df.collect())
    assert numbers == list(range(1, expected + 1))
    signals = event_log_signals(df).collect()
    kinds = {r.kind for r in signals}
    assert {"stage_attempt", "join_strategy", "runtime"} <= kinds
    assert {r.pipeline for r in signals} == {"eventlog-probe"}
    joins = {r.detail for r in signals if r.kind == "join_strategy"}
    assert joins <= {"SortMergeJoin", "ShuffledHashJoin", "BroadcastHashJoin"} and joins
    runtime = [r.value for r in signals if r.kind == "runtime"]
    assert len(runtime) == 1 and 0 < runtime[0] < 10


def test_rolled_event_logs_are_numbered_across_files(spark, scratch):
    # Made-up rolled event log: two files of one application, one plain file of another.
    folder = os.path.join(scratch, "logs", "eventlog_v2_app-1")
    os.makedirs(folder)
    with open(os.path.join(folder, "events_1_app-1"), "w") as f:
        f.write("\n".join(json.dumps({"Event": "E", "n": i}) for i in range(3)) + "\n")
    with open(os.path.join(folder, "events_2_app-1"), "w") as f:
        f.write("\n".join(json.dumps({"Event": "E", "n": i}) for i in range(3, 5)) + "\n")
    with open(os.path.join(scratch, "logs", "app-2"), "w") as f:
        f.write(json.dumps({"Event": "E", "n": 0}) + "\n")
    rows = read_event_log_lines(spark, os.path.join(scratch, "logs")).collect()
    got = sorted((r.app_id, r.line_no, json.loads(r.event)["n"]) for r in rows)
    assert got == [("app-1", 1, 0), ("app-1", 2, 1), ("app-1", 3, 2), ("app-1", 4, 3), ("app-1", 5, 4), ("app-2", 1, 0)]
    assert {r.file_name for r in rows if r.app_id == "app-1"} == {"eventlog_v2_app-1/events_1_app-1", "eventlog_v2_app-1/events_2_app-1"}
