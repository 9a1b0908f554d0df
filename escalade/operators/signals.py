"""Instability signals from batch-job logs.

Both readers produce one schema, ``SIGNAL_COLUMNS``:
``pipeline, run_id, seq, kind, subject, value, detail``.

* ``text_log_signals`` reads driver log lines ``[yy/MM/dd HH:mm:ss ]LEVEL
  Component: message`` with case-sensitive patterns (overridable);
* ``event_log_signals`` reads Spark's JSON event logs (one listener event
  per line) and derives stage attempts, task failures, join strategies,
  driver memory and run times; ``event_log_plan_signals`` derives the other kinds,
  which need a plan's text or all tasks of a stage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from escalade.functions.text import json_object

SIGNAL_COLUMNS = ("pipeline", "run_id", "seq", "kind", "subject", "value", "detail")

_NUM = r"([0-9]+(?:\.[0-9]+)?)"

# kind -> (pattern over "Component: message", subject prefix, subject group,
#          value group or None, detail group or None)
TEXT_PATTERNS: dict[str, tuple[str, str, int, int | None, int | None]] = {
    "shuffle_partitions": (rf"^ShufflePlanner: shuffle (\S+) partitions set to {_NUM}$", "shuffle ", 1, 2, None),
    "broadcast": (rf"^BroadcastExchangeExec: broadcast of relation (.+) built, {_NUM} MB$", "", 1, 2, None),
    "stage_attempt": (rf"^DAGScheduler: stage (\S+) attempt {_NUM} submitted$", "stage ", 1, 2, None),
    "task_failure": (r"^TaskSetManager: lost task (\S+) in stage (\S+): (.*)$", "stage ", 2, None, 3),
    "join_strategy": (r"^AdaptivePlanner: join (\S+) uses (\S+)$", "join ", 1, None, 2),
    "skew": (rf"^AdaptivePlanner: skewed partition (\S+) in shuffle (\S+) \({_NUM} MB, median {_NUM} MB\)$",
             "shuffle ", 2, 3, None),
    "driver_memory": (rf"^DriverMonitor: heap usage {_NUM}%$", "driver", 0, 1, None),
    "runtime": (rf"^JobRunner: run finished in {_NUM} min$", "run", 0, 1, None),
}

# Optional time prefix, then LEVEL and the component-and-message body.
_LINE = r"^(?:\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2} )?([A-Z]+) ([A-Za-z0-9_.$]+: .*)$"


def _signal(kind: str, spec) -> Column:
    pattern, prefix, subject_group, value_group, detail_group = spec
    body = F.col("__body")
    subject = (
        F.lit(prefix) if subject_group == 0
        else F.concat(F.lit(prefix), F.regexp_extract(body, pattern, subject_group))
    )
    value = (
        F.lit(None).cast("double") if value_group is None
        else F.regexp_extract(body, pattern, value_group).try_cast("double")
    )
    detail = (
        F.lit(None).cast("string") if detail_group is None
        else F.regexp_extract(body, pattern, detail_group)
    )
    return F.when(
        body.rlike(pattern),
        F.struct(F.lit(kind).alias("kind"), subject.alias("subject"), value.alias("value"), detail.alias("detail")),
    )


def text_log_signals(lines: DataFrame, patterns: Mapping[str, tuple] | None = None) -> DataFrame:
    """Signals from ``pipeline, run_id, seq, line`` rows (one per matching line).

    Rows equal in ``run_id`` and ``seq`` are one shipped line and count once.
    Lines are parsed where they are read and only the few signal lines are
    deduplicated, so the noise never crosses a shuffle.
    """
    specs = dict(patterns or TEXT_PATTERNS)
    body = F.regexp_extract(F.col("line"), _LINE, 2)
    parsed = (
        lines.select("pipeline", "run_id", "seq", F.when(F.col("line").rlike(_LINE), body).alias("__body"))
        .where(F.col("__body").isNotNull())
    )
    signal = F.coalesce(*[_signal(kind, spec) for kind, spec in specs.items()])
    return (
        parsed.select("pipeline", "run_id", "seq", signal.alias("__s"))
        .where(F.col("__s").isNotNull())
        .dropDuplicates(["run_id", "seq"])
        .select("pipeline", "run_id", "seq", "__s.kind", "__s.subject", "__s.value", "__s.detail")
    )


def _field(name: str, dtype) -> StructField:
    return StructField(name, dtype, True)


EVENT_SCHEMA = StructType([
    _field("Event", StringType()),
    _field("App Name", StringType()),
    _field("Timestamp", LongType()),
    _field("Stage Info", StructType([_field("Stage ID", LongType()), _field("Stage Attempt ID", LongType())])),
    _field("Stage ID", LongType()),
    _field("Task End Reason", StructType([_field("Reason", StringType())])),
    _field("executionId", LongType()),
    _field("sparkPlanInfo", StringType()),
    _field("Executor ID", StringType()),
    _field("Executor Metrics", StructType([_field("JVMHeapMemory", LongType())])),
    _field("Spark Properties", StructType([_field("spark.driver.memory", StringType())])),
])

def memory_bytes(text: Column) -> Column:
    """Bytes of a JVM memory setting such as ``6g`` or ``512m``; NULL for other forms."""
    m = F.regexp_extract(text, r"^([0-9]+(?:\.[0-9]+)?)([gGmM])[bB]?$", 1)
    unit = F.lower(F.regexp_extract(text, r"^([0-9]+(?:\.[0-9]+)?)([gGmM])[bB]?$", 2))
    factor = F.when(unit == "g", F.lit(float(2**30))).when(unit == "m", F.lit(float(2**20)))
    return F.when(m != "", m.cast("double") * factor)


def first_join_node(plan_json: Column) -> Column:
    """First node name ending in ``Join`` of a serialized plan tree, node before children.

    Serialized plan nodes write ``nodeName`` before ``children``, so the
    order of ``nodeName`` keys in the text is the pre-order of the tree.
    """
    names = F.regexp_extract_all(plan_json, F.lit(r'"nodeName"\s*:\s*"([^"]*)"'), 1)
    return F.get(F.filter(names, lambda n: n.endswith("Join")), 0)


def event_log_signals(events: DataFrame) -> DataFrame:
    """Signals from ``app_id, line_no, event`` rows of Spark JSON event logs.

    Lines that are not JSON objects (such as the cut last line of a crashed
    application) are skipped.  ``pipeline`` is the application name,
    ``run_id`` the application id and ``seq`` the line number.  Repeated
    lines are dropped after parsing, among the few signal events only;
    the per-application facts are maxima and minima, which repeats cannot
    change.
    """
    parsed = events.select(
        "app_id", "line_no", json_object(F.col("event"), EVENT_SCHEMA).alias("e")
    ).where(F.col("e.Event").isNotNull())
    ev = F.col("e.Event")
    apps = parsed.groupBy("app_id").agg(
        F.max(F.when(ev == "SparkListenerApplicationStart", F.col("e.`App Name`"))).alias("pipeline"),
        F.min(F.when(ev == "SparkListenerApplicationStart", F.col("e.Timestamp"))).alias("__start"),
        F.max(F.when(ev == "SparkListenerEnvironmentUpdate",
                     memory_bytes(F.col("e.`Spark Properties`.`spark.driver.memory`")))).alias("__mem"),
    )
    none_d = F.lit(None).cast("double")
    none_s = F.lit(None).cast("string")

    def sig(kind, subject, value, detail):
        return F.struct(F.lit(kind).alias("kind"), subject.alias("subject"),
                        value.cast("double").alias("value"), detail.cast("string").alias("detail"),
                        F.lit(kind == "driver_memory").alias("__needs_mem"),
                        F.lit(kind == "runtime").alias("__needs_start"))

    stage_info = F.col("e.`Stage Info`")
    reason = F.col("e.`Task End Reason`.Reason")
    join_node = first_join_node(F.col("e.sparkPlanInfo"))
    signal = (
        F.when(ev == "SparkListenerStageSubmitted",
               sig("stage_attempt", F.concat(F.lit("stage "), stage_info["Stage ID"].cast("string")),
                   stage_info["Stage Attempt ID"] + 1, none_s))
        .when((ev == "SparkListenerTaskEnd") & reason.isNotNull() & (reason != "Success"),
              sig("task_failure", F.concat(F.lit("stage "), F.col("e.`Stage ID`").cast("string")), none_d, reason))
        .when((ev.endswith("SQLExecutionStart") | ev.endswith("SQLAdaptiveExecutionUpdate")) & join_node.isNotNull(),
              sig("join_strategy", F.concat(F.lit("execution "), F.col("e.executionId").cast("string")),
                  none_d, join_node))
        .when((ev == "SparkListenerStageExecutorMetrics") & (F.col("e.`Executor ID`") == "driver"),
              sig("driver_memory", F.lit("driver"),
                  F.col("e.`Executor Metrics`.JVMHeapMemory").cast("double"), none_s))
        .when(ev == "SparkListenerApplicationEnd",
              sig("runtime", F.lit("run"), F.col("e.Timestamp").cast("double"), none_s))
    )
    raw = (
        parsed.select("app_id", "line_no", signal.alias("s"))
        .where(F.col("s").isNotNull())
        .dropDuplicates(["app_id", "line_no"])
    )
    # One row per application: adaptive planning broadcasts it when its
    # measured size is under the broadcast threshold, else it is shuffled.
    joined = raw.join(apps, "app_id", "left")
    value = (
        F.when(F.col("s.__needs_mem"), F.lit(100.0) * F.col("s.value") / F.col("__mem"))
        .when(F.col("s.__needs_start"), (F.col("s.value") - F.col("__start")) / F.lit(60000.0))
        .otherwise(F.col("s.value"))
    )
    keep = ~F.col("s.__needs_mem") | F.col("__mem").isNotNull()
    return joined.where(keep).select(
        "pipeline",
        F.col("app_id").alias("run_id"),
        F.col("line_no").alias("seq"),
        F.col("s.kind").alias("kind"),
        F.col("s.subject").alias("subject"),
        value.alias("value"),
        F.col("s.detail").alias("detail"),
    )


PLAN_SCHEMA = StructType([
    _field("Event", StringType()),
    _field("App Name", StringType()),
    _field("executionId", LongType()),
    _field("physicalPlanDescription", StringType()),
    _field("Stage ID", LongType()),
    _field("Stage Attempt ID", LongType()),
    _field("Task Metrics", StructType([_field("Shuffle Write Metrics", StructType([_field("Shuffle Bytes Written", LongType())]))])),
])

# What a hashpartitioning(...) holds, with brackets inside it up to three deep.
_HASH_PARTITIONING = r"hashpartitioning\(((?:[^()]++|\((?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\))*+)\)"
_EXCHANGE = "BroadcastExchange"


def event_log_plan_signals(events: DataFrame, skew_mb: float = 256, skew_ratio: float = 5) -> DataFrame:
    """Shuffle partition counts, broadcasts and skew from ``app_id, line_no, event`` rows.

    A plan's shuffles are numbered in the order of its text.  A broadcast is reported when
    a plan of an execution has more of them than every earlier one, as re-planning writes
    the same plan again and again.  A stage attempt is skewed when its largest task wrote more than
    ``skew_mb`` and more than ``skew_ratio`` times its median task.  Repeated lines count once.
    """
    parsed = events.select("app_id", "line_no", json_object(F.col("event"), PLAN_SCHEMA).alias("e"))
    event, plan = F.col("e.Event"), F.col("e.physicalPlanDescription")
    apps = parsed.where(event == "SparkListenerApplicationStart").groupBy("app_id").agg(F.min_by("e.`App Name`", "line_no").alias("pipeline"))

    contents = F.regexp_extract_all(plan, F.lit(_HASH_PARTITIONING), 1)
    widths = F.transform(contents, lambda inside: F.regexp_extract(inside, r",\s*(\d+)\s*$", 1).try_cast("double"))
    plans = (
        parsed.where(event.endswith("SQLExecutionStart") | event.endswith("SQLAdaptiveExecutionUpdate"))
        .select(
            "app_id", "line_no", F.concat(F.lit("execution "), F.col("e.executionId").cast("string")).alias("subject"),
            F.filter(widths, lambda width: width.isNotNull()).alias("widths"),
            ((F.length(plan) - F.length(F.replace(plan, F.lit(_EXCHANGE), F.lit("")))) / len(_EXCHANGE)).alias("broadcasts"),
        )
        .where("subject is not null")
        .dropDuplicates(["app_id", "line_no"])
    )
    shuffles = plans.select("app_id", "line_no", "subject", F.posexplode("widths").alias("k", "value")).select(
        "app_id", "line_no", F.lit("shuffle_partitions").alias("kind"), F.concat("subject", F.lit(" shuffle "), F.col("k").cast("string")).alias("subject"), "value"
    )
    earlier = Window.partitionBy("app_id", "subject").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    more = F.col("broadcasts") - F.coalesce(F.max("broadcasts").over(earlier), F.lit(0))
    broadcasts = plans.select("app_id", "line_no", F.lit("broadcast").alias("kind"), "subject", more.alias("value")).where("value > 0")

    written = F.col("e.`Task Metrics`.`Shuffle Write Metrics`.`Shuffle Bytes Written`")
    tasks = (
        parsed.where((event == "SparkListenerTaskEnd") & written.isNotNull() & F.col("e.`Stage ID`").isNotNull())
        .select("app_id", "line_no", F.col("e.`Stage ID`").alias("stage"), F.col("e.`Stage Attempt ID`").alias("attempt"), written.alias("written"))
        .dropDuplicates(["app_id", "line_no"])
    )
    attempts = tasks.groupBy("app_id", "stage", "attempt").agg(
        F.max(F.struct("written", (-F.col("line_no")).alias("at"))).alias("most"), F.median("written").alias("typical")
    )
    size = F.col("most.written") / 2**20
    skew = attempts.where((size > skew_mb) & (F.col("most.written") > skew_ratio * F.col("typical"))).select(
        "app_id", (-F.col("most.at")).alias("line_no"), F.lit("skew").alias("kind"), F.concat(F.lit("stage "), F.col("stage").cast("string")).alias("subject"), size.alias("value")
    )
    return shuffles.unionByName(broadcasts).unionByName(skew).join(apps, "app_id", "left").select(
        "pipeline", F.col("app_id").alias("run_id"), F.col("line_no").alias("seq"), "kind", "subject", "value"
    )
