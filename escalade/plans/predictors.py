"""Learned predictors built with Spark ML.

* ``slow_run_predictor``: from the first lines of a batch run's driver log,
  predict whether the run ends slow (or aborted).
* ``root_cause_classifier``: from a request's escalation text, predict the
  root cause its notes would record, learned from requests that have one.

Both split the labelled data into a training part and a held-out part by a
seeded hash of the run or request key, train on the first, and predict
every run or request, reporting which part each one was in.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.operators.signals import text_log_signals
from escalade.operators.skew import hot_key_salted_join
from escalade.session import read_table, run_dir

_SEED = 20240101


def in_training(key: Column, holdout: float, seed: int = _SEED) -> Column:
    """Deterministic split: a key is held out when its seeded hash falls in the holdout share."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(10_000))
    return bucket >= F.lit(int(holdout * 10_000))


# ---------------------------------------------------------------------------
# Slow runs

RUN_FEATURES = (
    "early_lines", "warn_lines", "error_lines", "shuffle_signals", "max_partitions", "broadcasts",
    "broadcast_mb", "stage_retries", "task_failures", "join_signals", "skew_signals", "max_skew_mb",
    "max_heap_pct",
)


def run_outcomes(lines: DataFrame, slow_minutes: float = 60.0) -> DataFrame:
    """Per run: its reported run time, whether it aborted, and the label ``slow``.

    A run is slow when it aborted or ran at least ``slow_minutes``; a run
    with neither an end nor an abort line has no label.
    """
    signals = text_log_signals(lines)
    runtime = signals.where(F.col("kind") == "runtime").groupBy("run_id").agg(F.max("value").alias("runtime_min"))
    aborted = (
        lines.where(F.col("line").rlike(r"JobRunner: run aborted"))
        .groupBy("run_id").agg(F.lit(True).alias("aborted"))
    )
    runs = lines.select("pipeline", "run_id").distinct()
    out = runs.join(runtime, "run_id", "left").join(aborted, "run_id", "left")
    aborted_flag = F.coalesce(F.col("aborted"), F.lit(False))
    slow = F.when(aborted_flag, F.lit(True)).when(
        F.col("runtime_min").isNotNull(), F.col("runtime_min") >= F.lit(slow_minutes)
    )
    return out.select("pipeline", "run_id", "runtime_min", aborted_flag.alias("aborted"), slow.alias("slow"))


def early_run_features(lines: DataFrame, early_lines: int = 100) -> DataFrame:
    """Features of each run's first ``early_lines`` log lines (by line number)."""
    early = lines.where(F.col("seq") <= F.lit(early_lines)).dropDuplicates(["run_id", "seq"])
    level = F.regexp_extract(F.col("line"), r"^(?:\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2} )?([A-Z]+) ", 1)
    counts = early.groupBy("pipeline", "run_id").agg(
        F.count(F.lit(1)).cast("double").alias("early_lines"),
        F.count_if(level == "WARN").cast("double").alias("warn_lines"),
        F.count_if(level == "ERROR").cast("double").alias("error_lines"),
    )
    s = text_log_signals(early)
    k = F.col("kind")
    sig = s.groupBy("pipeline", "run_id").agg(
        F.count_if(k == "shuffle_partitions").cast("double").alias("shuffle_signals"),
        F.max(F.when(k == "shuffle_partitions", F.col("value"))).alias("max_partitions"),
        F.count_if(k == "broadcast").cast("double").alias("broadcasts"),
        F.sum(F.when(k == "broadcast", F.col("value"))).alias("broadcast_mb"),
        F.count_if((k == "stage_attempt") & (F.col("value") > 1)).cast("double").alias("stage_retries"),
        F.count_if(k == "task_failure").cast("double").alias("task_failures"),
        F.count_if(k == "join_strategy").cast("double").alias("join_signals"),
        F.count_if(k == "skew").cast("double").alias("skew_signals"),
        F.max(F.when(k == "skew", F.col("value"))).alias("max_skew_mb"),
        F.max(F.when(k == "driver_memory", F.col("value"))).alias("max_heap_pct"),
    )
    joined = counts.join(sig, ["pipeline", "run_id"], "left")
    return joined.fillna(0.0, subset=list(RUN_FEATURES))


def slow_run_predictor(
    lines: DataFrame, early_lines: int = 100, slow_minutes: float = 60.0, holdout: float = 0.25
) -> DataFrame:
    """Train on labelled runs of the training part; predict every run.

    Output per run: the label (NULL when unknown), the predicted
    probability of ending slow, the prediction and the split it was in.
    """
    features = early_run_features(lines, early_lines)
    labelled = features.join(run_outcomes(lines, slow_minutes).drop("pipeline"), "run_id", "left")
    labelled = labelled.withColumn("in_training", in_training(F.col("run_id"), holdout))
    train = labelled.where(F.col("in_training") & F.col("slow").isNotNull()).withColumn(
        "label", F.col("slow").cast("double")
    )
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if not counts:
        raise ValueError("no labelled run falls in the training part")
    # Balanced class weights: slow runs are rare, and each class should weigh the same.
    total = sum(counts.values())
    weight = F.lit(1.0)
    for label, n in counts.items():
        weight = F.when(F.col("label") == F.lit(label), F.lit(total / (len(counts) * n))).otherwise(weight)
    train = train.withColumn("weight", weight)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(RUN_FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.05),
    ]).fit(train)
    scored = model.transform(labelled)
    return scored.select(
        "pipeline", "run_id", *RUN_FEATURES, "runtime_min", "aborted", "slow",
        F.get(vector_to_array(F.col("probability")), 1).alias("p_slow"),
        (F.col("prediction") == 1.0).alias("predicted_slow"),
        "in_training",
    )


def slow_run_predictor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict from each run's first log lines whether it ends slow or aborted."""
    return slow_run_predictor(read_table(spark, tables_dir, "job_log_lines"))


# ---------------------------------------------------------------------------
# Root causes

TEXT_COLUMNS = ("Summary", "Description", "Issue_Category", "Area", "SubArea", "Product", "Resolution", "Comments")
NO_CAUSE = ("", "NA")


def request_labels(notes: DataFrame) -> DataFrame:
    """One root cause per request: its notes' most frequent recorded cause (ties: smallest text)."""
    recorded = notes.where(F.col("SR_Num").isNotNull() & F.col("Root_Cause").isNotNull()
                           & ~F.trim(F.col("Root_Cause")).isin(*NO_CAUSE))
    votes = recorded.groupBy("SR_Num", "Root_Cause").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(F.lit(0) - F.col("n"), F.col("Root_Cause"))
    best = votes.groupBy("SR_Num").agg(F.min_by("Root_Cause", order).alias("root_cause"))
    return best


def root_cause_classifier(
    history: DataFrame, notes: DataFrame, holdout: float = 0.2, num_features: int = 1 << 16
) -> DataFrame:
    """Row-level text classifier, combined per request by vote.

    Every export row of a labelled request is a training example weighted
    by ``1 / rows of its request``, so a request with many re-exports does
    not outweigh the rest; hot requests are salted in the label join.
    Every request is then predicted by the most frequent row prediction.
    The training examples are kept as a table in the shared folder.
    """
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in TEXT_COLUMNS])
    rows = history.where(F.col("SR_Num").isNotNull()).select("SR_Num", text.alias("text"))
    per_request = rows.groupBy("SR_Num").agg(F.count(F.lit(1)).alias("request_rows"))
    labels = request_labels(notes).join(per_request, "SR_Num", "inner")
    labelled = hot_key_salted_join(rows, labels, "SR_Num", how="inner")
    examples = labelled.where(in_training(F.col("SR_Num"), holdout)).select(
        "text", "root_cause", (F.lit(1.0) / F.col("request_rows")).alias("weight")
    )
    # Every step of the training reads the examples, so they are joined and written once.
    folder = f"{run_dir(history.sparkSession, 'root-cause-examples')}/examples"
    examples.write.option("compression", "zstd").parquet(folder)
    train = history.sparkSession.read.schema(examples.schema).parquet(folder)
    if train.limit(1).count() == 0:
        raise ValueError("no labelled request falls in the training part")
    indexer = StringIndexer(inputCol="root_cause", outputCol="label", handleInvalid="skip").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           family="multinomial", maxIter=40, regParam=0.01),
    ])
    model = pipeline.fit(indexer.transform(train))
    classes = indexer.labels
    scored = model.transform(rows)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=classes)
    predicted = to_text.transform(scored).select("SR_Num", "predicted")
    votes = predicted.groupBy("SR_Num", "predicted").agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy("SR_Num").agg(
        F.max_by("predicted", F.struct("n", F.col("predicted"))).alias("predicted_root_cause"),
        (F.max("n") / F.sum("n")).alias("vote_share"),
    )
    out = best.join(request_labels(notes), "SR_Num", "left")
    return out.select(
        "SR_Num", "root_cause", "predicted_root_cause", "vote_share",
        (F.col("root_cause").isNotNull() & in_training(F.col("SR_Num"), holdout)).alias("in_training"),
    )


def root_cause_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each request's root cause from its escalation text."""
    return root_cause_classifier(
        read_table(spark, tables_dir, "escalations"), read_table(spark, tables_dir, "request_notes")
    )
