"""Learned predictors, checked by held-out accuracy on data with a known signal."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from escalade.plans.predictors import root_cause_classifier, slow_run_predictor
from escalade.schema import ESCALATION_COLUMNS

CAUSES = {"Network": "latency packet router firewall", "Capacity": "quota disk full memory",
          "Config error": "setting parameter misconfigured flag"}


def test_root_cause_classifier_learns_from_text(spark):
    rng = random.Random(7)
    rows, notes = [], []
    for i in range(300):
        cause = rng.choice(sorted(CAUSES))
        sr = f"1-{1000000000 + i}"
        # Made-up escalation text: the cause's words plus shared filler.
        for _ in range(rng.randint(1, 3)):
            words = CAUSES[cause].split() + rng.sample(["customer", "ticket", "urgent", "error", "team"], 3)
            rng.shuffle(words)
            rows.append((sr, " ".join(words)))
        notes.append((f"{i:024x}", sr, cause if i % 7 else None))
    history = spark.createDataFrame(rows, "SR_Num string, Summary string")
    history = history.select(*[F.col(c) if c in history.columns else F.lit(None).cast("string").alias(c)
                               for c in ESCALATION_COLUMNS])
    notes_df = spark.createDataFrame(notes, "_id string, SR_Num string, Root_Cause string")
    out = root_cause_classifier(history, notes_df, holdout=0.3, num_features=1 << 10)
    assert out.count() == 300
    held = out.where(~F.col("in_training") & F.col("root_cause").isNotNull())
    acc = held.agg(F.avg((F.col("root_cause") == F.col("predicted_root_cause")).cast("double"))).first()[0]
    assert held.count() > 30 and acc > 0.9


def test_training_examples_are_joined_once(spark):
    """Texts are read for the examples and for the predictions, not again for every step of the training."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    # Made-up escalation text.
    rows = [(f"1-{i}", "router latency" if i % 2 else "disk full") for i in range(200)]
    history = spark.createDataFrame(rows, "SR_Num string, Summary string").withColumn("Summary", counted("Summary"))
    history = history.select(*[F.col(c) if c in history.columns else F.lit(None).cast("string").alias(c) for c in ESCALATION_COLUMNS])
    notes = spark.createDataFrame([(f"1-{i}", "Network" if i % 2 else "Capacity") for i in range(200)], "SR_Num string, Root_Cause string")
    assert len(root_cause_classifier(history, notes, num_features=1 << 8).collect()) == 200
    assert read.value <= 2 * len(rows)


def test_slow_run_predictor_learns_from_early_lines(spark):
    rng = random.Random(3)
    lines = []
    for r in range(120):
        slow = r % 3 == 0
        run = f"run-{r:04d}"
        body = []
        for s in range(60):
            if slow and s % 4 == 0:
                body.append("WARN DriverMonitor: heap usage 95%")
            elif s % 9 == 0:
                body.append("INFO ShufflePlanner: shuffle 0 partitions set to 200")
            else:
                body.append("INFO MemoryStore: block stored")
        body.append(f"INFO JobRunner: run finished in {rng.uniform(70, 130) if slow else rng.uniform(10, 30):.1f} min")
        lines += [("p", run, i + 1, text) for i, text in enumerate(body)]
    df = spark.createDataFrame(lines, "pipeline string, run_id string, seq long, line string")
    out = slow_run_predictor(df, early_lines=40, slow_minutes=60.0, holdout=0.3)
    held = out.where(~F.col("in_training"))
    acc = held.agg(F.avg((F.col("slow") == F.col("predicted_slow")).cast("double"))).first()[0]
    assert out.count() == 120 and held.count() > 15 and acc > 0.9
