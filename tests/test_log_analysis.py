"""Log templates, run-time phases and event-log signals against known patterns and brute force."""

from __future__ import annotations

import itertools
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from escalade.operators.signals import event_log_plan_signals, text_log_signals
from escalade.plans.log_templates import log_templates
from escalade.plans.run_times import phases, runtime_change_points

MB = 2**20


def matches(template: str, line: str) -> bool:
    kept, words = template.split(" "), line.split()
    return len(kept) == len(words) and all(a in ("<*>", b) for a, b in zip(kept, words))


def test_templates_recover_known_patterns(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.1/job_log_lines.parquet")
    rows = lines.select("run_id", "seq", F.regexp_replace("line", r"^\d\d/\d\d/\d\d \d\d:\d\d:\d\d ", "").alias("line")).distinct()
    texts = {(r.run_id, r.seq): r.line for r in rows.collect()}
    kinds = {(r.run_id, r.seq): r.kind for r in text_log_signals(lines).collect()}
    templates = log_templates(lines).collect()
    assert sum(t.lines for t in templates) == len(texts)
    found = {}
    for key, line in texts.items():
        fitting = [t.template for t in templates if matches(t.template, line)]
        assert len(fitting) == 1
        found.setdefault(fitting[0], []).append(key)
    assert {t.template: (t.lines, t.runs) for t in templates} == {t: (len(keys), len({run for run, _ in keys})) for t, keys in found.items()}
    sizes = {}
    for key, kind in kinds.items():
        sizes.setdefault((kind, len(texts[key].split())), []).append(key)
    for (kind, _), keys in sizes.items():
        if len(keys) >= 50:
            best = max(found.values(), key=lambda held: len(set(held) & set(keys)))
            assert len(set(best) & set(keys)) >= 0.95 * len(keys)
            assert sum(kinds.get(key) == kind for key in best) >= 0.95 * len(best)


def test_places_with_very_many_words_are_values(spark):
    # Log lines made up for the test.
    names = ["".join(p) for p in itertools.product("abcdef", repeat=3)]
    said = [f"INFO Auth: {name} signed in" for name in names] + ["INFO Auth: closed", "", "24/01/02 03:04:05 \tat x"]
    rows = spark.createDataFrame([("r", i, line) for i, line in enumerate(said)] * 2, "run_id string, seq long, line string")
    assert {tuple(r) for r in log_templates(rows).collect()} == {
        ("INFO Auth: <*> signed in", 216, 1), ("INFO Auth: closed", 1, 1), ("", 1, 1), ("at x", 1, 1)
    }


def cost(values, cuts, penalty):
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(cuts, cuts[1:]))


@pytest.mark.parametrize("seed", range(12))
def test_phases_are_the_cheapest_cut(seed):
    pick = np.random.default_rng(seed)
    n, min_runs, penalty = int(pick.integers(1, 12)), int(pick.integers(1, 4)), [0.0, 0.3, 2.0][seed % 3]
    values = pick.integers(0, 3, n).astype(float)
    inner = [c for r in range(n) for c in itertools.combinations(range(1, n), r)]
    cuts = [[0, *c, n] for c in inner if not c or min(np.diff([0, *c, n])) >= min_runs]
    best = min(cuts, key=lambda c: (round(cost(values, c, penalty), 6), len(c), c))
    assert phases(values, min_runs, penalty) == best


def test_slowdown_is_found_and_a_single_slow_run_is_not(spark):
    # Runs made up for the test: one takes long, and from the seventh on all do.
    lines = []
    for run, minutes in enumerate([10, 11, 10, 30, 10, 11, 40, 42, 41, 40]):
        lines += [("p", f"r{run}", 1, f"24/01/{run + 1:02} 00:00:00 INFO X: started"), ("p", f"r{run}", 2, f"INFO JobRunner: run finished in {minutes} min")]
    lines += [("p", "crashed", 1, "24/01/03 00:00:00 INFO X: started"), ("p", "undated", 1, "INFO JobRunner: run finished in 9 min")]
    rows = runtime_change_points(spark.createDataFrame(lines, "pipeline string, run_id string, seq long, line string")).orderBy("phase").collect()
    assert [(r.phase, r.started_at.day, r.runs) for r in rows] == [(1, 1, 6), (2, 7, 4)]
    assert rows[1].typical_minutes == pytest.approx(40.7, abs=0.1)


def test_plan_signals_of_a_small_log(spark):
    # An event log made up for the test.
    plan = lambda n, text, run=3: (n, {"Event": "x.SparkListenerSQLAdaptiveExecutionUpdate", "executionId": run, "physicalPlanDescription": text})
    task = lambda n, mb, attempt=0: (
        n, {"Event": "SparkListenerTaskEnd", "Stage ID": 7, "Stage Attempt ID": attempt, "Task Metrics": {"Shuffle Write Metrics": {"Shuffle Bytes Written": mb and mb * MB}}}
    )
    events = [
        (1, {"Event": "SparkListenerApplicationStart", "App Name": "job"}),
        plan(2, "hashpartitioning(pmod(hash(a#1, 42), 10), 200), hashpartitioning(b#12) BroadcastExchange hashpartitioning(b, c, 64)"),
        plan(3, "BroadcastExchange"), plan(4, "BroadcastExchange BroadcastExchange BroadcastExchange"), plan(5, "BroadcastExchange", run=4),
        task(6, 10), task(7, 600), task(8, 600), task(9, 20), task(10, 30), task(11, 5), task(12, None), task(13, 600, attempt=1), task(14, 200, attempt=1),
    ]
    lines = [("app-1", n, json.dumps(e)) for n, e in events] + [("app-1", 15, '{"Event":"SparkListenerTa')]
    found = event_log_plan_signals(spark.createDataFrame(lines * 2, "app_id string, line_no long, event string")).collect()
    assert {(r.seq, r.kind, r.subject, r.value) for r in found} == {
        (2, "shuffle_partitions", "execution 3 shuffle 0", 200), (2, "shuffle_partitions", "execution 3 shuffle 1", 64),
        (2, "broadcast", "execution 3", 1), (4, "broadcast", "execution 3", 2), (5, "broadcast", "execution 4", 1), (7, "skew", "stage 7", 600),
    }
    assert len(found) == 6 and {r.pipeline for r in found} == {"job"}
