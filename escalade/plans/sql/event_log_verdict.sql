WITH plan_signals AS (
WITH lines AS (
  SELECT DISTINCT ON (app_id, line_no) app_id, line_no, event, json_extract_string(event, '$.Event') AS kind
  FROM spark_event_lines WHERE json_valid(event) AND json_type(event) = 'OBJECT'
), named AS (
  SELECT app_id, arg_min(json_extract_string(event, '$."App Name"'), line_no) AS pipeline FROM lines WHERE kind = 'SparkListenerApplicationStart' GROUP BY app_id
), plans AS (
  SELECT app_id, line_no, 'execution ' || json_extract_string(event, '$.executionId') AS subject, json_extract_string(event, '$.physicalPlanDescription') AS plan
  FROM lines WHERE suffix(kind, 'SQLExecutionStart') OR suffix(kind, 'SQLAdaptiveExecutionUpdate')
), widths AS (
  SELECT app_id, line_no, subject, regexp_extract_all(plan, 'hashpartitioning\([^()]*, *(\d+)\)', 1) AS w FROM plans
), exchanges AS (
  SELECT app_id, line_no, subject, (length(plan) - length(replace(plan, 'BroadcastExchange', ''))) // 17 AS n FROM plans
), tasks AS (
  SELECT app_id, line_no, json_extract_string(event, '$."Stage ID"') AS stage, json_extract_string(event, '$."Stage Attempt ID"') AS attempt,
         CAST(json_extract_string(event, '$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"') AS BIGINT) / 1048576 AS mb
  FROM lines WHERE kind = 'SparkListenerTaskEnd'
), found AS (
  SELECT app_id, line_no, 'shuffle_partitions' AS kind, subject || ' shuffle ' || (k - 1) AS subject, CAST(w[k] AS DOUBLE) AS value
  FROM (SELECT *, unnest(range(1, len(w) + 1)) AS k FROM widths)
  UNION ALL
  SELECT app_id, line_no, 'broadcast', subject, more FROM (
    SELECT *, n - coalesce(max(n) OVER (PARTITION BY app_id, subject ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS more FROM exchanges
  ) WHERE more > 0
  UNION ALL
  SELECT app_id, arg_max(line_no, (mb, -line_no)), 'skew', 'stage ' || stage, max(mb)
  FROM tasks WHERE mb IS NOT NULL GROUP BY app_id, stage, attempt HAVING max(mb) > 256 AND max(mb) > 5 * median(mb)
)
SELECT pipeline, f.app_id AS run_id, line_no AS seq, kind, subject, value FROM found f LEFT JOIN named USING (app_id)
), ev AS (SELECT DISTINCT ON (app_id, line_no) app_id, line_no, event FROM spark_event_lines WHERE json_valid(event) AND json_type(event) = 'OBJECT'), e AS (SELECT app_id, line_no, event, json_extract_string(event, '$.Event') AS ev FROM ev WHERE json_extract_string(event, '$.Event') IS NOT NULL), apps AS (SELECT app_id, max(json_extract_string(event, '$."App Name"')) FILTER (WHERE ev = 'SparkListenerApplicationStart') AS pipeline, min(CAST(json_extract(event, '$.Timestamp') AS BIGINT)) FILTER (WHERE ev = 'SparkListenerApplicationStart') AS start_ts, max(CASE WHEN regexp_matches(json_extract_string(event, '$."Spark Properties"."spark.driver.memory"'), '^[0-9]+(\.[0-9]+)?[gGmM][bB]?$') THEN CAST(regexp_extract(json_extract_string(event, '$."Spark Properties"."spark.driver.memory"'), '^([0-9]+(?:\.[0-9]+)?)', 1) AS DOUBLE) * CASE WHEN lower(regexp_extract(json_extract_string(event, '$."Spark Properties"."spark.driver.memory"'), '([gGmM])[bB]?$', 1)) = 'g' THEN 1073741824.0 ELSE 1048576.0 END END) FILTER (WHERE ev = 'SparkListenerEnvironmentUpdate') AS mem FROM e GROUP BY app_id), jn AS (SELECT app_id, line_no, list_filter(regexp_extract_all(CAST(json_extract(event, '$.sparkPlanInfo') AS VARCHAR), '"nodeName"\s*:\s*"([^"]*)"', 1), lambda x: suffix(x, 'Join'))[1] AS node, json_extract_string(event, '$.executionId') AS xid FROM e WHERE suffix(ev, 'SQLExecutionStart') OR suffix(ev, 'SQLAdaptiveExecutionUpdate')), sig AS (SELECT app_id, line_no, 'stage_attempt' AS kind, 'stage ' || json_extract_string(event, '$."Stage Info"."Stage ID"') AS subject, CAST(json_extract(event, '$."Stage Info"."Stage Attempt ID"') AS DOUBLE) + 1 AS value, NULL AS detail FROM e WHERE ev = 'SparkListenerStageSubmitted' UNION ALL SELECT app_id, line_no, 'task_failure', 'stage ' || json_extract_string(event, '$."Stage ID"'), NULL, json_extract_string(event, '$."Task End Reason".Reason') FROM e WHERE ev = 'SparkListenerTaskEnd' AND json_extract_string(event, '$."Task End Reason".Reason') <> 'Success' UNION ALL SELECT app_id, line_no, 'join_strategy', 'execution ' || xid, NULL, node FROM jn WHERE node IS NOT NULL UNION ALL SELECT app_id, line_no, 'driver_memory', 'driver', CAST(json_extract(event, '$."Executor Metrics".JVMHeapMemory') AS DOUBLE), NULL FROM e WHERE ev = 'SparkListenerStageExecutorMetrics' AND json_extract_string(event, '$."Executor ID"') = 'driver' UNION ALL SELECT app_id, line_no, 'runtime', 'run', CAST(json_extract(event, '$.Timestamp') AS DOUBLE), NULL FROM e WHERE ev = 'SparkListenerApplicationEnd'), signals AS (SELECT a.pipeline, s.app_id AS run_id, s.line_no AS seq, s.kind, s.subject, CASE WHEN s.kind = 'driver_memory' THEN 100.0 * s.value / a.mem WHEN s.kind = 'runtime' THEN (s.value - a.start_ts) / 60000.0 ELSE s.value END AS value, CAST(s.detail AS VARCHAR) AS detail FROM sig s LEFT JOIN apps a ON a.app_id = s.app_id WHERE (s.kind <> 'driver_memory' OR a.mem IS NOT NULL) AND a.pipeline IS NOT NULL UNION ALL SELECT *, NULL FROM plan_signals WHERE pipeline IS NOT NULL), pipes AS (SELECT DISTINCT pipeline FROM signals), hits AS (SELECT DISTINCT pipeline, 'partition_count_drift' AS symptom FROM (SELECT pipeline FROM (SELECT pipeline, subject, count(DISTINCT c) AS n FROM (SELECT pipeline, run_id, subject, arg_max(value, seq) AS c FROM signals WHERE kind = 'shuffle_partitions' GROUP BY ALL) GROUP BY ALL) WHERE n >= 2) UNION ALL SELECT DISTINCT pipeline, 'repeated_broadcasts' AS symptom FROM (SELECT pipeline FROM signals WHERE kind = 'broadcast' GROUP BY pipeline, run_id, subject HAVING count(*) >= 2) UNION ALL SELECT DISTINCT pipeline, 'recomputed_stages' AS symptom FROM (SELECT s.pipeline FROM signals s WHERE s.kind = 'stage_attempt' AND s.value > 1 AND NOT EXISTS (SELECT 1 FROM signals f WHERE f.kind = 'task_failure' AND f.pipeline = s.pipeline AND f.run_id = s.run_id AND f.subject = s.subject)) UNION ALL SELECT DISTINCT pipeline, 'join_strategy_switches' AS symptom FROM (SELECT pipeline FROM (SELECT pipeline, detail, lag(detail) OVER (PARTITION BY pipeline, run_id, subject ORDER BY seq) AS prev FROM signals WHERE kind = 'join_strategy') WHERE prev IS NOT NULL AND detail IS DISTINCT FROM prev) UNION ALL SELECT DISTINCT pipeline, 'repeated_skew' AS symptom FROM (SELECT pipeline FROM signals WHERE kind = 'skew' GROUP BY pipeline, run_id HAVING count(*) >= 2) UNION ALL SELECT DISTINCT pipeline, 'driver_memory_spikes' AS symptom FROM (SELECT pipeline FROM signals WHERE kind = 'driver_memory' AND value >= 85) UNION ALL SELECT DISTINCT pipeline, 'runtime_spread' AS symptom FROM (SELECT pipeline FROM (SELECT pipeline, run_id, max(value) AS t FROM signals WHERE kind = 'runtime' AND value IS NOT NULL GROUP BY ALL) GROUP BY pipeline HAVING count(*) >= 2 AND max(t) >= 2 * min(t))), c AS (SELECT pipeline, count(DISTINCT symptom) AS n FROM hits GROUP BY pipeline) SELECT p.pipeline, CAST(coalesce(c.n, 0) AS INTEGER) AS symptoms, coalesce(c.n, 0) >= 3 AS unstable FROM pipes p LEFT JOIN c ON c.pipeline = p.pipeline
