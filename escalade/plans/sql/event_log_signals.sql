WITH ev AS (SELECT DISTINCT ON (app_id, line_no) app_id, line_no, event FROM spark_event_lines WHERE json_valid(event) AND json_type(event) = 'OBJECT'), e AS (SELECT app_id, line_no, event, json_extract_string(event, '$.Event') AS ev FROM ev WHERE json_extract_string(event, '$.Event') IS NOT NULL), apps AS (SELECT app_id, max(json_extract_string(event, '$."App Name"')) FILTER (WHERE ev = 'SparkListenerApplicationStart') AS pipeline, min(CAST(json_extract(event, '$.Timestamp') AS BIGINT)) FILTER (WHERE ev = 'SparkListenerApplicationStart') AS start_ts, max(CASE WHEN regexp_matches(json_extract_string(event, '$."Spark Properties"."spark.driver.memory"'), '^[0-9]+(\.[0-9]+)?[gGmM][bB]?$') THEN CAST(regexp_extract(json_extract_string(event, '$."Spark Properties"."spark.driver.memory"'), '^([0-9]+(?:\.[0-9]+)?)', 1) AS DOUBLE) * CASE WHEN lower(regexp_extract(json_extract_string(event, '$."Spark Properties"."spark.driver.memory"'), '([gGmM])[bB]?$', 1)) = 'g' THEN 1073741824.0 ELSE 1048576.0 END END) FILTER (WHERE ev = 'SparkListenerEnvironmentUpdate') AS mem FROM e GROUP BY app_id), jn AS (SELECT app_id, line_no, list_filter(regexp_extract_all(CAST(json_extract(event, '$.sparkPlanInfo') AS VARCHAR), '"nodeName"\s*:\s*"([^"]*)"', 1), lambda x: suffix(x, 'Join'))[1] AS node, json_extract_string(event, '$.executionId') AS xid FROM e WHERE suffix(ev, 'SQLExecutionStart') OR suffix(ev, 'SQLAdaptiveExecutionUpdate')), sig AS (SELECT app_id, line_no, 'stage_attempt' AS kind, 'stage ' || json_extract_string(event, '$."Stage Info"."Stage ID"') AS subject, CAST(json_extract(event, '$."Stage Info"."Stage Attempt ID"') AS DOUBLE) + 1 AS value, NULL AS detail FROM e WHERE ev = 'SparkListenerStageSubmitted' UNION ALL SELECT app_id, line_no, 'task_failure', 'stage ' || json_extract_string(event, '$."Stage ID"'), NULL, json_extract_string(event, '$."Task End Reason".Reason') FROM e WHERE ev = 'SparkListenerTaskEnd' AND json_extract_string(event, '$."Task End Reason".Reason') <> 'Success' UNION ALL SELECT app_id, line_no, 'join_strategy', 'execution ' || xid, NULL, node FROM jn WHERE node IS NOT NULL UNION ALL SELECT app_id, line_no, 'driver_memory', 'driver', CAST(json_extract(event, '$."Executor Metrics".JVMHeapMemory') AS DOUBLE), NULL FROM e WHERE ev = 'SparkListenerStageExecutorMetrics' AND json_extract_string(event, '$."Executor ID"') = 'driver' UNION ALL SELECT app_id, line_no, 'runtime', 'run', CAST(json_extract(event, '$.Timestamp') AS DOUBLE), NULL FROM e WHERE ev = 'SparkListenerApplicationEnd') SELECT a.pipeline, s.app_id AS run_id, s.line_no AS seq, s.kind, s.subject, CASE WHEN s.kind = 'driver_memory' THEN 100.0 * s.value / a.mem WHEN s.kind = 'runtime' THEN (s.value - a.start_ts) / 60000.0 ELSE s.value END AS value, CAST(s.detail AS VARCHAR) AS detail FROM sig s LEFT JOIN apps a ON a.app_id = s.app_id WHERE s.kind <> 'driver_memory' OR a.mem IS NOT NULL
