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
