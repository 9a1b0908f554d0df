WITH lines AS (
  SELECT DISTINCT ON (app_id, line_no) app_id, line_no, event, json_extract_string(event, '$.Event') AS kind
  FROM spark_event_lines WHERE json_valid(event) AND json_type(event) = 'OBJECT'
), names AS (
  SELECT app_id, arg_min(json_extract_string(event, '$."App Name"'), line_no) AS name FROM lines WHERE kind = 'SparkListenerApplicationStart' GROUP BY app_id
), stages AS (
  SELECT app_id, json_extract_string(event, '$."Stage Info"."Stage ID"') AS stage, json_extract_string(event, '$."Stage Info"."Stage Attempt ID"') AS attempt,
    arg_min(json_extract_string(event, '$."Stage Info"."Stage Name"'), line_no) AS stage_name
  FROM lines WHERE kind = 'SparkListenerStageSubmitted' GROUP BY ALL
), tasks AS (
  SELECT app_id, json_extract_string(event, '$."Stage ID"') AS stage, json_extract_string(event, '$."Stage Attempt ID"') AS attempt,
    coalesce(CAST(json_extract_string(event, '$."Task Metrics"."Executor Run Time"') AS DOUBLE), 0) / 60000 AS minutes,
    coalesce(json_extract_string(event, '$."Task End Reason".Reason'), '') <> 'Success' AS failed
  FROM lines WHERE kind = 'SparkListenerTaskEnd'
)
SELECT name, stage_name, count(DISTINCT app_id) AS applications, count(*) AS tasks, sum(minutes) AS task_minutes,
  sum(CASE WHEN CAST(attempt AS BIGINT) > 0 THEN minutes ELSE 0 END) AS repeated_minutes, sum(CASE WHEN failed THEN minutes ELSE 0 END) AS failed_minutes
FROM tasks LEFT JOIN stages USING (app_id, stage, attempt) LEFT JOIN names USING (app_id) GROUP BY ALL
