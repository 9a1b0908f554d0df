WITH lines AS (
  SELECT app_id, line_no, event, json_extract_string(event, '$.Event') AS kind FROM spark_event_lines WHERE json_valid(event) AND json_type(event) = 'OBJECT'
), runs AS (
  SELECT app_id,
    arg_min(json_extract_string(event, '$."App Name"'), line_no) FILTER (kind = 'SparkListenerApplicationStart') AS name,
    arg_min(CAST(json_extract_string(event, '$.Timestamp') AS BIGINT), line_no) FILTER (kind = 'SparkListenerApplicationStart') AS s,
    arg_min(CAST(json_extract_string(event, '$.Timestamp') AS BIGINT), line_no) FILTER (kind = 'SparkListenerApplicationEnd') AS e,
    coalesce(lower(arg_min(json_extract_string(event, '$."Spark Properties"."spark.sql.adaptive.enabled"'), line_no) FILTER (kind = 'SparkListenerEnvironmentUpdate')), '') = 'false' AS off
  FROM lines GROUP BY app_id
), sides AS (
  SELECT name, count_if(NOT off) AS runs_on, count_if(off) AS runs_off,
    median((e - s) / 60000) FILTER (NOT off) AS median_minutes_on, median((e - s) / 60000) FILTER (off) AS median_minutes_off
  FROM runs WHERE name IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL GROUP BY name
)
SELECT *, median_minutes_on / nullif(median_minutes_off, 0) AS speedup_off FROM sides
