WITH good AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS v
  FROM ticket_messages WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
), events AS (
  SELECT json_extract_string(v, '$.sr_num') AS sr_num, CAST(try_cast(json_extract_string(v, '$.event_time') AS TIMESTAMPTZ) AS TIMESTAMP) AS event_at
  FROM good WHERE json_extract_string(v, '$.type') = 'escalation'
), marked AS (
  SELECT *, coalesce(event_at - lag(event_at) OVER (PARTITION BY sr_num ORDER BY event_at) > INTERVAL 24 HOUR, true) AS first
  FROM events WHERE sr_num IS NOT NULL AND event_at IS NOT NULL
), numbered AS (
  SELECT *, count_if(first) OVER (PARTITION BY sr_num ORDER BY event_at ROWS UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT sr_num, min(event_at) AS started_at, max(event_at) AS ended_at, count(*) AS escalations
FROM numbered GROUP BY sr_num, burst HAVING count(*) >= 3
